"""How epidemics run: reproduction numbers, phases, waves, surges, and what late rows will still add."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemetrics.operators import epidemics, models, surges
from casemetrics.plans import countries, feed, lines
from casemetrics.sources import export_lines, tables
from casemetrics.workspace import cut_lineage


def _daily_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemics.daily_cases(tables.country_days(spark, data_dir, ["country", "report_date", "new_cases"]).distinct())


def country_reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and day, how many people each infected person infects, with a 95 % range."""
    return epidemics.reproduction_numbers(_daily_cases(spark, data_dir))


def country_growth_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phases of steady growth or decline in each country, with their daily growth rate."""
    return epidemics.growth_phases(_daily_cases(spark, data_dir))


def country_wave_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's waves, and how many countries of its region had one at the same time or began earlier."""
    about = cut_lineage(countries.country_dimension(spark, data_dir).select("country", "population", "who_region"))
    waves = cut_lineage(epidemics.waves(_daily_cases(spark, data_dir), about.select("country", "population")))
    found = epidemics.overlapping_waves(waves.join(about.select("country", "who_region"), "country"))
    return found.select("country", "wave_start", "wave_end", "cases", "overlapping_countries", "earlier_countries")


def county_surge_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's groups of neighbouring counties whose cases have more than doubled."""
    current = feed.current_feed(spark, data_dir).select("uid", "report_date", "confirmed", "lat", "long_")
    return surges.surge_clusters(cut_lineage(current))


def country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per country and calendar day, with running totals that never fall.

    Days that the panel lacks come from the weekly exports where these have them, and from the days
    around them otherwise.
    """
    columns = ["country", "report_date", "confirmed", "deaths"]
    panel = tables.country_days(spark, data_dir, columns).distinct()
    exports = lines.csv_scan_typed(spark, data_dir).withColumn("report_date", export_lines.export_date())
    exports = exports.where("confirmed is not null and deaths is not null").groupBy("country", "report_date")
    exports = exports.agg(F.max(F.struct("confirmed", "deaths")).alias("best")).select("country", "report_date", "best.*")
    spans = panel.groupBy("country").agg(F.min("report_date").alias("first"), F.max("report_date").alias("last"))
    inside = exports.join(spans, "country").where("report_date between first and last").select(columns)
    missing = inside.join(panel, ["country", "report_date"], "left_anti")
    known = panel.withColumn("source", F.lit("panel")).union(missing.withColumn("source", F.lit("export")))
    return epidemics.filled_histories(known)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past weekly forecasts of each country's new cases, beside what came and the week before."""
    return models.backtest_forecasts(tables.country_days(spark, data_dir, ["country", "report_date", "new_cases"]).distinct())


def state_totals_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each state's confirmed totals will be once late and revised rows are in.

    Figures are as known at the end of the day after the last report date. From one day of age to the
    next, the country's totals for earlier dates grew by some factor; a state's total is expected to grow
    by the factors of all ages that it hasn't reached. ``final_confirmed`` also knows what came later.
    """
    vintages = cut_lineage(feed.state_total_vintages(spark, data_dir).select("province_state", "report_date", "known_on", "counties", "confirmed"))
    as_of = vintages.select(F.date_add(F.max("report_date"), 1)).scalar()
    steps = Window.partitionBy("province_state", "report_date").orderBy("known_on")
    figure = F.coalesce("confirmed", F.lit(0))
    change = (figure - F.lag(figure, 1, 0).over(steps)).alias("change")
    age = F.greatest(F.datediff("known_on", "report_date"), F.lit(1)).alias("age")
    changes = vintages.select("report_date", age, change).groupBy("report_date", "age").agg(F.sum("change").alias("change"))

    # One row per date and age until as_of: both are bounded by the calendar.
    last_age = F.datediff(as_of, "report_date")
    ages = changes.select("report_date").distinct().select("report_date", F.explode(F.sequence(F.lit(1), last_age)).alias("age"))
    by_age = Window.partitionBy("report_date").orderBy("age")
    known = ages.join(changes, ["report_date", "age"], "left").select("report_date", "age", F.coalesce(F.sum("change").over(by_age), F.lit(0)).alias("known"))
    grown = known.withColumn("next", F.lead("known").over(by_age)).where("next is not null")
    factor = F.coalesce(F.try_divide(F.sum("next"), F.sum("known")), F.lit(1.0))
    factors = cut_lineage(grown.groupBy("age").agg(factor.alias("factor")))
    later = factors.select("age", F.explode(F.sequence(F.lit(1), "age")).alias("from"), "factor")
    growth = later.groupBy("from").agg(F.product("factor").alias("growth"))

    view = vintages.groupBy("province_state", "report_date").agg(
        F.max_by(F.struct("counties", "confirmed"), F.when(F.col("known_on") <= as_of, F.col("known_on"))).alias("known"),
        F.max_by(F.struct("confirmed"), "known_on").alias("final"),
    ).where("known.counties > 0")
    return view.join(growth, last_age == F.col("from"), "left").select(
        "province_state",
        "report_date",
        F.col("known.confirmed").alias("known_confirmed"),
        (F.col("known.confirmed") * F.coalesce("growth", F.lit(1.0))).alias("expected_confirmed"),
        F.col("final.confirmed").alias("final_confirmed"),
    )
