"""One country dimension for differently spelled tables, and what the panel tells per country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemetrics.functions import name_keys, ratio
from casemetrics.operators.curves import group_curves
from casemetrics.sources import tables
from casemetrics.workspace import cut_lineage

#: Deaths may follow cases by up to this many days.
LONGEST_LAG = 30


def _similar_names(names: DataFrame) -> DataFrame:
    """Distinct ``country`` names with a key that ignores case, outer blanks and a leading "the"."""
    return name_keys(names).withColumn("_key", F.regexp_replace("_key", r"^the(?: +|$)", ""))


def country_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per panel country with its continent, population and health region.

    A country takes its figures from the population rows with exactly its name or, if there are
    none, from those with a similar one. Of several rows the one with the most cases counts, as
    stale rows have fewer. Joining the panel to the result keeps every panel row exactly once.
    """
    days = tables.country_days(spark, data_dir, ["country", "report_date", "who_region"])
    last_named = days.groupBy("country", "who_region").agg(F.max("report_date").alias("day"))
    region = F.max(F.when(F.col("who_region").isNotNull(), F.struct("day", "who_region")))["who_region"]
    countries = last_named.groupBy("country").agg(region.alias("who_region"))

    facts = ["territory_name", "continent", "population"]
    stats = tables.territory_stats(spark, data_dir, ["country", "continent", "population", "total_cases"])
    stats = stats.where("country is not null").withColumn("territory_name", F.col("country"))
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("total_cases", F.col(c).alias("value")))).alias(c) for c in facts]
    exact = stats.groupBy("country").agg(*latest)
    similar = exact.join(_similar_names(exact), "country").groupBy("_key").agg(*[F.max(c).alias(c) for c in facts])

    found = (
        countries.join(_similar_names(countries), "country", "left")
        .join(exact.select("country", F.struct(*facts).alias("exact")), "country", "left")
        .join(similar.select("_key", F.struct(*facts).alias("similar")), "_key", "left")
        .withColumn("found", F.coalesce("exact", "similar"))
    )
    match = F.when(F.col("exact").isNotNull(), "exact").when(F.col("similar").isNotNull(), "similar").otherwise("none")
    return found.select("country", match.alias("match"), *[F.col(f"found.{c}.value").alias(c) for c in facts], "who_region")


def country_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily indicators per country without missing days.

    A day that the panel lacks repeats the totals of the day before it. Seven-day figures are
    differences of running totals, so a correction can make them negative.
    """
    days = tables.country_days(spark, data_dir, ["country", "report_date", "confirmed", "deaths"]).distinct()
    by_day = Window.partitionBy("country").orderBy("report_date")
    until = F.coalesce(F.date_sub(F.lead("report_date").over(by_day), 1), "report_date")
    filled = days.withColumn("until", until).select(
        "country",
        F.explode(F.sequence("report_date", "until")).alias("day"),
        (F.col("day") == F.col("report_date")).alias("reported"),
        "confirmed",
        "deaths",
    ).withColumnRenamed("day", "report_date")
    weekly = filled.select(
        "*", *[(F.col(c) - F.lag(c, 7).over(by_day)).alias(name) for c, name in [("confirmed", "cases_7d"), ("deaths", "deaths_7d")]]
    ).withColumn("_week_before", F.lag("cases_7d", 7).over(by_day))
    population = country_dimension(spark, data_dir).select("country", "population")
    return weekly.join(population, "country", "left").select(
        "country",
        "report_date",
        "reported",
        "confirmed",
        "deaths",
        "cases_7d",
        "deaths_7d",
        "population",
        ratio("cases_7d", "population", 100_000).alias("cases_7d_per_100k"),
        ratio("cases_7d", "_week_before", 1).alias("week_ratio"),
    )


def case_death_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """By how many days deaths follow cases in each country, and the death percentage at that lag.

    Weekly cases are compared with the weekly deaths of 0 to 30 days later; the lag with the
    highest correlation wins, the shortest if several tie. A country without any correlation has
    NULLs. One shuffle by country serves all lags.
    """
    days = tables.country_days(spark, data_dir, ["country", "report_date", "confirmed", "deaths"]).distinct()
    by_day = Window.partitionBy("country").orderBy("day")
    week_ago = by_day.rangeBetween(-7, -7)

    def in_week(total: str) -> Column:
        return F.col(total) - F.max(total).over(week_ago)

    weeks = days.withColumn("day", F.unix_date("report_date")).select(
        "country", "day", in_week("confirmed").alias("cases"), in_week("deaths").alias("deaths")
    )
    later = F.collect_list(F.when(F.col("deaths").isNotNull(), F.struct("day", "deaths"))).over(by_day.rangeBetween(0, LONGEST_LAG))
    pairs = weeks.select("country", "day", "cases", F.when(F.col("cases").isNotNull(), later).alias("later"))
    pairs = pairs.withColumn("later", F.explode_outer("later")).select(
        "country", (F.col("later.day") - F.col("day")).alias("lag"), "cases", F.col("later.deaths").alias("deaths")
    )
    spread = F.sqrt(F.regr_sxx("deaths", "cases")) * F.sqrt(F.regr_syy("deaths", "cases"))
    per_lag = pairs.groupBy("country", "lag").agg(
        F.round(F.try_divide(F.regr_sxy("deaths", "cases"), spread), 6).alias("correlation"),
        ratio(F.sum("deaths"), F.sum("cases")).alias("pct"),
    )
    best = F.max(
        F.when(F.col("correlation").isNotNull(), F.struct("correlation", F.negative("lag").alias("sooner"), "pct"))
    )
    return per_lag.groupBy("country").agg(best.alias("best")).select(
        "country",
        F.negative("best.sooner").cast("int").alias("lag_days"),
        F.col("best.correlation").alias("correlation"),
        F.col("best.pct").alias("lagged_death_pct"),
    )


CASE_DEATH_LAG_SQL = """
WITH d AS (SELECT DISTINCT country, report_date, confirmed, deaths FROM country_days),
w AS (SELECT n.country, n.report_date, n.confirmed - o.confirmed AS cases, n.deaths - o.deaths AS deaths
      FROM d n JOIN d o ON n.country = o.country AND n.report_date = o.report_date + 7),
p AS (SELECT c.country, l.lag, c.cases, s.deaths FROM w c CROSS JOIN (SELECT UNNEST(range(31)) AS lag) l
      JOIN w s ON s.country = c.country AND s.report_date = c.report_date + CAST(l.lag AS INTEGER)),
r AS (SELECT country, lag, CASE WHEN MIN(cases) < MAX(cases) AND MIN(deaths) < MAX(deaths) THEN ROUND(CORR(deaths, cases), 6) END AS correlation,
             SUM(deaths) / NULLIF(SUM(cases), 0) * 100 AS pct FROM p GROUP BY country, lag),
b AS (SELECT * FROM r WHERE correlation IS NOT NULL
      QUALIFY ROW_NUMBER() OVER (PARTITION BY country ORDER BY correlation DESC, lag) = 1)
SELECT c.country, CAST(b.lag AS INTEGER) AS lag_days, b.correlation,
       CAST(ROUND(CAST(b.pct AS DECIMAL(38,9)), 2) AS DOUBLE) AS lagged_death_pct
FROM (SELECT DISTINCT country FROM d) c LEFT JOIN b ON b.country = c.country
"""


def country_curve_groups(spark: SparkSession, data_dir: str, groups: int = 5) -> DataFrame:
    """Countries whose new cases spread over the months in a similar way, in up to ``groups`` groups.

    Groups are numbered from 1, the largest first; ``distance`` is a country's distance from the
    mean curve of its group. A country without new cases is in no group.
    """
    days = tables.country_days(spark, data_dir, ["country", "report_date", "new_cases"]).distinct()
    per_month = days.groupBy("country", F.trunc("report_date", "month").alias("month")).agg(F.sum("new_cases").alias("cases"))
    per_month = cut_lineage(per_month)
    months = [row["month"] for row in per_month.select("month").distinct().orderBy("month").collect()]
    cases = F.array(*[F.greatest(F.coalesce(F.sum(F.when(F.col("month") == m, F.col("cases"))), F.lit(0)), F.lit(0)) for m in months])
    countries = per_month.groupBy("country").agg(cases.alias("cases")).withColumn(
        "total", F.aggregate("cases", F.lit(0).cast("long"), lambda total, n: total + n)
    )
    curves = countries.where("total > 0").select("country", F.transform("cases", lambda n: n / F.col("total")).alias("curve"))
    found = group_curves(curves, groups).select("country", "curve_group", "distance")
    return countries.select("country").join(found, "country", "left")
