"""Analyses of the country panel (``country_days``: one row per country and day).

Each function takes the session and the folder holding the tables and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over views named after
the tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemetrics.functions import ratio, week_start
from casemetrics.operators import aggregates, rates, ranking, windows
from casemetrics.operators.models import forecast_new_cases, growth_fit, wave_peaks
from casemetrics.operators.quality import new_cases_mismatches, panel_quality
from casemetrics.sources import tables

def daily_death_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths as a percentage of confirmed cases for every panel row."""
    panel = tables.country_days(spark, data_dir, ["report_date", "country", "confirmed", "deaths"])
    return rates.death_pct(panel)


DAILY_DEATH_PCT_SQL = """
SELECT report_date, country, confirmed, deaths,
       CAST(ROUND(CAST(deaths / NULLIF(confirmed, 0) * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS death_pct
FROM country_days
"""


def daily_recovery_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovered as a percentage of confirmed cases for every panel row."""
    panel = tables.country_days(spark, data_dir, ["report_date", "country", "confirmed", "recovered"])
    return rates.recovery_pct(panel)


DAILY_RECOVERY_PCT_SQL = """
SELECT report_date, country, confirmed, recovered,
       CAST(ROUND(CAST(recovered / NULLIF(confirmed, 0) * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS recovery_pct
FROM country_days
"""


def threshold_filter(spark: SparkSession, data_dir: str, min_confirmed: int = 1000, min_deaths: int = 100) -> DataFrame:
    """Panel rows with confirmed and deaths both strictly above their thresholds."""
    return rates.filter_above(tables.country_days(spark, data_dir), {"confirmed": min_confirmed, "deaths": min_deaths})


THRESHOLD_FILTER_SQL = "SELECT * FROM country_days WHERE confirmed > 1000 AND deaths > 100"


def country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed and deaths summed per country over every panel row (case-days)."""
    panel = tables.country_days(spark, data_dir, ["country", "confirmed", "deaths"])
    return aggregates.totals(panel, ["country"], {"confirmed": "confirmed", "deaths": "deaths"})


COUNTRY_TOTALS_SQL = """
SELECT country, CAST(SUM(confirmed) AS BIGINT) AS confirmed, CAST(SUM(deaths) AS BIGINT) AS deaths
FROM country_days GROUP BY country
"""


def global_death_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """World death percentage per day from the panel summed over countries."""
    panel = tables.country_days(spark, data_dir, ["report_date", "confirmed", "deaths"])
    daily = aggregates.totals(panel, ["report_date"], {"global_confirmed": "confirmed", "global_deaths": "deaths"})
    return rates.with_ratio(daily, "global_death_pct", "global_deaths", "global_confirmed")


GLOBAL_DEATH_PCT_SQL = """
SELECT report_date, CAST(SUM(confirmed) AS BIGINT) AS global_confirmed, CAST(SUM(deaths) AS BIGINT) AS global_deaths,
       CAST(ROUND(CAST(SUM(deaths) / NULLIF(SUM(confirmed), 0) * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS global_death_pct
FROM country_days GROUP BY report_date
"""


def recovery_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows with the recovery percentage, the trailing seven-row mean and the day-over-day
    recovery change: every window shares one partitioning by country and one order."""
    panel = tables.country_days(spark, data_dir, ["report_date", "country", "confirmed", "recovered"])
    pct = rates.recovery_pct(panel)
    order = [F.col("report_date")]
    rolled = windows.rolling_mean(pct, "recovery_pct", "rolling_recovery_avg", ["country"], order, 7, 2, input_dp=2)
    return windows.with_previous(rolled, "recovered", ["country"], order, "previous_recovered", "recovery_growth")


def rolling_recovery_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-row mean of each country's daily recovery percentage."""
    return recovery_frame(spark, data_dir).select("report_date", "country", "recovery_pct", "rolling_recovery_avg")


ROLLING_RECOVERY_AVG_SQL = """
WITH pct AS (
  SELECT report_date, country,
         CAST(ROUND(CAST(recovered / NULLIF(confirmed, 0) * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS p
  FROM country_days),
w AS (
  SELECT report_date, country, p,
         SUM(CAST(ROUND(p * 100) AS BIGINT)) OVER f AS s, COUNT(p) OVER f AS c
  FROM pct WINDOW f AS (PARTITION BY country ORDER BY report_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT report_date, country, p AS recovery_pct,
       CASE WHEN c > 0 THEN SIGN(s) * ((2 * ABS(s) + c) // (2 * c)) / 100.0 END AS rolling_recovery_avg
FROM w
"""


def recovery_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change in each country's running recovered total."""
    return recovery_frame(spark, data_dir).select(
        "report_date", "country", "recovered", "previous_recovered", "recovery_growth"
    )


RECOVERY_GROWTH_SQL = """
SELECT report_date, country, recovered,
       LAG(recovered) OVER (PARTITION BY country ORDER BY report_date) AS previous_recovered,
       recovered - LAG(recovered) OVER (PARTITION BY country ORDER BY report_date) AS recovery_growth
FROM country_days
"""


def peak_recovery_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the day with its highest running recovered total (earliest on a tie)."""
    panel = tables.country_days(spark, data_dir, ["country", "report_date", "confirmed", "recovered"])
    peak = ranking.peak_per_group(
        panel, ["country"], [F.col("recovered").desc_nulls_last(), F.col("report_date").asc()]
    )
    return rates.recovery_pct(peak)


PEAK_RECOVERY_DAY_SQL = """
SELECT country, report_date, confirmed, recovered,
       CAST(ROUND(CAST(recovered / NULLIF(confirmed, 0) * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS recovery_pct
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY country ORDER BY recovered DESC NULLS LAST, report_date) AS rn
      FROM country_days) WHERE rn = 1
"""


def fastest_recovery_growth(spark: SparkSession, data_dir: str, k: int | None = 10) -> DataFrame:
    """Country-days ranked by day-over-day recovery growth; the first ``k`` (all when None)."""
    growth = recovery_frame(spark, data_dir).select("report_date", "country", "recovery_growth")
    order = [F.col("recovery_growth").desc_nulls_last(), F.col("country").asc(), F.col("report_date").asc()]
    if k is None:
        return ranking.number_rows_distributed(growth, order)
    return ranking.top_k(growth, order, k)


FASTEST_RECOVERY_GROWTH_SQL = """
WITH g AS (
  SELECT report_date, country,
         recovered - LAG(recovered) OVER (PARTITION BY country ORDER BY report_date) AS recovery_growth
  FROM country_days)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY recovery_growth DESC NULLS LAST, country, report_date) AS BIGINT) AS position,
       report_date, country, recovery_growth
FROM g ORDER BY position LIMIT 10
"""


def highest_death_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single country-day with the highest rounded death percentage."""
    pct = daily_death_pct(spark, data_dir).select("report_date", "country", "death_pct")
    order = [F.col("death_pct").desc_nulls_last(), F.col("country").asc(), F.col("report_date").asc()]
    return ranking.top_k(pct, order, 1, position=None)


HIGHEST_DEATH_PCT_SQL = """
SELECT report_date, country,
       CAST(ROUND(CAST(deaths / NULLIF(confirmed, 0) * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS death_pct
FROM country_days ORDER BY death_pct DESC NULLS LAST, country, report_date LIMIT 1
"""


def preview_rows(
    spark: SparkSession,
    data_dir: str,
    columns: tuple[str, ...] = ("report_date", "country", "confirmed", "deaths"),
    n: int = 20,
) -> DataFrame:
    """The first ``n`` panel rows of ``columns`` by date, then country."""
    order = [F.col("report_date").asc(), F.col("country").asc()]
    return ranking.preview(tables.country_days(spark, data_dir, list(columns)), list(columns), order, n)


PREVIEW_ROWS_SQL = """
SELECT report_date, country, confirmed, deaths FROM country_days ORDER BY report_date, country LIMIT 20
"""


def distinct_panel(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Panel rows restricted to ``columns`` with repeated rows counted once.

    The rows are hash-partitioned by country first: the de-duplication and every later
    per-country window then run on that one partitioning, with no second shuffle.
    """
    return tables.country_days(spark, data_dir, columns).repartition("country").distinct()


def doubling_time_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days it took each country's confirmed total to double, as of its latest panel date."""
    rows = distinct_panel(spark, data_dir, ["country", "report_date", "confirmed"])
    latest = rows.withColumn("_latest", F.max_by("confirmed", "report_date").over(Window.partitionBy("country")))
    per_country = latest.groupBy("country").agg(
        F.max("report_date").alias("as_of"),
        F.max_by("confirmed", "report_date").alias("confirmed"),
        F.max(F.when(F.col("confirmed") * 2 <= F.col("_latest"), F.col("report_date"))).alias("_half_date"),
    )
    return per_country.select(
        "country",
        "as_of",
        "confirmed",
        F.when(F.col("confirmed") > 0, F.datediff("as_of", "_half_date")).cast("int").alias("doubling_days"),
    )


DOUBLING_TIME_BY_COUNTRY_SQL = """
WITH d AS (SELECT DISTINCT country, report_date, confirmed FROM country_days),
last AS (SELECT country, MAX(report_date) AS as_of, ARG_MAX(confirmed, report_date) AS confirmed FROM d GROUP BY country)
SELECT l.country, l.as_of, l.confirmed,
       CAST(CASE WHEN l.confirmed > 0 THEN l.as_of - (SELECT MAX(report_date) FROM d
             WHERE d.country = l.country AND d.confirmed * 2 <= l.confirmed) END AS INTEGER) AS doubling_days
FROM last l
"""


def country_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and month: month-end running totals and growth from the previous month present."""
    panel = tables.country_days(spark, data_dir, ["country", "report_date", "confirmed", "deaths"])
    monthly = windows.monthly_max(panel, "report_date", {"month_confirmed": "confirmed", "month_deaths": "deaths"}, ["country"])
    grown = windows.with_previous(monthly, "month_confirmed", ["country"], ["year", "month"], "_prev", "month_new_cases")
    return grown.withColumn("growth_pct", ratio("month_new_cases", "_prev", 100, 2)).drop("_prev")


COUNTRY_MONTHLY_GROWTH_SQL = """
WITH m AS (
  SELECT country, CAST(YEAR(report_date) AS INTEGER) AS year, CAST(MONTH(report_date) AS INTEGER) AS month,
         MAX(confirmed) AS month_confirmed, MAX(deaths) AS month_deaths
  FROM country_days GROUP BY ALL),
p AS (SELECT *, LAG(month_confirmed) OVER (PARTITION BY country ORDER BY year, month) AS prev FROM m)
SELECT country, year, month, month_confirmed, month_deaths, month_confirmed - prev AS month_new_cases,
       CAST(ROUND(CAST((month_confirmed - prev) / NULLIF(prev, 0) * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS growth_pct
FROM p
"""


def country_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's one-week change in confirmed cases at its latest panel date."""
    rows = distinct_panel(spark, data_dir, ["country", "report_date", "confirmed"])
    with_as_of = rows.withColumn("_as_of", F.max("report_date").over(Window.partitionBy("country")))
    week_ago = F.col("report_date") == F.date_sub(F.col("_as_of"), 7)
    per_country = with_as_of.groupBy("country").agg(
        F.max("report_date").alias("as_of"),
        F.max_by("confirmed", "report_date").alias("confirmed"),
        F.max(F.when(week_ago, F.col("confirmed"))).alias("confirmed_last_week"),
    )
    change = per_country.withColumn("week_change", F.col("confirmed") - F.col("confirmed_last_week"))
    return change.withColumn("week_pct_increase", ratio("week_change", "confirmed_last_week", 100, 2))


COUNTRY_WEEKLY_CHANGE_SQL = """
WITH d AS (SELECT DISTINCT country, report_date, confirmed FROM country_days),
last AS (SELECT country, MAX(report_date) AS as_of, ARG_MAX(confirmed, report_date) AS confirmed FROM d GROUP BY country),
j AS (SELECT l.*, w.confirmed AS confirmed_last_week FROM last l
      LEFT JOIN d w ON w.country = l.country AND w.report_date = l.as_of - INTERVAL 7 DAY)
SELECT country, as_of, confirmed, confirmed_last_week, confirmed - confirmed_last_week AS week_change,
       CAST(ROUND(CAST((confirmed - confirmed_last_week) / NULLIF(confirmed_last_week, 0) * 100 AS DECIMAL(38,9)), 2) AS DOUBLE)
         AS week_pct_increase
FROM j
"""


def latest_day_rows(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Distinct panel rows dated on the table's greatest report_date (found by a scalar subquery)."""
    panel = tables.country_days(spark, data_dir, columns)
    last_date = panel.select(F.max("report_date")).scalar()
    return panel.filter(F.col("report_date") == last_date).distinct()


def who_region_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per health region on the panel's last date: totals and death and recovery percentages."""
    rows = latest_day_rows(spark, data_dir, ["report_date", "country", "confirmed", "deaths", "recovered", "who_region"])
    grouped = rows.groupBy("who_region").agg(
        F.count_distinct("country").alias("countries"),
        F.sum("confirmed").alias("confirmed"),
        F.sum("deaths").alias("deaths"),
        F.sum("recovered").alias("recovered"),
    )
    return rates.recovery_pct(rates.death_pct(grouped))


WHO_REGION_LATEST_RATES_SQL = """
WITH d AS (SELECT DISTINCT report_date, country, confirmed, deaths, recovered, who_region FROM country_days
           WHERE report_date = (SELECT MAX(report_date) FROM country_days))
SELECT who_region, CAST(COUNT(DISTINCT country) AS BIGINT) AS countries, CAST(SUM(confirmed) AS BIGINT) AS confirmed,
       CAST(SUM(deaths) AS BIGINT) AS deaths, CAST(SUM(recovered) AS BIGINT) AS recovered,
       CAST(ROUND(CAST(SUM(deaths) / NULLIF(SUM(confirmed), 0) * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS death_pct,
       CAST(ROUND(CAST(SUM(recovered) / NULLIF(SUM(confirmed), 0) * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS recovery_pct
FROM d GROUP BY who_region
"""


def region_weekly_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly reported new cases and deaths per health region (weeks start on Monday).

    Country-weeks are summed first, so counting reporting countries needs no distinct
    aggregate; every step is a partial-then-final aggregation.
    """
    rows = tables.country_days(spark, data_dir, ["report_date", "country", "who_region", "new_cases", "new_deaths"]).distinct()
    per_country = rows.groupBy("who_region", week_start("report_date").alias("week_start"), "country").agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths")
    )
    return per_country.groupBy("who_region", "week_start").agg(
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"),
        F.count(F.lit(1)).alias("reporting_countries"),
    )


REGION_WEEKLY_NEW_CASES_SQL = """
WITH d AS (SELECT DISTINCT report_date, country, who_region, new_cases, new_deaths FROM country_days)
SELECT who_region, CAST(report_date - CAST((ISODOW(report_date) - 1) AS INTEGER) AS DATE) AS week_start,
       CAST(SUM(new_cases) AS BIGINT) AS new_cases, CAST(SUM(new_deaths) AS BIGINT) AS new_deaths,
       CAST(COUNT(DISTINCT country) AS BIGINT) AS reporting_countries
FROM d GROUP BY ALL
"""


def region_weekly_death_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per health region and week (from Monday), reported new deaths per 100 reported new cases."""
    rows = tables.country_days(spark, data_dir, ["report_date", "country", "who_region", "new_cases", "new_deaths"]).distinct()
    sums = rows.groupBy("who_region", week_start("report_date").alias("week_start")).agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths")
    )
    return sums.withColumn("death_pct", F.round(F.try_divide("new_deaths", "new_cases") * 100, 2))


REGION_WEEKLY_DEATH_PCT_SQL = """
WITH d AS (SELECT DISTINCT report_date, country, who_region, new_cases, new_deaths FROM country_days),
w AS (SELECT who_region, CAST(report_date - CAST((ISODOW(report_date) - 1) AS INTEGER) AS DATE) AS week_start,
             CAST(SUM(new_cases) AS BIGINT) AS new_cases, CAST(SUM(new_deaths) AS BIGINT) AS new_deaths
      FROM d GROUP BY ALL)
SELECT *, CAST(ROUND(CAST(new_deaths / NULLIF(new_cases, 0) * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS death_pct FROM w
"""


def panel_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country quality summary: repeats, missing days, falling totals, NULL recovered."""
    return panel_quality(tables.country_days(spark, data_dir))


PANEL_VALIDATION_SQL = """
WITH c AS (SELECT country, COUNT(*) AS row_count FROM country_days GROUP BY country),
d AS (SELECT DISTINCT * FROM country_days),
o AS (SELECT *, LAG(confirmed) OVER (PARTITION BY country ORDER BY report_date, confirmed) AS prev FROM d)
SELECT o.country, CAST(ANY_VALUE(c.row_count) AS BIGINT) AS row_count,
       CAST(ANY_VALUE(c.row_count) - COUNT(*) AS BIGINT) AS repeated_rows,
       MIN(report_date) AS first_date, MAX(report_date) AS last_date,
       CAST(MAX(report_date) - MIN(report_date) + 1 - COUNT(DISTINCT report_date) AS BIGINT) AS missing_days,
       CAST(COUNT(*) FILTER (WHERE confirmed < prev) AS BIGINT) AS falling_days,
       CAST(COUNT(*) FILTER (WHERE recovered IS NULL) AS BIGINT) AS null_recovered_days
FROM o JOIN c USING (country) GROUP BY o.country
"""


def new_cases_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel days whose reported new cases disagree with the change in confirmed."""
    return new_cases_mismatches(tables.country_days(spark, data_dir, ["report_date", "country", "confirmed", "new_cases"]))


NEW_CASES_RECONCILIATION_SQL = """
WITH d AS (SELECT DISTINCT report_date, country, confirmed, new_cases FROM country_days),
i AS (SELECT *, confirmed - LAG(confirmed) OVER (PARTITION BY country ORDER BY report_date) AS implied_new_cases FROM d)
SELECT report_date, country, new_cases, implied_new_cases, new_cases - implied_new_cases AS difference
FROM i WHERE implied_new_cases IS NOT NULL AND new_cases IS DISTINCT FROM implied_new_cases
"""


def country_wave_peaks(spark: SparkSession, data_dir: str, radius_days: int = 14) -> DataFrame:
    """Peaks of each country's seven-row mean of new cases: above every other day within
    ``radius_days`` days either side."""
    rows = distinct_panel(spark, data_dir, ["country", "report_date", "new_cases"])
    return wave_peaks(rows, "country", "report_date", "new_cases", radius_days)


COUNTRY_WAVE_PEAKS_SQL = """
WITH d AS (SELECT DISTINCT country, report_date, new_cases FROM country_days),
s AS (SELECT country, report_date,
             CAST(ROUND(CAST(AVG(new_cases) OVER (PARTITION BY country ORDER BY report_date
                  ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(38,9)), 2) AS DOUBLE) AS smoothed FROM d)
SELECT a.country, a.report_date, a.smoothed FROM s a
WHERE a.smoothed > 0 AND NOT EXISTS (
  SELECT 1 FROM s b WHERE b.country = a.country AND b.report_date <> a.report_date
    AND b.report_date BETWEEN a.report_date - INTERVAL 14 DAY AND a.report_date + INTERVAL 14 DAY
    AND b.smoothed >= a.smoothed)
"""


def country_growth_fit(spark: SparkSession, data_dir: str, span_days: int = 14) -> DataFrame:
    """Per country, exponential growth rate and doubling time over its last ``span_days`` days."""
    rows = distinct_panel(spark, data_dir, ["country", "report_date", "confirmed"])
    return growth_fit(rows, "country", "report_date", "confirmed", span_days)


COUNTRY_GROWTH_FIT_SQL = """
WITH d AS (SELECT DISTINCT country, report_date, confirmed FROM country_days),
a AS (SELECT *, MAX(report_date) OVER (PARTITION BY country) AS as_of FROM d),
f AS (SELECT country, MAX(report_date) AS as_of,
             COUNT(*) FILTER (WHERE report_date >= as_of - 13 AND confirmed > 0) AS points,
             REGR_SLOPE(CASE WHEN report_date >= as_of - 13 AND confirmed > 0 THEN LN(confirmed) END,
                        CASE WHEN report_date >= as_of - 13 AND confirmed > 0 THEN CAST(report_date - as_of AS DOUBLE) END) AS b
      FROM a GROUP BY country)
SELECT country, as_of, CAST(points AS BIGINT) AS points, CASE WHEN points >= 2 THEN b END AS growth_rate,
       CASE WHEN points >= 2 AND b > 0 THEN LN(2) / b END AS doubling_days
FROM f
"""


def case_forecast_next_week(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    """Each country's daily new cases forecast for the ``horizon`` days after its last panel date."""
    rows = distinct_panel(spark, data_dir, ["country", "report_date", "new_cases"])
    return forecast_new_cases(rows, "country", "report_date", "new_cases", horizon)


def approx_death_pct_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of country death percentages per health region on
    the panel's last date; a mergeable quantile sketch per region, rank error about 1/accuracy."""
    rows = latest_day_rows(spark, data_dir, ["report_date", "country", "confirmed", "deaths", "who_region"])
    pct = rates.death_pct(rows)
    per_region = pct.groupBy("who_region").agg(
        F.count("death_pct").alias("countries"),
        F.percentile_approx("death_pct", [0.5, 0.9], accuracy).alias("_q"),
    )
    return per_region.select("who_region", "countries", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def region_doubling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per health region (NULL one group), at its latest day: the confirmed total summed over the
    region's countries that day, and the days since the region total was at most half of it.

    Country-days are de-duplicated and summed per region and day first (partial aggregation),
    so the per-region window runs over one row per region and day.
    """
    rows = tables.country_days(spark, data_dir, ["who_region", "country", "report_date", "confirmed"]).distinct()
    daily = rows.groupBy("who_region", "report_date").agg(F.sum("confirmed").alias("confirmed"))
    latest = daily.withColumn("_latest", F.max_by("confirmed", "report_date").over(Window.partitionBy("who_region")))
    per_region = latest.groupBy("who_region").agg(
        F.max("report_date").alias("as_of"),
        F.max_by("confirmed", "report_date").alias("confirmed"),
        F.max(F.when(F.col("confirmed") * 2 <= F.col("_latest"), F.col("report_date"))).alias("_half_date"),
    )
    return per_region.select(
        "who_region",
        "as_of",
        "confirmed",
        F.when(F.col("confirmed") > 0, F.datediff("as_of", "_half_date")).cast("int").alias("doubling_days"),
    )


REGION_DOUBLING_TIME_SQL = """
WITH d AS (SELECT who_region, report_date, SUM(confirmed) AS confirmed
           FROM (SELECT DISTINCT who_region, country, report_date, confirmed FROM country_days)
           GROUP BY who_region, report_date),
l AS (SELECT who_region, MAX(report_date) AS as_of, ARG_MAX_NULL(confirmed, report_date) AS confirmed
      FROM d GROUP BY who_region)
SELECT l.who_region, l.as_of, CAST(l.confirmed AS BIGINT) AS confirmed,
       CAST(CASE WHEN l.confirmed > 0 THEN l.as_of - (SELECT MAX(report_date) FROM d
             WHERE d.who_region IS NOT DISTINCT FROM l.who_region AND d.confirmed * 2 <= l.confirmed) END AS INTEGER)
         AS doubling_days
FROM l
"""
