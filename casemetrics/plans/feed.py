"""Analyses of the county feed (``county_reports``), the largest table.

One state holds about a tenth of all rows, so every per-state result is an algebraic
aggregate combined on the map side; per-county work is keyed by county or county-day, whose
groups are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemetrics.functions import ratio, utc_day
from casemetrics.operators import aggregates, feed as feed_ops, ranking, windows
from casemetrics.sources import parquet, tables
from casemetrics.streaming import feed_stream
from casemetrics.workspace import run_dir

STATE_SUMS = {"total_confirmed": "confirmed", "total_deaths": "deaths"}


def state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows summed per state: every day, late row, revision and repeat counts."""
    rows = tables.county_reports(spark, data_dir, ["province_state", "confirmed", "deaths"])
    return aggregates.totals(rows, ["province_state"], STATE_SUMS)


STATE_TOTALS_SQL = """
SELECT province_state, CAST(SUM(confirmed) AS BIGINT) AS total_confirmed, CAST(SUM(deaths) AS BIGINT) AS total_deaths
FROM county_reports GROUP BY province_state
"""


def key_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per state, largest first, to show key skew."""
    rows = tables.county_reports(spark, data_dir, ["province_state"])
    counts = aggregates.key_frequency(rows, "province_state")
    return ranking.number_rows(counts, [F.col("record_count").desc(), F.col("province_state").asc_nulls_last()])


KEY_FREQUENCY_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, province_state ASC NULLS LAST) AS BIGINT) AS position,
       province_state, CAST(COUNT(*) AS BIGINT) AS record_count
FROM county_reports GROUP BY province_state
"""


def skew_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest state's row count over the mean row count per state."""
    rows = tables.county_reports(spark, data_dir, ["province_state"])
    return aggregates.skew_ratio(aggregates.key_frequency(rows, "province_state"))


SKEW_RATIO_SQL = """
SELECT CAST(ROUND_EVEN(CAST(MAX(n) / AVG(n) AS DECIMAL(38,9)), 2) AS DOUBLE) AS skew_ratio
FROM (SELECT COUNT(*) AS n FROM county_reports GROUP BY province_state)
"""


def top_states(spark: SparkSession, data_dir: str, k: int | None = 10) -> DataFrame:
    """States ranked by confirmed cases summed over the feed; the first ``k``."""
    totals = state_totals(spark, data_dir)
    order = [F.col("total_confirmed").desc_nulls_last(), F.col("province_state").asc_nulls_last()]
    return ranking.top_k(totals, order, k) if k is not None else ranking.number_rows(totals, order)


TOP_STATES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_confirmed DESC NULLS LAST, province_state ASC NULLS LAST) AS BIGINT)
         AS position, *
FROM ({STATE_TOTALS_SQL}) ORDER BY position LIMIT 10
"""


def current_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current county-day view: the latest delivery of each county and day."""
    return feed_ops.current_view(tables.county_reports(spark, data_dir))


CURRENT_FEED_SQL = "SELECT DISTINCT * FROM county_reports QUALIFY loaded_at = MAX(loaded_at) OVER (PARTITION BY uid, report_date)"


def county_feed_upsert(
    spark: SparkSession, data_dir: str, table_path: str | None = None, delivery: int | None = None
) -> DataFrame:
    """Merge the feed into the stored county-day table at ``table_path`` (a new one by default) and
    return that table: one row per county and day, the latest delivery winning. Merging the same feed
    again, also after a stop halfway, leaves the table as one full run does. A ``delivery`` without a
    number is named after its content."""
    table_path = table_path or run_dir(spark, "county_days")
    return feed_stream.merge_delivery(tables.county_reports(spark, data_dir), table_path, delivery)


COUNTY_FEED_UPSERT_SQL = CURRENT_FEED_SQL


def county_feed_validation(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every feed row with its validation status.

    One pass writes two tables under ``output`` (a new folder by default): valid rows go to
    ``table=clean``, all others to ``table=quarantine``, with their status."""
    output = output or run_dir(spark, "county_feed_validation")
    checked = feed_ops.validation_status(tables.county_reports(spark, data_dir))
    table = F.when(F.col("status") == "valid", "clean").otherwise("quarantine")
    checked.withColumn("table", table).write.mode("overwrite").partitionBy("table").parquet(output)
    return spark.read.schema(checked.schema).parquet(output).select("uid", "report_date", "loaded_at", "status")


COUNTY_FEED_VALIDATION_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY uid, fips, admin2, province_state, country_region, lat, long_,
                  combined_key, report_date, confirmed, deaths, loaded_at ORDER BY uid) AS copy_no,
                  MAX(loaded_at) OVER (PARTITION BY uid, report_date) AS latest FROM county_reports)
SELECT uid, report_date, loaded_at,
       CASE WHEN copy_no > 1 THEN 'repeat'
            WHEN loaded_at < latest THEN 'superseded'
            WHEN confirmed IS NULL OR deaths IS NULL THEN 'missing_count'
            WHEN confirmed < 0 OR deaths < 0 THEN 'negative_count'
            WHEN deaths > confirmed THEN 'deaths_exceed_confirmed'
            ELSE 'valid' END AS status
FROM r
"""


def state_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """State totals per day from the current county-day view."""
    return feed_ops.state_daily_totals(current_feed(spark, data_dir))


STATE_DAILY_TOTALS_SQL = f"""
SELECT province_state, report_date, CAST(SUM(confirmed) AS BIGINT) AS confirmed, CAST(SUM(deaths) AS BIGINT) AS deaths,
       CAST(COUNT(DISTINCT uid) AS BIGINT) AS counties
FROM ({CURRENT_FEED_SQL}) GROUP BY province_state, report_date
"""


def state_new_cases_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new cases per state from the current feed, with a trailing seven-row mean."""
    daily = state_daily_totals(spark, data_dir).select("province_state", "report_date", "confirmed")
    order = [F.col("report_date")]
    changed = windows.with_previous(daily, "confirmed", ["province_state"], order, "_prev", "new_cases")
    rolled = windows.rolling_mean(changed, "new_cases", "rolling_new_cases", ["province_state"], order, 7, 2)
    return rolled.drop("_prev")


STATE_NEW_CASES_ROLLING_SQL = f"""
WITH d AS (SELECT province_state, report_date, SUM(confirmed) AS confirmed FROM ({CURRENT_FEED_SQL})
           GROUP BY province_state, report_date),
n AS (SELECT *, confirmed - LAG(confirmed) OVER (PARTITION BY province_state ORDER BY report_date) AS new_cases FROM d)
SELECT province_state, report_date, CAST(confirmed AS BIGINT) AS confirmed, CAST(new_cases AS BIGINT) AS new_cases,
       CAST(ROUND(CAST(AVG(new_cases) OVER (PARTITION BY province_state ORDER BY report_date
            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(38,9)), 2) AS DOUBLE) AS rolling_new_cases
FROM n
"""


def county_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's most recent figures from the current county-day view."""
    latest = feed_ops.county_latest(tables.county_reports(spark, data_dir))
    return latest.select("uid", "admin2", "province_state", "report_date", "confirmed", "deaths", "loaded_at")


COUNTY_LATEST_SQL = """
SELECT DISTINCT uid, admin2, province_state, report_date, confirmed, deaths, loaded_at FROM county_reports
QUALIFY ROW_NUMBER() OVER (PARTITION BY uid ORDER BY report_date DESC, loaded_at DESC) = 1
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report date: rows delivered, rows two or more days late, and the longest delay."""
    return feed_ops.late_arrivals(tables.county_reports(spark, data_dir, ["report_date", "loaded_at"]))


LATE_ARRIVAL_REPORT_SQL = """
SELECT report_date, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE loaded_at >= CAST(report_date + 2 AS TIMESTAMPTZ)) AS BIGINT) AS late_rows,
       CAST(MAX(CAST(loaded_at AS DATE) - report_date) AS INTEGER) AS max_delay_days
FROM county_reports GROUP BY report_date
"""


def revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """County-days delivered more than once, with first and final confirmed figures."""
    return feed_ops.revisions(tables.county_reports(spark, data_dir, ["uid", "report_date", "loaded_at", "confirmed"]))


REVISION_REPORT_SQL = """
WITH d AS (SELECT DISTINCT uid, report_date, loaded_at, confirmed FROM county_reports)
SELECT uid, report_date, CAST(COUNT(*) AS BIGINT) AS deliveries, MIN(loaded_at) AS first_loaded_at,
       MAX(loaded_at) AS last_loaded_at, ARG_MIN_NULL(confirmed, loaded_at) AS first_confirmed,
       ARG_MAX_NULL(confirmed, loaded_at) AS last_confirmed,
       ARG_MAX_NULL(confirmed, loaded_at) - ARG_MIN_NULL(confirmed, loaded_at) AS confirmed_change
FROM d GROUP BY uid, report_date HAVING COUNT(*) >= 2
"""


def approx_distinct_counties_by_state(spark: SparkSession, data_dir: str, log_size: int = 14) -> DataFrame:
    """Approximate distinct counties per state with a HyperLogLog sketch of ``2 ** log_size``
    buckets, merged across partitions so the largest state needs no single task."""
    rows = tables.county_reports(spark, data_dir, ["province_state", "uid"])
    return rows.groupBy("province_state").agg(F.hll_sketch_estimate(F.hll_sketch_agg("uid", log_size)).alias("approx_counties"))


def county_distinct_span(spark: SparkSession, data_dir: str, days: int = 28, sketches_dir: str | None = None) -> DataFrame:
    """Per state and day, about how many different counties reported in the last ``days`` days.

    The feed is read once, into small daily sketches that are written to ``sketches_dir`` (a new run folder
    when none is given); spans of any other length can be counted from them with ``operators.feed.counties_within``.
    """
    rows = tables.county_reports(spark, data_dir, ["province_state", "report_date", "uid"])
    path = sketches_dir or run_dir(spark, "county_sketches")
    return feed_ops.counties_within(parquet.write_and_read(feed_ops.county_sketches(rows), path), days)


def county_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """County-days of the current feed whose figures are unusual for the county and its state.

    The feed is hash-partitioned by county once; the latest-delivery view and the per-county
    history windows both run on that partitioning.
    """
    rows = tables.county_reports(
        spark, data_dir, ["uid", "province_state", "report_date", "confirmed", "deaths", "loaded_at"]
    )
    current = feed_ops.current_view(rows).drop("loaded_at")
    return feed_ops.county_anomalies(current)


LATE_LIMITED_STATE_DAILY_TOTALS_SQL = """
WITH c AS (SELECT DISTINCT * FROM county_reports
           WHERE loaded_at < CAST(report_date + 15 AS TIMESTAMPTZ)
           QUALIFY loaded_at = MAX(loaded_at) OVER (PARTITION BY uid, report_date))
SELECT province_state, report_date, CAST(SUM(confirmed) AS BIGINT) AS confirmed, CAST(SUM(deaths) AS BIGINT) AS deaths,
       CAST(COUNT(DISTINCT uid) AS BIGINT) AS counties
FROM c GROUP BY province_state, report_date
"""


def county_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county: its first and last reported day, days reported, days missing in between and
    the longest run of consecutive missing days.

    Any delivery reports a day, so only the distinct (county, day) pairs matter; the feed is
    hash-partitioned by county once and the de-duplication, the day-to-day window and the
    summary all run on that partitioning.
    """
    days = feed_ops.spread(tables.county_reports(spark, data_dir, ["uid", "report_date"]), "uid").distinct()
    return feed_ops.reporting_gaps(days)


COUNTY_REPORTING_GAPS_SQL = """
WITH d AS (SELECT DISTINCT uid, report_date FROM county_reports),
g AS (SELECT uid, report_date, report_date - LAG(report_date) OVER (PARTITION BY uid ORDER BY report_date) - 1 AS gap FROM d)
SELECT uid, MIN(report_date) AS first_date, MAX(report_date) AS last_date, CAST(COUNT(*) AS BIGINT) AS reported_days,
       CAST(MAX(report_date) - MIN(report_date) + 1 - COUNT(*) AS BIGINT) AS missing_days,
       CAST(COALESCE(MAX(gap), 0) AS INTEGER) AS longest_gap_days
FROM g GROUP BY uid
"""


def state_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, at its latest day in the current view: the summed confirmed total, the total
    seven days earlier (NULL when that day is missing), the change and the percentage increase.

    Works on the state-day totals (one row per state and day), so the per-state window and
    summary handle a small table whatever the size of the feed.
    """
    daily = state_daily_totals(spark, data_dir).select("province_state", "report_date", "confirmed")
    with_as_of = daily.withColumn("_as_of", F.max("report_date").over(Window.partitionBy("province_state")))
    week_ago = F.col("report_date") == F.date_sub(F.col("_as_of"), 7)
    per_state = with_as_of.groupBy("province_state").agg(
        F.max("report_date").alias("as_of"),
        F.max_by(F.struct("confirmed"), "report_date").alias("_last"),
        F.max(F.when(week_ago, F.col("confirmed"))).alias("confirmed_last_week"),
    )
    change = per_state.select(
        "province_state",
        "as_of",
        F.col("_last.confirmed").alias("confirmed"),
        "confirmed_last_week",
        (F.col("_last.confirmed") - F.col("confirmed_last_week")).alias("week_change"),
    )
    return change.withColumn("week_pct_increase", ratio("week_change", "confirmed_last_week", 100, 2))


STATE_WEEKLY_CHANGE_SQL = f"""
WITH d AS (SELECT province_state, report_date, SUM(confirmed) AS confirmed FROM ({CURRENT_FEED_SQL})
           GROUP BY province_state, report_date),
l AS (SELECT province_state, MAX(report_date) AS as_of, ARG_MAX_NULL(confirmed, report_date) AS confirmed
      FROM d GROUP BY province_state)
SELECT l.province_state, l.as_of, CAST(l.confirmed AS BIGINT) AS confirmed, CAST(w.confirmed AS BIGINT) AS confirmed_last_week,
       CAST(l.confirmed - w.confirmed AS BIGINT) AS week_change,
       CAST(ROUND(CAST((l.confirmed - w.confirmed) / NULLIF(w.confirmed, 0) * 100 AS DECIMAL(38,9)), 2) AS DOUBLE)
         AS week_pct_increase
FROM l LEFT JOIN d w ON w.province_state IS NOT DISTINCT FROM l.province_state AND w.report_date = l.as_of - INTERVAL 7 DAY
"""


def county_doubling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county, at its latest day in the current view: confirmed, and the days since its
    confirmed total was at most half of that (NULL when it never was, or when the latest total
    is NULL or not positive).

    The feed is hash-partitioned by county once; the latest-delivery view, the per-county
    window and the per-county summary all run on that partitioning.
    """
    rows = tables.county_reports(spark, data_dir, ["uid", "report_date", "confirmed", "loaded_at"])
    current = feed_ops.current_view(rows)
    latest = current.withColumn("_latest", F.max_by("confirmed", "report_date").over(Window.partitionBy("uid")))
    per_county = latest.groupBy("uid").agg(
        F.max("report_date").alias("as_of"),
        F.max_by(F.struct("confirmed"), "report_date").alias("_last"),
        F.max(F.when(F.col("confirmed") * 2 <= F.col("_latest"), F.col("report_date"))).alias("_half_date"),
    )
    confirmed = F.col("_last.confirmed")
    return per_county.select(
        "uid",
        "as_of",
        confirmed.alias("confirmed"),
        F.when(confirmed > 0, F.datediff("as_of", "_half_date")).cast("int").alias("doubling_days"),
    )


COUNTY_DOUBLING_TIME_SQL = f"""
WITH c AS ({CURRENT_FEED_SQL}),
l AS (SELECT uid, MAX(report_date) AS as_of, ARG_MAX_NULL(confirmed, report_date) AS confirmed FROM c GROUP BY uid)
SELECT l.uid, l.as_of, l.confirmed,
       CAST(CASE WHEN l.confirmed > 0 THEN l.as_of - (SELECT MAX(report_date) FROM c
             WHERE c.uid = l.uid AND c.confirmed * 2 <= l.confirmed) END AS INTEGER) AS doubling_days
FROM l
"""


def state_death_pct_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state on its latest day in the current view: summed confirmed and deaths, and deaths
    as a percentage of confirmed (half up, two decimals; NULL when confirmed is 0 or NULL)."""
    daily = state_daily_totals(spark, data_dir)
    last = daily.groupBy("province_state").agg(
        F.max("report_date").alias("as_of"),
        F.max_by(F.struct("confirmed", "deaths"), "report_date").alias("_last"),
    )
    out = last.select("province_state", "as_of", F.col("_last.confirmed").alias("confirmed"), F.col("_last.deaths").alias("deaths"))
    return out.withColumn("death_pct", ratio("deaths", "confirmed", 100, 2))


STATE_DEATH_PCT_LATEST_SQL = f"""
WITH d AS (SELECT province_state, report_date, SUM(confirmed) AS confirmed, SUM(deaths) AS deaths
           FROM ({CURRENT_FEED_SQL}) GROUP BY province_state, report_date)
SELECT province_state, MAX(report_date) AS as_of,
       CAST(ARG_MAX_NULL(confirmed, report_date) AS BIGINT) AS confirmed,
       CAST(ARG_MAX_NULL(deaths, report_date) AS BIGINT) AS deaths,
       CAST(ROUND(CAST(ARG_MAX_NULL(deaths, report_date) / NULLIF(ARG_MAX_NULL(confirmed, report_date), 0) * 100
                       AS DECIMAL(38,9)), 2) AS DOUBLE) AS death_pct
FROM d GROUP BY province_state
"""


def county_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county at its latest day in the current view: confirmed, confirmed on the day exactly
    seven days earlier (NULL when that day is missing), the change and the percentage increase
    (half up, two decimals; NULL when the earlier value is NULL or 0).

    The feed is hash-partitioned by county once for the latest-delivery view, the per-county
    window and the summary.
    """
    rows = tables.county_reports(spark, data_dir, ["uid", "report_date", "confirmed", "loaded_at"])
    current = feed_ops.current_view(rows)
    with_as_of = current.withColumn("_as_of", F.max("report_date").over(Window.partitionBy("uid")))
    week_ago = F.col("report_date") == F.date_sub(F.col("_as_of"), 7)
    per_county = with_as_of.groupBy("uid").agg(
        F.max("report_date").alias("as_of"),
        F.max_by(F.struct("confirmed"), "report_date").alias("_last"),
        F.max(F.when(week_ago, F.col("confirmed"))).alias("confirmed_last_week"),
    )
    change = per_county.select(
        "uid",
        "as_of",
        F.col("_last.confirmed").alias("confirmed"),
        "confirmed_last_week",
        (F.col("_last.confirmed") - F.col("confirmed_last_week")).alias("week_change"),
    )
    return change.withColumn("week_pct_increase", ratio("week_change", "confirmed_last_week", 100, 2))


COUNTY_WEEKLY_CHANGE_SQL = f"""
WITH c AS ({CURRENT_FEED_SQL}),
l AS (SELECT uid, MAX(report_date) AS as_of, ARG_MAX_NULL(confirmed, report_date) AS confirmed FROM c GROUP BY uid)
SELECT l.uid, l.as_of, l.confirmed, w.confirmed AS confirmed_last_week, l.confirmed - w.confirmed AS week_change,
       CAST(ROUND(CAST((l.confirmed - w.confirmed) / NULLIF(w.confirmed, 0) * 100 AS DECIMAL(38,9)), 2) AS DOUBLE)
         AS week_pct_increase
FROM l LEFT JOIN c w ON w.uid = l.uid AND w.report_date = l.as_of - INTERVAL 7 DAY
"""


def state_total_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """State totals per report date as they were known after each day of deliveries.

    A delivery counts from its own UTC day until the day on which a later one for the same county
    and date takes its place. Both days change the state's figures; adding up the changes gives
    every earlier view without building any of them. There is a row for each day with a change.
    """
    rows = tables.county_reports(spark, data_dir, ["uid", "province_state", "report_date", "confirmed", "deaths", "loaded_at"])
    deliveries = Window.partitionBy("uid", "report_date").orderBy("loaded_at")
    day = utc_day("loaded_at")
    held = rows.select(
        "province_state", "report_date", "confirmed", "deaths", day.alias("since"), F.lead(day).over(deliveries).alias("until")
    ).where("until is null or until > since")
    change = F.explode(
        F.array_compact(
            F.array(
                F.struct(F.col("since").alias("known_on"), F.lit(1).alias("sign")),
                F.when(F.col("until").isNotNull(), F.struct(F.col("until").alias("known_on"), F.lit(-1).alias("sign"))),
            )
        )
    )
    changes = held.select("province_state", "report_date", "confirmed", "deaths", change.alias("change")).select(
        "province_state", "report_date", "confirmed", "deaths", "change.*"
    )
    sign = F.col("sign")
    daily = changes.groupBy("province_state", "report_date", "known_on").agg(
        F.sum(sign).alias("counties"),
        *[F.coalesce(F.sum(sign * F.col(c)), F.lit(0)).alias(c) for c in ("confirmed", "deaths")],
        *[F.coalesce(F.sum(F.when(F.col(c).isNotNull(), sign)), F.lit(0)).alias(f"{c}_known") for c in ("confirmed", "deaths")],
    )
    so_far = Window.partitionBy("province_state", "report_date").orderBy("known_on")
    return daily.select(
        "province_state",
        "report_date",
        "known_on",
        F.sum("counties").over(so_far).alias("counties"),
        *[F.when(F.sum(f"{c}_known").over(so_far) > 0, F.sum(c).over(so_far)).alias(c) for c in ("confirmed", "deaths")],
    )


STATE_TOTAL_VINTAGES_SQL = """
WITH d AS (SELECT DISTINCT uid, province_state, report_date, confirmed, deaths, loaded_at, CAST(loaded_at AS DATE) AS since
           FROM county_reports
           QUALIFY loaded_at = MAX(loaded_at) OVER (PARTITION BY uid, report_date, CAST(loaded_at AS DATE))),
v AS (SELECT *, LEAD(since) OVER (PARTITION BY uid, report_date ORDER BY since) AS until FROM d),
e AS (SELECT province_state, report_date, since AS known_on FROM v
      UNION SELECT province_state, report_date, until FROM v WHERE until IS NOT NULL)
SELECT e.province_state, e.report_date, e.known_on, CAST(COUNT(v.uid) AS BIGINT) AS counties,
       CAST(SUM(v.confirmed) AS BIGINT) AS confirmed, CAST(SUM(v.deaths) AS BIGINT) AS deaths
FROM e LEFT JOIN v ON v.province_state = e.province_state AND v.report_date = e.report_date
                  AND v.since <= e.known_on AND (v.until IS NULL OR v.until > e.known_on)
GROUP BY e.province_state, e.report_date, e.known_on
"""
