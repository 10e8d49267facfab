"""The county feed: deliveries of county-day figures, late rows, revisions and exact repeats.

The *current view* keeps, for every (uid, report_date), the row of the latest delivery. It is
one top-1-per-key window over rows that ``spread`` has dealt out, so no task gathers a whole state,
and a larger feed takes more tasks, not larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemetrics.functions import utc_day, utc_midnight_after
from casemetrics.workspace import cut_lineage

COUNTY_DAY = ["uid", "report_date"]

#: Rows that one task sorts or groups, about.
TASK_ROWS = 1_000_000


def spread(feed: DataFrame, *keys: str) -> DataFrame:
    """Rows of equal ``keys`` together, in as many tasks as the number of rows needs.

    With a fixed number of tasks, the memory of each would grow with the feed. Counting the rows of
    Parquet files reads no more than their footers.
    """
    tasks = max(feed.sparkSession.sparkContext.defaultParallelism, -(-feed.count() // TASK_ROWS))
    return feed.repartition(tasks, *keys)


def latest_by(df: DataFrame, keys: list[str], version: str | list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version`` (a column or a column list,
    compared left to right), all columns as delivered. Exact repeats collapse into one row.

    Written as ``row_number() == 1`` over the key, which Spark plans with a partial
    ``WindowGroupLimit`` before the shuffle, so each map task already keeps only its newest
    row per key.
    """
    versions = [version] if isinstance(version, str) else version
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in versions])
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def current_view(feed: DataFrame, keys: list[str] = COUNTY_DAY, version: str = "loaded_at") -> DataFrame:
    """Per county and day, the latest delivery wins; the result does not depend on how the
    deliveries were batched or ordered, and re-applying a delivery changes nothing.

    Rows are dealt out by the first key alone: a county's rows, alike in most columns, then stay
    together, which keeps files and shuffles small.
    """
    return latest_by(spread(feed, keys[0]), keys, version)


def county_latest(feed: DataFrame) -> DataFrame:
    """Per county, its newest report_date in the current view, with that row's values.

    The newest date and, within it, the latest delivery are one lexicographic maximum of
    (report_date, loaded_at), so a single aggregation per county is enough.
    """
    return latest_by(feed, ["uid"], ["report_date", "loaded_at"])


def state_daily_totals(current: DataFrame) -> DataFrame:
    """Per state and day of the current view: summed figures and the number of counties."""
    return current.groupBy("province_state", "report_date").agg(
        F.sum("confirmed").alias("confirmed"),
        F.sum("deaths").alias("deaths"),
        F.count("uid").alias("counties"),
    )


def county_sketches(feed: DataFrame, log_size: int = 12) -> DataFrame:
    """Per state and report date, a HyperLogLog sketch (``2 ** log_size`` buckets) of its reporting counties.

    Sketches of single days can be stored and merged later, for any span of days, without the feed.
    """
    return feed.groupBy("province_state", "report_date").agg(F.hll_sketch_agg("uid", log_size).alias("counties"))


def counties_within(sketches: DataFrame, days: int) -> DataFrame:
    """Per state and day, about how many counties reported in the ``days`` days up to it.

    Each stored day counts towards the spans that end on it or up to ``days - 1`` days later, but
    not after the last stored day. Spans in which a state reported nothing have no row.
    """
    last = F.least(F.date_add("report_date", days - 1), sketches.agg(F.max("report_date")).scalar())
    spans = sketches.select("province_state", F.explode(F.sequence("report_date", last)).alias("last_day"), "counties")
    return spans.groupBy("province_state", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("counties")).alias("approx_counties")
    )


def with_lateness_limit(feed: DataFrame, max_days_late: int = 14) -> DataFrame:
    """Rows delivered before 00:00 UTC of ``report_date + max_days_late + 1``; later ones drop."""
    return feed.filter(F.unix_micros("loaded_at") < utc_midnight_after("report_date", max_days_late + 1))


def late_arrivals(feed: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per report date: rows, rows delivered at or after midnight UTC of date + ``late_after_days``,
    and the longest delay in days (UTC calendar dates)."""
    late = F.unix_micros("loaded_at") >= utc_midnight_after("report_date", late_after_days)
    return feed.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.max(F.datediff(utc_day("loaded_at"), F.col("report_date"))).cast("int").alias("max_delay_days"),
    )


def revisions(feed: DataFrame) -> DataFrame:
    """County-days delivered at two or more distinct times, with first and final confirmed.

    The feed is shuffled once by county-day; the de-duplication of repeats and the per-county-day
    summary then run on the same partitioning.
    """
    by_key = spread(feed.select("uid", "report_date", "loaded_at", "confirmed"), *COUNTY_DAY)
    deliveries = by_key.groupBy("uid", "report_date", "loaded_at").agg(F.max("confirmed").alias("confirmed"))
    summary = deliveries.groupBy("uid", "report_date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by(F.struct("confirmed"), "loaded_at").alias("_first"),
        F.max_by(F.struct("confirmed"), "loaded_at").alias("_last"),
    )
    return summary.filter(F.col("deliveries") >= 2).select(
        "uid",
        "report_date",
        "deliveries",
        "first_loaded_at",
        "last_loaded_at",
        F.col("_first.confirmed").alias("first_confirmed"),
        F.col("_last.confirmed").alias("last_confirmed"),
        (F.col("_last.confirmed") - F.col("_first.confirmed")).alias("confirmed_change"),
    )


def _joined_sessions(periods: DataFrame, silence: str, days: Column) -> DataFrame:
    """Periods of a county at most ``silence`` apart become one session, with ``days`` aggregated."""
    by_start = Window.partitionBy("uid").orderBy("first_loaded_at")
    last_before = F.max("last_loaded_at").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.col("first_loaded_at") > last_before + F.expr(f"INTERVAL '{silence}'")
    marked = spread(periods, "uid").withColumn("_begins", F.when(begins, 1).otherwise(0))
    return (
        marked.withColumn("_session", F.sum("_begins").over(by_start))  # periods with the same start count together
        .groupBy("uid", "_session")
        .agg(F.min("first_loaded_at").alias("first_loaded_at"), F.max("last_loaded_at").alias("last_loaded_at"), days.alias("days"))
        .drop("_session")
    )


def delivery_sessions(feed: DataFrame, silence: str) -> DataFrame:
    """Each county's unbroken periods of deliveries, with the report dates (``days``) delivered in them."""
    at = F.col("loaded_at")
    periods = feed.where(at.isNotNull()).select("uid", at.alias("first_loaded_at"), at.alias("last_loaded_at"), "report_date")
    return _joined_sessions(periods, silence, F.collect_set("report_date"))


def merged_sessions(sessions: DataFrame, silence: str) -> DataFrame:
    """Sessions found in parts of a feed, put together as if the feed had been read whole."""
    return _joined_sessions(sessions, silence, F.array_distinct(F.flatten(F.collect_list("days"))))


def validation_status(feed: DataFrame) -> DataFrame:
    """Every feed row with the first status that applies:

    ``repeat`` (all but one copy of identical rows), ``superseded`` (a later delivery of the same
    county-day exists), ``missing_count``, ``negative_count``, ``deaths_exceed_confirmed``, else
    ``valid``. One window partitioned by county-day serves every check.
    """
    row = F.struct(*[F.col(c) for c in feed.columns])
    ordered = Window.partitionBy(*COUNTY_DAY).orderBy(*[F.col(c).asc_nulls_first() for c in ["loaded_at"] + [
        c for c in feed.columns if c not in ("uid", "report_date", "loaded_at")
    ]])
    whole = Window.partitionBy(*COUNTY_DAY)
    marked = feed.withColumn("_row", row).withColumn("_prev", F.lag("_row").over(ordered)).withColumn(
        "_latest", F.max("loaded_at").over(whole)
    )
    c, d = F.col("confirmed"), F.col("deaths")
    status = (
        F.when(F.col("_prev").eqNullSafe(F.col("_row")), "repeat")
        .when(F.col("loaded_at") < F.col("_latest"), "superseded")
        .when(c.isNull() | d.isNull(), "missing_count")
        .when((c < 0) | (d < 0), "negative_count")
        .when(d > c, "deaths_exceed_confirmed")
        .otherwise("valid")
    )
    return marked.withColumn("status", status).drop("_row", "_prev", "_latest")


def county_anomalies(
    current: DataFrame,
    threshold: float = 6.0,
    min_excess: int = 10,
    accuracy: int = 10_000,
) -> DataFrame:
    """County-days whose figures are unusual for the county and for its state that day.

    Daily new cases are the change in a county's running confirmed total between consecutive
    days of the current view. A county-day is flagged, with the first reason that applies, when
    its running total falls (``negative_new_cases``), its deaths exceed its confirmed cases
    (``deaths_exceed_confirmed``), or its new cases sit more than ``threshold`` robust standard
    deviations (1.4826 x median absolute deviation, at least one case) above the median, and at
    least ``min_excess`` cases above it, of the county's own history (``county_spike``) or of
    the state's counties on that day (``state_spike``).

    County medians are window aggregates over one county's history (bounded by the number of
    days). State-day medians are grouped ``percentile_approx`` sketches, merged map-side, so a
    state holding a large share of the rows never lands in one task. The county-level frame is
    stored once in the shared checkpoint folder; the two per-state-day tables (one row per
    state and day) are stored too and joined back NULL-safe with a broadcast after a row-count
    check, so the county-day rows are never shuffled by state.
    """
    by_county = Window.partitionBy("uid")
    daily = current.withColumn(
        "new_cases", F.col("confirmed") - F.lag("confirmed").over(by_county.orderBy("report_date"))
    )

    def scored(df: DataFrame, prefix: str, median: str, mad) -> DataFrame:
        scale = F.greatest(F.lit(1.4826) * F.coalesce(mad, F.lit(0)), F.lit(1.0))
        excess = F.col("new_cases") - F.col(median)
        return df.withColumn(f"{prefix}_score", F.round(excess / scale, 2)).withColumn(
            f"_{prefix}_hit", (F.col(f"{prefix}_score") > threshold) & (excess >= min_excess)
        )

    county_med = daily.withColumn("county_median", F.percentile_approx("new_cases", 0.5, accuracy).over(by_county))
    county_dev = F.abs(F.col("new_cases") - F.col("county_median"))
    county = cut_lineage(
        scored(county_med, "county", "county_median", F.percentile_approx(county_dev, 0.5, accuracy).over(by_county))
    )

    keys = ["province_state", "report_date"]

    def join_back(left: DataFrame, right: DataFrame) -> DataFrame:
        renamed = right.select(*[F.col(k).alias(f"_{k}") for k in keys], *[c for c in right.columns if c not in keys])
        cond = [left[k].eqNullSafe(renamed[f"_{k}"]) for k in keys]
        return left.join(renamed, cond).drop(*[f"_{k}" for k in keys])

    state_med = cut_lineage(
        county.groupBy(*keys).agg(F.percentile_approx("new_cases", 0.5, accuracy).alias("state_median"))
    )
    with_med = join_back(county, state_med)
    state_dev = F.abs(F.col("new_cases") - F.col("state_median"))
    state_mad = cut_lineage(
        with_med.groupBy(*keys).agg(F.percentile_approx(state_dev, 0.5, accuracy).alias("_state_mad"))
    )
    both = scored(join_back(with_med, state_mad), "state", "state_median", F.col("_state_mad"))

    reason = (
        F.when(F.col("new_cases") < 0, "negative_new_cases")
        .when(F.col("deaths") > F.col("confirmed"), "deaths_exceed_confirmed")
        .when(F.col("_county_hit"), "county_spike")
        .when(F.col("_state_hit"), "state_spike")
    )
    return (
        both.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(
            "uid", "province_state", "report_date", "confirmed", "deaths", "new_cases",
            "county_median", "county_score", "state_median", "state_score", "reason",
        )
    )


def reporting_gaps(days: DataFrame, entity: str = "uid", date_col: str = "report_date") -> DataFrame:
    """Per entity, from distinct (entity, day) rows: first and last day, days reported, days
    missing in that range, and the longest run of consecutive missing days (0 when none)."""
    w = Window.partitionBy(entity).orderBy(date_col)
    gaps = days.withColumn("_gap", F.datediff(F.col(date_col), F.lag(date_col).over(w)) - 1)
    return gaps.groupBy(entity).agg(
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.count(F.lit(1)).alias("reported_days"),
        (F.datediff(F.max(date_col), F.min(date_col)) + 1 - F.count(F.lit(1))).cast("bigint").alias("missing_days"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
    )
