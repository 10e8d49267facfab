"""Structured Streaming over the county feed.

The feed lands as Parquet files, which each job reads as a file stream. A table is a folder with
one sub-folder per delivery or micro-batch, holding the latest rows of each key there; readers merge
them (the latest delivery wins). Writers only add files. Merging the same rows twice changes nothing,
so a delivery that is repeated, or stored in part before a failure, neither loses nor doubles rows,
and readers never miss what was there before.

``fold`` merges what a long-lived table has gathered into a base, and readers turn to it once it is
complete. Progress is saved in the checkpoint folder given to each job.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from casemetrics.operators import feed as feed_ops

#: Micro-batches after which a stream first folds its table; it folds again whenever their number has doubled.
FOLD_EVERY = 100

#: Bytes of feed files that a micro-batch takes, about.
BATCH_BYTES = 256 * 1024 * 1024

#: What ``stream_delivery_sessions`` keeps: ``days`` are the report dates delivered in the session.
SESSIONS = "uid long, first_loaded_at timestamp, last_loaded_at timestamp, days array<date>"


def feed_source(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed files under ``source`` (a folder or a glob) as a stream.

    A micro-batch takes ``max_files_per_trigger`` files or, by default, as many as ``BATCH_BYTES`` hold,
    so that a backlog of many small files doesn't cost a micro-batch for each.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    return spark.readStream.schema(schema).option(*limit).parquet(source)


def store_delivery(rows: DataFrame, table_path: str, delivery: int) -> None:
    """Add ``rows`` to the table as part of the numbered ``delivery``."""
    rows.write.mode("append").parquet(f"{table_path.rstrip('/')}/delivery={delivery}")


def _folded_until(spark: SparkSession, table_path: str) -> int | None:
    """The last delivery that the newest complete base holds."""
    try:
        return spark.read.schema("until long").parquet(f"{table_path}/_bases").agg(F.max("until")).first()[0]
    except AnalysisException:  # never folded
        return None


def _last_delivery(spark: SparkSession, table_path: str) -> int:
    """The number of the last delivery in the table, folded or not."""
    last = spark.read.schema("uid long, delivery long").parquet(table_path).agg(F.max("delivery")).first()[0]
    return max(n for n in (last, _folded_until(spark, table_path), 0) if n is not None)


def stored_deliveries(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """The rows of a table, not yet merged: its newest base and the deliveries since."""
    until = _folded_until(spark, table_path)
    numbered = StructType([*schema, StructField("delivery", LongType())])
    rows = spark.read.schema(numbered).parquet(table_path)
    if until is not None:
        base = spark.read.schema(schema).parquet(f"{table_path}/_base/until={until}")
        rows = rows.where(F.col("delivery") > until).select(*schema.fieldNames()).union(base.select(*schema.fieldNames()))
    return rows.select(*schema.fieldNames())


def fold(spark: SparkSession, table_path: str, schema: StructType, until: int, reduce: Callable[[DataFrame], DataFrame]) -> None:
    """Merge the table's rows into a base that stands for all deliveries numbered up to ``until``.

    None of these may still be written to. ``reduce`` is what the table's reader merges rows with. The
    base counts only after the last step, so a run that breaks off leaves the table as it was, and
    can be repeated. Folded deliveries are no longer read; their folders may be removed.
    """
    merged = reduce(stored_deliveries(spark, table_path, schema)).select(*schema.fieldNames())
    merged.write.mode("append").parquet(f"{table_path}/_base/until={until}")
    spark.range(until, until + 1, 1, 1).toDF("until").write.mode("append").parquet(f"{table_path}/_bases")


def county_days(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """The current county-day table: one row per county and day, the latest delivery of each."""
    return feed_ops.current_view(stored_deliveries(spark, table_path, schema)).select(*schema.fieldNames())


def merge_delivery(rows: DataFrame, table_path: str, delivery: int | None = None) -> DataFrame:
    """Merge a delivery into the county-day table at ``table_path`` and return the table.

    Without a number, ``delivery`` gets the current time, so each run adds its own.
    """
    delivery = time.time_ns() if delivery is None else delivery
    store_delivery(feed_ops.current_view(rows).select(*rows.columns), table_path, delivery)
    return county_days(rows.sparkSession, table_path, rows.schema)


def _run(query_builder, checkpoint: str, wait: bool, every: str | None):
    """Start the query: catch up on what has landed and stop (``availableNow``), or, with
    ``every`` (such as ``"1 minute"``), keep running with a processing-time trigger."""
    builder = query_builder.option("checkpointLocation", checkpoint)
    if every is None:
        query = builder.trigger(availableNow=True).start()
    else:
        query = builder.trigger(processingTime=every).start()
    if wait and every is None:
        query.awaitTermination()
    return query


def _maintain(
    spark: SparkSession,
    source: str,
    schema: StructType,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None,
    wait: bool,
    every: str | None,
    reduce: Callable[[DataFrame], DataFrame],
    read: Callable[[], DataFrame],
    after: Callable[[DataFrame, int], None] = lambda batch, batch_id: None,
    stored: StructType | None = None,
    first: Callable[[DataFrame], DataFrame] | None = None,
):
    """Run a stream that keeps a table. ``first`` makes the table's rows (``stored``) from a micro-batch
    where they differ from the feed's; ``reduce`` merges them."""
    stored, first = stored or schema, first or reduce

    def apply(batch: DataFrame, batch_id: int) -> None:
        store_delivery(first(batch).select(*stored.fieldNames()), table_path, batch_id)
        after(batch, batch_id)
        # Each fold rewrites the table. Folding at doubled numbers rewrites each row a few times at most.
        folds, rest = divmod(batch_id + 1, FOLD_EVERY)
        if rest == 0 and folds & (folds - 1) == 0:
            fold(spark, table_path, stored, batch_id, reduce)

    stream = feed_source(spark, source, schema, max_files_per_trigger)
    query = _run(stream.writeStream.foreachBatch(apply), checkpoint, wait, every)
    return read() if wait and every is None else query


def upsert_county_days(
    spark: SparkSession,
    source: str,
    schema: StructType,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
    every: str | None = None,
):
    """Keep the current county-day table at ``table_path`` up to date from the feed files under
    ``source``. By default it processes what is available, then stops (``availableNow``) and,
    with ``wait``, returns the table; with ``every`` it keeps running on a processing-time trigger
    and returns the running query. ``county_days`` reads the table at any time."""
    return _maintain(
        spark, source, schema, table_path, checkpoint, max_files_per_trigger, wait, every,
        feed_ops.current_view, lambda: county_days(spark, table_path, schema),
    )


def state_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The state-day totals written beside the county-day table at ``table_path``.

    They are written for some days or for all at a time; the last ones of each day count.
    """
    written = spark.read.parquet(f"{table_path}/_totals")
    newest = Window.partitionBy("report_date")
    columns = ["province_state", "report_date", "confirmed", "deaths", "counties"]
    return written.withColumn("_newest", F.max("batch").over(newest)).where("batch = _newest").select(*columns).distinct()


def stream_state_totals(
    spark: SparkSession,
    source: str,
    schema: StructType,
    table_path: str,
    checkpoint: str,
    max_days_late: int = 14,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
    every: str | None = None,
):
    """State-day totals from the feed, ignoring deliveries more than ``max_days_late`` days late.

    The counted county-days are kept in the table, and the totals are written beside them, where
    ``state_totals`` reads them: once the stream has caught up, or, if it is left running, after each
    micro-batch for the days that it touches.
    """
    catching_up = wait and every is None

    def counted(batch: DataFrame) -> DataFrame:
        return feed_ops.current_view(feed_ops.with_lateness_limit(batch, max_days_late))

    def write_totals(rows: DataFrame, batch_id: int) -> None:
        columns = ["uid", "province_state", "report_date", "confirmed", "deaths", "loaded_at"]
        totals = feed_ops.state_daily_totals(feed_ops.current_view(rows.select(*columns)))
        totals.withColumn("batch", F.lit(batch_id)).write.mode("append").parquet(f"{table_path}/_totals")

    def write_touched(batch: DataFrame, batch_id: int) -> None:
        if not catching_up:
            days = [row[0] for row in batch.select("report_date").distinct().collect()]  # as many as the calendar has
            write_totals(stored_deliveries(spark, table_path, schema).where(F.col("report_date").isin(days)), batch_id)

    def write_all() -> DataFrame:
        write_totals(stored_deliveries(spark, table_path, schema), _last_delivery(spark, table_path))
        return state_totals(spark, table_path)

    return _maintain(
        spark, source, schema, table_path, checkpoint, max_files_per_trigger, wait, every, counted, write_all, write_touched
    )


def stream_county_latest(
    spark: SparkSession,
    source: str,
    schema: StructType,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
    every: str | None = None,
):
    """Each county's newest figures: greatest report_date, then latest delivery. A micro-batch adds
    one row per county that it mentions."""
    return _maintain(
        spark, source, schema, table_path, checkpoint, max_files_per_trigger, wait, every,
        feed_ops.county_latest,
        lambda: feed_ops.county_latest(stored_deliveries(spark, table_path, schema)).select(*schema.fieldNames()),
    )


def delivery_sessions(spark: SparkSession, table_path: str, silence: str = "36 hours") -> DataFrame:
    """The sessions in the table of ``stream_delivery_sessions``; ``silence`` is the one given there."""
    kept = stored_deliveries(spark, table_path, StructType.fromDDL(SESSIONS))
    sessions = feed_ops.merged_sessions(kept, silence)
    return sessions.select("uid", "first_loaded_at", "last_loaded_at", F.size("days").cast("long").alias("report_days"))


def stream_delivery_sessions(
    spark: SparkSession,
    source: str,
    schema: StructType,
    table_path: str,
    checkpoint: str,
    silence: str = "36 hours",
    max_files_per_trigger: int | None = None,
    wait: bool = True,
    every: str | None = None,
):
    """Each county's unbroken periods of deliveries: a gap longer than ``silence`` begins a new one.

    A micro-batch adds the sessions that its own rows form. Where they overlap with others or follow
    them closely enough, they are one, so rows may come in any order. ``delivery_sessions`` reads the table.
    """
    return _maintain(
        spark, source, schema, table_path, checkpoint, max_files_per_trigger, wait, every,
        lambda kept: feed_ops.merged_sessions(kept, silence),
        lambda: delivery_sessions(spark, table_path, silence),
        stored=StructType.fromDDL(SESSIONS),
        first=lambda batch: feed_ops.delivery_sessions(batch, silence),
    )
