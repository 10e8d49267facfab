"""The streaming jobs run over the county feed table: the table's files are read as a file
stream (a glob over the table path, so a folder of landing files works the same way), and the
maintained table is returned once the stream has caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemetrics.sources import tables
from casemetrics.streaming import feed_stream
from casemetrics.workspace import run_dir


def _feed_glob(data_dir: str) -> str:
    path = tables.table_path(data_dir, "county_reports")
    return path[:-1] + "[" + path[-1] + "]"


def _paths(spark: SparkSession, job: str) -> tuple[str, str]:
    root = run_dir(spark, job)
    return f"{root}/table", f"{root}/checkpoint"


def county_feed_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current county-day table maintained from the feed read as a stream."""
    schema = tables.county_reports(spark, data_dir).schema
    table, checkpoint = _paths(spark, "county_feed_stream_upsert")
    return feed_stream.upsert_county_days(spark, _feed_glob(data_dir), schema, table, checkpoint)


def state_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming state-day totals that ignore deliveries more than 14 days late."""
    schema = tables.county_reports(spark, data_dir).schema
    table, checkpoint = _paths(spark, "state_totals_stream")
    return feed_stream.stream_state_totals(spark, _feed_glob(data_dir), schema, table, checkpoint)


def county_latest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's most recent figures maintained from the feed read as a stream."""
    schema = tables.county_reports(spark, data_dir).schema
    table, checkpoint = _paths(spark, "county_latest_stream")
    latest = feed_stream.stream_county_latest(spark, _feed_glob(data_dir), schema, table, checkpoint)
    return latest.select("uid", "admin2", "province_state", "report_date", "confirmed", "deaths", "loaded_at")


def county_delivery_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's unbroken periods of deliveries, from the feed read as a stream."""
    schema = tables.county_reports(spark, data_dir).schema
    table, checkpoint = _paths(spark, "county_delivery_sessions_stream")
    return feed_stream.stream_delivery_sessions(spark, _feed_glob(data_dir), schema, table, checkpoint)
