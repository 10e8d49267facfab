"""Storage round trips: the county feed as plain Parquet and the panel partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemetrics.sources import parquet, tables
from casemetrics.workspace import run_dir


def parquet_sink(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the county feed to ``target`` (a new folder in the shared directory by default),
    replacing its contents, and return the written copy."""
    target = target or run_dir(spark, "parquet_sink")
    return parquet.write_and_read(tables.county_reports(spark, data_dir), target)


def parquet_sink_partitioned(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the panel with one folder per report_date, replacing the target's contents, and
    return the dataset read back."""
    target = target or run_dir(spark, "parquet_sink_partitioned")
    panel = tables.country_days(spark, data_dir)
    parquet.write_partitioned(panel, target, "report_date")
    return parquet.read_dataset(spark, target, panel)


COUNTY_FEED_COPY_SQL = "SELECT * FROM county_reports"

PANEL_COPY_SQL = "SELECT * FROM country_days"
