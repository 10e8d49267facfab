"""The input tables and how to read them.

Every table is a Parquet dataset named ``<name>.parquet`` inside one folder. The readers
select only the columns a query needs, so the scan's ``ReadSchema`` stays narrow and filters
reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column lists of the six case-count tables, in stored order.
COUNTY_REPORTS = [
    "uid", "fips", "admin2", "province_state", "country_region", "lat", "long_",
    "combined_key", "report_date", "confirmed", "deaths", "loaded_at",
]
COUNTRY_DAYS = [
    "report_date", "country", "confirmed", "deaths", "recovered", "active",
    "new_cases", "new_deaths", "who_region",
]
COUNTRY_SNAPSHOT = [
    "country", "confirmed", "deaths", "recovered", "active", "new_cases", "new_deaths",
    "new_recovered", "confirmed_last_week", "who_region",
]
TERRITORY_STATS = [
    "country", "continent", "population", "total_cases", "new_cases", "total_deaths",
    "new_deaths", "total_recovered", "new_recovered", "active_cases", "serious_critical",
    "total_tests", "who_region",
]
WORLD_DAYS = [
    "report_date", "confirmed", "deaths", "recovered", "active", "new_cases", "new_deaths",
    "new_recovered", "country_count",
]
REPORT_LINES = ["file_name", "line_no", "line"]

TABLES = {
    "county_reports": COUNTY_REPORTS,
    "country_days": COUNTRY_DAYS,
    "country_snapshot": COUNTRY_SNAPSHOT,
    "territory_stats": TERRITORY_STATS,
    "world_days": WORLD_DAYS,
    "report_lines": REPORT_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir``, keeping ``columns`` (all known columns by default)."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*(columns or TABLES.get(name, df.columns)))


def county_reports(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "county_reports", columns)


def country_days(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "country_days", columns)


def country_snapshot(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "country_snapshot", columns)


def territory_stats(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "territory_stats", columns)


def world_days(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "world_days", columns)


def report_lines(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "report_lines", columns)
