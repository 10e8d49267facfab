"""Analyses of the latest snapshot (``country_snapshot``: one row per country) and the SQL
reports, which register the tables as session views and answer in Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemetrics.operators import rates, ranking
from casemetrics.sources import tables


def fill_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot with NULL confirmed, deaths, recovered and active set to 0."""
    return rates.fill_null_counts(tables.country_snapshot(spark, data_dir))


FILL_NULL_COUNTS_SQL = """
SELECT country, COALESCE(confirmed, 0) AS confirmed, COALESCE(deaths, 0) AS deaths,
       COALESCE(recovered, 0) AS recovered, COALESCE(active, 0) AS active, new_cases, new_deaths,
       new_recovered, confirmed_last_week, who_region
FROM country_snapshot
"""


def sort_by_confirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot row, numbered in ascending order of confirmed cases (ties by country)."""
    snap = tables.country_snapshot(spark, data_dir)
    return ranking.number_rows_distributed(snap, [F.col("confirmed").asc_nulls_first(), F.col("country").asc_nulls_first()])


SORT_BY_CONFIRMED_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY confirmed ASC NULLS FIRST, country ASC NULLS FIRST) AS BIGINT) AS position, *
FROM country_snapshot
"""


def register_views(spark: SparkSession, data_dir: str, names: tuple[str, ...] = ("country_snapshot", "world_days")) -> None:
    """Register the named tables of ``data_dir`` as session temporary views for SQL."""
    for name in names:
        tables.read_table(spark, data_dir, name).createOrReplaceTempView(name)


TOP_CONFIRMED_SPARK_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY confirmed DESC NULLS LAST, country) AS BIGINT) AS position, country, confirmed
FROM (SELECT country, confirmed FROM country_snapshot ORDER BY confirmed DESC NULLS LAST, country LIMIT 10)
"""

DEATH_PCT_RANKING_SPARK_SQL = """
SELECT country, confirmed, deaths, ROUND(try_divide(deaths, confirmed) * 100, 2) AS death_pct
FROM country_snapshot
"""

ROLLING_NEW_CASES_SPARK_SQL = """
SELECT report_date, new_cases,
       ROUND(AVG(new_cases) OVER (ORDER BY report_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 2) AS rolling_avg
FROM world_days
"""


def sql_top_confirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten countries with the most confirmed cases, in SQL over a view of the snapshot."""
    register_views(spark, data_dir, ("country_snapshot",))
    return spark.sql(TOP_CONFIRMED_SPARK_SQL)


SQL_TOP_CONFIRMED_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY confirmed DESC NULLS LAST, country) AS BIGINT) AS position, country, confirmed
FROM country_snapshot ORDER BY position LIMIT 10
"""


def sql_death_pct_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All snapshot countries ordered by death percentage, in SQL over a view."""
    register_views(spark, data_dir, ("country_snapshot",))
    order = [F.col("death_pct").desc_nulls_last(), F.col("country").asc_nulls_first()]
    return ranking.number_rows_distributed(spark.sql(DEATH_PCT_RANKING_SPARK_SQL), order)


SQL_DEATH_PCT_RANKING_SQL = """
WITH d AS (SELECT country, confirmed, deaths,
                  CAST(ROUND(CAST(deaths / NULLIF(confirmed, 0) * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS death_pct
           FROM country_snapshot)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY death_pct DESC NULLS LAST, country) AS BIGINT) AS position,
       country, confirmed, deaths, death_pct
FROM d
"""


def sql_rolling_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-row mean of world new cases, in SQL over a view of the series."""
    register_views(spark, data_dir, ("world_days",))
    return spark.sql(ROLLING_NEW_CASES_SPARK_SQL)


SQL_ROLLING_NEW_CASES_SQL = """
SELECT report_date, new_cases,
       CAST(ROUND(CAST(AVG(new_cases) OVER (ORDER BY report_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
                       AS DECIMAL(38,9)), 2) AS DOUBLE) AS rolling_avg
FROM world_days
"""
