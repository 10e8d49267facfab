"""Analyses of the world series (``world_days``: one row per published day).

The series has one row per calendar day, so its size is fixed by the calendar. Whole-series
statistics are evaluated once as scalar subqueries; ordered windows over the series or its
month roll-up run without a partition key on that bounded input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemetrics.operators import aggregates, ranking, windows
from casemetrics.operators.models import iterative_spikes
from casemetrics.sources import tables


def avg_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily new cases over the world series, not rounded."""
    world = tables.world_days(spark, data_dir, ["new_cases"])
    return world.agg(F.avg("new_cases").alias("global_avg_new_cases"))


AVG_NEW_CASES_SQL = "SELECT AVG(new_cases) AS global_avg_new_cases FROM world_days"


def series_mean_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of daily new cases."""
    world = tables.world_days(spark, data_dir, ["new_cases"])
    return aggregates.mean_stddev(world, "new_cases", "mean_new_cases", "stddev_new_cases")


SERIES_MEAN_STDDEV_SQL = """
SELECT AVG(new_cases) AS mean_new_cases, STDDEV_SAMP(new_cases) AS stddev_new_cases FROM world_days
"""


def monthly_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest running death total in each calendar month (usually the month's last day)."""
    world = tables.world_days(spark, data_dir, ["report_date", "deaths"])
    return windows.monthly_max(world, "report_date", {"monthly_deaths": "deaths"})


MONTHLY_DEATHS_SQL = """
SELECT CAST(YEAR(report_date) AS INTEGER) AS year, CAST(MONTH(report_date) AS INTEGER) AS month,
       MAX(deaths) AS monthly_deaths
FROM world_days GROUP BY ALL
"""


def monthly_death_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage change of the month-end death total from the previous month present."""
    months = monthly_deaths(spark, data_dir)
    return windows.with_growth(months, "monthly_deaths", [], ["year", "month"], "previous_month_deaths", "death_growth_rate")


MONTHLY_DEATH_GROWTH_SQL = """
WITH m AS (SELECT CAST(YEAR(report_date) AS INTEGER) AS year, CAST(MONTH(report_date) AS INTEGER) AS month,
                  MAX(deaths) AS monthly_deaths FROM world_days GROUP BY ALL),
p AS (SELECT *, LAG(monthly_deaths) OVER (ORDER BY year, month) AS previous_month_deaths FROM m)
SELECT year, month, monthly_deaths, previous_month_deaths,
       CAST(ROUND(CAST((monthly_deaths - previous_month_deaths) / NULLIF(previous_month_deaths, 0) * 100
                       AS DECIMAL(38,9)), 2) AS DOUBLE) AS death_growth_rate
FROM p
"""


def new_cases_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard score of each day's new cases against the whole series, two decimals."""
    world = tables.world_days(spark, data_dir, ["report_date", "new_cases"])
    return windows.with_zscore(world, "new_cases", "z_score", 2)


NEW_CASES_ZSCORE_SQL = """
SELECT report_date, new_cases,
       CAST(ROUND(CAST((new_cases - (SELECT AVG(new_cases) FROM world_days))
                       / NULLIF((SELECT STDDEV_SAMP(new_cases) FROM world_days), 0) AS DECIMAL(38,9)), 2) AS DOUBLE) AS z_score
FROM world_days
"""


def spike_days(spark: SparkSession, data_dir: str, threshold: float = 2.0) -> DataFrame:
    """Days whose rounded z-score is strictly above ``threshold``."""
    return windows.spikes(new_cases_zscore(spark, data_dir), "z_score", threshold)


SPIKE_DAYS_SQL = f"SELECT * FROM ({NEW_CASES_ZSCORE_SQL}) WHERE z_score > 2"


def peak_death_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day with the highest running world death total (earliest on a tie)."""
    world = tables.world_days(spark, data_dir, ["report_date", "deaths"])
    return ranking.top_k(world, [F.col("deaths").desc_nulls_last(), F.col("report_date").asc()], 1, position=None)


PEAK_DEATH_DATE_SQL = "SELECT report_date, deaths FROM world_days ORDER BY deaths DESC NULLS LAST, report_date LIMIT 1"


def robust_spike_days(spark: SparkSession, data_dir: str, threshold: float = 2.0) -> DataFrame:
    """Spike days found by repeatedly removing spikes and rescoring the remaining days."""
    world = tables.world_days(spark, data_dir, ["report_date", "new_cases"])
    return iterative_spikes(world, "new_cases", threshold)
