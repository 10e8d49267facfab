"""Analyses of the population dimension (``territory_stats``: one row per country or territory).

Rates are per row: a name listed twice (with stale figures) gives two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemetrics.operators import aggregates, joins, rates, ranking
from casemetrics.sources import tables


def confirmed_per_1000(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cases per 1,000 people for every row of the population table."""
    dim = tables.territory_stats(spark, data_dir, ["country", "total_cases", "population"])
    return rates.per_population(dim, "total_cases", "confirmed_per_1000", 1000, 2)


CONFIRMED_PER_1000_SQL = """
SELECT country, total_cases, population,
       CAST(ROUND(CAST(total_cases / NULLIF(population, 0) * 1000 AS DECIMAL(38,9)), 2) AS DOUBLE) AS confirmed_per_1000
FROM territory_stats
"""


def active_per_1000(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active cases per 1,000 people, next to total cases per 1,000."""
    dim = tables.territory_stats(spark, data_dir, ["country", "active_cases", "population", "total_cases"])
    with_rates = rates.per_population(
        rates.per_population(dim, "total_cases", "confirmed_per_1000", 1000, 2), "active_cases", "active_per_1000", 1000, 2
    )
    return with_rates.select("country", "active_cases", "population", "confirmed_per_1000", "active_per_1000")


ACTIVE_PER_1000_SQL = """
SELECT country, active_cases, population,
       CAST(ROUND(CAST(total_cases / NULLIF(population, 0) * 1000 AS DECIMAL(38,9)), 2) AS DOUBLE) AS confirmed_per_1000,
       CAST(ROUND(CAST(active_cases / NULLIF(population, 0) * 1000 AS DECIMAL(38,9)), 2) AS DOUBLE) AS active_per_1000
FROM territory_stats
"""


def deaths_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per 100 people (this library's definition of per capita), four decimals."""
    dim = tables.territory_stats(spark, data_dir, ["country", "population", "total_deaths"])
    return rates.per_population(dim, "total_deaths", "deaths_per_capita", 100, 4)


DEATHS_PER_CAPITA_SQL = """
SELECT country, population, total_deaths,
       CAST(ROUND(CAST(total_deaths / NULLIF(population, 0) * 100 AS DECIMAL(38,12)), 4) AS DOUBLE) AS deaths_per_capita
FROM territory_stats
"""


def population_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-to-population lookup without rows whose country is NULL."""
    return joins.population_lookup(tables.territory_stats(spark, data_dir, ["country", "population"]))


POPULATION_LOOKUP_SQL = "SELECT country, population FROM territory_stats WHERE country IS NOT NULL"


def region_infection_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health regions ranked by the unweighted mean of their rows' cases per 1,000 people."""
    dim = tables.territory_stats(spark, data_dir, ["who_region", "total_cases", "population"])
    per_row = rates.per_population(dim, "total_cases", "confirmed_per_1000", 1000, 2)
    means = aggregates.group_mean(per_row, ["who_region"], "confirmed_per_1000", "avg_infection_rate")
    order = [F.col("avg_infection_rate").desc_nulls_last(), F.col("who_region").asc_nulls_last()]
    return ranking.number_rows(means, order)


REGION_INFECTION_RANKING_SQL = """
WITH r AS (
  SELECT who_region, AVG(ROUND(CAST(total_cases / NULLIF(population, 0) * 1000 AS DECIMAL(38,9)), 2)) AS a
  FROM territory_stats GROUP BY who_region)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY a DESC NULLS LAST, who_region ASC NULLS LAST) AS BIGINT) AS position,
       who_region, CAST(a AS DOUBLE) AS avg_infection_rate
FROM r
"""


def top_infection_rate(spark: SparkSession, data_dir: str, k: int | None = 10) -> DataFrame:
    """Countries or territories ranked by cases per 1,000 people; the first ``k``."""
    per_row = confirmed_per_1000(spark, data_dir)
    order = [
        F.col("confirmed_per_1000").desc_nulls_last(),
        F.col("country").asc_nulls_last(),
        F.col("total_cases").asc_nulls_last(),
    ]
    ranked = ranking.top_k(per_row, order, k) if k is not None else ranking.number_rows_distributed(per_row, order)
    return ranked.select("position", "country", "confirmed_per_1000")


TOP_INFECTION_RATE_SQL = """
WITH r AS (
  SELECT country, total_cases,
         CAST(ROUND(CAST(total_cases / NULLIF(population, 0) * 1000 AS DECIMAL(38,9)), 2) AS DOUBLE) AS confirmed_per_1000
  FROM territory_stats)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY confirmed_per_1000 DESC NULLS LAST, country ASC NULLS LAST,
                                        total_cases ASC NULLS LAST) AS BIGINT) AS position,
       country, confirmed_per_1000
FROM r ORDER BY position LIMIT 10
"""


def top_deaths_per_capita(spark: SparkSession, data_dir: str, k: int | None = 10) -> DataFrame:
    """Countries or territories ranked by deaths per 100 people; the first ``k``."""
    per_row = deaths_per_capita(spark, data_dir)
    order = [
        F.col("deaths_per_capita").desc_nulls_last(),
        F.col("country").asc_nulls_last(),
        F.col("total_deaths").asc_nulls_last(),
        F.col("population").asc_nulls_last(),
    ]
    ranked = ranking.top_k(per_row, order, k) if k is not None else ranking.number_rows_distributed(per_row, order)
    return ranked.select("position", "country", "population", "total_deaths", "deaths_per_capita")


TOP_DEATHS_PER_CAPITA_SQL = """
WITH r AS (
  SELECT country, population, total_deaths,
         CAST(ROUND(CAST(total_deaths / NULLIF(population, 0) * 100 AS DECIMAL(38,12)), 4) AS DOUBLE) AS deaths_per_capita
  FROM territory_stats)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY deaths_per_capita DESC NULLS LAST, country ASC NULLS LAST,
                                        total_deaths ASC NULLS LAST, population ASC NULLS LAST) AS BIGINT) AS position,
       country, population, total_deaths, deaths_per_capita
FROM r ORDER BY position LIMIT 10
"""
