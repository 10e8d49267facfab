"""Analyses that link tables: the panel, the snapshot and the world series to the population
dimension and to each other.

Names are matched exactly unless a function says otherwise: different spellings, trailing
blanks and case differences drop out of inner joins. ``country_name_mismatch`` lists them and
``normalized_population_join`` matches them after trimming and case folding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemetrics.functions import fold_name, name_keys
from casemetrics.operators import aggregates, joins, rates
from casemetrics.operators.quality import last_rows, name_mismatches
from casemetrics.sources import tables


def totals_with_dimension(spark: SparkSession, data_dir: str, strategy: str = "auto") -> DataFrame:
    """Per-country panel totals (aggregated before the join) joined to the dimension."""
    panel = tables.country_days(spark, data_dir, ["country", "confirmed", "deaths"])
    totals = aggregates.totals(panel, ["country"], {"confirmed": "confirmed", "deaths": "deaths"})
    dim = tables.territory_stats(spark, data_dir, ["country", "continent", "population", "who_region"])
    return joins.join_dimension(totals, dim, ["country"], strategy)


def totals_dimension_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country summed panel totals joined to the population table by exact name."""
    return totals_with_dimension(spark, data_dir).select(
        "country", "confirmed", "deaths", "continent", "population", "who_region"
    )


TOTALS_DIMENSION_JOIN_SQL = """
WITH t AS (SELECT country, CAST(SUM(confirmed) AS BIGINT) AS confirmed, CAST(SUM(deaths) AS BIGINT) AS deaths
           FROM country_days GROUP BY country)
SELECT t.country, t.confirmed, t.deaths, s.continent, s.population, s.who_region
FROM t JOIN territory_stats s ON t.country = s.country
"""


def continent_death_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death percentage per continent from panel totals joined to the population table."""
    linked = totals_with_dimension(spark, data_dir)
    per_continent = aggregates.totals(
        linked, ["continent"], {"total_confirmed": "confirmed", "total_deaths": "deaths"}
    )
    return rates.with_ratio(per_continent, "continent_death_pct", "total_deaths", "total_confirmed")


CONTINENT_DEATH_PCT_SQL = """
WITH t AS (SELECT country, SUM(confirmed) AS confirmed, SUM(deaths) AS deaths FROM country_days GROUP BY country)
SELECT s.continent, CAST(SUM(t.confirmed) AS BIGINT) AS total_confirmed, CAST(SUM(t.deaths) AS BIGINT) AS total_deaths,
       CAST(ROUND(CAST(SUM(t.deaths) / NULLIF(SUM(t.confirmed), 0) * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS continent_death_pct
FROM t JOIN territory_stats s ON t.country = s.country GROUP BY s.continent
"""


def broadcast_population_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row enriched with its country's population; the lookup is broadcast after a
    bounded size check."""
    panel = tables.country_days(spark, data_dir, ["report_date", "country", "confirmed", "deaths", "recovered"])
    lookup = joins.population_lookup(tables.territory_stats(spark, data_dir, ["country", "population"]))
    joined = joins.join_dimension(panel, lookup, ["country"])
    return joined.select("report_date", "country", "confirmed", "deaths", "recovered", "population")


BROADCAST_POPULATION_JOIN_SQL = """
SELECT p.report_date, p.country, p.confirmed, p.deaths, p.recovered, s.population
FROM country_days p JOIN territory_stats s ON p.country = s.country
"""


def sort_merge_dimension_join(spark: SparkSession, data_dir: str, strategy: str = "merge") -> DataFrame:
    """The panel joined to the full-width dimension; clashing dimension columns get ``dim_``."""
    panel = tables.country_days(spark, data_dir)
    dim = tables.territory_stats(spark, data_dir)
    joined = joins.join_dimension(panel, dim, ["country"], strategy)
    return joined.select(
        "report_date", "country", "confirmed", "deaths", "recovered", "active", "new_cases", "new_deaths",
        "who_region", "continent", "population", "total_cases", "dim_new_cases", "total_deaths",
        "dim_new_deaths", "total_recovered", "new_recovered", "active_cases", "serious_critical",
        "total_tests", "dim_who_region",
    )


SORT_MERGE_DIMENSION_JOIN_SQL = """
SELECT p.report_date, p.country, p.confirmed, p.deaths, p.recovered, p.active, p.new_cases, p.new_deaths,
       p.who_region, s.continent, s.population, s.total_cases, s.new_cases AS dim_new_cases, s.total_deaths,
       s.new_deaths AS dim_new_deaths, s.total_recovered, s.new_recovered, s.active_cases, s.serious_critical,
       s.total_tests, s.who_region AS dim_who_region
FROM country_days p JOIN territory_stats s ON p.country = s.country
"""


def normalized_population_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows (repeats once) with population, names matched after trimming and case folding.

    The folded key is computed once per distinct panel name and per dimension row; the panel
    itself then joins on its exact name to that small name-to-population map, which is
    broadcast after a size check.
    """
    panel = tables.country_days(spark, data_dir, ["report_date", "country", "confirmed", "deaths"]).distinct()
    dim = tables.territory_stats(spark, data_dir, ["country", "population"]).filter(F.col("country").isNotNull())
    keyed_dim = dim.select(fold_name("country").alias("_key"), F.col("country").alias("dim_country"), "population")
    name_map = name_keys(panel).join(keyed_dim, "_key").drop("_key")
    joined = joins.join_dimension(panel, name_map, ["country"])
    return joined.select("report_date", "country", "confirmed", "deaths", "dim_country", "population")


def country_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names on one side only (panel or dimension), with a near match where one exists."""
    return name_mismatches(
        tables.country_days(spark, data_dir, ["country"]), tables.territory_stats(spark, data_dir, ["country"])
    )


def snapshot_population_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cases per 1,000 people and deaths per 100 cases, snapshot joined to the dimension."""
    snapshot = tables.country_snapshot(spark, data_dir, ["country", "confirmed", "deaths"])
    dim = tables.territory_stats(spark, data_dir, ["country", "population"])
    joined = joins.join_dimension(snapshot, dim, ["country"])
    out = rates.with_ratio(joined, "cases_per_1000", "confirmed", "population", 1000, 2)
    out = rates.with_ratio(out, "deaths_per_100_cases", "deaths", "confirmed", 100, 2)
    return out.select("country", "confirmed", "deaths", "population", "cases_per_1000", "deaths_per_100_cases")


SNAPSHOT_POPULATION_RATES_SQL = """
SELECT c.country, c.confirmed, c.deaths, s.population,
       CAST(ROUND(CAST(c.confirmed / NULLIF(s.population, 0) * 1000 AS DECIMAL(38,9)), 2) AS DOUBLE) AS cases_per_1000,
       CAST(ROUND(CAST(c.deaths / NULLIF(c.confirmed, 0) * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS deaths_per_100_cases
FROM country_snapshot c JOIN territory_stats s ON c.country = s.country
"""


def snapshot_panel_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest snapshot checked against each country's last panel row."""
    panel = tables.country_days(spark, data_dir, ["country", "report_date", "confirmed", "deaths"])
    last = last_rows(panel, ["country"], ["confirmed", "deaths"]).select(
        "country",
        F.col("report_date").alias("panel_date"),
        F.col("confirmed").alias("panel_confirmed"),
        F.col("deaths").alias("panel_deaths"),
    )
    snapshot = tables.country_snapshot(spark, data_dir, ["country", "confirmed", "deaths"]).select(
        "country", F.col("confirmed").alias("snapshot_confirmed"), F.col("deaths").alias("snapshot_deaths")
    )
    both = last.join(snapshot, "country", "full_outer")
    same = (F.col("panel_confirmed") == F.col("snapshot_confirmed")) & (F.col("panel_deaths") == F.col("snapshot_deaths"))
    return both.select(
        "country", "panel_date", "panel_confirmed", "snapshot_confirmed", "panel_deaths", "snapshot_deaths",
        F.coalesce(same, F.lit(False)).alias("consistent"),
    )


SNAPSHOT_PANEL_CONSISTENCY_SQL = """
WITH l AS (SELECT country, MAX(report_date) AS panel_date, ARG_MAX(confirmed, report_date) AS panel_confirmed,
                  ARG_MAX(deaths, report_date) AS panel_deaths FROM country_days GROUP BY country)
SELECT COALESCE(l.country, s.country) AS country, l.panel_date, l.panel_confirmed, s.confirmed AS snapshot_confirmed,
       l.panel_deaths, s.deaths AS snapshot_deaths,
       COALESCE(l.panel_confirmed = s.confirmed AND l.panel_deaths = s.deaths, FALSE) AS consistent
FROM l FULL OUTER JOIN country_snapshot s ON l.country = s.country
"""


def series_panel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the world series' confirmed total against the summed country panel."""
    panel = tables.country_days(spark, data_dir, ["report_date", "country", "confirmed"]).distinct()
    per_day = panel.groupBy("report_date").agg(
        F.sum("confirmed").alias("panel_confirmed"), F.count(F.lit(1)).alias("panel_countries")
    )
    world = tables.world_days(spark, data_dir, ["report_date", "confirmed"]).withColumnRenamed("confirmed", "world_confirmed")
    both = world.join(per_day, "report_date", "full_outer")
    return both.select(
        "report_date",
        "world_confirmed",
        "panel_confirmed",
        F.coalesce("panel_countries", F.lit(0)).cast("bigint").alias("panel_countries"),
        (F.col("world_confirmed") - F.col("panel_confirmed")).alias("difference"),
    )


SERIES_PANEL_RECONCILIATION_SQL = """
WITH p AS (SELECT report_date, CAST(SUM(confirmed) AS BIGINT) AS panel_confirmed, COUNT(DISTINCT country) AS n
           FROM (SELECT DISTINCT report_date, country, confirmed FROM country_days) GROUP BY report_date)
SELECT COALESCE(w.report_date, p.report_date) AS report_date, w.confirmed AS world_confirmed, p.panel_confirmed,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS panel_countries, w.confirmed - p.panel_confirmed AS difference
FROM world_days w FULL OUTER JOIN p ON w.report_date = p.report_date
"""
