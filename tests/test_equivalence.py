"""Equivalent formulations agree, and results do not depend on how the input is partitioned."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from casemetrics.operators import ranking, rates, windows
from casemetrics.plans import feed, linked, panel, snapshot, world
from casemetrics.sources import tables
from tests.conftest import assert_same_rows, data_root, spark_rows

QUERIES = [
    panel.rolling_recovery_avg,
    panel.fastest_recovery_growth,
    panel.peak_recovery_day,
    panel.panel_validation,
    feed.county_feed_upsert,
    feed.county_latest,
    feed.key_frequency,
    feed.revision_report,
    linked.continent_death_pct,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_results_do_not_depend_on_shuffle_partitions(spark, query):
    data_dir = os.path.join(data_root(), "odd")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(spark_rows(query(spark, data_dir)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert_same_rows(results[0], results[1])


def sf() -> str:
    return os.path.join(data_root(), "sf0.01")


def test_broadcast_and_sort_merge_joins_agree(spark):
    shared = ["report_date", "country", "confirmed", "deaths", "recovered", "population"]
    broadcast = linked.broadcast_population_join(spark, sf()).select(*shared)
    merged = linked.sort_merge_dimension_join(spark, sf()).select(*shared)
    assert_same_rows(spark_rows(broadcast), spark_rows(merged))


def test_sql_reports_agree_with_dataframe_forms(spark):
    snap = tables.country_snapshot(spark, sf())
    top = ranking.top_k(snap.select("country", "confirmed"), [F.col("confirmed").desc(), F.col("country")], 10)
    assert_same_rows(spark_rows(snapshot.sql_top_confirmed(spark, sf())), spark_rows(top))

    series = tables.world_days(spark, sf(), ["report_date", "new_cases"])
    rolled = windows.rolling_mean(series, "new_cases", "rolling_avg", [], [F.col("report_date")], 7, 2)
    assert_same_rows(spark_rows(snapshot.sql_rolling_new_cases(spark, sf())), spark_rows(rolled))

    ranked = ranking.number_rows(
        rates.death_pct(snap.select("country", "confirmed", "deaths")),
        [F.col("death_pct").desc_nulls_last(), F.col("country")],
    )
    assert_same_rows(spark_rows(snapshot.sql_death_pct_ranking(spark, sf())), spark_rows(ranked))


def test_spike_days_are_the_first_round_of_robust_spikes(spark):
    first = {r.report_date for r in world.spike_days(spark, sf()).collect()}
    robust = {r.report_date for r in world.robust_spike_days(spark, sf()).filter("spike_round = 1").collect()}
    assert first == robust
