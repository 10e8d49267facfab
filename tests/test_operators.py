"""Edge cases of the operators on small frames built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casemetrics.functions import fold_name, parse_long, ratio, utc_day, week_start
from casemetrics.operators import aggregates, joins, rates, ranking, windows
from casemetrics.operators.models import iterative_spikes
from tests.conftest import plan_text

D = dt.date


def test_zero_and_null_denominators_give_null_with_ansi_on(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    df = spark.createDataFrame([(5, 0), (None, 3), (1, None), (1, 800)], "deaths long, confirmed long")
    out = [r.p for r in rates.death_pct(df, name="p").collect()]
    assert out == [None, None, None, 0.13]


def test_half_up_and_half_even_rounding(spark):
    df = spark.createDataFrame([(1, 800)], "d long, c long")
    row = df.select(ratio("d", "c").alias("up"), ratio("d", "c", half_even=True).alias("even")).first()
    assert (row.up, row.even) == (0.13, 0.12)


def test_deaths_per_100_people(spark):
    df = spark.createDataFrame([("a", 1, 1000)], "country string, total_deaths long, population long")
    assert rates.per_population(df, "total_deaths", "x", 100, 4).first().x == 0.1


def test_fill_null_counts_touches_only_count_columns(spark):
    df = spark.createDataFrame(
        [("a", None, None, None, None, None, None)],
        "country string, confirmed long, deaths long, recovered long, active long, new_recovered long, who_region string",
    )
    row = rates.fill_null_counts(df).first()
    assert (row.confirmed, row.deaths, row.recovered, row.active) == (0, 0, 0, 0)
    assert row.new_recovered is None and row.who_region is None


def test_threshold_filter_is_strict(spark):
    df = spark.createDataFrame([(1000, 101), (1001, 100), (1001, 101)], "confirmed long, deaths long")
    assert rates.filter_above(df, {"confirmed": 1000, "deaths": 100}).count() == 1


def test_top_k_ties_nulls_and_full_ranking(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("c", None), ("d", 1.0)], "k string, v double")
    order = [F.col("v").desc_nulls_last(), F.col("k").asc()]
    top = ranking.top_k(df, order, 2).collect()
    assert [(r.position, r.k) for r in top] == [(1, "a"), (2, "b")]
    full = ranking.number_rows(df, order).collect()
    assert [r.k for r in full] == ["a", "b", "d", "c"]


def test_running_totals_sum_to_case_days(spark):
    df = spark.createDataFrame([("x", 1), ("x", 3), ("x", 6)], "country string, confirmed long")
    assert aggregates.totals(df, ["country"], {"c": "confirmed"}).first().c == 10


def test_peak_prefers_earliest_day_on_a_plateau(spark):
    df = spark.createDataFrame(
        [("x", D(2020, 1, 1), 2), ("x", D(2020, 1, 2), 9), ("x", D(2020, 1, 3), 9), ("y", D(2020, 1, 1), None)],
        "country string, report_date date, recovered long",
    )
    peaks = ranking.peak_per_group(df, ["country"], [F.col("recovered").desc_nulls_last(), F.col("report_date")])
    got = {r.country: r.report_date for r in peaks.collect()}
    assert got == {"x": D(2020, 1, 2), "y": D(2020, 1, 1)}


def test_monthly_growth_skips_missing_months(spark):
    df = spark.createDataFrame([(D(2020, 12, 31), 100), (D(2021, 2, 28), 150)], "report_date date, deaths long")
    months = windows.monthly_max(df, "report_date", {"m": "deaths"})
    grown = windows.with_growth(months, "m", [], ["year", "month"], "prev", "rate").orderBy("year", "month").collect()
    assert [(r.prev, r.rate) for r in grown] == [(None, None), (100, 50.0)]


def test_zscore_spikes_are_one_sided_and_need_a_deviation(spark):
    constant = spark.createDataFrame([(i, 7) for i in range(10)], "d int, v long")
    assert windows.spikes(windows.with_zscore(constant, "v")).count() == 0
    single = spark.createDataFrame([(1, 7)], "d int, v long")
    assert windows.with_zscore(single, "v").first().z_score is None
    values = [0] * 20 + [100, -100]
    df = spark.createDataFrame(list(enumerate(values)), "d int, v long")
    spiked = [r.v for r in windows.spikes(windows.with_zscore(df, "v")).collect()]
    assert spiked == [100]


def test_exact_rounding_threshold_uses_the_rounded_score(spark):
    df = spark.createDataFrame([(2.004,), (2.006,)], "z double")
    scored = df.withColumn("z_score", F.round("z", 2))
    assert [r.z for r in windows.spikes(scored).collect()] == [2.006]


def test_rolling_mean_partial_frames_gaps_and_nulls(spark):
    rows = [("x", D(2020, 1, d), v) for d, v in [(1, 1.0), (2, 2.0), (5, 3.0)]] + [("y", D(2020, 1, 1), None)]
    df = spark.createDataFrame(rows, "country string, report_date date, p double")
    out = windows.rolling_mean(df, "p", "r", ["country"], [F.col("report_date")], 7, 2, input_dp=2)
    got = {(r.country, r.report_date.day): r.r for r in out.collect()}
    assert got == {("x", 1): 1.0, ("x", 2): 1.5, ("x", 5): 2.0, ("y", 1): None}


def test_exact_mean_rounds_a_tie_up(spark):
    df = spark.createDataFrame([("x", 1, 0.01), ("x", 2, 0.02)], "c string, d int, p double")
    out = windows.rolling_mean(df, "p", "r", ["c"], [F.col("d")], 7, 2, input_dp=2).orderBy("d").collect()
    assert out[1].r == 0.02


def test_previous_row_change_and_repeated_rows(spark):
    df = spark.createDataFrame([("x", 1, 5), ("x", 2, 8), ("x", 2, 8), ("x", 3, 6)], "c string, d int, v long")
    out = windows.with_previous(df, "v", ["c"], [F.col("d")], "prev", "chg").orderBy("d", "prev").collect()
    assert [r.chg for r in out] == [None, 3, 0, -2]


def test_exact_name_join_drops_mismatches_and_null_keys(spark):
    fact = spark.createDataFrame([("US", 1), ("Brunei", 2), (None, 3)], "country string, v long")
    dim = spark.createDataFrame([("USA", 10), ("Brunei ", 20), (None, 30)], "country string, population long")
    assert joins.join_dimension(fact, dim, ["country"]).count() == 0


def test_clashing_dimension_columns_get_a_prefix_and_stay_writable(spark, scratch):
    fact = spark.createDataFrame([("a", 1, "r1")], "country string, new_cases long, who_region string")
    dim = spark.createDataFrame([("a", 2, "R1")], "country string, new_cases long, who_region string")
    out = joins.join_dimension(fact, dim, ["country"], "merge")
    assert out.columns == ["country", "new_cases", "who_region", "dim_new_cases", "dim_who_region"]
    out.write.mode("overwrite").parquet(f"{scratch}/joined")


def test_join_follows_the_measured_size(spark):
    fact = spark.range(100).withColumn("k", F.col("id") % 10)
    dim = spark.range(10).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in plan_text(joins.join_dimension(fact, dim, ["k"]))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" in plan_text(joins.join_dimension(fact, dim, ["k"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_region_mean_is_unweighted_and_keeps_the_null_group(spark):
    df = spark.createDataFrame([("R", 1.0), ("R", 3.0), (None, 2.0), (None, None)], "who_region string, rate double")
    got = {r.who_region: r.m for r in aggregates.group_mean(df, ["who_region"], "rate", "m").collect()}
    assert got == {"R": 2.0, None: 2.0}


def test_skew_ratio_half_even(spark):
    counts = spark.createDataFrame([("a", 3), ("b", 1)], "k string, record_count long")
    assert aggregates.skew_ratio(counts).first().skew_ratio == 1.5


def test_parse_long_accepts_only_integers(spark):
    df = spark.createDataFrame([("12",), (" 7 ",), ("+3",), ("-4",), ("1.5",), ("n/a",), ("",), (None,), ("1e3",)], "s string")
    assert [r.v for r in df.select(parse_long("s").alias("v")).collect()] == [12, 7, 3, -4, None, None, None, None, None]


def test_fold_name_trims_and_folds_case(spark):
    df = spark.createDataFrame([(" Straße ",), ("STRASSE",), ("Ελλάς",), ("ΕΛΛΆΣ",)], "n string")
    keys = [r.k for r in df.select(fold_name("n").alias("k")).collect()]
    assert keys[0] == keys[1] and keys[2] == keys[3]


def test_week_start_is_monday_and_utc_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(D(2021, 5, 2),), (D(2021, 5, 3),), (D(2021, 5, 9),)], "d date")
    assert [r.w for r in df.select(week_start("d").alias("w")).collect()] == [D(2021, 4, 26), D(2021, 5, 3), D(2021, 5, 3)]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        ts = spark.sql("SELECT TIMESTAMP '2021-05-02 03:00:00 UTC' AS t")
        assert ts.select(utc_day("t").alias("d")).first().d == D(2021, 5, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_iterative_spikes_matches_a_plain_python_loop(spark):
    import statistics

    values = [10, 12, 11, 13, 9, 10, 500, 11, 12, 60, 10, 11, 9, 55, 10, 12]
    df = spark.createDataFrame(list(enumerate(values)), "d int, v long")
    got = {r.d: (r.spike_round, r.z_score) for r in iterative_spikes(df, "v").collect()}
    remaining, expected, rnd = dict(enumerate(values)), {}, 0
    while len(remaining) > 1:
        rnd += 1
        mean, sd = statistics.mean(remaining.values()), statistics.stdev(remaining.values())
        if sd == 0:
            break
        hits = {d: round((v - mean) / sd + 0.0, 2) for d, v in remaining.items() if round((v - mean) / sd, 2) > 2}
        if not hits:
            break
        for d, z in hits.items():
            expected[d] = (rnd, z)
            del remaining[d]
    assert got.keys() == expected.keys()
    for d in got:
        assert got[d][0] == expected[d][0] and got[d][1] == pytest.approx(expected[d][1], abs=0.011)


def test_distributed_numbering_matches_single_task_numbering(spark):
    rows = [(i % 7, (i * 37) % 101, f"k{i}") for i in range(500)] + [(None, 1, "n1"), (3, None, "n2")]
    df = spark.createDataFrame(rows, "a int, b int, k string").repartition(5)
    order = [F.col("a").desc_nulls_last(), F.col("b").asc_nulls_first(), F.col("k").asc()]
    single = [tuple(r) for r in ranking.number_rows(df, order).collect()]
    spread = [tuple(r) for r in ranking.number_rows_distributed(df, order).orderBy("position").collect()]
    assert spread == single
    assert [r[0] for r in spread] == list(range(1, len(rows) + 1))
