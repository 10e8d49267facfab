"""Queries without reference SQL, checked against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import statistics

import pandas as pd
import pytest
from pyspark.sql import functions as F

from casemetrics.operators import feed as feed_ops
from casemetrics.operators.models import forecast_new_cases
from casemetrics.operators.quality import name_mismatches
from casemetrics.plans import feed, linked, panel, world
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_root(), folder, f"{name}.parquet"))


def fold(name: str) -> str:
    return name.strip().casefold()


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalized_population_join(spark, folder):
    days = table(folder, "country_days")[["report_date", "country", "confirmed", "deaths"]].drop_duplicates()
    dim = table(folder, "territory_stats")
    dim = dim[dim.country.notna()]
    expected = []
    for r in days.itertuples():
        for d in dim.itertuples():
            if fold(r.country) == fold(d.country):
                pop = None if pd.isna(d.population) else int(d.population)
                expected.append((r.report_date, r.country, r.confirmed, r.deaths, d.country, pop))
    got = [tuple(r) for r in linked.normalized_population_join(spark, os.path.join(data_root(), folder)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("folder", FOLDERS)
def test_country_name_mismatch(spark, folder):
    p = set(table(folder, "country_days").country)
    d = set(table(folder, "territory_stats").country.dropna())
    expected = set()
    for mine, other, side in [(p, d, "panel_only"), (d, p, "dimension_only")]:
        for name in mine - other:
            near = sorted(o for o in other if fold(o) == fold(name))
            expected.add((name, side, near[0] if near else None))
    got = {tuple(r) for r in linked.country_name_mismatch(spark, os.path.join(data_root(), folder)).collect()}
    assert got == expected


def test_case_folding_matches_sharp_s_and_final_sigma(spark):
    panel_names = spark.createDataFrame([("Straße",), ("ΕΛΛΆΣ",), ("Plain",)], "country string")
    dim_names = spark.createDataFrame([("STRASSE ",), ("ελλάς",), ("Other",)], "country string")
    got = {(r.country, r.near_match) for r in name_mismatches(panel_names, dim_names).collect()}
    assert ("Straße", "STRASSE ") in got and ("ΕΛΛΆΣ", "ελλάς") in got and ("Plain", None) in got


@pytest.mark.parametrize("folder", FOLDERS)
def test_robust_spike_days(spark, folder):
    world_days = table(folder, "world_days")
    remaining = dict(zip(world_days.report_date, world_days.new_cases))
    expected, rnd = {}, 0
    while len(remaining) > 1:
        rnd += 1
        mean, sd = statistics.mean(remaining.values()), statistics.stdev(remaining.values())
        if sd == 0:
            break
        hits = {d: round((v - mean) / sd, 2) for d, v in remaining.items() if round((v - mean) / sd, 2) > 2}
        if not hits:
            break
        for d, z in hits.items():
            expected[d] = (rnd, z)
            del remaining[d]
    got = {r.report_date: (r.spike_round, r.z_score) for r in world.robust_spike_days(spark, os.path.join(data_root(), folder)).collect()}
    assert got.keys() == expected.keys()
    for d, (rnd_no, z) in got.items():
        assert rnd_no == expected[d][0]
        assert z == pytest.approx(expected[d][1], abs=0.0100001)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_counties_within_five_percent(spark, folder):
    rows = table(folder, "county_reports")
    exact = rows.groupby("province_state", dropna=False, observed=True).uid.nunique().to_dict()
    got = {r.province_state: r.approx_counties for r in feed.approx_distinct_counties_by_state(spark, os.path.join(data_root(), folder)).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= math.ceil(0.05 * n)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("days", [1, 28])
def test_distinct_counties_within_spans(spark, folder, days):
    rows = table(folder, "county_reports")[["province_state", "report_date", "uid"]].drop_duplicates()
    last, exact = rows.report_date.max(), {}
    for r in rows.itertuples(index=False):
        for later in range(days):
            if (end := r.report_date + dt.timedelta(later)) <= last:
                exact.setdefault((r.province_state, end), set()).add(r.uid)
    found = feed.county_distinct_span(spark, os.path.join(data_root(), folder), days).collect()
    got = {(r.province_state, r.last_day): r.approx_counties for r in found}
    assert len(found) == len(got) and set(got) == set(exact)
    for key, uids in exact.items():
        assert abs(got[key] - len(uids)) <= math.ceil(0.08 * len(uids))


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_death_pct_quantiles_rank_error(spark, folder):
    days = table(folder, "country_days").drop_duplicates()
    last = days[days.report_date == days.report_date.max()]
    pct = {}
    for r in last.itertuples():
        if r.confirmed:
            key = None if pd.isna(r.who_region) else r.who_region
            pct.setdefault(key, []).append(float(round(pd.Series([r.deaths / r.confirmed * 100]).iloc[0] + 0.0, 10)))
    got = {r.who_region: r for r in panel.approx_death_pct_quantiles(spark, os.path.join(data_root(), folder)).collect()}
    for region, values in pct.items():
        values = sorted(values)
        n = len(values)
        row = got[region]
        assert row.countries == n
        for q, value in [(0.5, row.p50), (0.9, row.p90)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - value) <= 0.006]
            assert any(abs(rank - target) <= max(1, 0.01 * n) for rank in ranks)


def test_forecast_beats_flat_and_zero_forecasts_on_held_out_weeks(spark):
    days = table("sf0.01", "country_days")[["country", "report_date", "new_cases"]].drop_duplicates()
    errors = {"model": [], "flat": [], "zero": []}
    for back in (14, 28, 42, 60, 90):
        cutoff = days.report_date.max() - dt.timedelta(days=back)
        train = days[days.report_date <= cutoff]
        held = days[(days.report_date > cutoff) & (days.report_date <= cutoff + dt.timedelta(days=7))]
        fc = forecast_new_cases(spark.createDataFrame(train)).toPandas()
        flat = train.groupby("country", observed=True).new_cases.apply(lambda s: max(s.tail(7).mean(), 0.0)).rename("flat")
        merged = fc.merge(held, left_on=["country", "forecast_date"], right_on=["country", "report_date"]).join(flat, on="country")
        assert len(merged) > 0
        assert (fc.forecast_new_cases >= 0).all()
        assert fc.groupby("country").horizon.apply(sorted).map(lambda h: h == list(range(1, 8))).all()
        errors["model"].append((merged.forecast_new_cases - merged.new_cases).abs().mean())
        errors["flat"].append((merged.flat - merged.new_cases).abs().mean())
        errors["zero"].append(merged.new_cases.abs().mean())
    model = sum(errors["model"]) / len(errors["model"])
    assert model < sum(errors["flat"]) / len(errors["flat"])
    assert model < sum(errors["zero"]) / len(errors["zero"])


def test_forecast_growth_matches_plain_python(spark):
    start = dt.date(2021, 1, 1)
    values = [int(100 * 1.03 ** i) for i in range(30)]
    rows = [("x", start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "country string, report_date date, new_cases long")
    fc = forecast_new_cases(df).orderBy("horizon").toPandas()
    level = pd.Series(values, dtype=float).rolling(7, min_periods=1).mean()
    growth = (level.iloc[-1] / level.iloc[-8]) ** (1 / 7)
    expected = [level.iloc[-1] * growth ** sum(0.6 ** i for i in range(1, h + 1)) for h in range(1, 8)]
    assert fc.forecast_new_cases.tolist() == pytest.approx(expected, rel=1e-9)
    assert set(fc.method) == {"trend"}


def test_county_anomalies_match_pandas(spark):
    start = dt.date(2021, 3, 1)
    rows = []
    for uid, state, base in [(1, "A", 10), (2, "A", 12), (3, "A", 11), (4, "B", 5)]:
        total = 0
        for i in range(30):
            total += base + (i % 3)
            if uid == 1 and i == 20:
                total += 400
            if uid == 4 and i == 10:
                total -= 30
            deaths = total + 1 if (uid == 3 and i == 5) else total // 50
            rows.append((uid, state, start + dt.timedelta(days=i), total, deaths))
    pdf = pd.DataFrame(rows, columns=["uid", "province_state", "report_date", "confirmed", "deaths"])
    got = {(r.uid, r.report_date): r.reason for r in feed_ops.county_anomalies(spark.createDataFrame(pdf)).collect()}

    pdf = pdf.sort_values(["uid", "report_date"])
    pdf["new_cases"] = pdf.groupby("uid").confirmed.diff()

    def robust(group: pd.DataFrame) -> pd.Series:
        x = group.new_cases.dropna()
        med = x.quantile(0.5, interpolation="lower")
        mad = (x - med).abs().quantile(0.5, interpolation="lower")
        scale = max(1.4826 * mad, 1.0)
        return ((group.new_cases - med) / scale > 6) & (group.new_cases - med >= 10)

    pdf["county_hit"] = pdf.groupby("uid", group_keys=False)[["new_cases"]].apply(robust)
    pdf["state_hit"] = pdf.groupby(["province_state", "report_date"], group_keys=False)[["new_cases"]].apply(robust)
    expected = {}
    for r in pdf.itertuples():
        reason = None
        if r.new_cases < 0:
            reason = "negative_new_cases"
        elif r.deaths > r.confirmed:
            reason = "deaths_exceed_confirmed"
        elif r.county_hit:
            reason = "county_spike"
        elif r.state_hit:
            reason = "state_spike"
        if reason:
            expected[(r.uid, r.report_date)] = reason
    assert got == expected
    assert got[(1, start + dt.timedelta(days=20))] == "county_spike"
    assert got[(4, start + dt.timedelta(days=10))] == "negative_new_cases"
    assert got[(3, start + dt.timedelta(days=5))] == "deaths_exceed_confirmed"


@pytest.mark.parametrize("folder", FOLDERS)
def test_county_anomaly_detection_runs_on_the_whole_feed(spark, folder):
    out = feed.county_anomaly_detection(spark, os.path.join(data_root(), folder))
    reasons = {r.reason for r in out.select("reason").distinct().collect()}
    assert reasons <= {"negative_new_cases", "deaths_exceed_confirmed", "county_spike", "state_spike"}
    current = feed.current_feed(spark, os.path.join(data_root(), folder))
    assert out.join(current, ["uid", "report_date"], "left_anti").count() == 0
    assert out.filter(F.col("reason").isNull()).count() == 0
