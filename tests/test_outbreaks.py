"""Epidemic analyses against plain Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import functools
import itertools
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from casemetrics.operators import epidemics, surges
from casemetrics.operators.models import forecast_new_cases
from casemetrics.plans import countries, jobs, outbreaks, streams
from tests.conftest import assert_same_rows, data_root, spark_rows

FOLDERS = ["sf0.01", "odd"]
DAY = dt.timedelta(1)


def folder_path(folder: str) -> str:
    return os.path.join(data_root(), folder)


def table(spark, folder: str, name: str):
    return spark.read.parquet(f"{folder_path(folder)}/{name}.parquet").collect()


def calendar(days):
    return [min(days) + i * DAY for i in range((max(days) - min(days)).days + 1)]


def new_cases(spark, folder: str) -> dict[str, dict[dt.date, int]]:
    found = defaultdict(dict)
    for r in table(spark, folder, "country_days"):
        found[r.country][r.report_date] = max(r.new_cases, 0)
    return found


@pytest.mark.parametrize("shape", [1, 2, 7, 60, 400])
@pytest.mark.parametrize("share", [0.025, 0.975])
def test_gamma_quantiles_have_their_share_below(shape, share):
    x = epidemics.gamma_quantile(np.array([shape]), share)[0]
    above = sum(math.exp(k * math.log(x) - x - math.lgamma(k + 1)) for k in range(shape))
    assert 1 - above == pytest.approx(share, abs=1e-10)


def test_large_gamma_quantiles_are_nearly_normal():
    low, high = (epidemics.gamma_quantile(np.array([4e6]), share)[0] for share in (0.025, 0.975))
    assert (low, high) == pytest.approx((4e6 - 1.959964 * 2000, 4e6 + 1.959964 * 2000), rel=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reproduction_numbers(spark, folder):
    weights = [s**3 * math.exp(-s / 1.2) for s in range(1, 15)]
    expected = []
    for name, cases in new_cases(spark, folder).items():
        for day in calendar(cases):
            week = [day - i * DAY for i in range(7) if day - i * DAY >= min(cases)]
            pressure = sum(w * cases.get(d - s * DAY, 0) for d in week for s, w in enumerate(weights, 1)) / sum(weights)
            shape = 1 + sum(cases.get(d, 0) for d in week)
            expected.append((name, day, shape / (0.2 + pressure) if pressure else None))
    got = outbreaks.country_reproduction_number(spark, folder_path(folder)).collect()
    assert_same_rows([(r.country, r.report_date, r.r) for r in got], expected)
    assert all(r.r is None and r.r_low is None or r.r_low < r.r < r.r_high for r in got)


def test_phases_are_the_cheapest_division():
    pick = np.random.default_rng(4)
    for n in (1, 13, 27, 28, 29, 47):
        levels = np.cumsum(pick.normal(0, 1.5, n))

        @functools.cache
        def line(low, high):
            x = np.arange(high - low)
            return float(((levels[low:high] - np.polyval(np.polyfit(x, levels[low:high], 1), x)) ** 2).sum()) if high - low > 1 else 0.0

        def cost(begins):
            return sum(2 + line(a, b) for a, b in zip(begins, [*begins[1:], n]))

        cuts = range(14, n - 13)
        divisions = [[0, *c] for k in range(n // 14 or 1) for c in itertools.combinations(cuts, k) if all(b - a >= 14 for a, b in zip(c, c[1:]))]
        assert cost(epidemics.split_phases(levels)) == pytest.approx(min(map(cost, divisions)), abs=1e-8)


@pytest.mark.parametrize("folder", FOLDERS)
def test_phases_cover_every_day_once(spark, folder):
    got = defaultdict(list)
    for r in outbreaks.country_growth_phases(spark, folder_path(folder)).orderBy("country", "phase").collect():
        got[r.country].append(r)
    for name, cases in new_cases(spark, folder).items():
        phases = got.pop(name)
        assert [p.phase for p in phases] == list(range(1, len(phases) + 1))
        assert (phases[0].first_day, phases[-1].last_day) == (min(cases), max(cases))
        assert all(b.first_day - a.last_day == DAY for a, b in zip(phases, phases[1:]))
        assert len(phases) == 1 or all((p.last_day - p.first_day).days >= 13 for p in phases)
    assert not got


@pytest.mark.parametrize("folder", FOLDERS)
def test_waves_and_their_overlap(spark, folder):
    about = {r.country: r for r in countries.country_dimension(spark, folder_path(folder)).collect()}
    waves = []
    for name, cases in new_cases(spark, folder).items():
        people, found = about[name].population, []
        for day in calendar(cases) if people else []:
            if sum(cases.get(day - i * DAY, 0) for i in range(7)) * 100_000 / people >= 50:
                if found and (day - found[-1][1]).days <= 14:
                    found[-1][1] = day
                else:
                    found.append([day, day])
        waves += [(name, a, b, sum(n for d, n in cases.items() if a <= d <= b)) for a, b in found]
    expected = []
    for name, a, b, n in waves:
        region = about[name].who_region
        near = [w for w in waves if region and w[0] != name and about[w[0]].who_region == region and w[1] <= b and a <= w[2]]
        expected.append((name, a, b, n, len({w[0] for w in near}), len({w[0] for w in near if w[1] < a})))
    assert_same_rows(spark_rows(outbreaks.country_wave_overlap(spark, folder_path(folder))), expected)


def kilometres(a, b) -> float:
    (y1, x1), (y2, x2) = ([math.radians(v) for v in p] for p in (a, b))
    return 6371 * math.acos(min(1.0, math.sin(y1) * math.sin(y2) + math.cos(y1) * math.cos(y2) * math.cos(x1 - x2)))


def test_near_places_are_found_everywhere(spark):
    pick = np.random.default_rng(2)
    places = [(i, 0, float(lat), float(long)) for i, (lat, long) in enumerate(zip(pick.uniform(-90, 90, 150), pick.uniform(-180, 180, 150)))]
    places += [(1000 + i, i % 2, 89.9 - i / 10, i * 40.0) for i in range(9)] + [(2000, 0, 10.0, 179.9), (2001, 0, 10.0, -179.9), (2002, 1, 10.0, 180.0)]
    got = surges.near_pairs(spark.createDataFrame(places, "id long, week int, lat double, long_ double"), "id", 900.0, "week").collect()
    expected = {(p[0], q[0]) for p, q in itertools.combinations(places, 2) if p[1] == q[1] and kilometres(p[2:], q[2:]) <= 900}
    assert sorted((r.a, r.b) for r in got) == sorted(expected) and (2000, 2001) in expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_surge_clusters(spark, folder):
    latest = {}
    for r in table(spark, folder, "county_reports"):
        key = (r.uid, r.report_date)
        if key not in latest or latest[key].loaded_at < r.loaded_at:
            latest[key] = r
    places, surging = {}, defaultdict(dict)
    for (uid, day), r in sorted(latest.items()):
        if r.lat is not None and r.long_ is not None:
            places[uid] = (r.lat, r.long_)
        past = [latest.get((uid, day - i * DAY)) for i in (0, 7, 14)]
        if day.isoweekday() == 7 and all(p and p.confirmed is not None for p in past):
            cases, before = past[0].confirmed - past[1].confirmed, past[1].confirmed - past[2].confirmed
            if cases >= 10 and 0 <= 2 * before < cases:
                surging[day][uid] = (cases, before)
    expected = []
    for day, counties in surging.items():
        cluster = {uid: uid for uid in counties}
        placed = [uid for uid in counties if places.get(uid, (0, 0)) != (0, 0)]
        for a, b in itertools.combinations(placed, 2):
            if cluster[a] != cluster[b] and kilometres(places[a], places[b]) <= 100:
                joined = {cluster[a], cluster[b]}
                cluster = {uid: min(joined) if c in joined else c for uid, c in cluster.items()}
        sizes = list(cluster.values())
        expected += [(day, uid, *figures, cluster[uid], sizes.count(cluster[uid])) for uid, figures in counties.items()]
    assert_same_rows(spark_rows(outbreaks.county_surge_clusters(spark, folder_path(folder))), expected)


def test_never_falling_series():
    pick = np.random.default_rng(3)
    for n in (1, 2, 9, 40):
        values = pick.integers(0, 30, n).astype(float)
        mean = [[values[i : j + 1].mean() if i <= j else None for j in range(n)] for i in range(n)]
        best = [max(min(mean[i][j] for j in range(k, n)) for i in range(k + 1)) for k in range(n)]
        assert epidemics.never_falling(values) == pytest.approx(best)
    assert epidemics.never_falling(np.array([1.0, 1.0, 5.0])).tolist() == [1, 1, 5]


@pytest.mark.parametrize("folder", [*FOLDERS, "sf0.1"])
def test_backtest_uses_the_weekly_forecast(spark, folder, scratch):
    rows = jobs.forecast_backtest_job(spark, folder_path(folder), scratch).collect()
    off = [sum(abs(r[c] - r.actual_7d) for r in rows) for c in ("forecast_7d", "naive_7d")]
    assert rows and off[0] <= off[1]
    days = spark.read.parquet(f"{folder_path(folder)}/country_days.parquet").select("country", "report_date", "new_cases").distinct()
    for origin in sorted({r.origin for r in rows})[:: 40 * 7]:
        past = forecast_new_cases(days.where(F.col("report_date") <= F.lit(origin))).where(F.col("as_of") == F.lit(origin))
        sums = {r.country: r.total for r in past.groupBy("country").agg(F.sum("forecast_new_cases").alias("total")).collect()}
        for r in rows:
            if r.origin == origin:
                assert r.forecast_7d == pytest.approx(sums[r.country])


@pytest.mark.parametrize("folder", FOLDERS)
def test_nowcast_of_state_totals(spark, folder):
    rows = spark.read.parquet(f"{folder_path(folder)}/county_reports.parquet")
    rows = rows.select("uid", "province_state", "report_date", "confirmed", F.unix_micros("loaded_at").alias("at")).distinct().collect()
    deliveries = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.at):
        deliveries[r.uid, r.report_date].append((dt.date(1970, 1, 1) + (r.at // 86_400_000_000) * DAY, r))
    as_of = max(r.report_date for r in rows) + DAY
    known, now, final = defaultdict(int), defaultdict(list), defaultdict(list)
    for (_, day), sent in deliveries.items():
        last_age = (as_of - day).days
        steps = [((on - day).days, r.confirmed or 0) for on, r in sent]
        for (age, value), (until, _) in zip(steps, [*steps[1:], (last_age + 1, 0)]):
            for a in range(max(age, 1), min(until, last_age + 1)):
                known[day, a] += value
        seen = [r for on, r in sent if on <= as_of]
        if seen:
            now[seen[-1].province_state, day].append(seen[-1].confirmed)
        final[sent[-1][1].province_state, day].append(sent[-1][1].confirmed)
    dates = {r.report_date for r in rows}
    factor = {}
    for a in range(1, (as_of - min(dates)).days + 1):
        grown = [d for d in dates if d + (a + 1) * DAY <= as_of]
        before = sum(known[d, a] for d in grown)
        factor[a] = sum(known[d, a + 1] for d in grown) / before if before else 1.0

    def total(values):
        return sum(v for v in values if v is not None) if any(v is not None for v in values) else None

    expected = []
    for (state, day), values in now.items():
        so_far = total(values)
        growth = math.prod(f for a, f in factor.items() if a >= (as_of - day).days)
        expected.append((state, day, so_far, None if so_far is None else so_far * growth, total(final[state, day])))
    assert_same_rows(spark_rows(outbreaks.state_totals_nowcast(spark, folder_path(folder))), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_delivery_sessions(spark, folder):
    loaded = defaultdict(set)
    for r in table(spark, folder, "county_reports"):
        loaded[r.uid].add((r.loaded_at, r.report_date))
    expected = []
    for uid, rows in loaded.items():
        sessions = []
        for at, day in sorted(rows):
            if not sessions or at - sessions[-1][-1][0] > dt.timedelta(hours=36):
                sessions.append([])
            sessions[-1].append((at, day))
        expected += [(uid, s[0][0], s[-1][0], len({day for _, day in s})) for s in sessions]
    assert_same_rows(spark_rows(streams.county_delivery_sessions_stream(spark, folder_path(folder))), expected)
