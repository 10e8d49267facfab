"""The country dimension, daily indicators and curve groups against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from casemetrics.operators.curves import filled_up, group_curves
from casemetrics.plans import countries, jobs
from tests.conftest import assert_same_rows, data_root, spark_rows

FOLDERS = ["sf0.01", "odd"]


def rows(spark, folder: str, name: str):
    return spark.read.parquet(os.path.join(data_root(), folder, f"{name}.parquet")).collect()


def similar(name: str) -> str:
    name = name.strip(" ").casefold()
    return name[3:].lstrip(" ") if name == "the" or name.startswith("the ") else name


def expected_dimension(spark, folder: str) -> dict[str, tuple]:
    stats, regions = rows(spark, folder, "territory_stats"), {}
    for r in sorted(rows(spark, folder, "country_days"), key=lambda r: r.report_date):
        regions[r.country] = r.who_region or regions.get(r.country)
    found = {}
    for name, region in regions.items():
        match, used = "exact", [s for s in stats if s.country == name]
        if not used:
            match, used = "similar", [s for s in stats if similar(s.country) == similar(name)]
        facts = [
            max(((s.total_cases, s[c]) for s in used if s[c] is not None), default=(0, None))[1]
            for c in ("country", "continent", "population")
        ]
        found[name] = (name, match if used else "none", *facts, region)
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_dimension_has_each_panel_country_once(spark, scratch, folder):
    got = spark_rows(jobs.country_dimension_job(spark, os.path.join(data_root(), folder), scratch))
    assert_same_rows(got, expected_dimension(spark, folder).values())


def rounded(value: float) -> float:
    return float(Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP))


@pytest.mark.parametrize("folder", FOLDERS)
def test_indicators_fill_missing_days(spark, scratch, folder):
    population = {name: row[4] for name, row in expected_dimension(spark, folder).items()}
    known = defaultdict(dict)
    for r in rows(spark, folder, "country_days"):
        known[r.country][r.report_date] = (r.confirmed, r.deaths)
    expected = []
    for name, days in known.items():
        totals, weekly = [], []
        for i in range((max(days) - min(days)).days + 1):
            day = min(days) + dt.timedelta(i)
            totals.append(days.get(day) or totals[-1])
            week = [a - b for a, b in zip(totals[i], totals[i - 7])] if i >= 7 else [None, None]
            weekly.append(week[0])
            before = weekly[i - 7] if i >= 7 else None
            people = population[name]
            per_100k = rounded(week[0] / people * 100_000) if people and week[0] is not None else None
            expected.append((name, day, day in days, *totals[i], *week, people, per_100k, rounded(week[0] / before) if before else None))
    assert_same_rows(spark_rows(jobs.country_indicators_job(spark, os.path.join(data_root(), folder), scratch)), expected)


def check_groups(curves: dict[str, list[float]], got: dict[str, tuple[int, float]], groups: int) -> None:
    members = defaultdict(list)
    for name, (group, _) in got.items():
        members[group].append(curves[name])
    assert sorted(members) == list(range(1, min(groups, len({tuple(c) for c in curves.values()})) + 1))
    sizes = [len(members[g]) for g in sorted(members)]
    assert sizes == sorted(sizes, reverse=True)
    centres = {g: [sum(x) / len(m) for x in zip(*m)] for g, m in members.items()}
    for name, (group, distance) in got.items():
        assert distance == pytest.approx(math.dist(curves[name], centres[group]), abs=1e-9)
        assert all(math.dist(curves[name], c) >= 0.99 * distance - 1e-9 for c in centres.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_countries_are_nearest_to_their_own_group(spark, folder):
    days = {(r.country, r.report_date, r.new_cases) for r in rows(spark, folder, "country_days")}
    months = sorted({day.replace(day=1) for _, day, _ in days})
    sums = {name: dict.fromkeys(months, 0) for name, _, _ in days}
    for name, day, cases in days:
        sums[name][day.replace(day=1)] += cases
    values = {name: [max(n, 0) for n in by_month.values()] for name, by_month in sums.items()}
    curves = {name: [n / sum(v) for n in v] for name, v in values.items() if sum(v)}
    got = {r.country: (r.curve_group, r.distance) for r in countries.country_curve_groups(spark, os.path.join(data_root(), folder)).collect()}
    assert got.keys() == sums.keys()
    assert all(got[name] == (None, None) for name in sums.keys() - curves.keys())
    check_groups(curves, {name: got[name] for name in curves}, 5)


@pytest.mark.parametrize("different", [0, 1, 3, 9])
def test_few_different_curves_give_few_groups(spark, different):
    curves = {f"{i}-{copy}": [i / 10, 1 - i / 10] for i in range(different) for copy in range(i + 1)}
    table = spark.createDataFrame(list(curves.items()), "name string, curve array<double>")
    got = {r.name: (r.curve_group, r.distance) for r in group_curves(table, 5).collect()}
    assert got.keys() == curves.keys()
    check_groups(curves, got, 5)


def test_all_lost_groups_start_anew(spark):
    table = spark.createDataFrame([([i / 10, 1 - i / 10],) for i in (0, 1, 5, 9, 10)], "curve array<double>")
    assert filled_up(table, [[0.5, 0.5]], 3) == [[0.5, 0.5], [1.0, 0.0], [0.0, 1.0]]
    assert len(filled_up(table, [[0.5, 0.5]], 9)) == 5
