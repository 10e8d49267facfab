"""Small made-up cases whose results were worked out by hand from what each analysis promises."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from casemetrics.operators import feed, models, quality


def day(n: int) -> dt.date:
    return dt.date(2020, 3, 1) + dt.timedelta(days=n - 1)


def test_panel_quality_counts_each_fault(spark):
    rows = [
        (day(1), "A", 5, 1), (day(2), "A", 7, None), (day(2), "A", 7, None),  # a repeated row
        (day(5), "A", 6, 2),  # two days missing, and a total that falls
        (day(3), "B", None, None),
    ]
    panel = spark.createDataFrame(rows, "report_date date, country string, confirmed long, recovered long")
    found = {r.country: tuple(r)[1:] for r in quality.panel_quality(panel).collect()}
    assert found == {"A": (4, 1, day(1), day(5), 2, 1, 1), "B": (1, 0, day(3), day(3), 0, 0, 1)}


def test_wave_peaks_need_a_strict_lead(spark):
    first_wave = [7] + [0] * 18
    series = {"A": [*first_wave, 70, 7], "B": [*first_wave, 70, 7, 0], "C": [0, 0]}  # B stays level after its second rise
    rows = [(c, day(i), n) for c, values in series.items() for i, n in enumerate(values, 1)]
    found = models.wave_peaks(spark.createDataFrame(rows, "country string, report_date date, new_cases long"), "country", "report_date", "new_cases")
    assert sorted(map(tuple, found.collect())) == [("A", day(1), 7.0), ("A", day(21), 11.0), ("B", day(1), 7.0)]


def test_growth_fit_uses_positive_totals_of_two_weeks(spark):
    rows = [
        ("A", day(1), 1000), ("A", day(20), 2), ("A", day(21), 4), ("A", day(22), 0), ("A", day(23), 16),
        ("B", day(1), 5), ("C", day(1), 8), ("C", day(2), 4),
    ]
    found = {r.country: r for r in models.growth_fit(spark.createDataFrame(rows, "country string, report_date date, confirmed long")).collect()}
    assert (found["A"].as_of, found["A"].points) == (day(23), 3)
    assert found["A"].growth_rate == pytest.approx(math.log(2)) and found["A"].doubling_days == pytest.approx(1)
    assert (found["B"].points, found["B"].growth_rate, found["B"].doubling_days) == (1, None, None)
    assert found["C"].growth_rate == pytest.approx(-math.log(2)) and found["C"].doubling_days is None


def test_revisions_tell_first_and_last_delivery(spark):
    early, late = dt.datetime(2020, 3, 2, 6), dt.datetime(2020, 3, 9, 6)
    rows = [
        (1, day(1), early, 5), (1, day(1), late, None), (1, day(1), early, 5),
        (2, day(1), early, 3), (2, day(1), early, 3),  # sent twice at one time: no revision
        (3, day(1), late, 8), (3, day(1), early, 3),
    ]
    found = feed.revisions(spark.createDataFrame(rows, "uid long, report_date date, loaded_at timestamp, confirmed long"))
    assert sorted(map(tuple, found.collect())) == [
        (1, day(1), 2, early, late, 5, None, None),
        (3, day(1), 2, early, late, 3, 8, 5),
    ]
