"""Epidemic curves per country: filled histories, reproduction numbers, growth phases and waves.

Functions that need a country's whole course at once get its days as one group, whose size the
calendar bounds.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Days after an infection, from 1, and how many of the infections it causes fall on each.
SERIAL_DAYS = [s**3 * math.exp(-s / 1.2) for s in range(1, 15)]
#: Shape and rate of the reproduction number before any data.
PRIOR_SHAPE, PRIOR_RATE = 1.0, 0.2
#: What a further phase costs, in squared differences, and the days that it has at least.
PHASE_COST, PHASE_DAYS = 2.0, 14


def daily_cases(days: DataFrame) -> DataFrame:
    """(country, report_date, reported, cases) for every calendar day from a country's first to its last.

    ``cases`` are the new cases, or 0 where they are negative or the day is missing. Expects distinct
    country, report_date and new_cases.
    """
    by_day = Window.partitionBy("country").orderBy("report_date")
    until = F.coalesce(F.date_sub(F.lead("report_date").over(by_day), 1), "report_date")
    filled = days.withColumn("_until", until).select(
        "country", F.explode(F.sequence("report_date", "_until")).alias("day"), F.col("report_date").alias("_from"), "new_cases"
    )
    reported = F.col("day") == F.col("_from")
    return filled.select(
        "country",
        F.col("day").alias("report_date"),
        reported.alias("reported"),
        F.when(reported, F.greatest("new_cases", F.lit(0))).otherwise(0).alias("cases"),
    )


def _gamma_share(x: np.ndarray, shape: np.ndarray, log_gamma: np.ndarray) -> np.ndarray:
    """The share of a gamma distribution with rate 1 that lies below ``x``, for shapes from 1."""
    nodes, weights = np.polynomial.legendre.leggauss(20)
    low = np.maximum(0.0, np.minimum(x, shape) - 12 * np.sqrt(shape) - 12)
    panels = 12
    width = (x - low) / panels
    total = np.zeros_like(x)
    for panel in range(panels):
        t = low[:, None] + width[:, None] * (panel + (nodes + 1) / 2)
        total += (np.exp((shape[:, None] - 1) * np.log(t) - t - log_gamma[:, None]) @ weights) * width / 2
    return total


def gamma_quantile(shape: np.ndarray, share: float) -> np.ndarray:
    """Below which value ``share`` of a gamma distribution with rate 1 lies, for shapes from 1."""
    shape = np.asarray(shape, dtype=float)
    log_gamma = np.array([math.lgamma(a) for a in shape])
    low, high = np.zeros_like(shape), shape + 12 * np.sqrt(shape) + 12
    x = shape.copy()
    for _ in range(60):  # Newton steps, halving where one leaves the range that holds the answer
        excess = _gamma_share(x, shape, log_gamma) - share
        low, high = np.where(excess < 0, x, low), np.where(excess < 0, high, x)
        step = x - excess / np.exp((shape - 1) * np.log(x) - x - log_gamma)
        following = np.where((step > low) & (step < high), step, (low + high) / 2)
        done = np.abs(following - x) <= 1e-13 * x
        x = following
        if done.all():
            break
    return x


def _shape_quantile(share: float):
    @F.pandas_udf("double")
    def quantile(shape: pd.Series) -> pd.Series:
        different, place = np.unique(shape.to_numpy(), return_inverse=True)
        return pd.Series(gamma_quantile(different, share)[place])

    return quantile


def reproduction_numbers(daily: DataFrame) -> DataFrame:
    """How many people each infected person infects, with a 95 % range, from ``daily_cases``.

    Cases of seven days are compared with the infectious pressure of the same days: earlier cases
    weighted by how likely an infection follows after so many days. With a gamma distribution as
    prior, the number has one as well. All three figures are NULL without pressure.
    """
    by_day = Window.partitionBy("country").orderBy("report_date")
    week = by_day.rowsBetween(-6, 0)
    whole = sum(SERIAL_DAYS)
    pressure = sum(F.coalesce(F.lag("cases", s).over(by_day), F.lit(0)) * (w / whole) for s, w in enumerate(SERIAL_DAYS, 1))
    sums = daily.withColumn("_pressure", pressure).select(
        "country",
        "report_date",
        (PRIOR_SHAPE + F.sum("cases").over(week)).cast("double").alias("shape"),
        F.sum("_pressure").over(week).alias("pressure"),
    )
    rate = F.col("pressure") + PRIOR_RATE

    def known(value: Column) -> Column:
        return F.when(F.col("pressure") > 0, value / rate)

    return sums.withColumns({"_low": _shape_quantile(0.025)("shape"), "_high": _shape_quantile(0.975)("shape")}).select(
        "country", "report_date", known(F.col("shape")).alias("r"), known(F.col("_low")).alias("r_low"), known(F.col("_high")).alias("r_high")
    )


def split_phases(levels: np.ndarray, least: int = PHASE_DAYS, cost: float = PHASE_COST) -> list[int]:
    """Where the phases of a series begin, so that straight lines fit them best.

    The sum of all squared differences from the lines, plus ``cost`` for each phase, is the least
    possible for phases of ``least`` values or more. A shorter series is one phase.
    """
    n = len(levels)
    if n < 2 * least:
        return [0]
    x, y = np.arange(n) - n / 2, levels - levels.mean()
    sx, sy, sxx, sxy, syy = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, y, x * x, x * y, y * y))
    best = np.full(n + 1, np.inf)
    best[0], begin = 0.0, np.zeros(n + 1, dtype=int)
    for end in range(least, n + 1):
        i = np.arange(0, end - least + 1)
        size = end - i
        dx, dy = sx[end] - sx[i], sy[end] - sy[i]
        vx = sxx[end] - sxx[i] - dx * dx / size
        vxy = sxy[end] - sxy[i] - dx * dy / size
        apart = np.maximum(syy[end] - syy[i] - dy * dy / size - vxy * vxy / vx, 0)
        total = best[i] + apart + cost
        begin[end] = i[np.argmin(total)]
        best[end] = total.min()
    begins, end = [], n
    while end:
        end = int(begin[end])
        begins.append(end)
    return begins[::-1]


def _phases(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("report_date", ignore_index=True)
    levels = days["level"].to_numpy()
    begins = split_phases(levels)
    rows = []
    for phase, (low, high) in enumerate(zip(begins, [*begins[1:], len(levels)]), 1):
        slope = np.polyfit(np.arange(high - low), levels[low:high], 1)[0] if high - low > 1 else 0.0
        rows.append((days["country"][0], phase, days["report_date"][low], days["report_date"][high - 1], round(float(slope), 6) + 0.0))
    return pd.DataFrame(rows, columns=["country", "phase", "first_day", "last_day", "growth_rate"])


def growth_phases(daily: DataFrame) -> DataFrame:
    """Phases of steady growth or decline in each country, from ``daily_cases``.

    The level of a day is the logarithm of 1 plus the mean of the cases reported in the seven days up
    to it; straight lines are fitted to the levels.
    """
    week = Window.partitionBy("country").orderBy("report_date").rowsBetween(-6, 0)
    mean = F.coalesce(F.avg(F.when(F.col("reported"), F.col("cases"))).over(week), F.lit(0.0))
    levels = daily.select("country", "report_date", F.log1p(mean).alias("level"))
    return levels.groupBy("country").applyInPandas(_phases, "country string, phase int, first_day date, last_day date, growth_rate double")


def waves(daily: DataFrame, population: DataFrame, least: int = 50, people: int = 100_000, apart: int = 14) -> DataFrame:
    """(country, wave_start, wave_end, cases): runs of days with ``least`` weekly cases or more per ``people``.

    Runs with fewer than ``apart`` days between them are one wave. ``population`` has country and
    population; a country without people has no waves.
    """
    by_day = Window.partitionBy("country").orderBy("report_date")
    weekly = daily.withColumn("_week", F.sum("cases").over(by_day.rowsBetween(-6, 0))).withColumn(
        "_so_far", F.sum("cases").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    )
    high = weekly.join(population.where("population > 0"), "country").where(F.col("_week") * people >= F.col("population") * least)
    new = F.coalesce(F.datediff("report_date", F.lag("report_date").over(by_day)) > apart, F.lit(True))
    numbered = high.withColumn("_new", new.cast("int")).withColumn("_wave", F.sum("_new").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("country", "_wave").agg(
        F.min("report_date").alias("wave_start"),
        F.max("report_date").alias("wave_end"),
        (F.max("_so_far") - F.min(F.col("_so_far") - F.col("cases"))).alias("cases"),
    ).drop("_wave")


def overlapping_waves(found: DataFrame, bucket_days: int = 28) -> DataFrame:
    """Add to each wave how many other countries of its region had one at the same time, and earlier ones.

    ``found`` has country, who_region, wave_start and wave_end. Waves meet in the spans of
    ``bucket_days`` days that they touch, so only waves near in time are compared.
    """
    bucket = F.explode(F.sequence(*[F.floor(F.unix_date(day) / bucket_days) for day in ("wave_start", "wave_end")])).alias("bucket")
    spans = found.where("who_region is not null").select("country", "who_region", "wave_start", "wave_end", bucket)
    other = spans.select("who_region", "bucket", F.col("country").alias("_country"), F.col("wave_start").alias("_start"), F.col("wave_end").alias("_end"))
    shared = spans.join(other, ["who_region", "bucket"]).where("country != _country and _start <= wave_end and wave_start <= _end")
    counts = shared.groupBy("country", "wave_start").agg(
        F.count_distinct("_country").alias("overlapping_countries"),
        F.count_distinct(F.when(F.col("_start") < F.col("wave_start"), F.col("_country"))).alias("earlier_countries"),
    )
    return found.join(counts, ["country", "wave_start"], "left").fillna(0, ["overlapping_countries", "earlier_countries"])


def never_falling(values: np.ndarray) -> np.ndarray:
    """The series that never falls and has the least sum of squared differences from ``values``."""
    sums: list[float] = []
    sizes: list[int] = []
    for value in values.tolist():
        sums.append(value)
        sizes.append(1)
        while len(sums) > 1 and sums[-2] * sizes[-1] > sums[-1] * sizes[-2]:
            total, size = sums.pop(), sizes.pop()
            sums[-1] += total
            sizes[-1] += size
    return np.repeat(np.array(sums) / np.array(sizes), sizes)


def _history(days: pd.DataFrame) -> pd.DataFrame:
    known = days.assign(report_date=pd.to_datetime(days["report_date"])).set_index("report_date").sort_index()
    every = known.reindex(pd.date_range(known.index[0], known.index[-1], name="report_date"))
    day = np.arange(len(every))
    out = {"country": known["country"].iloc[0], "report_date": every.index.date, "source": every["source"].fillna("filled")}
    for total in ("confirmed", "deaths"):
        figures = every[total].to_numpy(dtype=float)
        there = ~np.isnan(figures)
        out[total] = never_falling(np.interp(day, day[there], figures[there]))
    return pd.DataFrame(out)


def filled_histories(known: DataFrame) -> DataFrame:
    """One row per country and calendar day, with running totals that never fall.

    ``known`` has country, report_date, source and both totals for the days with figures. Other days
    lie on the straight line between their neighbours (``source`` is ``filled``).
    """
    schema = "country string, report_date date, source string, confirmed double, deaths double"
    return known.groupBy("country").applyInPandas(_history, schema)
