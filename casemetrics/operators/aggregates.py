"""Grouped totals, means, key frequencies and skew.

Every aggregate here is algebraic (sum, count, max, mean), so Spark combines partial results on
the map side before the shuffle: a key holding a third of all rows costs one partial row per
map task, not a third of the data in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def totals(df: DataFrame, keys: list[str], measures: dict[str, str]) -> DataFrame:
    """One row per key with ``out = sum(column)`` for each ``out: column`` pair.

    Sums skip NULLs and are NULL over only NULLs. Running totals summed over many dates add up
    to case-days; pass a snapshot for current totals.
    """
    return df.groupBy(*keys).agg(*[F.sum(c).alias(out) for out, c in measures.items()])


def group_mean(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Unweighted mean of the non-NULL ``value`` per group, NULL when a group has none."""
    return df.groupBy(*keys).agg(F.avg(value).alias(name))


def key_frequency(df: DataFrame, key: str, name: str = "record_count") -> DataFrame:
    """Row count per key: rows, not distinct entities."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def skew_ratio(counts: DataFrame, count_col: str = "record_count", dp: int = 2) -> DataFrame:
    """Largest group over the mean group size, rounded half to even; 1.0 means even groups."""
    return counts.agg(
        F.bround(F.try_divide(F.max(count_col).cast("double"), F.avg(count_col)), dp).alias("skew_ratio")
    )


def mean_stddev(df: DataFrame, value: str, mean_name: str = "mean", sd_name: str = "sd") -> DataFrame:
    """One row: mean and sample standard deviation (divisor n - 1; NULL for a single row)."""
    return df.agg(F.avg(value).alias(mean_name), F.stddev_samp(value).alias(sd_name))
