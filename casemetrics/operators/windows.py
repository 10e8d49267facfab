"""Time-series operators: trailing means, previous-row changes, monthly roll-ups, z-scores.

Per-entity windows are partitioned by the entity, so they spread over the cluster with one
exchange and one sort shared by every window that uses the same partitioning and order.
Windows with no partition (the world series and month roll-ups) run on inputs that hold one row
per day or per month, whose size is fixed by the calendar rather than by data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemetrics.functions import exact_mean, ratio


def _window(partition_by: list[str], order_by: list[str | Column]) -> Window:
    w = Window.partitionBy(*partition_by) if partition_by else Window
    return w.orderBy(*order_by)


def rolling_mean(
    df: DataFrame,
    value: str,
    name: str,
    partition_by: list[str],
    order_by: list[str | Column],
    rows: int = 7,
    dp: int = 2,
    input_dp: int | None = None,
) -> DataFrame:
    """Trailing mean over the row and up to ``rows - 1`` rows before it, rounded half up.

    Rows, not days: a missing day stretches the span and the first rows average what exists.
    NULLs are skipped. When ``input_dp`` is given the values are decimals with that many places
    and the mean is computed exactly before rounding.
    """
    w = _window(partition_by, order_by).rowsBetween(-(rows - 1), Window.currentRow)
    if input_dp is None:
        mean = F.round(F.avg(value).over(w), dp)
    else:
        mean = exact_mean(value, w, dp, input_dp)
    return df.withColumn(name, mean)


def with_previous(
    df: DataFrame,
    value: str,
    partition_by: list[str],
    order_by: list[str | Column],
    previous_name: str,
    change_name: str | None = None,
) -> DataFrame:
    """Append the previous row's ``value`` (NULL on the first row) and, optionally, the change."""
    w = _window(partition_by, order_by)
    out = df.withColumn(previous_name, F.lag(value, 1).over(w))
    if change_name:
        out = out.withColumn(change_name, F.col(value) - F.col(previous_name))
    return out


def monthly_max(df: DataFrame, date_col: str, values: dict[str, str], keys: list[str] | None = None) -> DataFrame:
    """Per calendar year and month (and ``keys``) that has rows, the maximum of each value."""
    return df.groupBy(*(keys or []), F.year(date_col).alias("year"), F.month(date_col).alias("month")).agg(
        *[F.max(c).alias(out) for out, c in values.items()]
    )


def with_growth(
    df: DataFrame,
    value: str,
    partition_by: list[str],
    order_by: list[str | Column],
    previous_name: str,
    rate_name: str,
    change_name: str | None = None,
    dp: int = 2,
) -> DataFrame:
    """Previous row's value and the percentage change from it, NULL when the previous is NULL or 0."""
    out = with_previous(df, value, partition_by, order_by, previous_name, change_name)
    return out.withColumn(rate_name, ratio(F.col(value) - F.col(previous_name), previous_name, 100, dp))


def with_zscore(df: DataFrame, value: str, name: str = "z_score", dp: int = 2, baseline: DataFrame | None = None) -> DataFrame:
    """Standard score of ``value`` against the mean and sample deviation of ``baseline``.

    The statistics are one aggregate evaluated once as a scalar subquery; a NULL or zero
    deviation gives a NULL score.
    """
    base = df if baseline is None else baseline
    mean = base.select(F.avg(value)).scalar()
    sd = base.select(F.stddev_samp(value)).scalar()
    return df.withColumn(name, F.round(F.try_divide(F.col(value) - mean, sd), dp))


def spikes(scored: DataFrame, score: str = "z_score", threshold: float = 2.0) -> DataFrame:
    """Rows whose (rounded) score is strictly above ``threshold``; one-sided."""
    return scored.filter(F.col(score) > F.lit(threshold))
