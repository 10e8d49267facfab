"""Joins of facts to the population dimension.

Spark broadcasts the dimension when its measured size is below the session's threshold, at
planning or at run time, and shuffles both sides otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prefix_clashes(dim: DataFrame, fact_columns: list[str], keys: list[str], prefix: str = "dim_") -> DataFrame:
    """Rename the dimension's non-key columns that also exist in the fact, so the result is writable."""
    clash = [c for c in dim.columns if c in fact_columns and c not in keys]
    for c in clash:
        dim = dim.withColumnRenamed(c, prefix + c)
    return dim


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    keys: list[str],
    strategy: str = "auto",
    how: str = "inner",
    prefix: str = "dim_",
) -> DataFrame:
    """Equi-join ``fact`` to ``dim`` on ``keys``, keeping one copy of each key column.

    ``strategy``: ``"merge"`` asks for a sort-merge join; ``"auto"`` leaves the choice to the
    optimizer. Dimension columns whose names clash with fact columns get ``prefix``.
    Matching is exact: a NULL key or a differently spelled key matches nothing.
    """
    dim = prefix_clashes(dim, fact.columns, keys, prefix)
    if strategy == "merge":
        dim = dim.hint("merge")
    elif strategy != "auto":
        raise ValueError(f"unknown join strategy: {strategy}")
    return fact.join(dim, keys, how)


def population_lookup(dim: DataFrame, key: str = "country", value: str = "population") -> DataFrame:
    """The dimension projected to key and population, without rows whose key is NULL."""
    return dim.select(key, value).filter(F.col(key).isNotNull())
