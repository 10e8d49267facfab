"""Top-k, full rankings, per-group peaks and previews.

Every ordering must be total (ties broken on the row's key) so that results do not depend on
partitioning. Top-k uses ``orderBy(...).limit(k)``, which Spark plans as a per-partition top-k
merged in one small step (``TakeOrderedAndProject``) instead of a full sort. Per-group peaks
use ``row_number() == 1``, which Spark trims before the shuffle (``WindowGroupLimit``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemetrics.workspace import cut_lineage

# monotonically_increasing_id() keeps the partition index above this many low bits.
_ROW_BITS = 33


def top_k(df: DataFrame, order_by: list[Column], k: int, position: str | None = "position") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order, numbered from 1 when ``position`` is given."""
    top = df.orderBy(*order_by).limit(k)
    if position is None:
        return top
    return number_rows(top, order_by, position)


def number_rows(df: DataFrame, order_by: list[Column], position: str = "position") -> DataFrame:
    """Prepend ``position`` (1, 2, ...) in ``order_by`` order.

    The numbering is one ordered pass over the whole input, so it is meant for aggregated
    inputs with one row per group (regions, states, countries) or for a top-k result.
    """
    w = Window.orderBy(*order_by)
    return df.select(F.row_number().over(w).cast("bigint").alias(position), *df.columns)


def number_rows_distributed(df: DataFrame, order_by: list[Column], position: str = "position") -> DataFrame:
    """Prepend ``position`` in ``order_by`` order without gathering the rows in one task.

    The rows are range-partitioned and sorted by Spark, then stored in the shared checkpoint
    folder so that every later pass sees the same partitions. Each row's position is its index
    within its partition plus the number of rows in all earlier partitions; those offsets (one
    row per partition) are broadcast. For row-level rankings whose size grows with the data.
    """
    ordered = cut_lineage(df.orderBy(*order_by))
    tagged = ordered.withColumn("_id", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright(F.col("_id"), _ROW_BITS)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_id") - F.shiftleft(F.col("_part"), _ROW_BITS)
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.select((F.col("_offset") + local + 1).cast("bigint").alias(position), *df.columns)


def peak_per_group(df: DataFrame, partition_by: list[str], order_by: list[Column], rank: str = "_rank") -> DataFrame:
    """The first row of each group in ``order_by`` order."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) == 1).drop(rank)


def preview(df: DataFrame, columns: list[str], order_by: list[Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows of ``columns`` in a fixed order, for a quick look at the data."""
    return df.select(*columns).orderBy(*order_by).limit(n)
