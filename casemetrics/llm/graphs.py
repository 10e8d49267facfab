"""Numbering of rows within groups, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemetrics.workspace import cut_lineage

_ROW_BITS = 33


def ranged(df: DataFrame, order_by: list[Column]) -> DataFrame:
    """``df`` in ``order_by`` order, with ``_part`` and ``_row`` telling each row's place.

    Rows are range-partitioned and stored once, so that later passes see the same places even
    when an executor is lost.
    """
    placed = df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    return (
        cut_lineage(placed)
        .withColumn("_part", F.shiftright("_id", _ROW_BITS))
        .withColumn("_row", F.col("_id") - F.shiftleft("_part", _ROW_BITS))
        .drop("_id")
    )


def numbered(df: DataFrame, group: str, order_by: list[Column], position: str) -> DataFrame:
    """Add ``position`` (0, 1, ...) within each ``group``, a column without nulls.

    No task needs a whole group: a row's number is its place in its sorted partition plus the
    group's rows in earlier partitions. Those counts have one row per partition and group met
    there, which is at most the number of partitions plus the number of groups.
    """
    rows = ranged(df, [F.col(group), *order_by])
    counts = rows.groupBy("_part", group).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", group, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")
    )
    return (
        rows.join(offsets, ["_part", group])
        .withColumn(position, F.col("_row") + F.col("_shift"))
        .select(*df.columns, position)
    )
