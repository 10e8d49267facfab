"""Parquet sinks: plain replacement, one folder per partition value, and partition refresh.

Writers replace only what they are asked to: ``write_dataset`` and ``write_partitioned`` replace
the target folder's contents, ``refresh_partitions`` replaces only the partition folders present
in the new data.

Partitioned writes deal the values over all cores and bring the rows of each together, so that
there are few files. Only values with more rows than a task should write are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows that one task writes, about.
TASK_ROWS = 5_000_000


def write_dataset(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` as Parquet, replacing earlier contents."""
    df.write.mode("overwrite").parquet(path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the written copy."""
    write_dataset(df, path)
    return read_dataset(df.sparkSession, path, df)


def read_dataset(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a Parquet dataset; with ``like``, bind its schema and column order."""
    if like is None:
        return spark.read.parquet(path)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def spread_by(df: DataFrame, partition_col: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """Rows of one ``partition_col`` value together, in as many tasks as their number needs."""
    sizes = df.groupBy(partition_col).count()
    total, largest = sizes.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-total // task_rows))
    if largest <= task_rows:
        return df.repartition(tasks, partition_col)
    large = sizes.where(F.col("count") > task_rows)
    large = large.select(F.col(partition_col).alias("_value"), F.ceil(F.col("count") / task_rows).alias("_pieces"))
    piece = F.pmod(F.monotonically_increasing_id(), F.coalesce("_pieces", F.lit(1)))
    dealt = df.join(large, F.col(partition_col).eqNullSafe(F.col("_value")), "left").withColumn("_piece", piece)
    return dealt.repartition(tasks, partition_col, "_piece").select(*df.columns)


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` with one sub-folder per value of ``partition_col``, replacing the target's
    contents. Read it back with ``read_dataset``, which restores the input's column order."""
    spread_by(df, partition_col).write.mode("overwrite").partitionBy(partition_col).parquet(path)


def refresh_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions of ``path`` whose ``partition_col`` values occur in ``df``;
    every other partition folder is left untouched."""
    (
        spread_by(df, partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_partition(spark: SparkSession, path: str, partition_col: str, value, like: DataFrame | None = None) -> DataFrame:
    """The rows of one partition value; the filter prunes the scan to that folder."""
    return read_dataset(spark, path, like).filter(F.col(partition_col) == F.lit(value))
