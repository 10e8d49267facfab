"""The best rows for each of many queries, where tasks share what earlier rows have taught.

Rows are taken in random parts, each FACTOR times all before it. After a part, the k-th score of
every query is known to all tasks. About FACTOR times k rows of the next part can reach it, however
large that part is and however many tasks read it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from casemetrics.workspace import cut_lineage, run_dir

#: Each part has so many times the rows of all smaller ones; the first has FIRST rows or more.
FACTOR, FIRST = 16, 20_000
LOWEST = np.iinfo(np.int64).min
_HELD = 400_000


def growing_parts(rows: DataFrame, job: str) -> list[DataFrame]:
    """``rows`` dealt at random into parts, the smallest first, together all of them.

    They are stored once in the shared folder, with a sub-folder for each part.
    """
    spark, path = rows.sparkSession, f"{run_dir(rows.sparkSession, job)}/parts"
    place = (F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 52)) + 1) / F.lit(float(1 << 52))
    part = F.floor(-F.log(place) / F.log(F.lit(FACTOR + 1.0))).cast("int")
    rows.withColumn("part", part).write.partitionBy("part").parquet(path)
    stored = spark.read.schema(StructType([*rows.schema, StructField("part", IntegerType())])).parquet(path)
    so_far, smallest = 0, 0
    for size in stored.groupBy("part").count().orderBy(F.desc("part")).collect():
        so_far, smallest = so_far + size["count"], size["part"]
        if so_far >= FIRST:
            break
    wanted = [F.col("part") >= smallest, *[F.col("part") == i for i in range(smallest - 1, -1, -1)]]
    return [stored.where(part).drop("part") for part in wanted]


class BestScores:
    """The best entries that one task has met; ``least`` has the score each query has to reach."""

    def __init__(self, least: np.ndarray, k: int):
        self.k, self.least = k, least.copy()
        self.held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.n_held = 0

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self.held.append((query, ids, scores))
        self.n_held += len(query)
        if self.n_held > _HELD:
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep the k best entries of each query, ties to the smaller id, and learn its k-th score."""
        query, ids, scores = (np.concatenate(x) for x in zip(*self.held)) if self.held else (np.empty(0, np.int64),) * 3
        order = np.lexsort((ids, -scores, query))
        nth = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        kept = order[nth < self.k]
        full = order[nth == self.k - 1]
        self.least[query[full]] = np.maximum(self.least[query[full]], scores[full])
        query, ids, scores = query[kept], ids[kept], scores[kept]
        self.held, self.n_held = [(query, ids, scores)], len(query)
        return query, ids, scores

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in self.settle()], names=["query", "id", "score"])


def search_parts(parts: list[DataFrame], search: Callable[[Broadcast], Callable], queries: int, k: int, least: int = LOWEST) -> DataFrame:
    """(query, rank, id, score): the ``k`` best rows of all ``parts`` for queries 0 to ``queries`` - 1.

    ``search`` gets the scores to reach and gives a function for ``mapInArrow`` that returns what
    ``BestScores.batch`` does. No score below ``least`` counts.
    """
    spark = parts[0].sparkSession
    limits = np.full(queries, least)
    best = spark.createDataFrame([], "query long, rank int, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    for part in parts:
        found = part.mapInArrow(search(spark.sparkContext.broadcast(limits)), "query long, id long, score long")
        both = found.union(best.select("query", "id", "score"))
        best = cut_lineage(both.select("query", F.row_number().over(order).alias("rank"), "id", "score").where(F.col("rank") <= k))
        full = best.where(F.col("rank") == k).select("query", "score").toArrow()
        limits = limits.copy()
        limits[full["query"].to_numpy()] = full["score"].to_numpy()
    return best
