"""Exact top-k search by inner product over integer vectors.

Every component is a term, and its value the weight. Ranges of documents form blocks that know
each term's largest and smallest weight, which bounds the score a query can reach in them. A
query takes the blocks in order of that bound until it falls below the query's k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemetrics.llm.best_scores import BestScores, growing_parts, search_parts

BLOCK = 256
#: Queries that are answered in one pass over the documents; every task gets their vectors.
PASS_QUERIES = 8192


def _matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """The vectors as rows, filled up with zeros."""
    offsets, values = vectors.offsets.to_numpy(), vectors.values.to_numpy()
    sizes = np.diff(offsets)
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values[offsets[0] : offsets[-1]]
    return out


def _exact_type(queries: np.ndarray, rows: np.ndarray) -> type:
    """The fastest number type in which every inner product is exact."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, rows.shape[1])
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64


def _add_best(best: BestScores, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
    """Score some documents, block by block, for the queries whose k-th score a block can reach."""
    width = max(queries.shape[1], rows.shape[1])
    queries, rows = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, rows))
    kind = _exact_type(queries, rows)
    queries, rows = queries.astype(kind), rows.astype(kind)
    edges = np.arange(0, len(ids), BLOCK)
    most, fewest = np.maximum.reduceat(rows, edges), np.minimum.reduceat(rows, edges)
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ fewest.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    for turn in range(len(edges)):  # each query's next best block
        blocks = order[:, turn]
        open_ = np.take_along_axis(bounds, blocks[:, None], axis=1)[:, 0] >= best.least
        if not open_.any():
            break
        for block in np.unique(blocks[open_]):
            asking = np.flatnonzero(open_ & (blocks == block))
            part = slice(edges[block], edges[block] + BLOCK)
            scores = (queries[asking] @ rows[part].T).astype(np.int64)
            q, d = np.nonzero((scores >= best.least[asking][:, None]) & (ids[part] != query_ids[asking][:, None]))
            best.add(asking[q], ids[part][d], scores[q, d])
        best.settle()


def _search_batches(shared: Broadcast, k: int):
    def with_limits(limits: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = BestScores(limits.value, k)
            for batch in batches:
                if len(batch):
                    _add_best(best, *shared.value, batch.column(0).to_numpy(), _matrix(batch.column(1)))
            yield best.batch()

        return run

    return with_limits


def top_matches(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best rows of ``vectors`` for each query.

    Both inputs have vec_id and embedding, an array of whole numbers. The score is the inner
    product, ties go to the smaller vec_id, and a query doesn't meet rows with its own vec_id.
    A shorter vector counts as filled up with zeros. Rows with a null id, a null vector or a null
    in it take no part; fewer than ``k`` candidates give fewer rows. Repeated query rows are
    answered once, repeated rows of ``vectors`` stand as often as they do there.

    Each pass answers about PASS_QUERIES queries with one scan of ``vectors``, so neither side
    has to fit into a task. The scan begins with few rows, whose scores tell all tasks what the others have to reach.
    """
    spark = vectors.sparkSession
    whole = "vec_id is not null and embedding is not null and not exists(embedding, x -> x is null)"
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<long>").alias("embedding")]
    rows = vectors.where(whole).select(*columns)
    asked = queries.where(whole).select(*columns).dropDuplicates(["vec_id"])
    parts = growing_parts(rows, "vector_search")
    passes = -(-asked.count() // PASS_QUERIES) or 1
    answers = []
    for turn in range(passes):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == turn).toArrow()
        part = part.combine_chunks().to_batches()
        ids = part[0].column(0).to_numpy() if part else np.empty(0, np.int64)
        matrix = _matrix(part[0].column(1)) if part else np.empty((0, 0), np.int64)
        shared = spark.sparkContext.broadcast((ids, matrix))
        found = search_parts(parts, _search_batches(shared, k), len(ids), k)
        names = spark.createDataFrame(pa.table({"query": np.arange(len(ids)), "query_id": ids}))
        answers.append(found.join(names, "query").select("query_id", "rank", F.col("id").alias("vec_id"), "score"))
    return reduce(DataFrame.union, answers)
