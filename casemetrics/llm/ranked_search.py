"""Ranked search for words, with documents of like length together.

A word's weight in a document depends on how often it stands there and on the document's length,
through a whole number, the normaliser. Documents with the same normaliser form a stratum. Within
one, the documents of a word are ordered by how often they have it, so its share of the score is
computed once for each such count, and the largest count bounds what a query can reach. A query
takes the strata in order of that bound until it falls below the query's k-th score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemetrics.llm.best_scores import BestScores, growing_parts, search_parts
from casemetrics.llm.filters import key_filter, may_hold
from casemetrics.llm.hashing import PUNCTUATION, list_column, tokens
from casemetrics.workspace import cut_lineage

#: Words of the queries that are answered in one pass over the index, about.
PASS_WORDS = 500_000
_INDEX = "id long, n long, words array<long>, counts array<int>"


def _index_batches(wanted: Broadcast | None):
    """Each text's number of words, its distinct wanted words as hashes, and how often they occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tokens(batch.column("text"), PUNCTUATION):
                texts = part.high - part.low
                owner = np.repeat(np.arange(texts), np.diff(part.bounds))
                hashes = part.hashes
                if wanted is not None:
                    held = may_hold(wanted.value, hashes)
                    owner, hashes = owner[held], hashes[held]
                order = np.lexsort((hashes, owner))
                owner, hashes = owner[order], hashes[order]
                new = np.ones(len(hashes), dtype=bool)
                new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
                first = np.flatnonzero(new)
                edges = pa.array(np.searchsorted(owner[first], np.arange(texts + 1)).astype(np.int32))
                counts = np.diff(np.append(first, len(hashes))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(part.low, texts),
                        pa.array(np.diff(part.bounds).astype(np.int64)),
                        pa.ListArray.from_arrays(edges, pa.array(hashes[first].view(np.int64))),
                        pa.ListArray.from_arrays(edges, pa.array(counts)),
                    ],
                    names=["id", "n", "words", "counts"],
                )

    return run


class _Queries:
    """The words of some queries as one row of entries, with their weights.

    Query ``i`` owns entries ``edges[i]`` to ``edges[i + 1]`` of ``word``, places in ``vocabulary``, and
    of ``weight``.
    """

    def __init__(self, words: pa.ListArray, counts: pa.ListArray, documents: dict[int, int], n: int):
        self.edges = words.offsets.to_numpy().astype(np.int64)
        self.vocabulary, self.word = np.unique(words.values.to_numpy(), return_inverse=True)
        weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * documents.get(w, 0) + 1))) for w in self.vocabulary.tolist()]
        self.weight = np.array(weights, dtype=np.int64)[self.word] * counts.values.to_numpy()

    def __len__(self) -> int:
        return len(self.edges) - 1


class _Stratum:
    """Documents with the same normaliser: for each word, who has it, by rising count."""

    def __init__(self, ids: np.ndarray, owner: np.ndarray, word: np.ndarray, counts: np.ndarray, normaliser: int, words: int):
        order = np.lexsort((counts, word))
        self.ids, self.owner = ids, owner[order]
        levels, level = np.unique(counts[order], return_inverse=True)
        levels = levels.astype(np.int64)
        self.share = (1_000_000_000 * levels // (1000 * levels + 12 * normaliser))[level]
        self.edges = np.searchsorted(word[order], np.arange(words + 1))
        self.most = np.zeros(words, dtype=np.int64)
        held = self.edges[1:] > self.edges[:-1]
        self.most[held] = self.share[self.edges[1:][held] - 1]

    def bounds(self, queries: _Queries) -> np.ndarray:
        """The most that each query can reach here."""
        sums = np.concatenate([[0], np.cumsum(queries.weight * self.most[queries.word])])
        return sums[queries.edges[1:]] - sums[queries.edges[:-1]]

    def scores(self, queries: _Queries, query: int) -> np.ndarray:
        scores = np.zeros(len(self.ids), dtype=np.int64)
        for entry in range(queries.edges[query], queries.edges[query + 1]):
            word = queries.word[entry]
            having = slice(self.edges[word], self.edges[word + 1])
            scores[self.owner[having]] += queries.weight[entry] * self.share[having]  # a document has a word once
        return scores


def _strata(batch: pa.RecordBatch, vocabulary: np.ndarray) -> list[_Stratum]:
    ids, normaliser = batch.column("id").to_numpy(), batch.column("normaliser").to_numpy()
    lists, counts = batch.column("words"), batch.column("counts").flatten().to_numpy()
    sizes = np.diff(lists.offsets.to_numpy())
    owner, words = np.repeat(np.arange(len(ids)), sizes), lists.flatten().to_numpy()
    place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    asked = vocabulary[place] == words
    owner, place, counts = owner[asked], place[asked], counts[asked]
    edges = np.flatnonzero(np.append(True, normaliser[1:] != normaliser[:-1]))
    strata = []
    for low, high in zip(edges, np.append(edges[1:], len(ids))):
        part = slice(*np.searchsorted(owner, [low, high]))
        strata.append(_Stratum(ids[low:high], owner[part] - low, place[part], counts[part], int(normaliser[low]), len(vocabulary)))
    return strata


def _search_batches(shared: Broadcast, k: int):
    def with_limits(limits: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries, best = shared.value, BestScores(limits.value, k)
            for batch in batches:
                if not len(batch):
                    continue
                strata = _strata(batch, queries.vocabulary)
                bounds = np.array([s.bounds(queries) for s in strata])
                order = np.argsort(-bounds, axis=0, kind="stable")
                for query in range(len(queries)):
                    for turn in order[:, query]:  # the query's strata, the most promising first
                        if bounds[turn, query] < best.least[query]:
                            break
                        scores = strata[turn].scores(queries, query)
                        least = best.least[query]
                        if len(scores) > k:
                            least = max(least, np.partition(scores, len(scores) - k)[len(scores) - k])
                            best.least[query] = least
                        hits = np.flatnonzero(scores >= least)
                        best.add(np.full(len(hits), query), strata[turn].ids[hits], scores[hits])
                best.settle()
            yield best.batch()

        return run

    return with_limits


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best rows of ``docs`` for every row of ``queries``.

    Reads doc_id and text of ``docs``, item_id and text of ``queries``. Words are what stands between
    ASCII characters other than letters and digits, with A-Z in lower case. Only documents with a word
    of the query are ranked, and ties go to the smaller doc_id. Null texts have no words. Rows without doc_id
    count in the statistics, but aren't ranked. Equal rows of ``queries`` are answered once, and repeated
    rows of ``docs`` stand as often as they do there.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("string").alias("text")
    asked = queries.select(F.col("item_id").cast("long").alias("id"), text).distinct()
    asked = cut_lineage(asked.mapInArrow(_index_batches(None), _INDEX).where("n > 0"))
    wanted = key_filter(asked.select(F.explode("words").alias("word")))

    index = docs.select(F.col("doc_id").cast("long").alias("id"), text).mapInArrow(_index_batches(wanted), _INDEX)
    parts = growing_parts(index, "ranked_search")
    stored = parts[0]
    for part in parts[1:]:
        stored = stored.union(part)
    n, total = stored.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    having = cut_lineage(stored.select(F.explode("words").alias("word")).groupBy("word").count())
    normaliser = F.expr(f"75 + (25 * n * {n}L) div {total}L").alias("normaliser")
    strata = [p.where("id is not null and n > 0").select("*", normaliser).orderBy("normaliser", "id") for p in parts]

    passes = -(-(asked.agg(F.sum(F.size("words"))).first()[0] or 0) // PASS_WORDS) or 1
    answers = []
    for turn in range(passes):
        part = asked.where(F.pmod(F.xxhash64("id", "words", "counts"), F.lit(passes)) == turn)
        documents = having.join(part.select(F.explode("words").alias("word")), "word", "left_semi").toArrow()
        rows = part.toArrow().combine_chunks().to_batches()
        if not rows:
            continue
        counts = dict(zip(documents["word"].to_pylist(), documents["count"].to_pylist()))
        packed = _Queries(rows[0].column("words"), rows[0].column("counts"), counts, n)
        found = search_parts(strata, _search_batches(spark.sparkContext.broadcast(packed), k), len(packed), k, least=1)
        names = spark.createDataFrame(pa.table({"query": pa.array(range(len(packed)), pa.int64()), "item_id": rows[0].column("id")}))
        answers.append(found.join(names, "query").select("item_id", "rank", F.col("id").alias("doc_id"), "score"))
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for answer in answers:
        result = result.union(answer)
    return result
