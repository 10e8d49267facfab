"""Training documents that hold passages of benchmark items, exact or edited.

Short runs of an item's words lead to the documents and the places to look at, where a local
alignment scores how much of the item stands there. An alignment that scores half of an item has
at most half as many edits as the item has words, which is too few to break all of these runs: of
nine or more words, three in a row stand within four words of the document, and of fewer, two in a
row stand side by side.

Of a longer item several runs always survive. As many but one are left out as seeds, those that
documents have most often, so common phrases don't bring every item together with every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemetrics.llm.filters import key_filter, may_hold, only_keys
from casemetrics.llm.hashing import PUNCTUATION, list_column, mix, tokens
from casemetrics.workspace import cut_lineage

#: Items of fewer words take no part.
LEAST_WORDS = 3
#: Items of up to so many words are found by two words in a row, longer ones by three.
SHORT_ITEM = 8
_PAIR, _TRIPLE = (0, 1), (0, 1, 2)
#: Where the words of a run may stand in a document: at most one word is added to three.
_PATTERNS = [_PAIR, _TRIPLE, (0, 1, 3), (0, 2, 3)]
#: Share of an item that must be found, edits counting against it.
MIN_SCORE = 0.5


def _runs(words: np.ndarray, pattern: tuple[int, ...]) -> np.ndarray:
    """For each word that has room for the ``pattern``, a hash of the words it picks from there on."""
    size = max(len(words) - pattern[-1], 0)
    code = words[:size]
    for place in pattern[1:]:
        code = mix(code) ^ words[place : place + size]
    return code


def _item_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [
            part.hashes[low:high]
            for part in tokens(batch.column(1), PUNCTUATION)
            for low, high in zip(part.bounds[:-1], part.bounds[1:])
        ]
        grams = [_runs(w, _PAIR if len(w) <= SHORT_ITEM else _TRIPLE) if len(w) >= LEAST_WORDS else w[:0] for w in words]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                list_column([w.view(np.int64) for w in words], pa.int64()),
                list_column([g.view(np.int64) for g in grams], pa.int64()),
            ],
            names=["item_id", "words", "grams"],
        )


def _seed_batches(shared):
    """The runs of each text that pass the filter, with their positions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tokens(batch.column(1), PUNCTUATION):
                for pattern in _PATTERNS:
                    grams = _runs(part.hashes, pattern)
                    at = np.flatnonzero(may_hold(shared.value, grams))
                    owner = np.searchsorted(part.bounds, at, "right") - 1
                    whole = at + pattern[-1] < part.bounds[owner + 1]
                    at, owner = at[whole], owner[whole]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(owner + part.low)),
                            pa.array(grams[at].view(np.int64)),
                            pa.array(at - part.bounds[owner]),
                        ],
                        names=["doc_id", "gram", "at"],
                    )

    return run


def alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of two word sequences and where it ends in ``passage``.

    An equal word counts 1; a replaced, missing or added one counts -1.
    """
    row = np.zeros(len(passage) + 1, dtype=np.int64)
    steps = np.arange(len(passage) + 1)
    best, end = 0, 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(new + steps) - steps  # words added in the passage
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def _aligned(min_score: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = batch.column("places"), []
            for part in tokens(batch.column("text"), PUNCTUATION):
                for i in range(part.low, part.high):
                    words = part.hashes[part.bounds[i - part.low] : part.bounds[i - part.low + 1]]
                    for place in rows[i].as_py():
                        item = np.array(place["words"], dtype=np.int64).view(np.uint64)
                        low = max(0, place["block"] * len(item) - len(item) // 2)
                        passage = words[low : low + 3 * len(item)]
                        if np.isin(item, passage).sum() < min_score * len(item):
                            continue  # no alignment scores more than the words that are there
                        score, end = alignment(item, passage)
                        if score >= min_score * len(item):
                            found.append((batch.column("doc_id")[i].as_py(), place["item_id"], score / len(item), low + end))
            columns = list(zip(*found)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
                names=["doc_id", "item_id", "score", "end_word"],
            )

    return run


def spared_runs(words: Column, min_score: float) -> Column:
    """How many of an item's runs may be left out, with one still standing in every leak.

    A replaced or missing word costs two of the words that the score may lack and breaks three runs at
    most; an added word costs one and breaks one. So an edit breaks 1.5 runs for each word it costs.
    """
    surviving = F.ceil(words - 2 - 1.5 * (1 - min_score) * words)
    return F.when(words > SHORT_ITEM, F.greatest(surviving - 1, F.lit(0))).otherwise(0)


def leak_places(seeds: DataFrame, grams: DataFrame, min_score: float) -> DataFrame:
    """(doc_id, item_id, block): where in documents an item's rarest runs stand.

    ``seeds`` has doc_id, gram and at, ``grams`` item_id, n, item_at and gram. ``block`` counts stretches as
    long as the item from the document's start.
    """
    uses = seeds.groupBy("gram").agg(F.count("*").alias("uses"))
    common_first = Window.partitionBy("item_id", "n").orderBy(F.desc("uses"), "gram", "item_at")
    met = grams.join(uses, "gram").withColumn("nth", F.row_number().over(common_first))
    rare = met.where(F.col("nth") > spared_runs(F.col("n"), min_score)).select("item_id", "n", "item_at", "gram")
    block = F.greatest(F.floor((F.col("at") - F.col("item_at")) / F.col("n")), F.lit(0)).alias("block")
    return seeds.join(rare, "gram").select("doc_id", "item_id", block).distinct()


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """(doc_id, item_id, score, end_word): each document that holds a benchmark item's words.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. ``score`` is the alignment score
    divided by the item's words: 1 for an exact copy, less for every word replaced, dropped or
    added. ``end_word`` is the word of the document after the passage; of several copies, the best
    and then the first is told. Letter case (A-Z) and punctuation don't matter.

    With a ``min_score`` of 0.5 or more, all such documents are found; with less, those that share
    no run of words with the item are missed. Null and empty texts, rows without an id and items of fewer than three words take no part.
    Repeated rows give one result.
    """
    items = (
        benchmark.where("item_id is not null")
        .select(F.col("item_id").cast("long"), F.col("text").cast("string"))
        .distinct()
        .mapInArrow(_item_batches, "item_id long, words array<long>, grams array<long>")
    )
    grams = items.select("item_id", F.size("words").alias("n"), F.posexplode("grams").alias("item_at", "gram"))

    shared = key_filter(grams.select("gram").distinct())
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    seeds = cut_lineage(texts.mapInArrow(_seed_batches(shared), "doc_id long, gram long, at long"))
    places = cut_lineage(
        leak_places(seeds, grams, min_score)
        .join(items.select("item_id", "words"), "item_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("item_id", "block", "words")).alias("places"))
    )
    return (
        only_keys(texts, "doc_id", places.select("doc_id"))
        .join(places, "doc_id")
        .mapInArrow(_aligned(min_score), "doc_id long, item_id long, score double, end_word long")
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("score", F.negative("end_word").alias("end_word"))).alias("best"))
        .select("doc_id", "item_id", "best.score", F.negative("best.end_word").alias("end_word"))
    )
