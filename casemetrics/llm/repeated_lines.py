"""Removal of passages that stand in several places of a collection.

Winnowing over line hashes: a window is the shortest run of whole lines with at least ``min_words``
words from some line on, and its smallest line hash is selected as its fingerprint. Equal windows
select equal fingerprints, so only windows whose fingerprint was selected in several places are
compared with each other. Each then leads to the first place with the same lines; from there the
match is extended in both directions, and the later copy goes. Lines that a later copy relies on
stay, even where an earlier document has them within another passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemetrics.llm.filters import only_keys, possible_rows
from casemetrics.llm.hashing import BLANKS, LINE_ENDS, list_column, span_hashes, tokens
from casemetrics.workspace import cut_lineage

MIN_WORDS = 50

_DOC = "doc struct<doc_id: long, text_id: long>"


def windows(lines: np.ndarray, words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all windows, and the line that each selects: of its smallest hashes, the last."""
    total = np.concatenate([[0], np.cumsum(words)])
    ends = np.searchsorted(total, total[:-1] + min_words)
    starts = np.flatnonzero(ends < len(total))
    ends = ends[starts]
    if not len(starts):
        return starts, starts, starts
    order = np.lexsort((-np.arange(len(lines)), lines))
    rank = np.empty(len(lines) + 1, dtype=np.int64)
    rank[order], rank[-1] = np.arange(len(lines)), len(lines)
    edges = np.stack([starts, ends], axis=1).ravel()
    return starts, ends, order[np.minimum.reduceat(rank, edges)[::2]]


def _line_batches(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, starts, ends, selected, contents = [], [], [], [], []
            text = batch.column(1)
            for part, words in zip(tokens(text, LINE_ENDS), tokens(text, BLANKS)):
                n_words = np.searchsorted(words.starts, part.ends) - np.searchsorted(words.starts, part.starts)
                for low, high in zip(part.bounds[:-1], part.bounds[1:]):
                    lines.append(part.hashes[low:high])
                    at, until, least = windows(lines[-1], n_words[low:high], min_words)
                    starts.append(at)
                    ends.append(until)
                    selected.append(least)
                    contents.append(span_hashes(lines[-1], at, until))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    list_column([x.view(np.int64) for x in lines], pa.int64()),
                    list_column(starts, pa.int32()),
                    list_column(ends, pa.int32()),
                    list_column(selected, pa.int32()),
                    list_column([x.view(np.int64) for x in contents], pa.int64()),
                ],
                names=["doc", "lines", "start", "end", "selected", "content"],
            )

    return run


def extended(own: np.ndarray, other: np.ndarray, at: int, other_at: int, same: bool) -> tuple[int, int]:
    """The longest stretch of equal lines around two matching ones, as places in ``own``.

    Within one document (``same``) the copies don't grow into each other.
    """
    shift = other_at - at
    floor = max(0, -shift, other_at + 1 if same else 0)
    before = np.flatnonzero(own[floor:at] != other[floor + shift : other_at])
    low = floor + int(before[-1]) + 1 if len(before) else floor
    limit = min(len(own), len(other) - shift, low - shift if same else len(own))
    after = np.flatnonzero(own[at:limit] != other[other_at : limit + shift])
    return low, at + int(after[0]) if len(after) else limit


def _matched_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for i, matches in enumerate(batch.column("matches").to_pylist()):
            own = batch.column("lines")[i].values.to_numpy()
            other = batch.column("first_lines")[i].values.to_numpy()
            same = batch.column("doc")[i] == batch.column("first_doc")[i]
            gone, done = np.zeros(len(own), dtype=bool), {}
            for at, other_at in sorted((m["start"], m["first_start"]) for m in matches):
                if same or at >= done.get(other_at - at, 0):
                    low, high = extended(own, other, at, other_at, same)
                    gone[low:high] = True
                    done[other_at - at] = high
            found.append(np.flatnonzero(gone))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), batch.column("first_doc"), list_column(found, pa.int32())],
            names=["doc", "first_doc", "removed"],
        )


def _identified(docs: DataFrame) -> DataFrame:
    """(doc_id, text_id, text) of the rows with an id and a text; ``text_id`` tells texts under one id apart."""
    return docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(F.col("text").cast("string")).alias("text_id"),
        F.col("text").cast("string").alias("text"),
    )


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text_id, removed, first_doc_ids) for each text with a passage that stands earlier.

    A passage is a run of whole lines with at least ``min_words`` words; earlier means a smaller
    doc_id, or further up in the same text. ``removed`` numbers the lines to delete, counting
    from 0 and without empty ones; ``first_doc_ids`` lists the documents that keep the passages.
    After deletion, every stretch of just ``min_words`` words or more that was repeated still stands whole
    where it stood first. Parts of it may also stand elsewhere, where passages overlap. Letter case (A-Z)
    doesn't matter.

    Rows without an id or text take no part. Repeated rows of one document count as one; different
    texts under one id are documents of their own, in the order of ``text_id``, the text's 64-bit hash.
    """
    indexed = cut_lineage(
        _identified(docs)
        .select(F.struct("doc_id", "text_id").alias("doc"), "text")
        .mapInArrow(
            _line_batches(min_words),
            f"{_DOC}, lines array<long>, start array<int>, end array<int>, selected array<int>, content array<long>",
        )
        .dropDuplicates(["doc"])
    )
    fingerprints = indexed.select(F.explode(F.expr("transform(array_distinct(selected), i -> lines[i])")).alias("fingerprint"))
    shared = cut_lineage(fingerprints.groupBy("fingerprint").count().where("count > 1").select("fingerprint"))
    compared = (
        indexed.withColumn("fingerprint", F.expr("transform(selected, i -> lines[i])"))
        .select("doc", F.explode(F.arrays_zip("start", "end", "content", "fingerprint")).alias("window"))
        .select("doc", "window.*")
    )
    places = cut_lineage(only_keys(compared, "fingerprint", shared).drop("fingerprint"))
    first = cut_lineage(
        places.groupBy("content")
        .agg(F.min(F.struct("doc", "start", "end")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("content", F.col("first.doc").alias("first_doc"), F.col("first.start").alias("first_start"), F.col("first.end").alias("first_end"))
    )
    relied_on = first.groupBy(F.col("first_doc").alias("doc")).agg(
        F.array_distinct(F.flatten(F.collect_list(F.sequence("first_start", F.col("first_end") - 1)))).alias("relied_on")
    )
    matches = (
        places.join(first, "content")
        .where("doc > first_doc or start > first_start")
        .groupBy("doc", "first_doc")
        .agg(F.collect_list(F.struct("start", "first_start")).alias("matches"))
    )
    lines = indexed.select("doc", "lines")
    removed = (
        matches.join(lines.toDF("first_doc", "first_lines"), "first_doc")
        .join(lines, "doc")
        .mapInArrow(_matched_lines, f"{_DOC}, first_{_DOC}, removed array<int>")
        .groupBy("doc")
        .agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("removed")))).alias("removed"),
            F.array_sort(F.collect_set("first_doc.doc_id")).alias("first_doc_ids"),
        )
    )
    gone = F.when(F.col("relied_on").isNull(), F.col("removed")).otherwise(F.array_except("removed", "relied_on"))
    return removed.join(relied_on, "doc", "left").select("doc.*", gone.alias("removed"), "first_doc_ids").where("size(removed) > 0")


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, removed in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist()):
            gone, kept, nth = set(removed), [], -1
            for line in text.split("\n"):
                nth += bool(line)
                if not (line and nth in gone):
                    kept.append(line)
            texts.append("\n".join(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), batch.column("removed"), batch.column("first_doc_ids")],
            names=["doc_id", "text", "removed", "first_doc_ids"],
        )


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text, removed, first_doc_ids): the documents that lose lines, with what is left.

    Every other document stays as it is and isn't returned. See ``repeated_lines`` for the rules;
    repeated rows come out as often as they came in.
    """
    found = cut_lineage(repeated_lines(docs, min_words))
    return (
        possible_rows(_identified(docs), "doc_id", found.select("doc_id"))
        .join(found, ["doc_id", "text_id"])
        .mapInArrow(_without_lines, "doc_id long, text string, removed array<int>, first_doc_ids array<long>")
    )
