"""Token counts of texts under a byte-level BPE tokenizer, without making the tokens.

Such a tokenizer first cuts a text into pre-tokens, mostly words with the blank before them, and
then merges the bytes of each one by itself. So the pieces of every distinct pre-token are counted
once, and a text's count is the sum over its pre-tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casemetrics.llm.hashing import mix, span_hashes
from casemetrics.workspace import cut_lineage, run_dir

TOKENIZER = "byte_bpe_50k.json"
#: The most used pre-tokens, at most so many, are looked up in every task; they take 12 bytes each.
COMMON = 1_000_000
#: Characters that are cut at once; a longer text forms a slice of its own.
SLICE = 2_000_000
#: Levels of use for each factor of e.
LEVELS = 8

LETTER, NUMBER, OTHER, BLANK, END, UNSEEN = range(6)
_CODES = 0x110000


class Cuts(NamedTuple):
    """Pre-tokens of some texts: ``text[start:end]`` belongs to text number ``owner``.

    ``specials`` has the number of special tokens in each text.
    """

    text: str
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    codes: np.ndarray
    specials: np.ndarray


class Splitter:
    """Cuts many texts at once as a tokenizer with the usual byte-level pattern does.

    Letters, numbers and other visible characters form runs that take a blank before them along;
    the last of several blanks stands apart from the rest, and ``'s``, ``'t``, ``'re``, ``'ve``,
    ``'m``, ``'ll`` and ``'d`` are cut off. Which characters are letters, numbers or blank is asked
    of the tokenizer itself.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        wanted = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        cutting = {key: (parts["pre_tokenizer"] or {}).get(key) for key in wanted}
        plain = all(not (t["single_word"] or t["lstrip"] or t["rstrip"]) for t in parts["added_tokens"])
        if cutting != wanted or parts["normalizer"] or not plain:
            raise ValueError("only tokenizers with the usual byte-level pattern and without a normalizer are supported")
        self.tokenizer = Tokenizer.from_str(definition)
        names = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, names))) if names else None
        self.kinds = np.full(_CODES, UNSEEN, dtype=np.uint8)
        self.values = mix(np.arange(1, _CODES + 1))

    def _kind(self, code: int) -> int:
        cut = self.tokenizer.pre_tokenizer.pre_tokenize_str
        beside = {LETTER: "a", NUMBER: "1", OTHER: "!"}
        return next((kind for kind, near in beside.items() if len(cut(near + chr(code) + near)) == 1), BLANK)

    def cut(self, texts: list[str]) -> Cuts:
        owner, specials = np.arange(len(texts)), np.zeros(len(texts), dtype=np.int64)
        if self.special and self.special.search("\0".join(texts)):
            pieces = [self.special.split(text) for text in texts]
            sizes = np.array([len(p) for p in pieces])
            owner, specials, texts = np.repeat(owner, sizes), sizes - 1, [part for p in pieces for part in p]
        text = "\0".join(texts) + "\0\0"
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        stops = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
        kind = self.kinds[codes]
        if (kind == UNSEEN).any():
            for code in np.unique(codes[kind == UNSEEN]).tolist():
                self.kinds[code] = self._kind(code)
            kind = self.kinds[codes]
        kind[stops] = kind[-1] = END

        begins = np.ones(len(codes), dtype=bool)
        begins[1:] = kind[1:] != kind[:-1]
        last_blank = (kind[:-1] == BLANK) & (kind[1:] < BLANK)
        begins[:-1] |= last_blank
        begins[1:][last_blank & (codes[:-1] == 32)] = False
        self._cut_endings(codes, kind, begins)
        begins[stops] = begins[-1] = True

        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(codes))
        real = kind[starts] != END
        starts, ends = starts[real], ends[real]
        hashes = span_hashes(self.values[codes], starts, ends)
        return Cuts(text, starts, ends, owner[np.searchsorted(stops, starts)], hashes, specials)

    @staticmethod
    def _cut_endings(codes: np.ndarray, kind: np.ndarray, begins: np.ndarray) -> None:
        at = np.flatnonzero((codes[:-2] == ord("'")) & begins[:-2] & (kind[1:-1] == LETTER))
        one, two = codes[at + 1], codes[at + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(at), dtype=bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        at, size = at[short | long], np.where(short, 2, 3)[short | long]
        begins[at + 1] = False
        begins[(at + size)[kind[at + size] == LETTER]] = True


@lru_cache(maxsize=2)
def _splitter(definition: str) -> Splitter:
    """One splitter for each Python worker."""
    return Splitter(definition)


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts a few megabytes at a time, with the place of each slice."""
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    low = 0
    while low < len(texts):
        so_far = sizes[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(sizes, so_far + SLICE, "right")))
        yield low, texts.slice(low, high - low).to_pylist()
        low = high


def _uses(definition: Broadcast):
    """Every slice's distinct pre-tokens and how often they occur there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = _splitter(definition.value)
        for batch in batches:
            for _, texts in _slices(batch.column("text")):
                cuts = splitter.cut(texts)
                _, first, uses = np.unique(cuts.codes, return_index=True, return_counts=True)
                spans = zip(cuts.starts[first].tolist(), cuts.ends[first].tolist())
                words = pa.array([cuts.text[a:b] for a, b in spans], pa.string())
                yield pa.RecordBatch.from_arrays([words, pa.array(uses)], names=["word", "uses"])

    return run


def _piece_counts(definition: Broadcast):
    """The number of pieces of each distinct pre-token, and the code it is looked up by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        splitter = _splitter(definition.value)
        for batch in batches:
            words = batch.column("word").to_pylist()
            counts = [len(found) for found in splitter.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            text = "".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
            values = splitter.values[np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)]
            codes = span_hashes(values, np.concatenate([[0], ends[:-1]]), ends) if words else np.empty(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("uses"), pa.array(codes.view(np.int64)), pa.array(counts, pa.int32())],
                names=["word", "uses", "code", "pieces"],
            )

    return run


def _sums(definition: Broadcast, common: Broadcast):
    """Each text's pieces of common pre-tokens, and its other pre-tokens as words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = _splitter(definition.value)
        known, pieces = common.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for low, texts in _slices(batch.column("text")):
                cuts = splitter.cut(texts)
                at = np.minimum(np.searchsorted(known, cuts.codes), len(known) - 1)
                found = known[at] == cuts.codes
                sums = cuts.specials + np.bincount(cuts.owner[found], pieces[at[found]], len(texts)).astype(np.int64)
                spans = zip(cuts.starts[~found].tolist(), cuts.ends[~found].tolist())
                edges = np.searchsorted(cuts.owner[~found], np.arange(len(texts) + 1)).astype(np.int32)
                rest = pa.ListArray.from_arrays(pa.array(edges), pa.array([cuts.text[a:b] for a, b in spans], pa.string()))
                part = batch.slice(low, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(texts))), part.column("doc_id"), part.column("n_bytes"), pa.array(sums), rest],
                    names=["row", "doc_id", "n_bytes", "sum", "rest"],
                )
                row += len(texts)

    return run


def _common(pieces: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codes, in order, and piece counts of the most used pre-tokens, COMMON of them at most."""
    level = F.floor(F.log("uses") * LEVELS)
    levels = pieces.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    total, least = 0, None
    for row in levels:
        total += row["count"]
        if total > COMMON:
            break
        least = row["level"]
    found = pieces.where(level >= least if least is not None else F.lit(False)).select("code", "pieces").toArrow()
    codes = found["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    # The last entry answers for codes beyond all others and for an empty table.
    codes = np.append(codes[order], np.uint64(2**64 - 1))
    return codes, np.append(found["pieces"].to_numpy()[order], 0)


def read_definition(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The text of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"no folder with {name}: pass one or set TOKENIZER_DIR")
    with open(os.path.join(folder, name), encoding="utf-8") as file:
        return file.read()


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs``, of which doc_id and text are read.

    ``n_tokens`` is what the tokenizer gives for the whole text without tokens added around it; the
    names of special tokens inside a text count as one token each, as is its default. A null text is
    an empty one. Repeated rows and rows without doc_id are counted like others.

    Most occurrences are of common pre-tokens, whose counts every task holds, in a table of fixed
    size. Only the rare ones are joined to their counts, so no join key has many rows.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    uses = texts.select("text").mapInArrow(_uses(shared), "word string, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))
    pieces = cut_lineage(uses.mapInArrow(_piece_counts(shared), "word string, uses long, code long, pieces int"))

    common = spark.sparkContext.broadcast(_common(pieces))
    path = f"{run_dir(spark, 'token_counts')}/documents"
    texts.mapInArrow(_sums(shared, common), "row long, doc_id long, n_bytes long, sum long, rest array<string>").write.parquet(path)
    summed = spark.read.parquet(path)
    rare = summed.select("row", F.explode("rest").alias("word")).join(pieces.select("word", "pieces"), "word")
    rare = rare.groupBy("row").agg(F.sum("pieces").alias("more"))
    return summed.join(rare, "row", "left").select(
        "doc_id", "n_bytes", (F.col("sum") + F.coalesce("more", F.lit(0))).alias("n_tokens")
    )
