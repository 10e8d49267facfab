"""Groups of spelling variants: words that differ by one inserted, deleted or replaced letter.

Every beginning of a word is a node of a trie, and every ending one of a trie of reversed words. A
node's number follows from its parent's number and the letter between them, so all tasks number
nodes alike and no trie has to be built in one place. Two words that differ in one letter share the
node before it and the one after it: words that skip a position meet on that pair of numbers, and a
word that lacks a letter has the pair without skipping.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemetrics.llm.hashing import mix, span_hashes
from casemetrics.workspace import cut_lineage

#: A word's form is used at least so many times as often.
TIMES = 5
#: Words with fewer letters or occurrences are not grouped.
LETTERS, USES = 6, 5
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def latin_words(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of Latin letters in the texts, with A-Z in lower case."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z\u00C0-\u00FF]+"), F.lit(0))).alias("run"))
    plain = F.col("run").rlike("^[A-Za-z]+$")
    return runs.select("doc_id", F.when(plain, F.lower("run")).otherwise(F.translate("run", _UPPER, _UPPER.lower())).alias("word"))


def count_words(words: DataFrame, letters: int = LETTERS, uses: int = USES) -> DataFrame:
    """(word, n): the distinct values of ``word`` with enough letters and occurrences."""
    long_enough = words.where(F.char_length("word") >= letters)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= uses)


def _node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (node before, node after) of every word, around each letter and between letters.

    Of equal letters in a row only the first is marked as one to leave out, as leaving out any of
    them gives the same word.
    """
    for batch in batches:
        words = batch.column("word").to_pylist()
        letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        values = mix(letters + np.uint64(1))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        begins = ends - sizes

        word = np.repeat(np.arange(len(words)), sizes)
        at = np.arange(len(letters))
        leave_out = np.ones(len(letters), dtype=bool)
        leave_out[1:] = (letters[1:] != letters[:-1]) | (at[1:] == begins[word[1:]])
        gap_word = np.repeat(np.arange(len(words)), sizes + 1)
        gap = np.arange(len(gap_word)) - gap_word  # one more place than letters in each word

        owner = np.concatenate([word, gap_word])
        before = span_hashes(values, begins[owner], np.concatenate([at, gap]))
        after = span_hashes(values, np.concatenate([at + 1, gap]), ends[owner])
        kind = np.concatenate([np.where(leave_out, 1, 2), np.zeros(len(gap), np.int64)])
        numbers = [pa.array(before.view(np.int64)), pa.array(after.view(np.int64)), pa.array(kind.astype(np.int8))]
        yield pa.RecordBatch.from_arrays([*numbers, batch.column("id").take(pa.array(owner))], names=["before", "after", "kind", "id"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two of ``words`` that differ by exactly one letter, both ways round.

    ``words`` has distinct word, a string without nulls, and n. The words that meet on a pair of nodes
    differ in the one letter between them, so there are never more of them than letters.
    """
    words = words.select("word", "n", F.xxhash64("word").alias("id"))
    pairs = words.mapInArrow(_node_pairs, "before long, after long, kind byte, id long")
    met = pairs.groupBy("before", "after").agg(F.collect_list(F.struct("kind", "id")).alias("met")).where("size(met) > 1")
    both = met.select(F.explode("met").alias("a"), "met").select("a", F.explode("met").alias("b"))
    replaced = "a.kind > 0 and b.kind > 0 and a.id != b.id"
    left_out = "least(a.kind, b.kind) = 0 and greatest(a.kind, b.kind) = 1"
    both = both.where(f"({replaced}) or ({left_out})").select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    # The distance turns away what only numbers that happen to be equal have brought together.
    return (
        both.join(words.select(F.col("id").alias("a"), "word"), "a")
        .join(words.select(F.col("id").alias("b"), F.col("word").alias("near"), F.col("n").alias("near_n")), "b")
        .where(F.levenshtein("word", "near", 1) == 1)
        .select("word", "near", "near_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form: what following the forms from each leads to.

    A form is used more often than its word, so there are no circles, and every round doubles the
    steps taken.
    """
    steps = cut_lineage(forms.select("word", F.col("form").alias("root")))
    moving = True
    while moving:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = cut_lineage(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        moving = not longer.where("next is not null").isEmpty()
        steps = longer.drop("next")
    return steps


def group_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every row of ``words``, of which word and n are read.

    ``n_near`` counts the words that differ by exactly one inserted, deleted or replaced letter.
    ``form`` is the one of them used most often, the first in code-point order if several are, where
    that is at least ``times`` (more than 1) as often as the word itself. ``root`` is where the forms
    end. Words are distinct; a row without word or n takes no part.
    """
    words = cut_lineage(words.select(F.col("word").cast("string").alias("word"), F.col("n").cast("long").alias("n")).dropna())
    best = F.min(F.struct(F.negative("near_n").alias("rarer"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left").withColumn("best_n", F.negative("best.rarer"))
    usual = F.col("best_n") >= times * F.col("n")
    found = cut_lineage(
        joined.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("best.near")).alias("form"),
            F.when(usual, F.col("best_n")).alias("form_n"),
        )
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
