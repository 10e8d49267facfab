"""Language identification with unigram piece models.

Each language has a probability for every piece of a public tokenizer's vocabulary. A word's
probability is the sum over all ways to cut it into pieces, which a forward pass computes; a
text's is the product over its words. The models are fitted by expectation maximisation.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemetrics.llm.hashing import PUNCTUATION, Tokens, tokens

UNKNOWN = "und"
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Labelled documents that a language's model is fitted on, chosen by a hash of their ids.
SAMPLE = 200
ROUNDS = 4
#: A text in a known language has at most so many times the negative log probability a byte of labelled ones.
FOREIGN = 1.6
#: Deviations by which a text may miss that limit by chance, as a short one does.
CHANCE = 3

#: Words are worked through in blocks of about so many bytes; a longer word is a block of its own.
_BLOCK_BYTES = 1 << 18
#: Words whose scores a task remembers, so that frequent ones are scored once.
_REMEMBERED = 300_000
_BLANK = 32
_FACTOR = 0x9E3779B97F4A7C15


class Pieces(NamedTuple):
    """``size`` pieces; ``prefixes`` holds the sorted codes of all their beginnings, ``piece`` each one's number or -1."""

    size: int
    prefixes: np.ndarray
    piece: np.ndarray


@dataclass
class Model:
    """``log_p``: a row per piece and a column per language.

    ``usual`` has two rows: the log probability a byte of each language's labelled texts, and by how
    much a word's typically differs from it.
    """

    languages: list[str]
    pieces: Pieces
    log_p: np.ndarray
    usual: np.ndarray | None = None


class Lattice(NamedTuple):
    """All places of pieces in some words, by how far into its word each piece ends.

    A word of n bytes has n + 1 nodes, ``first`` to ``last``. Piece ``piece[i]`` leads from node
    ``start[i]`` to ``end[i]``; places ``steps[n]`` to ``steps[n + 1]`` end n + 1 bytes into their words.
    """

    first: np.ndarray
    last: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    steps: np.ndarray


def number_pieces(pieces: Iterable[bytes]) -> Pieces:
    """Number ``pieces`` in byte order."""
    ordered = sorted(set(pieces))
    codes: dict[int, int] = {}
    for number, piece in enumerate(ordered):
        code = 0
        for byte in piece:
            code = (code * _FACTOR + byte + 1) % 2**64
            codes.setdefault(code, -1)
        codes[code] = number
    prefixes = sorted(codes)
    return Pieces(len(ordered), np.array(prefixes, dtype=np.uint64), np.array([codes[c] for c in prefixes]))


def read_pieces(folder: str | None = None, name: str = VOCABULARY) -> Pieces:
    """All pieces of a tokenizer rank file, and every single byte.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}, or pass the folder")
    with open(os.path.join(folder, name), "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}
    return number_pieces(pieces | {bytes([b]) for b in range(256)})


def _lattice(part: Tokens, words: np.ndarray, pieces: Pieces) -> Lattice:
    """Find all pieces in ``words`` of ``part``, each with a blank before it, as the vocabulary has them."""
    lengths = part.ends[words] - part.starts[words] + 1
    begins = np.cumsum(lengths) - lengths
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(word))
    letters = part.data[np.maximum(part.starts[words][word] + place - begins[word] - 1, 0)].astype(np.uint64)
    letters[begins] = _BLANK
    room = (begins + lengths)[word] - place
    found, at, code, size = [], place, np.zeros(len(place), dtype=np.uint64), 0
    while len(at):
        code = code * np.uint64(_FACTOR) + letters[at + size] + np.uint64(1)
        size += 1
        nearest = np.minimum(np.searchsorted(pieces.prefixes, code), len(pieces.prefixes) - 1)
        known = pieces.prefixes[nearest] == code
        at, code, piece = at[known], code[known], pieces.piece[nearest[known]]
        found.append(np.stack([at, np.full(len(at), size), piece])[:, piece >= 0])
        longer = room[at] > size
        at, code = at[longer], code[longer]
    at, sizes, piece = np.concatenate(found, axis=1)
    depth = at + sizes - begins[word[at]]
    order = np.argsort(depth * (len(word) + 1) + at + sizes)
    start = (at + word[at])[order]
    first = begins + np.arange(len(words))
    steps = np.searchsorted(depth[order], np.arange(1, lengths.max() + 2))
    return Lattice(first, first + lengths, start, start + sizes[order], piece[order], steps)


def _forward(lattice: Lattice, log_p: np.ndarray) -> np.ndarray:
    """Log of the summed probability of all segmentations from its word's beginning to each node."""
    sums = np.full((lattice.last[-1] + 1, log_p.shape[1]), -np.inf)
    sums[lattice.first] = 0
    for low, high in zip(lattice.steps[:-1], lattice.steps[1:]):
        if low < high:
            end = lattice.end[low:high]
            runs = np.flatnonzero(np.diff(end, prepend=-1))
            sums[end[runs]] = np.logaddexp.reduceat(sums[lattice.start[low:high]] + log_p[lattice.piece[low:high]], runs)
    return sums


def _piece_counts(lattice: Lattice, log_p: np.ndarray, often: np.ndarray) -> np.ndarray:
    """How often each piece is expected in words that stand ``often`` times, over all segmentations."""
    sums = _forward(lattice, log_p)[:, 0]
    share = np.exp(sums[lattice.start] + log_p[lattice.piece, 0] - sums[lattice.end])
    passes = np.zeros(len(sums))
    passes[lattice.last] = often
    for low, high in zip(lattice.steps[-2::-1], lattice.steps[:0:-1]):
        share[low:high] *= passes[lattice.end[low:high]]
        passes[lattice.start[low:high]] += share[low:high]
    return np.bincount(lattice.piece, share, len(log_p))


def _blocks(part: Tokens, words: np.ndarray) -> Iterator[np.ndarray]:
    """Places in ``words`` in blocks of bounded size, shorter words first."""
    if not len(words):
        return
    lengths = part.ends[words] - part.starts[words] + 1
    order = np.argsort(lengths, kind="stable")
    block = np.cumsum(lengths[order]) // _BLOCK_BYTES
    yield from np.split(order, np.flatnonzero(np.diff(block)) + 1)


class WordScorer:
    """Log probabilities of words in each language of ``model``; the first words met are remembered."""

    def __init__(self, model: Model):
        self.model = model
        self.hashes = np.empty(0, dtype=np.uint64)
        self.scores = np.empty((0, len(model.languages)))

    def score(self, part: Tokens, words: np.ndarray) -> np.ndarray:
        """A row for each of ``words``, places in ``part`` in the order of their hashes."""
        hashes = part.hashes[words]
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(words), dtype=bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        found = np.empty((len(words), len(self.model.languages)))
        found[~new] = self.scores[at[~new]]
        unknown = np.flatnonzero(new)
        for which in _blocks(part, words[unknown]):
            lattice = _lattice(part, words[unknown[which]], self.model.pieces)
            found[unknown[which]] = _forward(lattice, self.model.log_p)[lattice.last]
        if len(self.hashes) < _REMEMBERED:
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.scores = np.insert(self.scores, at[new], found[new], axis=0)
        return found


def _scores(texts: pa.Array, scorer: WordScorer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log probability of each text in each language; how far its words are above the limit; their bytes and number.

    The last two are of words without digits. Each counts in the language that explains it best, as
    a text may be in several, and without ``model.usual`` the limit is 0.
    """
    model = scorer.model
    scores, above, sizes = np.zeros((len(texts), len(model.languages))), np.zeros((len(texts), 1)), np.zeros((len(texts), 2))
    limit = 0 if model.usual is None else FOREIGN * model.usual[0]
    for part in tokens(texts, PUNCTUATION):
        if not len(part.hashes):
            continue
        _, distinct, back = np.unique(part.hashes, return_index=True, return_inverse=True)
        words = scorer.score(part, distinct)
        digits = np.concatenate([[0], np.cumsum((part.data >= 48) & (part.data < 58))])
        lettered = (digits[part.ends] == digits[part.starts])[:, None]
        counts = np.column_stack([part.ends - part.starts + 1, np.ones(len(part.ends))])
        best = (words - counts[distinct, :1] * limit).max(axis=1, keepdims=True)[back]
        for found, values in ((scores, words[back]), (above, best * lettered), (sizes, counts * lettered)):
            sums = np.vstack([np.zeros(values.shape[1]), np.cumsum(values, axis=0)])
            found[part.low : part.high] = sums[part.bounds[1:]] - sums[part.bounds[:-1]]
    return scores, above[:, 0], sizes


def text_scores(texts: pa.Array, model: Model) -> np.ndarray:
    """Log probability of each text in each language; texts are expected in lower case."""
    return _scores(texts, WordScorer(model))[0]


def _usual(texts: pa.Array, model: Model) -> np.ndarray:
    """``Model.usual`` of a model's only language, from its labelled texts."""
    _, plain, sizes = _scores(texts, WordScorer(model))
    some = sizes[:, 1] > 0
    if not some.any():
        return np.zeros(2)
    plain, (size, count) = plain[some], sizes[some].T
    mean = plain.sum() / size.sum()
    return np.array([mean, np.median(np.abs(plain - mean * size) / np.sqrt(count))])


def _explained(above: np.ndarray, sizes: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """Whether the learned languages give each text about the probability of their labelled texts."""
    count = sizes[:, 1]
    return (count > 0) & (above >= -CHANCE * usual[1].max() * np.sqrt(count))


def fit_pieces(texts: pa.Array, pieces: Pieces, rounds: int = ROUNDS) -> np.ndarray:
    """Log probabilities of the pieces in one language, by expectation maximisation over all segmentations."""
    log_p = np.full((pieces.size, 1), -np.log(pieces.size))
    for _ in range(rounds):
        counts = np.full(pieces.size, 0.01)
        for part in tokens(texts, PUNCTUATION):
            _, distinct, often = np.unique(part.hashes, return_index=True, return_counts=True)
            for which in _blocks(part, distinct):
                counts += _piece_counts(_lattice(part, distinct[which], pieces), log_p, often[which])
        log_p = np.log(counts / counts.sum())[:, None]
    return log_p


def fit_language_model(labelled: DataFrame, pieces: Pieces, sample: int = SAMPLE) -> Model:
    """Fit one piece model per language on ``labelled`` (doc_id, text, lang).

    Each language is fitted in a task of its own, on the ``sample`` documents whose ids hash
    lowest. Rows without text or language are left out; a model without any language knows none.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.where("lang is not null and text is not null")
        .select("doc_id", "lang", F.row_number().over(order).alias("nth"))
        .where(F.col("nth") <= sample)
        .select("doc_id", F.col("lang").alias("_lang"))
    )
    texts = labelled.join(F.broadcast(chosen), "doc_id").select("_lang", F.lower("text").alias("text"))

    def fit(table: pa.Table) -> pa.Table:
        column = pa.concat_arrays([c.cast(pa.large_string()) for c in table["text"].chunks])
        log_p = fit_pieces(column, pieces)
        lang = table["_lang"][0].as_py()
        return pa.table({"lang": [lang], "log_p": [log_p[:, 0].tobytes()], "usual": [_usual(column, Model([lang], pieces, log_p)).tobytes()]})

    rows = texts.groupBy("_lang").applyInArrow(fit, "lang string, log_p binary, usual binary").orderBy("lang").collect()
    if not rows:
        return Model([], pieces, np.empty((pieces.size, 0)))
    log_p, usual = (np.stack([np.frombuffer(r[name]) for r in rows], axis=1) for name in ("log_p", "usual"))
    return Model([r.lang for r in rows], pieces, log_p, usual)


def identify_language(docs: DataFrame, model: Model, reject: bool = False) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``, from its whole text alone.

    ``score`` is the model's probability of the language given the text, all languages being as
    likely beforehand. A null text or one without a letter gets ``und`` and 0. Ties go to the
    language that sorts first. Repeated rows come out as often as they came in. A model that has
    learned no language gives ``und`` for all.

    The likeliest of the learned languages is told even for a text in another one. With ``reject``,
    texts whose words no learned language explains nearly as well as its labelled texts get ``und``
    and 0, too; a text in several learned languages doesn't.
    """
    if not model.languages:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.pieces, model.log_p, model.usual))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        scorer = WordScorer(model)
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            scores, above, sizes = _scores(batch.column("text"), scorer)
            lettered = np.asarray(pc.fill_null(batch.column("lettered"), False).to_numpy(zero_copy_only=False), bool)
            best = scores.argmax(axis=1) if len(scores) else np.empty(0, int)
            if reject:
                lettered = lettered & _explained(above, sizes, model.usual)
            share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(names[np.where(lettered, best, -1)], pa.string()),
                    pa.array(np.where(lettered, share, 0.0)),
                ],
                names=["doc_id", "lang_pred", "score"],
            )

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"), F.col("text").rlike(r"\p{L}").alias("lettered")
    ).mapInArrow(run, "doc_id long, lang_pred string, score double")
