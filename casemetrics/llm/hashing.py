"""Word, line and shingle hashes of whole Arrow text columns, computed with numpy.

A text column is worked through in slices of about a megabyte, so memory does not depend on the
batch size; a single longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_SEED = np.random.default_rng(20_240_601)
_BYTE_VALUES = _SEED.integers(1, 2**63, 256, dtype=np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _separators(members: set[int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


#: Blank characters: what stands between two of them is a word.
BLANKS = _separators({32, *range(9, 14)})
#: Everything in ASCII but letters and digits.
PUNCTUATION = _separators({i for i in range(128) if not chr(i).isalnum()})
#: Line ends.
LINE_ENDS = _separators({10})


class Tokens(NamedTuple):
    """Tokens of texts ``low`` to ``high`` (exclusive) of a column.

    ``hashes``, ``starts`` and ``ends`` (byte positions in the slice) have one entry per token;
    text ``low + i`` owns tokens ``bounds[i]`` to ``bounds[i + 1]``.
    """

    low: int
    high: int
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each span, from one pass of prefix sums."""
    powers = np.full(len(values) + 1, _FACTOR, dtype=np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    powers[1:] = _INVERSE
    np.multiply.accumulate(powers, out=powers)
    return mix((sums[ends] - sums[starts]) * powers[starts])


def tokens(texts: pa.Array, separators: np.ndarray, lower: bool = True) -> Iterator[Tokens]:
    """Hash every token of every text; a null text is an empty one. ``lower`` folds A-Z."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES, "right")) - 1)
        data = whole[offsets[low] : offsets[high]]
        data = _LOWER[data] if lower else data
        edges = offsets[low : high + 1] - offsets[low]
        inside = ~separators[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        begins, stops = edges[:-1][edges[:-1] < edges[1:]], edges[1:][edges[:-1] < edges[1:]] - 1
        first[begins] = inside[begins]
        last[stops] = inside[stops]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        hashes = span_hashes(_BYTE_VALUES[data], starts, ends)
        yield Tokens(low, high, hashes, starts, ends, np.searchsorted(starts, edges), data)
        low = high


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` tokens; a shorter sequence is one shingle as a whole."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    starts = np.arange(len(hashes) - width + 1)
    return span_hashes(hashes, starts, starts + width)


def list_column(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column with one numpy array per row."""
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))
