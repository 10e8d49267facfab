"""A bit filter of fixed size that tells which rows can't be in a set of 64-bit keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemetrics.llm.hashing import mix

#: 2 MB, however many keys there are; with very many, more rows pass and joins do the rest.
BITS = 1 << 24


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two filter positions of each key."""
    low = np.uint64(BITS - 1)
    return (keys & low).astype(np.int64), (mix(keys) & low).astype(np.int64)


def _place_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = np.concatenate(_places(batch.column(0).to_numpy().view(np.uint64)))
        yield pa.RecordBatch.from_arrays([pa.array(places)], names=["place"])


def key_filter(keys: DataFrame) -> Broadcast:
    """The filter of the only column of ``keys``, longs without nulls, for use in every task."""
    words = keys.mapInArrow(_place_batches, "place long").groupBy(F.shiftright("place", 6).alias("word"))
    found = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(BITS // 64, dtype="<i8")
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(bits.tobytes())


def may_hold(bits: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key can be in the filter; no key of the set is ever turned down."""
    table = np.frombuffer(bits, dtype=np.uint8)
    one, two = _places(keys)
    return ((table[one >> 3] >> (one & 7) & 1) & (table[two >> 3] >> (two & 7) & 1)).astype(bool)


def possible_rows(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``column``, a long without nulls, isn't in ``keys``; no shuffle."""
    shared, at = key_filter(keys), rows.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(shared.value, batch.column(at).to_numpy().view(np.uint64))))

    return rows.mapInArrow(run, rows.schema)


def only_keys(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``rows`` whose ``column``, a long without nulls, is in ``keys``; most others aren't shuffled."""
    return possible_rows(rows, column, keys).join(keys.toDF(column), column, "left_semi")
