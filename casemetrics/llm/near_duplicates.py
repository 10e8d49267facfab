"""Near-duplicate documents by bottom-k sketches.

One hash function orders the shingles of each document, and the smallest ``sketch`` values are
its sketch. Inverted lists over combinations of retained values bring similar documents
together, and the sketch of a pair's union estimates its similarity. Documents that may be alike
form loose groups, within which links are confirmed on the full shingle sets.

Large groups are worked through in rounds. The first compares each document with few others, which
unites most of a group; only what is still apart is compared further, and tasks hand on links that
span what they have found, not all similar pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemetrics.llm.filters import only_keys
from casemetrics.llm.hashing import BLANKS, list_column, mix, shingles, tokens
from casemetrics.operators.components import components
from casemetrics.workspace import cut_lineage

SKETCH = 128
#: Inverted lists a document enters, and the retained values that name a list together.
LISTS, VALUES = 48, 5
#: Lists in which documents are compared with their neighbours at first.
FIRST_LISTS = 6
#: Estimated similarities this much below the wanted one still join a loose group.
SLACK = 0.3
#: Shingles and documents in a block; pairs of blocks are compared in one task.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 300_000, 1000
#: Lists with so many members are compared pair by pair, longer ones as a whole.
SHORT_LIST = 4
_ORDERS = np.random.default_rng(7).integers(0, 2**63, (LISTS, VALUES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for part in tokens(texts, BLANKS):
        for low, high in zip(part.bounds[:-1], part.bounds[1:]):
            values = np.sort(shingles(part.hashes[low:high], width))
            yield values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _list_names(sketches: np.ndarray) -> np.ndarray:
    """For each sketch, the names of its inverted lists."""
    names = np.zeros((len(sketches), LISTS), dtype=np.uint64)
    for i in range(LISTS):
        for j in range(VALUES):
            names[:, i] = mix(names[:, i] + (sketches * _ORDERS[i, j]).min(axis=1) + np.uint64(i + 1))
    return names


def _sketch_batches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, kept = [], [], [], []
            for values in _sets(batch.column(1), width):
                sizes.append(len(values))
                first.append(values.sum(dtype=np.uint64))
                second.append(mix(values).sum(dtype=np.uint64))
                kept.append((values[:SKETCH] >> np.uint64(33)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(first, np.uint64).view(np.int64)),
                    pa.array(np.array(second, np.uint64).view(np.int64)),
                    list_column(kept, pa.int32()),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "sketch"],
            )

    return run


def _list_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each list that a class enters."""
    for batch in batches:
        for low in range(0, len(batch), 1000):
            part = batch.slice(low, 1000)
            sketches = [np.resize(v.values.to_numpy(), SKETCH) for v in part.column("sketch")]
            names = _list_names(np.array(sketches).astype(np.uint64))
            rows = pa.array(np.repeat(np.arange(len(part)), LISTS))
            turn = np.tile(np.arange(LISTS, dtype=np.int8), len(part))
            yield pa.RecordBatch.from_arrays(
                [part.column("class").take(rows), part.column("n_shingles").take(rows), pa.array(names.view(np.int64).ravel()), pa.array(turn)],
                names=["class", "n_shingles", "list", "turn"],
            )


def _similar_sketches(limit: float):
    """Keep pairs whose similarity, estimated on the smallest values of their union, reaches ``limit``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), dtype=bool)
            (oa, a), (ob, b) = (
                (column.offsets.to_numpy(), column.values.to_numpy()) for column in map(batch.column, ("sketch_a", "sketch_b"))
            )
            for i in range(len(batch)):
                merged = np.sort(np.concatenate([a[oa[i] : oa[i + 1]], b[ob[i] : ob[i + 1]]]))
                again = merged[1:] == merged[:-1]
                union = np.delete(merged, np.flatnonzero(again))[:SKETCH]
                keep[i] = np.searchsorted(merged[1:][again], union[-1], "right") >= limit * len(union)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether each two of ``sets`` share at least ``percent`` of their union, as a matrix."""
    sizes = np.array([len(x) for x in sets], dtype=np.int64)
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, len(values), 4096):
        part = slice(*np.searchsorted(column, [low, low + 4096]))
        holds = np.zeros((len(sets), min(4096, len(values) - low)), dtype=np.float32)
        holds[row[part], column[part] - low] = 1
        shared += holds @ holds.T
    shared = shared.astype(np.int64)
    return 100 * shared >= percent * (sizes[:, None] + sizes - shared)


def _spanning_links(ids: np.ndarray, similar: np.ndarray) -> pa.Table:
    """Links (a, b) from each id to the smallest one that similar pairs lead to."""
    order = np.argsort(ids)
    ids, similar = ids[order], similar[np.ix_(order, order)]
    smallest = np.arange(len(ids))
    unseen = np.ones(len(ids), dtype=bool)
    for first in range(len(ids)):
        queue = [first] if unseen[first] else []
        unseen[first] = False
        while queue:
            found = np.flatnonzero(similar[queue.pop()] & unseen)
            unseen[found] = False
            smallest[found] = first
            queue.extend(found)
    joined = smallest < np.arange(len(ids))
    return pa.table({"a": ids[smallest[joined]], "b": ids[joined]})


def _text_links(width: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        sets = [x for chunk in table["text"].chunks for x in _sets(chunk, width)]
        return _spanning_links(table["class"].to_numpy(), similar_pairs(sets, percent))

    return run


def _sketch_links(limit: float):
    def run(table: pa.Table) -> pa.Table:
        sketches = [x.values.to_numpy() for x in table["sketch"]]
        return _spanning_links(table["class"].to_numpy(), similar_pairs(sketches, round(100 * limit)))

    return run


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Two documents are linked when their sets of distinct ``width``-word shingles share at least
    ``percent`` of their union. ``component_id`` is the smallest doc_id that links lead to, and
    ``kept`` marks that document. Reads the columns doc_id and text only.

    A text with fewer words is one shingle; one without words (or null) has an empty set, is
    linked with nothing and stays. Repeated rows of one document come out as often as they came
    in. A row without doc_id is in its copies' component, or has none.

    Documents with equal sets form one class at once, however many they are. Within the loose groups
    that inverted lists and sketches make of the classes, links are confirmed in full, block by
    block, so that large groups are spread over tasks and no link is lost to a cap.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = cut_lineage(
        texts.mapInArrow(
            _sketch_batches(width),
            "doc_id long, n_shingles long, set_a long, set_b long, sketch array<int>",
        )
    )
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = sketched.where("n_shingles > 0").groupBy(*same_set).agg(
        F.min("doc_id").alias("class"), F.first("sketch").alias("sketch")
    )
    classes = cut_lineage(classes.where("class is not null"))

    loose = _loose_groups(classes, percent / 100 - SLACK)
    found = components(_confirmed(loose, classes, texts, width, percent))
    groups = classes.join(found, F.col("class") == F.col("node"), "left").select(
        *same_set, F.coalesce("component", "class").alias("component")
    )
    component = F.coalesce("component", "doc_id")
    return sketched.join(groups, same_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def _loose_groups(classes: DataFrame, limit: float) -> DataFrame:
    """(node, component): classes joined by a chain of similarities estimated at ``limit`` or more."""
    by_list = Window.partitionBy("list").orderBy(F.xxhash64("class", "list"), "class")
    members = cut_lineage(
        classes.select("class", "n_shingles", "sketch")
        .mapInArrow(_list_batches, "class long, n_shingles long, list long, turn byte")
        .select("*", F.lag(F.struct("class", "n_shingles")).over(by_list).alias("before"), F.lead("class").over(by_list).alias("next"))
        .where("before is not null or next is not null")
        .drop("next")
    )
    neighbours = members.where((F.col("turn") < FIRST_LISTS) & F.col("before").isNotNull())
    alike = _alike(neighbours.selectExpr("class x", "n_shingles nx", "before.class y", "before.n_shingles ny"), classes, limit)
    loose = components(alike)

    placed = members.join(loose, F.col("class") == F.col("node"), "left").select(
        "list", "class", "n_shingles", F.coalesce("component", "class").alias("component")
    )
    apart = placed.groupBy("list").agg(
        F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low < high").select("list", "n")
    placed = cut_lineage(placed.join(apart, "list"))
    short = placed.where(F.col("n") <= SHORT_LIST)
    pairs = short.alias("p").join(short.alias("q"), F.expr("p.list = q.list and p.component < q.component"))
    more = _alike(pairs.selectExpr("p.class x", "p.n_shingles nx", "q.class y", "q.n_shingles ny"), classes, limit)

    blocks = F.ceil(F.col("n") / BLOCK_DOCUMENTS)
    long = placed.where(F.col("n") > SHORT_LIST).select("list", "class", blocks.alias("blocks"), _dealt(blocks, 0).alias("block"))
    tasks = _each_with_all(long, F.lit(0), F.col("blocks")).join(classes.select("class", "sketch"), "class")
    rest = cut_lineage(tasks.groupBy("list", "low", "high").applyInArrow(_sketch_links(limit), "a long, b long"))
    return cut_lineage(components(loose.selectExpr("node a", "component b").union(more).union(rest)))


def _dealt(blocks: Column, seed: int) -> Column:
    """A block for each class, at random."""
    return F.pmod(F.xxhash64("class", F.lit(seed)), blocks)


def _each_with_all(rows: DataFrame, first: Column, last: Column) -> DataFrame:
    """``rows`` once for every other ``block`` that theirs has to meet, as ``low`` and ``high``.

    All blocks of a group, numbered from 0 to before ``last``, meet each other, but those from ``first``
    on only meet the ones before it where ``first`` isn't 0.
    """
    until = F.when((first > 0) & (F.col("block") >= first), first).otherwise(last)
    met = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), until.cast("long") - 1)))
    return met.select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).drop("block", "other")


def _alike(pairs: DataFrame, classes: DataFrame, limit: float) -> DataFrame:
    """The pairs (x, y) whose similarity is estimated at ``limit`` or more, as (a, b)."""
    pairs = (
        pairs.where(f"least(nx, ny) >= {limit} * greatest(nx, ny)")
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )
    sketch = classes.select("class", "sketch")
    return cut_lineage(
        pairs.join(sketch.toDF("a", "sketch_a"), "a")
        .join(sketch.toDF("b", "sketch_b"), "b")
        .mapInArrow(_similar_sketches(limit), "a long, b long")
    )


def _blocks() -> Column:
    """How many blocks the rows of a group fill."""
    return F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCUMENTS))


def _confirmed(loose: DataFrame, classes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) within the loose groups (node, component), from comparing full sets.

    A group that fills one block is compared at once. A larger one is dealt into blocks twice, which
    joins most of its similar documents. Those still apart from its largest part then meet all others.
    """
    needed = cut_lineage(only_keys(texts.where("doc_id is not null"), "doc_id", loose.select("node")).toDF("class", "text").dropDuplicates(["class"]))
    sized = loose.join(classes.select("class", "n_shingles"), F.col("node") == F.col("class")).drop("node")
    groups = sized.join(sized.groupBy("component").agg(_blocks().alias("blocks")), "component")
    groups = cut_lineage(groups.select("component", "class", "n_shingles", "blocks"))

    def compared(tasks: DataFrame, keys: list[str]) -> DataFrame:
        return cut_lineage(tasks.select("class", *keys).join(needed, "class").groupBy(*keys).applyInArrow(_text_links(width, percent), "a long, b long"))

    links = compared(groups.withColumn("low", _dealt(F.col("blocks"), 1)), ["component", "low"])
    large = groups.where("blocks > 1")
    if large.isEmpty():
        return links
    links = links.union(compared(large.withColumn("low", _dealt(F.col("blocks"), 2)), ["component", "low"]))

    joined = components(links).toDF("class", "part")
    parts = large.join(joined, "class", "left").withColumn("part", F.coalesce("part", "class"))
    largest = parts.groupBy("component", "part").count().groupBy("component").agg(F.max_by("part", F.struct("count", "part")).alias("largest"))
    parts = cut_lineage(parts.join(largest, "component").select("component", "class", "n_shingles", (F.col("part") != F.col("largest")).alias("apart")))
    filled = parts.groupBy("component", "apart").agg(_blocks().alias("blocks"))
    sizes = filled.groupBy("component").agg(
        F.max(F.when(F.col("apart"), F.col("blocks"))).alias("first"), F.max(F.when(~F.col("apart"), F.col("blocks"))).alias("others")
    ).where("first is not null")
    block = F.when(F.col("apart"), _dealt(F.col("first"), 3)).otherwise(F.col("first") + _dealt(F.col("others"), 3))
    meeting = parts.join(sizes, "component").withColumn("block", block)
    return links.union(compared(_each_with_all(meeting, F.col("first"), F.col("first") + F.col("others")), ["component", "low", "high"]))
