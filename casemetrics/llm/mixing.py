"""Mixing of sources to target weights by entropy balancing.

Each document gets a rate at which the mix takes it. Of all rates with which every source gives
its target number of words, those nearest to 1 are chosen (in relative entropy), which makes
them exponentials of one multiplier per source; Newton steps on the convex dual find the
multipliers. The rates are then rounded to whole copies, long documents first, so that shorter
ones make up for what rounding the longer ones has added or left out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemetrics.llm import graphs
from casemetrics.workspace import cut_lineage

#: Weights of the sources in the order of their names, over and over.
WEIGHTS = (5, 2, 1)
#: A source gives at most this many times its size, and a document at most so many copies.
MOST_COPIES = 3
_STEPS = 60
_PRECISION = 1e-6
#: In each rounding pass, documents this many times shorter than the longest are dealt anew.
_PASSES = (1, 8, 64, 512)


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add source_id and target to ``sources`` (source, source_size).

    Sources are weighted in the order of their names, null last. All targets add up to the size of
    all sources; none is above MOST_COPIES times its source's size, and what a source can't give is
    shared among the others by weight.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    sources = sources.withColumn("source_id", F.row_number().over(by_name))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("source_id") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = cut_lineage(sources.withColumn("weight", weight).withColumn("most", MOST_COPIES * F.col("source_size")))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:
        capped = F.col("most") <= F.col("weight") * share
        now = sources.agg(
            F.count_if(capped), F.coalesce(F.sum(F.when(capped, F.col("most"))), F.lit(0)), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        if now[0] == full or not now[2]:
            break
        full, share = now[0], (total - now[1]) / now[2]
    return sources.select(
        "source", "source_id", "source_size", F.least(F.col("most"), F.col("weight") * share).cast("double").alias("target")
    )


def _rates(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the rate of each size to ``sizes`` (source_id, size, n) by Newton steps per source."""
    mean = F.sum(F.col("size") * F.col("n")) / F.sum("n")
    facts = sizes.groupBy("source_id").agg(mean.alias("mean")).join(sources, "source_id").where("source_size > 0")
    ratio = F.log(F.col("target") / F.col("source_size"))
    widest = F.col("mean") + 1
    state = cut_lineage(
        facts.select(
            "source_id",
            "mean",
            "target",
            (F.least(ratio, F.lit(0.0)) * widest - 1).alias("low"),
            (F.lit(math.log(MOST_COPIES)) * widest + 1).alias("high"),
            (2 * ratio).alias("tilt"),
        )
    )
    # A document counts as many words as it has and a mean document's on top, so that long
    # documents aren't alone in bearing the tilt.
    pull = F.col("size") / (F.col("size") + F.col("mean"))
    rate = F.least(F.exp(F.col("tilt") * pull), F.lit(float(MOST_COPIES)))
    for _ in range(_STEPS):
        words = F.col("n") * F.col("size") * rate
        sums = (
            sizes.join(state, "source_id")
            .groupBy("source_id")
            .agg(F.sum(words).alias("words"), F.sum(F.when(rate < MOST_COPIES, words * pull).otherwise(0.0)).alias("slope"))
        )
        off = F.col("words") - F.col("target")
        low, high = F.when(off < 0, F.col("tilt")).otherwise(F.col("low")), F.when(off > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - off / F.nullif("slope", F.lit(0.0))
        near = F.abs(off) <= _PRECISION * F.col("target")
        state = cut_lineage(
            state.join(sums, "source_id").select(
                "source_id", "mean", "target", low.alias("low"), high.alias("high"), near.alias("near"),
                F.when(near, F.col("tilt")).when((step > low) & (step < high), step).otherwise((low + high) / 2).alias("tilt"),
            )
        )
        if not state.where("not near").limit(1).count():
            break
    return sizes.join(state.select("source_id", "mean", "tilt", "target"), "source_id").select(
        "source_id", "size", "n", "target", rate.alias("rate")
    )


def _rounded(rates: DataFrame) -> DataFrame:
    """Add ``copies``, the whole number of copies that all documents of a size give together."""
    source = Window.partitionBy("source_id")
    longest_first = source.orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, 0)
    words = F.col("size") * F.col("n")
    rates = rates.withColumn("longest", F.max("size").over(source)).withColumn("copies", F.lit(0).cast("long"))
    for factor in _PASSES:
        short = F.col("size") * factor <= F.col("longest")
        missing = F.col("target") - F.sum(F.when(short, 0).otherwise(F.col("copies") * F.col("size"))).over(source)
        planned = F.sum(F.when(short, words * F.col("rate")).otherwise(0.0)).over(source)
        rates = rates.withColumn("change", F.greatest(missing, F.lit(0.0)) / F.nullif(planned, F.lit(0.0)))
        fitted = F.when(short, F.least(F.col("rate") * F.coalesce("change", F.lit(1.0)), F.lit(float(MOST_COPIES)))).otherwise(0.0)
        rates = rates.withColumn("rate", F.when(short, fitted).otherwise(F.col("rate")))
        rates = rates.withColumn("so_far", F.sum(F.when(short, F.col("n") * F.col("rate")).otherwise(0.0)).over(longest_first))
        before = F.col("so_far") - F.col("n") * F.col("rate")
        dealt = (F.floor(F.col("so_far") + 0.5 + 1e-9) - F.floor(before + 0.5 + 1e-9)).cast("long")
        rates = rates.withColumn("copies", F.when(short, F.least(dealt, MOST_COPIES * F.col("n"))).otherwise(F.col("copies")))
    return rates.select("source_id", "size", "n", "copies")


def mix_sources(docs: DataFrame, size: Column, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(doc_id, size, source_size, target, copies) for every row of ``docs``.

    ``docs`` has doc_id and source, and what ``size`` needs: a whole number, 0 or more, for each
    row (null counts as 0). The copies of a source's documents add up to about its target. A
    document of size 0 is taken once; null is a source like any other. Repeated rows are documents
    of their own. The same input gives the same copies.
    """
    sized = cut_lineage(docs.select("doc_id", "source", F.coalesce(size, F.lit(0)).cast("long").alias("size")))
    sources = cut_lineage(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights))
    named = sized.withColumnRenamed("source", "_source").join(sources, F.col("_source").eqNullSafe(F.col("source"))).drop("_source", "source")
    sizes = cut_lineage(named.where("size > 0").groupBy("source_id", "size").agg(F.count("*").alias("n")))
    copies = cut_lineage(_rounded(_rates(sizes, sources)))

    bins = named.withColumn("bin", F.concat_ws(" ", "source_id", "size"))
    dealt = graphs.numbered(bins, "bin", [F.xxhash64("doc_id"), F.col("doc_id")], "nth").join(copies, ["source_id", "size"], "left")
    share = F.floor((F.col("nth") + 1) * F.col("copies") / F.col("n")) - F.floor(F.col("nth") * F.col("copies") / F.col("n"))
    return dealt.select("doc_id", "size", "source_size", "target", F.coalesce(share, F.lit(1)).cast("int").alias("copies"))
