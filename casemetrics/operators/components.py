"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemetrics.workspace import cut_lineage


#: Links that one task stores between rounds, about.
TASK_LINKS = 1_000_000


def components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node of ``edges``; a component is named by its smallest node.

    Alternates two steps until nothing changes: each node hands the smallest of its neighbours
    to its larger neighbours, then to its smaller ones. Every pair gives one pair at most, so their
    number never grows, and the number of rounds grows with the logarithm of the component size. Each
    round is written to the shared checkpoint folder, in as many parts as the number of links needs.
    """
    pairs = edges.select(F.greatest(left, right).alias("hi"), F.least(left, right).alias("lo")).where("hi > lo")
    pairs = cut_lineage(pairs.distinct())
    marks = [F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))]
    state, now = None, pairs.agg(*marks).first()
    while state != now:
        both = pairs.union(pairs.select("lo", "hi")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("m"))
        large = both.join(least, "node").where("near > node").select(F.col("near").alias("hi"), F.least("node", "m").alias("lo"))
        small = large.withColumn("m", F.min("lo").over(Window.partitionBy("hi")))
        moved = F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo"))
        linked = small.select(moved.alias("hi"), F.col("m").alias("lo")).distinct()
        pairs = cut_lineage(linked.coalesce(1 + now[0] // TASK_LINKS))
        state, now = now, pairs.agg(*marks).first()
    return pairs.select(F.explode(F.array("hi", "lo")).alias("node"), F.col("lo").alias("component")).distinct()
