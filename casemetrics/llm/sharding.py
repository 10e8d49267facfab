"""Shards of equal length that keep linked documents together.

Balanced label propagation: documents start evenly spread, and in each round those with links
ask for the shard where most of the neighbours they follow are. A shard takes in no more than its
quota, small groups first, so that a group too large for a shard parts no other; who finds no room
goes where there is some, next to its likes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemetrics.llm import graphs
from casemetrics.workspace import cut_lineage

ROUNDS = 3


def _quotas(total: int, shards: int) -> list[int]:
    return [total // shards + (i < total % shards) for i in range(shards)]


def _dealt(wishes: DataFrame, quotas: list[int]) -> DataFrame:
    """(node, shard): every shard gets its quota, first of those that wish for it.

    ``wishes`` has node, wish (a shard, or -1 for any), rank (lower ones are served first), followers
    (of the node's leader; nodes with fewer come first) and leader (nodes with the same one stay together).
    """
    placed = graphs.numbered(wishes, "wish", [F.col("rank"), F.col("followers"), F.col("leader"), F.col("node")], "nth")
    asked = {row["wish"]: row["n"] for row in wishes.groupBy("wish").agg(F.count("*").alias("n")).collect()}
    # Those left over take the free places in order: first those without a wish, then each shard's.
    over = [asked.get(shard, 0) - quota for shard, quota in enumerate(quotas)]
    free = [sum(max(0, -n) for n in over[:shard]) for shard in range(len(quotas))]
    starts = [asked.get(-1, 0) + sum(max(0, n) for n in over[:shard]) - quota for shard, quota in enumerate(quotas)]
    quota = F.element_at(F.array(*map(F.lit, quotas)), F.col("wish") + 1)
    start = F.element_at(F.array(*[F.lit(s).cast("long") for s in starts]), F.col("wish") + 1)
    left = F.when(F.col("wish") < 0, F.col("nth")).otherwise(F.col("nth") + start)
    spaces = F.array(*[F.lit(s).cast("long") for s in free])
    found = F.size(F.filter(spaces, lambda s: s <= F.col("left"))) - 1
    return (
        placed.withColumn("left", F.when((F.col("wish") < 0) | (F.col("nth") >= quota), left))
        .select("node", F.when(F.col("left").isNull(), F.col("wish")).otherwise(found).cast("int").alias("shard"))
    )


def propagate(nodes: DataFrame, links: DataFrame, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """(node, shard) for ``nodes`` (node: 0, 1, ... without gaps), with sizes at most one apart.

    ``links`` (a, b) are pairs of nodes. Of two linked nodes the larger follows the smaller, so
    that they don't trade places for ever. Without links, nodes stay where they start.
    """
    total = nodes.count()
    quotas = _quotas(total, shards)
    small, large = total // shards, total % shards
    edge = large * (small + 1)
    start = F.when(F.col("node") < edge, F.floor(F.col("node") / (small + 1))).otherwise(
        large + F.floor((F.col("node") - edge) / max(small, 1))
    )
    placed = cut_lineage(nodes.select("node", start.cast("int").alias("shard")))
    follows = cut_lineage(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).where("near < node").distinct()
    )
    followed = cut_lineage(follows.groupBy("near").agg(F.count("*").alias("followers")))
    for _ in range(rounds):
        votes = (
            follows.join(placed.toDF("near", "there").join(followed, "near"), "near")
            .groupBy("node", "there")
            .agg(F.count("*").alias("n"), F.min("near").alias("leader"), F.min("followers").alias("followers"))
        )
        choice = votes.groupBy("node").agg(
            F.max_by("there", F.struct("n", F.negative("there"))).alias("there"), F.min("leader").alias("leader"), F.min("followers").alias("followers")
        )
        wishes = (
            placed.join(choice, "node", "left")
            .join(followed.select(F.col("near").alias("node"), F.lit(True).alias("followed")), "node", "left")
            .select(
                "node",
                "shard",
                F.coalesce("there", F.when(F.col("followed"), F.col("shard")), F.lit(-1)).alias("wish"),
                F.when(F.col("there").isNull(), 0).otherwise(1).alias("rank"),
                F.coalesce("followers", F.lit(0)).alias("followers"),
                F.coalesce("leader", "node").alias("leader"),
            )
        )
        moves = wishes.where("wish >= 0 and wish <> shard").limit(1).count()
        if not moves:
            break
        placed = cut_lineage(_dealt(cut_lineage(wishes), quotas))
    return placed


def shard_documents(docs: DataFrame, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs`` (doc_id, text).

    Documents with equal texts are linked and share a shard, as far as it has room; the numbers of
    rows in two shards are at most one apart. ``size`` is the text's length in UTF-8 bytes plus 8
    for the id, and ``slot`` counts the rows of a shard from 0. A null text is an empty one.
    Repeated rows and null ids are documents of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("code"), F.lit(0).alias("_all")
    )
    rows = cut_lineage(graphs.numbered(rows, "_all", [F.xxhash64("doc_id"), F.col("doc_id"), F.col("code")], "node").drop("_all"))
    same = ["code", "text_crc32", "size"]
    first = rows.groupBy(*same).agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    links = rows.join(first, same).select("a", F.col("node").alias("b"))
    placed = rows.join(propagate(rows.select("node"), links, shards, rounds), "node")
    return graphs.numbered(placed, "shard", [F.col("node")], "slot").select("doc_id", "size", "text_crc32", "shard", "slot")
