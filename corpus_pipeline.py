"""From raw documents to training shards, one operator after the other.

Every stage works on what the one before has kept and hands on the columns of ``documents``; the
last adds each row's shard and place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemetrics.llm import contamination, language, mixing, near_duplicates, sharding
from casemetrics.llm.queries import WORD
from casemetrics.workspace import run_dir

SHARDS = 24


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; others, empty texts and rows without an id go."""
    model = language.fit_language_model(docs.select("doc_id", "text", "lang"), language.read_pieces())
    known = language.identify_language(docs, model, reject=True).where(F.col("lang_pred") != language.UNKNOWN)
    return docs.join(known.select("doc_id").distinct(), "doc_id", "left_semi")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles; its repeated rows stay."""
    copies = near_duplicates.near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = contamination.benchmark_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many copies of each document as its source's share of the words asks for.

    Rows with the same id, or without one, count as one document each time and get equally many copies.
    """
    mixed = mixing.mix_sources(docs, F.regexp_count("text", F.lit(WORD)))
    copies = mixed.groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    return (
        docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*docs.columns)
    )


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All rows with their shard and place there; copies of a text share a shard.

    Columns of ``docs`` named shard or slot are replaced.
    """
    code = F.crc32(F.coalesce("text", F.lit("")))
    placed = sharding.shard_documents(docs, SHARDS).select(F.col("doc_id").alias("_id"), F.col("text_crc32").alias("_code"), "shard", "slot")
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    texts = docs.select(*kept, code.alias("_text")).dropDuplicates(["doc_id", "_text"])
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_code"))
    return texts.join(placed, same).select(*kept, "shard", "slot")


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed_sources),
    ("sharding", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
