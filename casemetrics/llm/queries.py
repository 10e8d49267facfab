"""The operators applied with production parameters to the tables of one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemetrics.llm import (
    contamination,
    language,
    licenses,
    main_text,
    mixing,
    near_duplicates,
    ranked_search,
    repeated_lines,
    sharding,
    token_counts,
    urls,
    vector_search,
)

#: Words are what stands between blank characters.
WORD = r"[^\x20\x09-\x0D]+"

#: Host, path and verdict of the rules for pages.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet").select(*columns)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and notices in every document.

    The base columns tell of four well-known names; ``labels`` adds what notices say. ``score`` is
    1 for a whole notice, less for a changed one, half that for a mere name and 0 for neither.
    """
    found = licenses.find_licenses(_table(spark, tables_dir, "documents", "doc_id", "text"))
    names = F.filter("places", lambda p: p["mention"])
    sure = F.transform("places", lambda p: F.when(p["mention"], p["agreement"] / 2).otherwise(p["agreement"]))

    def joined(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.withColumn("names", names).select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.get("names", F.lit(0))["first"].alias("first_word"),
        F.try_element_at("names", F.lit(-1))["first"].alias("last_word"),
        joined(F.col("names")).alias("base_labels"),
        joined(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(sure), F.lit(0.0)).alias("score"),
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that lose passages of 50 words or more which stand earlier, with what is left."""
    return repeated_lines.without_repeated_lines(_table(spark, tables_dir, "documents", "doc_id", "text"))


def documents_with_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, exact or edited, and how much of them."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    return contamination.benchmark_leaks(docs, _table(spark, tables_dir, "benchmark", "item_id", "text"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of the fitting."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_language_model(docs.where(~held_out), language.read_pieces())
    return language.identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards with equal numbers of rows, equal texts together."""
    placed = sharding.shard_documents(_table(spark, tables_dir, "documents", "doc_id", "text"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, F.regexp_count("text", F.lit(WORD)))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    return near_duplicates.near_duplicate_groups(docs, width=3, percent=85)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best other vectors for every twentieth one, by inner product in steps of 1/64."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors = _table(spark, tables_dir, "embeddings", "vec_id", "embedding").where(finite).select("vec_id", scaled.alias("embedding"))
    return vector_search.top_matches(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    texts = main_text.main_text(_table(spark, tables_dir, "pages", "page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is blocked or allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_table(spark, tables_dir, "pages", "page_id", "url"), rules)


def document_tokens(spark: SparkSession, tables_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than ``limit`` tokens."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    counted = token_counts.count_tokens(docs, token_counts.read_definition())
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item's words best."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    return ranked_search.rank_documents(docs, _table(spark, tables_dir, "benchmark", "item_id", "text"), k=20)
