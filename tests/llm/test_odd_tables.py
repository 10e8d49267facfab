"""Every query over text tables, on tables without rows and on made-up odd ones."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from casemetrics.llm import queries

# Tables with further columns whose names the operators use, too.
TABLES = {
    "documents": "doc_id long, text string, lang string, source string, size string, shard string, node long",
    "benchmark": "item_id long, text string, words string",
    "embeddings": "vec_id long, embedding array<float>, score string",
    "pages": "page_id long, url string, html string, host string, text long",
}
QUERIES = [
    queries.document_licenses, queries.documents_without_repeats, queries.documents_with_benchmark_items,
    queries.document_languages, queries.document_shards, queries.document_mix, queries.nearest_vectors,
    queries.page_texts, queries.near_duplicate_documents, queries.page_verdicts,
]
ITEM = "seven grey herons stood beside the frozen mill pond all morning"
LONG = " ".join("".join(random.Random(i).choices("abcdefgh", k=6)) for i in range(30_000))
TEXTS = [(1, None), (2, ""), (3, "... 12 %"), (4, "one"), (5, LONG), (6, LONG), (7, f"Well: {ITEM}!"), (7, f"Well: {ITEM}!"), (None, "one")]


def written(spark, folder: str, rows: dict[str, list]) -> str:
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    nan = float("nan")
    return written(
        spark,
        str(tmp_path_factory.mktemp("odd")),
        {
            "documents": [(i, text, "en" if text else None, None if i == 4 else "a", "x", "y", 1) for i, text in TEXTS],
            "benchmark": [(1, ITEM, "x"), (1, ITEM, "x"), (2, None, None), (3, "", None), (None, ITEM, None)],
            "embeddings": [(20, [1.0, 0.0], "x"), (21, [1.0, 0.5], "x"), (22, None, None), (23, [nan, 1.0], None), (24, [None, 1.0], None), (40, [0.0, -1.0], None)],
            "pages": [(1, None, None, None, 1), (2, "", "", None, 1), (3, "no address", "<p>", None, 1), (4, "HTTPS://A.Example.NET/en/x?y", "<article><p>A &amp;\n B</p></article>", None, 1)],
        },
    )


def test_empty_tables_give_no_rows(spark, tmp_path):
    folder = written(spark, str(tmp_path), {})
    for query in QUERIES:
        assert query(spark, folder).collect() == [], query.__name__


@pytest.mark.parametrize(
    "query", [queries.document_licenses, queries.document_languages, queries.document_shards, queries.document_mix, queries.near_duplicate_documents]
)
def test_every_row_has_a_result(spark, odd_tables, query):
    assert Counter(r.doc_id for r in query(spark, odd_tables).collect()) == Counter(i for i, _ in TEXTS)


def test_texts_without_words(spark, odd_tables):
    def of(query, *columns):
        return {r.doc_id: tuple(r[c] for c in columns) for r in query(spark, odd_tables).collect() if r.doc_id in (1, 2)}

    assert of(queries.document_licenses, "n_words", "first_word", "labels", "score") == dict.fromkeys((1, 2), (0, None, "", 0.0))
    assert of(queries.document_languages, "lang_pred") == dict.fromkeys((1, 2), ("und",))
    assert of(queries.document_shards, "size", "text_crc32") == dict.fromkeys((1, 2), (8, 0))
    assert of(queries.document_mix, "size", "taken") == dict.fromkeys((1, 2), (0, 0))
    assert of(queries.near_duplicate_documents, "n_shingles", "kept") == dict.fromkeys((1, 2), (0, True))


def test_copies_and_benchmark_items(spark, odd_tables):
    groups = {r.doc_id: r.component_id for r in queries.near_duplicate_documents(spark, odd_tables).collect()}
    assert (groups[5], groups[6], groups[7]) == (5, 5, 7)
    leaks = queries.documents_with_benchmark_items(spark, odd_tables).collect()
    assert [(r.doc_id, r.item_id, r.score) for r in leaks] == [(7, 1, 1.0)]
    assert {r.doc_id for r in queries.documents_without_repeats(spark, odd_tables).collect()} == {6}


def test_vectors_and_pages(spark, odd_tables):
    found = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in queries.nearest_vectors(spark, odd_tables).collect())
    assert found == [(20, 1, 21, 4096), (20, 2, 40, 0), (40, 1, 20, 0), (40, 2, 21, -2048)]
    texts = {r.page_id: (r.text, r.n_chars) for r in queries.page_texts(spark, odd_tables).collect()}
    assert texts == {1: ("", 0), 2: ("", 0), 3: ("", 0), 4: ("A & B", 5)}
    judged = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.page_verdicts(spark, odd_tables).collect()}
    assert judged[4] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert all(judged[i][:3] == ("", "", None) for i in (1, 2, 3))
