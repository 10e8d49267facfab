"""The corpus pipeline on small made-up texts with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, shard string, size string"
STEMS = {"xx": ["sch", "ung", "ein", "keit"], "yy": ["eau", "oui", "tre", "que"]}


def prose(seed: int, lang: str, n: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(STEMS[lang], k=4)) for _ in range(n))


def documents(spark, texts: list[tuple]):
    """Documents with further columns whose names the stages use, too."""
    rows = [(i, text, lang, source, len(text or ""), "x", "y") for i, text, lang, source in texts]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture()
def corpus(spark, scratch):
    item = prose(999, "yy", 40)
    texts = [(i, prose(i, lang), lang, "ab"[i % 3 == 0]) for i, lang in enumerate(["xx", "yy"] * 20)]
    texts += [
        (100, prose(1, "yy"), None, None),  # a copy of document 1
        (101, f"{prose(101, 'yy')} {item}", None, "a"),
        (102, None, None, "a"), (103, "", "xx", None), (104, "12 %", None, "b"), (None, prose(104, "xx"), None, "a"),
        (105, prose(105, "xx"), None, None), (105, prose(105, "xx"), None, None),
        (106, prose(106, "xx", 20_000), None, "c"),
    ]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_pipeline_keeps_clean_documents(spark, corpus):
    found = corpus_pipeline.run(spark, corpus)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "size", "shard", "slot"]
    rows, texts = found.collect(), {}
    for r in spark.read.parquet(f"{corpus}/documents.parquet").collect():
        texts[r.doc_id] = r.text
    assert all(r.text == texts[r.doc_id] for r in rows)
    assert not {r.doc_id for r in rows} & {None, 100, 101, 102, 103, 104}
    counts = [sum(r.shard == s for r in rows) for s in range(corpus_pipeline.SHARDS)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)


def test_filters_drop_only_what_they_look_for(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")

    def ids(stage) -> list:
        found = stage(spark, docs, corpus)
        assert found.columns == docs.columns
        return sorted((r.doc_id for r in found.select("doc_id").collect()), key=str)

    given = sorted((r.doc_id for r in docs.collect()), key=str)
    assert ids(corpus_pipeline.known_language) == [i for i in given if i not in (None, 102, 103, 104)]
    assert ids(corpus_pipeline.one_of_each_group) == [i for i in given if i != 100]
    assert ids(corpus_pipeline.without_benchmark) == [i for i in given if i != 101]


def test_texts_in_unlearned_languages_go(spark):
    pick = random.Random(3)
    foreign = " ".join("".join(pick.choices(["wszy", "dzi", "prz", "owa"], k=4)) for _ in range(60))
    junk = " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(60))
    texts = [(i, prose(i, lang), lang, None) for i, lang in enumerate(["xx", "yy"] * 20)]
    texts += [(50, foreign, None, None), (51, junk, None, None), (52, prose(52, "xx"), None, None), (53, prose(53, "yy", 1), None, None), (54, f"{prose(54, 'xx', 9)} 4703443633947811", None, None)]
    texts += [(55, f"{prose(55, 'xx')} {prose(55, 'yy')}", None, None)]
    found = corpus_pipeline.known_language(spark, documents(spark, texts), "").collect()
    assert sorted(r.doc_id for r in found) == [*range(40), 52, 53, 54, 55]


def test_shards_take_every_row(spark):
    """Rows without an id or text, and two texts under one id, keep their own text."""
    texts = [(None, "a", None, None), (None, None, None, None), (1, "b", None, None), (1, "c", None, None), (1, "c", None, None), (2, "", None, None)]
    found = corpus_pipeline.in_shards(spark, documents(spark, texts), "").collect()
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == sorted(((i, t) for i, t, _, _ in texts), key=str)


def test_empty_tables(spark, scratch):
    documents(spark, []).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
