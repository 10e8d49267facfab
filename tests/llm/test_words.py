"""Token counts, ranked search, spelling variants and page texts on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casemetrics.llm import best_scores, contamination, main_text, ranked_search, repeated_lines, spelling, token_counts
from tests.llm.test_operators import odd_texts, table, words

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
PIECES = ["'", "s", "t", "re", "ve", "ll", " ", "  ", "\n", "\t", "a", "B", "é", "1", "²", "!", " ", "​", "日", "\0", "😀", "<|endoftext|>", "<|", "'S"]


@pytest.fixture(scope="module")
def definition():
    return token_counts.read_definition()


def test_texts_are_cut_as_the_tokenizer_does(definition):
    splitter, pick = token_counts.Splitter(definition), random.Random(1)
    texts = ["".join(pick.choices(PIECES, k=pick.randint(0, 14))) for _ in range(5000)]
    found = [[] for _ in texts]
    cuts = splitter.cut(texts)
    for start, end, owner in zip(cuts.starts, cuts.ends, cuts.owner):
        found[owner].append(cuts.text[start:end])
    pre_tokenize = splitter.tokenizer.pre_tokenizer.pre_tokenize_str
    for text, parts in zip(texts, found):
        assert parts == [s[a:b] for s in text.split("<|endoftext|>") for _, (a, b) in pre_tokenize(s)]


@pytest.mark.parametrize("common", [10, 1_000_000])
def test_token_counts_equal_the_tokenizer(spark, definition, monkeypatch, common):
    monkeypatch.setattr(token_counts, "COMMON", common)
    pick, tokenizer = random.Random(2), Tokenizer.from_str(definition)
    texts = [None, "", " ", *["".join(pick.choices([*PIECES, *words(3, 40)], k=pick.randint(1, 300))) for _ in range(60)]]
    docs = table(spark, [(i // 2, text, None, None) for i, text in enumerate(texts)]).union(odd_texts(spark))
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    expected = sorted((i or -1, len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False))) for i, t in rows)
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, definition).collect()) == expected
    assert token_counts.count_tokens(table(spark, []), definition).count() == 0


@pytest.mark.parametrize("first", [30, 20_000])
def test_ranked_documents_equal_a_plain_search(spark, monkeypatch, first):
    monkeypatch.setattr(best_scores, "FIRST", first)
    pick, vocabulary = random.Random(3), words(4, 60)
    texts = [" ".join(pick.choices(vocabulary, k=pick.choice([1, 5, 40, 200]))).title() for _ in range(400)] + [None, "", "?!"] * 2
    texts += [texts[0]] * 30
    asked = [" ".join(pick.choices(vocabulary, k=n)) for n in (1, 3, 30)] + ["unknown", None, "", vocabulary[0] + " " + vocabulary[0]]
    docs = table(spark, [(i, t, None, None) for i, t in enumerate(texts)] + [(None, texts[0], None, None)])
    items = spark.createDataFrame([*enumerate(asked), (0, asked[0])], "item_id long, text string")

    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))

    found = [(i, terms(t)) for i, t in [*enumerate(texts), (None, texts[0])]]
    sizes = [c.total() for _, c in found]
    n, total, df = sum(map(bool, sizes)), sum(sizes), Counter(w for _, c in found for w in c)
    expected = []
    for item, text in enumerate(asked):
        scores = []
        for (doc, counts), size in zip(found, sizes):
            m = 75 + 25 * size * n // total
            score = sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 12 * m))
                for w, times in terms(text).items() if w in counts
            )
            if score and doc is not None:
                scores.append((-score, doc))
        expected += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:20], 1)]
    got = ranked_search.rank_documents(docs, items).collect()
    assert sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in got) == expected
    assert ranked_search.rank_documents(table(spark, []), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0


def test_variants_equal_all_pairs(spark):
    pick, counts = random.Random(6), {}
    for base in [*words(7, 25), "aaaa", "été", "a" * 3000]:
        counts[base] = pick.choice([5, 50, 500])
        for _ in range(6):
            at, letter = pick.randrange(len(base)), pick.choice("aébc")
            counts[pick.choice([base[:at] + base[at + 1 :], base[:at] + letter + base[at:], base[:at] + letter + base[at + 1 :]])] = pick.choice([1, 5, 9, 90])

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if a == b or len(b) - len(a) > 1:
            return False
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a[same + (len(a) == len(b)) :] == b[same + 1 :]

    forms = {}
    neighbours = {w: [v for v in counts if near(w, v)] for w in counts}
    for word, others in neighbours.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= 5 * counts[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    expected = {w: (n, len(neighbours[w]), forms.get(w), counts.get(forms.get(w)), root(w)) for w, n in counts.items()}
    rows = spark.createDataFrame([*counts.items(), (None, 7), ("nothing", None)], "word string, n long")
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.group_variants(rows).collect()} == expected
    assert len(forms) > 20 and spelling.group_variants(rows.limit(0)).count() == 0


def test_latin_words_are_counted_in_lower_case(spark):
    docs = table(spark, [(1, "École ÉCOLE-École 123 ecole", None, None), (2, None, None, None), (3, "École", None, None)])
    counted = spelling.count_words(spelling.latin_words(docs), letters=5, uses=1)
    assert {r.word: r.n for r in counted.collect()} == {"École": 4, "ecole": 1}


def test_a_phrase_that_all_share_brings_no_places(spark, monkeypatch):
    found, phrase = [], "which of the following is".split()
    leak_places = contamination.leak_places
    monkeypatch.setattr(contamination, "leak_places", lambda *a: found.append(leak_places(*a)) or found[-1])
    items = [phrase + words(i, 30) for i in range(40)]
    texts = [words(1000 + i, 50) + phrase + words(2000 + i, 20) for i in range(80)] + [items[3], words(999, 9) + items[5][:30]]
    docs = table(spark, [(i, " ".join(t), None, None) for i, t in enumerate(texts)])
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.benchmark_leaks(docs, benchmark).collect()} == {(80, 3), (81, 5)}
    assert found[0].select("doc_id", "item_id").distinct().count() == 2


STORY = " ".join(["The story goes on for many words."] * 8)
PAGES = {
    "a form around the page": (f"<form><nav>Home</nav><article><h1>T</h1><p>{STORY}</p></article></form>", ["T", STORY]),
    "a form without an article": (f"<form><h1>T</h1><p>{STORY}</p></form><form><p>Search</p></form>", ["T", STORY]),
    "a class that tells a state": (f'<article class="post comments-open"><p>{STORY}</p></article>', [STORY]),
    "a wrapper that has comments": (f'<div class="has-comments"><article><p>{STORY}</p></article><div class="comments"><p>Nice</p></div></div>', [STORY]),
    "an article on menus": (f'<div class="menu-page"><h1>Menu planning</h1><p>{STORY}</p></div><div class="menu"><p>Home</p></div>', ["Menu planning", STORY]),
    "related work": (f'<main><p>{STORY}</p><div class="related-work"><p>Others</p></div><div class="related-posts"><p>More</p></div></main>', [STORY, "Others"]),
    "a stray quote": ('<p class="a"">one</p>', ["one"]),
    "a teaser before the story": (f"<article><p>Read this.</p></article><div><p>{STORY}</p></div>", ["Read this.", STORY]),
}


@pytest.mark.parametrize("page", PAGES)
def test_whole_articles_are_kept(page):
    html, blocks = PAGES[page]
    assert main_text.read_page(html)[0] == blocks


def test_every_repeated_passage_stands_whole_somewhere(spark):
    pick, pool = random.Random(8), [" ".join(words(i, pick_size)) for i, pick_size in enumerate([10, 15, 20, 30] * 4)]
    texts = [[pool[9]] * 12]
    for _ in range(80):
        low = pick.randrange(12)
        texts.append(pick.choices(pool, k=pick.randrange(3)) + pool[low : low + pick.randint(2, 6)] + [" ".join(words(pick.random(), 12))])
    docs = table(spark, [(i, "\n".join(t), None, None) for i, t in enumerate(texts)])
    left = {r.doc_id: r.text.split("\n") for r in repeated_lines.without_repeated_lines(docs).collect()}

    def stretches(lines):
        for low in range(len(lines)):
            high = next((h for h in range(low, len(lines) + 1) if sum(len(x.split()) for x in lines[low:h]) >= 50), None)
            if high:
                yield tuple(lines[low:high])

    kept = {s for i, t in enumerate(texts) for s in stretches(left.get(i, t))}
    assert {s for t in texts for s in stretches(t)} - kept <= {s for s, n in Counter(s for t in texts for s in stretches(t)).items() if n == 1}
    assert left[0] == [pool[9]] * len(left[0]) and sum(len(x.split()) for x in left[0]) >= 50 > sum(len(x.split()) for x in left[0][1:])
    assert sum(len(t) for t in left.values()) < sum(len(texts[i]) for i in left) / 1.3


def test_equal_windows_select_equal_lines():
    pick = random.Random(11)
    for _ in range(300):
        n = pick.randint(0, 12)
        lines, sizes = [pick.randrange(6) for _ in range(n)], [pick.randint(0, 30) for _ in range(n)]
        expected = []
        for low in range(n):
            high = next((h for h in range(low, n + 1) if sum(sizes[low:h]) >= 50), None)
            if high:
                expected.append((low, high, min(range(low, high), key=lambda i: (lines[i], -i))))
        found = repeated_lines.windows(np.array(lines, dtype=np.uint64), np.array(sizes, dtype=np.int64), 50)
        assert list(zip(*(x.tolist() for x in found))) == expected


def test_texts_under_one_id_lose_their_own_lines_only(spark):
    one, two = " ".join(words(21, 60)), " ".join(words(22, 60))
    docs = table(spark, [(1, one, None, None), (2, f"a\n{one}", None, None), (2, f"b\nc\n{two}\n{one}", None, None), (2, f"a\n{one}", None, None)])
    found = [(r.doc_id, r.text, r.first_doc_ids) for r in repeated_lines.without_repeated_lines(docs).collect()]
    assert sorted(found) == [(2, "a", [1]), (2, "a", [1]), (2, f"b\nc\n{two}", [1])]


def test_long_texts_of_equal_lines_shrink_to_one_passage(spark):
    line = " ".join(words(23, 10))
    docs = table(spark, [(1, "\n".join([line] * 3000), None, None), (2, "\n".join([line] * 2000), None, None)])
    left = {r.doc_id: r.text.count(line) for r in repeated_lines.without_repeated_lines(docs).collect()}
    assert left == {1: 5, 2: 0}
