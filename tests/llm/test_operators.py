"""Text operators on small tables with odd rows, against plain versions of the same rules.

All texts, licence lines, addresses and pages here are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from casemetrics.llm import (
    contamination,
    graphs,
    language,
    licenses,
    main_text,
    mixing,
    near_duplicates,
    repeated_lines,
    sharding,
    urls,
    vector_search,
)
from casemetrics.operators.components import components

DOCS = "doc_id long, text string, lang string, source string, hi string, component string, node long"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randint(2, 8))) for _ in range(n)]


def table(spark, rows):
    """Documents with further columns whose names operators use, too."""
    rows = [(i, text, lang, source, "x", "y", 7) for i, text, lang, source in rows]
    return spark.createDataFrame(rows, DOCS)


def odd_texts(spark):
    long = " ".join(words(1, 30_000))
    return table(
        spark,
        [(1, None, None, None), (2, "", "en", None), (3, "...", None, "a"), (4, "one", "en", "a"), (5, long, "en", "b"), (6, long, "en", "b"), (6, long, "en", "b"), (None, "one", None, "a")],
    )


def plain_components(sets: dict[int, frozenset], percent: int) -> dict[int, int]:
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = top(a), top(b)
            parent[max(x, y)] = min(x, y)
    return {i: top(i) for i in sets}


def test_components_match_union_find(spark):
    pick = random.Random(5)
    edges = [(pick.randrange(300), pick.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(500, 560)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    linked = {i: frozenset([i]) for e in edges if e[0] != e[1] for i in e}
    parent = {i: i for i in linked}
    for _ in range(len(linked)):
        changed = False
        for a, b in edges:
            if a != b and parent[a] != parent[b]:
                parent[a] = parent[b] = min(parent[a], parent[b])
                changed = True
        if not changed:
            break
    assert {r.node: r.component for r in found} == parent


def test_numbered_has_no_gaps(spark):
    rows = spark.range(500).select((F.col("id") % 3).alias("g"), "id")
    found = graphs.numbered(rows, "g", [F.desc("id")], "nth").collect()
    assert sorted((r.g, r.nth) for r in found) == sorted((i % 3, i // 3) for i in range(500))
    assert {r.nth for r in found if r.id >= 497} == {0}


def test_near_duplicates_match_all_pairs(spark):
    pick = random.Random(11)
    texts = []
    for group in range(12):
        base = words(group, pick.choice([4, 60, 300]))
        for copy in range(pick.choice([1, 2, 25])):
            text = list(base)
            for _ in range(int(len(text) * pick.choice([0, 0.01, 0.03, 0.05]))):
                text[pick.randrange(len(text))] = "changed" + str(pick.random())
            texts.append(" ".join(text))
    docs = table(spark, [(i, t.upper() if i % 2 else t, None, None) for i, t in enumerate(texts)])
    sets = {i: frozenset(zip(*[t.split()[k:] for k in range(3)])) for i, t in enumerate(texts)}
    found = near_duplicates.near_duplicate_groups(docs, width=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == plain_components(sets, 85)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_of_odd_rows(spark):
    found = near_duplicates.near_duplicate_groups(odd_texts(spark)).collect()
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in found)
    assert got == [
        (0, 1, 4, True), (1, 0, 1, True), (2, 0, 2, True), (3, 1, 3, True), (4, 1, 4, True),
        (5, 29_996, 5, True), (6, 29_996, 5, False), (6, 29_996, 5, False),
    ]  # the row without an id is a copy of document 4
    assert near_duplicates.near_duplicate_groups(table(spark, [])).count() == 0


def test_similar_sets_of_a_block():
    import numpy as np

    pick = random.Random(3)
    sets = [np.array(sorted(pick.sample(range(9000), 5000)), dtype=np.uint64) for _ in range(6)]
    sets.append(np.append(sets[0][:-100], np.arange(10_000, 10_100, dtype=np.uint64)))
    found = near_duplicates.similar_pairs(sets, 90)
    for i, j in itertools.product(range(7), repeat=2):
        a, b = set(sets[i].tolist()), set(sets[j].tolist())
        assert found[i, j] == (100 * len(a & b) >= 90 * len(a | b))


def test_leaks_exact_edited_and_clean(spark):
    item, other = words(1, 40), words(2, 12)
    edited = [w if i % 8 else "new" for i, w in enumerate(item)]
    docs = table(
        spark,
        [(1, " ".join(words(3, 90) + item + words(4, 50)), None, None), (2, " ".join(words(5, 20) + edited), None, None), (3, " ".join(words(6, 400) + item[:6]), None, None),
         (4, " ".join(w.upper() + "," for w in other), None, None), (5, None, None, None), (6, "", None, None), (None, " ".join(item), None, None)],
    )
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, None), (10, "two words"), (None, "a b c d")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (round(r.score, 2), r.end_word) for r in contamination.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(1, 7): (1.0, 130), (2, 7): (0.78, 60), (4, 8): (1.0, 12)}
    assert contamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0
    assert contamination.benchmark_leaks(table(spark, []), benchmark).count() == 0


def test_edited_leaks_are_found_beside_exact_ones(spark):
    item = words(1, 30)
    fifths = [w if i % 5 else "new" for i, w in enumerate(item)]
    docs = table(spark, [(1, " ".join(item), None, None), (2, " ".join(words(2, 50) + fifths + words(3, 50)), None, None)])
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: round(r.score, 2) for r in contamination.benchmark_leaks(docs, benchmark).collect()}
    assert found == {1: 1.0, 2: 0.63}


def test_leaks_match_alignment_with_whole_documents(spark):
    import numpy as np

    pick = random.Random(12)
    items = {n: words(n, n) for n in [*range(3, 13), 16, 25, 40]}
    texts = []
    for n, item in items.items():
        spaced = [w for i, word in enumerate(item) for w in ([word, "and"] if i % 2 else [word])]
        texts += [item, spaced, [w if i % 3 < 2 else "new" for i, w in enumerate(item)], [w if i % 4 < 3 else "new" for i, w in enumerate(item)]]
        for share in (0.1, 0.2, 0.25, 0.3) * 4:
            edits = [pick.choice(["drop", "swap", "add"]) if pick.random() < share else "" for _ in item]
            texts.append([w for word, e in zip(item, edits) for w in {"drop": [], "swap": ["new"], "add": [word, "and"], "": [word]}[e]])
    texts = [words(100 + i, i % 60) + text + words(500 + i, i % 7) for i, text in enumerate(texts)]
    docs = table(spark, [(i, " ".join(text), None, None) for i, text in enumerate(texts)])
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.score, r.end_word) for r in contamination.benchmark_leaks(docs, benchmark).collect()}
    whole = {(i, n): contamination.alignment(np.array(item), np.array(text)) for i, text in enumerate(texts) for n, item in items.items()}
    assert {k: s for k, (s, _) in found.items()} == {(i, n): s / n for (i, n), (s, _) in whole.items() if 2 * s >= n}


def test_repeated_passages_go_from_later_documents(spark):
    one, two, short = " ".join(words(1, 60)), " ".join(words(2, 30)), " ".join(words(3, 30))
    run = f"{two}\n{short}"
    docs = table(
        spark,
        [(1, f"start\n{one}\nend", None, None), (2, f"own\n\n{one.upper()}\nlast", None, None), (3, f"{run}\ntail", None, None),
         (4, f"head\n{run}\ntail\nmore", None, None), (5, f"{short}\nalone", None, None), (6, f"{one[::-1]}\nx\n{one[::-1]}", None, None), (7, None, None, None), (None, one, None, None)],
    )
    found = {r.doc_id: (r.text, r.first_doc_ids) for r in repeated_lines.without_repeated_lines(docs).collect()}
    assert found == {2: ("own\n\nlast", [1]), 4: ("head\nmore", [3]), 6: (f"{one[::-1]}\nx", [6])}
    assert repeated_lines.without_repeated_lines(table(spark, [])).count() == 0


def test_language_of_held_out_words(spark):
    pick = random.Random(9)
    stems = {"xx": ["sch", "ung", "ein", "keit"], "yy": ["eau", "oui", "tre", "que"]}
    rows = [(i, " ".join("".join(pick.choices(stems[lang], k=3)) for _ in range(30)), lang, None) for i, lang in enumerate(["xx", "yy"] * 20)]
    rows += [(90, None, "xx", None), (91, "12 !", None, None), (92, "", "yy", None)]
    docs = table(spark, rows)
    model = language.fit_language_model(docs.where("doc_id < 20"), language.read_pieces())
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_language(docs, model).collect()}
    assert all(found[i][0] == lang and 0.9 < found[i][1] <= 1 for i, _, lang, _ in rows[:40])
    assert {found[i] for i in (90, 91, 92)} == {("und", 0.0)}


def test_forward_sums_all_segmentations():
    import numpy as np
    import pyarrow as pa

    chances = {" ": 0.1, " a": 0.2, "a": 0.2, "b": 0.1, "ab": 0.3, "ba": 0.15, "aba": 0.25, " abababa": 0.01}
    log_p = np.log([chances[p] for p in sorted(chances)])[:, None]
    model = language.Model(["x"], language.number_pieces(p.encode() for p in chances), log_p)

    def total(word: str) -> float:
        return 1.0 if not word else sum(v * total(word[len(k) :]) for k, v in chances.items() if word.startswith(k))

    found = language.text_scores(pa.array(["abab ba", "", "aba", "abababab, abab"]), model)
    expected = [np.log(total(" abab")) + np.log(total(" ba")), 0, np.log(total(" aba")), np.log(total(" abababab")) + np.log(total(" abab"))]
    assert found[:, 0] == pytest.approx(expected)
    halves = language.text_scores(pa.array(["b" * 5_000, "b" * 10_000]), model)[:, 0] - np.log(0.1)
    assert halves[1] == pytest.approx(2 * halves[0])


def test_piece_counts_match_all_segmentations():
    """One step of the fitting against a plain walk over every segmentation."""
    import numpy as np
    import pyarrow as pa

    names = sorted([" ", " a", "a", "b", "ab", "ba", "aba"])

    def ways(word: str) -> list[list[str]]:
        return [[]] if not word else [[k, *rest] for k in names if word.startswith(k) for rest in ways(word[len(k) :])]

    counts = dict.fromkeys(names, 0.01)
    for word in ["abab", "ba", "abab"]:
        chance = {tuple(way): len(names) ** -float(len(way)) for way in ways(f" {word}")}
        for way, p in chance.items():
            for piece in way:
                counts[piece] += p / sum(chance.values())
    found = language.fit_pieces(pa.array(["abab ba", "abab"]), language.number_pieces(n.encode() for n in names), rounds=1)
    assert np.exp(found[:, 0]) == pytest.approx([counts[n] / sum(counts.values()) for n in names])


def test_licences(spark):
    docs = table(
        spark,
        [(1, "Under the MIT-License or CC BY. The MIT license", None, None), (2, None, None, None), (3, "", None, None), (4, "mit", None, None),
         (5, "Licensed under the Apache License, Version 2.0; apache and license", None, None), (6, "license gnu general public", None, None)],
    )
    found = {r.doc_id: (r.n_words, [(p.label, p.first, p.mention) for p in r.places]) for r in licenses.find_licenses(docs).collect()}
    assert found[1] == (10, [("mit", 2, True), ("cc-by", 5, True), ("mit", 8, True)])
    assert found[2] == found[3] == (0, []) and found[4] == (1, []) and found[6] == (4, [])
    assert sorted(found[5][1]) == [("apache", 3, True), ("apache-2.0", 0, False)]


GNU = "you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
STANDARD_NOTICES = [
    (GNU.format("", 3), "gpl,gpl-3.0"), (GNU.format("", 2), "gpl,gpl-2.0"), (GNU.format("Lesser ", "2.1"), "lgpl"), (GNU.format("Affero ", 3), "agpl"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "cc-by-sa"),
    ("licensed under the Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License", "cc-by-nc-nd"),
    ("licensed under the Creative Commons Attribution-Non Commercial License", "cc-by-nc"),
    ("Text is available under CC BY-NC-SA 4.0", "cc-by,cc-by-nc-sa"), ("CC BY 4.0", "cc-by"), ("CC0 1.0 Universal", "cc0"),
    ("SPDX-License-Identifier: Apache-2.0", "apache-2.0"), ("// SPDX-License-Identifier: GPL-2.0-only", "gpl-2.0"), ("SPDX-License-Identifier: BSD-3-Clause", "bsd"),
    ("Licensed under the Apache License, Version 2.0 (the License)", "apache,apache-2.0"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided", "isc"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that", "bsd"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("The version 3 of the general license was published by the foundation", ""),
]


def test_standard_notices_get_their_own_label(spark):
    docs = table(spark, [(i, text, None, None) for i, (text, _) in enumerate(STANDARD_NOTICES)])
    found = {r.doc_id: ",".join(sorted({p.label for p in r.places})) for r in licenses.find_licenses(docs).collect()}
    assert [found[i] for i in range(len(found))] == [labels for _, labels in STANDARD_NOTICES]


def test_licences_match_plain_search(spark):
    """Texts strung together from parts of templates, against a search for every whole template."""
    pick, templates = random.Random(8), licenses.MENTIONS + licenses.NOTICES
    short = [t for t in templates if t.text == t.key]

    def part() -> str:
        words = pick.choice(short).text.split()
        return " ".join(words[: pick.choice([len(words), len(words), pick.randint(1, len(words))])])

    texts = [" ".join(part() for _ in range(12)) for _ in range(60)]

    def plain(text: str) -> list[tuple]:
        words, places = text.split(), []
        for at in range(len(words)):
            here = [t for t in short if words[at : at + len(t.text.split())] == t.text.split()]
            places += [(t.label, at, t.mention) for t in here if t.mention or not any(o.text.startswith(t.text + " ") for o in here)]
        return sorted(places)

    found = licenses.find_licenses(table(spark, [(i, text, None, None) for i, text in enumerate(texts)]), short).collect()
    assert {r.doc_id: sorted((p.label, p.first, p.mention) for p in r.places) for r in found} == {i: plain(t) for i, t in enumerate(texts)}


def test_url_rules_match_plain_search(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/old", "block"), ("org", "/fr/", "allow"), ("a.org", "/", "block")]
    pick = random.Random(2)
    addresses = [None, "", "no host", "http://", "HTTP://NET", "x://a.org#/fr/", "x://b.a.org/fr/?q=://net/"] + [
        f"http://{pick.choice(['', 'm.', 'a.b.', 'notexample.'])}{pick.choice(['net', 'Example.net', 'org', 'a.org', 'com'])}{pick.choice(['', '/', '/en/', '/en/old/x', '/fr/1', '/EN/'])}{pick.choice(['', '?a=/', '#x'])}"
        for _ in range(150)
    ]
    pages = spark.createDataFrame(list(enumerate(addresses)) + [(0, None)], "page_id long, url string")
    found = urls.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(addresses) + 1
    for row in found:
        match = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", addresses[row.page_id] or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        fits = [(len(h), len(p), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        assert tuple(row)[1:] == (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_top_matches_are_exact(spark):
    pick = random.Random(4)
    rows = [(i, [pick.randint(-3, 3) for _ in range(8)]) for i in range(700)] + [(800, None), (801, [1, None]), (802, [10**10, 5]), (None, [1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    found = vector_search.top_matches(vectors, vectors.where("vec_id % 50 = 0"), 9).collect()
    whole = {i: v for i, v in rows if i is not None and v and None not in v}
    for query in range(0, 700, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        assert sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:9])]
    assert vector_search.top_matches(vectors.limit(0), vectors.limit(0), 9).count() == 0


def test_main_text(spark):
    page = """<html><head><title>t</title></head><body><header>site</header><nav><p>menu</p></nav><div class="cookie-notice">ok?</div>
    <div class="with-sidebar"><article><h1>A &amp;
    B</h1><p>one<b> two</b><br>three<p>four<script>if (a<b) x="</p>"</script><ul><li>five<li>six</ul><form>send</form></article>
    <section id="comments"><article>me too</article></section></div><aside>more</aside><footer>&copy;</footer></body></html>"""
    site = [(i, "http://x.org/", f"<div>shop <b>now</b></div><p>page {i}</p><p>same line</p>") for i in range(10, 16)]
    odd = [(1, None, page), (2, "http://y.org", None), (3, "http://y.org", ""), (4, "", "plain < text"), (5, "http://y.org", "<div>shop <b>now</b></div>x")]
    pages = spark.createDataFrame(odd + site, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.main_text(pages).collect()}
    assert found[1] == "A & B\n\none two three\n\nfour\n\nfive\n\nsix"
    assert (found[2], found[3], found[4], found[5]) == ("", "", "plain < text", "shop now\n\nx")
    assert all(found[i] == f"page {i}\n\nsame line" for i in range(10, 16))


def test_articles_stay_in_a_wrapper_all_pages_share(spark):
    wrappers = ["<div>shop{}</div>", "<section><div>{}</div></section>", "<table><tr><td>{}</table>"]
    rows = [(6 * k + i, f"http://{k}.org/", wrapper.format(f"<article><p>page {i}</article>")) for k, wrapper in enumerate(wrappers) for i in range(6)]
    found = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"page {i % 6}" for i in range(18)}


def test_only_what_recurs_for_a_host_of_that_size_is_template(spark):
    story = "<section><h1>flood</h1><p>the river rose all night</section><section><p>by noon the bridge was closed</section>"
    rows = [(i, "http://big.org/", f"<ul><li>home</ul><p>item number {i}</p>" + "<table><tr><td>5 kg</table>" * (i < 6)) for i in range(1300)]
    rows += [(2000 + i, "http://small.org/", f"<ul><li>menu {i}</ul><div><ol><li>all news</ol>{story}</div>") for i in range(6)]
    rows += [(3000 + i, "http://small.org/", f"<ol><li>all news</ol><p>notice number {i}") for i in range(6)]
    found = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "item number 0\n\n5 kg" and found[9] == "item number 9"
    assert found[2001] == "menu 1\n\nflood\n\nthe river rose all night\n\nby noon the bridge was closed"
    assert found[3001] == "notice number 1"


def test_mix_meets_targets(spark):
    pick = random.Random(8)
    rows = [(i, "w " * pick.randint(0, 400), None, pick.choice(["a", "b", "c", "d", None])) for i in range(600)] + [(700, None, None, "a"), (701, "w " * 3, None, "tiny")]
    found = mixing.mix_sources(table(spark, rows), F.regexp_count("text", F.lit("w"))).collect()
    source = {i: s for i, _, _, s in rows}
    targets = {source[r.doc_id]: r.target for r in found}
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in found))
    for name, target in targets.items():
        assert sum(r.size * r.copies for r in found if source[r.doc_id] == name) == pytest.approx(target, rel=0.01)
    assert targets["tiny"] <= 9 and all(0 <= r.copies <= 3 for r in found)
    assert mixing.mix_sources(table(spark, []), F.length("text")).count() == 0


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, f"text {i if i % 5 else i % 15}", None, None) for i in range(203)] + [(None, None, None, None), (1, "text 1", None, None)]
    found = sharding.shard_documents(table(spark, rows), shards=4).collect()
    assert len(found) == len(rows)
    slots = [sorted(r.slot for r in found if r.shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} == {51, 52}
    for text in ("text 0", "text 5", "text 10"):
        ids = {i for i, t, _, _ in rows if t == text}
        assert len({r.shard for r in found if r.doc_id in ids}) == 1
    assert sharding.shard_documents(table(spark, []), shards=4).count() == 0


def test_a_group_too_large_for_a_shard_parts_no_other(spark):
    pick = random.Random(12)
    texts = ["same"] * 300 + [f"pair {i // 2}" for i in range(200)] + [f"alone {i}" for i in range(100)]
    pick.shuffle(texts)
    found = sharding.shard_documents(table(spark, [(i, t, None, None) for i, t in enumerate(texts)]), shards=4).collect()
    assert [sum(r.shard == s for r in found) for s in range(4)] == [150] * 4
    shards = {t: {r.shard for r in found if texts[r.doc_id] == t} for t in set(texts)}
    assert {t for t, s in shards.items() if len(s) > 1} == {"same"}
