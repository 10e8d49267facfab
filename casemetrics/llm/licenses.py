"""Licence notices and mentions in texts, found through a positional index of rare words.

Every template (a known notice, or the short name of a licence) is indexed under its word with
the highest inverse template frequency. A text's words are looked up there; each hit says where
the template would begin, its other rare words must stand at their places from that point, and
so must the template's key phrase. Where one template continues another, the longer one counts.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words are runs of ASCII letters and digits and of anything beyond ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Rare words of a template that must all stand at their places.
RARE_WORDS = 3


class Template(NamedTuple):
    """``key`` is a phrase of ``text`` that must stand word for word; ``mention`` marks a mere name."""

    label: str
    text: str
    key: str
    mention: bool = False


MENTIONS = [
    Template("gpl", "gnu general public license", "gnu general public license", True),
    Template("apache", "apache license", "apache license", True),
    Template("cc-by", "cc by", "cc by", True),
    Template("mit", "mit license", "mit license", True),
]

#: Opening words of common notices, in the form in which they are published.
PUBLISHED = [
    Template("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Template("bsl", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software", "to any person or organization obtaining a copy"),
    Template("cc-by", "creative commons attribution", "creative commons attribution"),
    Template("cc0", "cc0 1 0", "cc0 1 0"),
    Template("epl", "under the terms of the eclipse public license", "eclipse public license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee is hereby granted"),
    Template("isc", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted", "with or without fee is hereby granted"),
    Template("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "to any person obtaining a copy of this software"),
    Template("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]

#: What may stand between the name of the GNU General Public License and its version's number.
GPL_VERSION = ["version", "v", "as published by the free software foundation version", "as published by the free software foundation either version"]

#: Short and written-out names of what a Creative Commons Attribution licence may ask for besides.
CC_TERMS = {
    "nc": ["noncommercial", "non commercial"],
    "nd": ["noderivatives", "noderivs", "no derivatives", "no derivs"],
    "sa": ["sharealike", "share alike"],
}
CC_KINDS = [("nc",), ("nd",), ("sa",), ("nc", "nd"), ("nc", "sa")]

#: How licence identifiers in source files begin, and the label each stands for.
SPDX = {
    "agpl 3 0": "agpl", "apache 2 0": "apache-2.0", "bsd 2 clause": "bsd", "bsd 3 clause": "bsd", "bsl 1 0": "bsl", "epl 1 0": "epl",
    "epl 2 0": "epl", "gpl 2 0": "gpl-2.0", "gpl 3 0": "gpl-3.0", "isc": "isc", "lgpl 2 1": "lgpl", "lgpl 3 0": "lgpl", "mit": "mit",
    "mpl 2 0": "mpl", "unlicense": "unlicense",
}


def _notices() -> list[Template]:
    """PUBLISHED, and all forms of the notices that come in several versions."""
    forms = [(f"gpl-{n}.0", f"gnu general public license {between} {n}") for n in (2, 3) for between in GPL_VERSION]
    for kind in CC_KINDS:
        label = "-".join(["cc-by", *kind])
        forms.append((label, label.replace("-", " ")))
        forms += [(label, " ".join(["creative commons attribution", *names])) for names in itertools.product(*[CC_TERMS[term] for term in kind])]
    forms += [(label, f"spdx license identifier {name}") for name, label in SPDX.items()]
    return PUBLISHED + [Template(label, text, text) for label, text in forms]


NOTICES = _notices()


def _rare_places(templates: list[Template]) -> list[list[int]]:
    """For each template, the places of its words with the highest inverse frequency, rarest first."""
    texts = [t.text.split() for t in templates]
    spread = Counter(word for text in texts for word in set(text))
    idf = {word: math.log(len(texts) / n) for word, n in spread.items()}
    return [sorted(range(len(text)), key=lambda i: (-idf[text[i]], i))[:RARE_WORDS] for text in texts]


def _continuations(template: Template, templates: list[Template]) -> list[str]:
    """What follows ``template`` in longer notices that begin with it; a mere name counts everywhere."""
    return [] if template.mention else [t.text[len(template.text) + 1 :] for t in templates if t.text.startswith(template.text + " ")]


def _words(text: str) -> Column:
    return F.array(*[F.lit(word) for word in text.split()])


def find_licenses(docs: DataFrame, templates: list[Template] | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words and places.

    ``places`` lists every template found, in word order: label, first (the word where it begins,
    from 0), mention, and agreement, the share of the template's words that stand there. Templates
    are MENTIONS and NOTICES unless given. A notice that goes on as a longer one counts as that one
    only; names are always told. Letter case (A-Z) and punctuation don't matter. A null
    or empty text has no words and no places.
    """
    templates = MENTIONS + NOTICES if templates is None else templates
    rare = _rare_places(templates)
    index: dict[str, list[Column]] = {}
    for template, places in zip(templates, rare):
        text, key = template.text.split(), template.key.split()
        key_at = next(i for i in range(len(text)) if text[i : i + len(key)] == key)
        entry = F.struct(
            F.lit(template.label).alias("label"),
            F.lit(template.mention).alias("mention"),
            F.lit(places[0]).alias("at"),
            F.array(*[F.struct(F.lit(i).alias("at"), F.lit(text[i]).alias("word")) for i in places]).alias("rare"),
            F.lit(key_at).alias("key_at"),
            _words(template.key).alias("key"),
            _words(template.text).alias("words"),
            F.array(*[_words(more) for more in _continuations(template, templates)]).cast("array<array<string>>").alias("longer"),
        )
        index.setdefault(text[places[0]], []).append(entry)
    postings = F.create_map(*[part for word, entries in index.items() for part in (F.lit(word), F.array(*entries))])

    def stands(words: Column, start: Column, phrase: Column) -> Column:
        return (start >= 0) & (F.slice(words, F.greatest(start, F.lit(0)) + 1, F.size(phrase)) == phrase)

    def place(start: Column, found: Column) -> Column:
        agreeing = F.filter(found["words"], lambda word, i: F.get("words", F.greatest(start + i, F.lit(0))) == word)
        return F.struct(
            found["label"].alias("label"),
            start.cast("long").alias("first"),
            found["mention"].alias("mention"),
            (F.size(agreeing) / F.size(found["words"])).alias("agreement"),
        )

    def places_at(hit: Column) -> Column:
        entries = F.element_at(postings, F.get("words", hit))
        fitting = F.filter(
            entries,
            lambda e: (hit - e["at"] + e["key_at"] >= 0)
            & F.forall(e["rare"], lambda r: F.coalesce(F.get("words", F.greatest(hit - e["at"] + r["at"], F.lit(0))) == r["word"], F.lit(False)))
            & stands(F.col("words"), hit - e["at"] + e["key_at"], e["key"])
            & ~F.exists(e["longer"], lambda more: stands(F.col("words"), hit - e["at"] + F.size(e["words"]), more)),
        )
        return F.transform(fitting, lambda e: place(hit - e["at"], e))

    lowered = F.translate(F.coalesce(F.col("text"), F.lit("")), _CAPITALS, _SMALL)
    return (
        docs.select("doc_id", F.regexp_extract_all(lowered, F.lit(_WORD), F.lit(0)).alias("words"))
        .withColumn("hits", F.array_compact(F.transform("words", lambda word, i: F.when(word.isin(*index), i))))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.array_sort(F.flatten(F.transform("hits", places_at)), lambda a, b: F.when(a["first"] < b["first"], -1).when(a["first"] > b["first"], 1).otherwise(0)).alias("places"),
        )
    )
