"""Main text of web pages.

What a site repeats on its pages is found by hashing element subtrees and counting them per
host; subtrees that stand on many pages of a host, for its size, are deleted. Elements whose tag,
role or class says that they aren't part of the article go as well, as a menu or advert may stand on
one page only. What holds most of a page's text is the page's own, however often the page is served,
and whatever its class is called if the article or the page's heading stands in it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from hashlib import blake2b
from html import unescape
from itertools import accumulate
from types import MappingProxyType
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemetrics.llm.urls import host_of
from casemetrics.workspace import cut_lineage

#: Different pages of a host on which a subtree must stand to count as the site's template.
TEMPLATE_PAGES = 5
#: Share of a host's different pages on which it must stand as well; one of many menus may be on 1 % of them.
TEMPLATE_SHARE = 0.005

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|template|noscript|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>"""
    r"|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_CONTAINERS = set("aside div dl footer form header nav ol section table ul".split())
_CLOSES_P = set(
    "address article aside blockquote center details dir div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
    "menu nav ol p pre section table ul".split()
)
#: Open elements that a start tag ends, if no element of the second set stands between.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
} | {tag: ({"p"}, {"button", "td", "th", "table", "article", "main"}) for tag in _CLOSES_P}

_NEVER = set("nav footer aside button select dialog menu canvas object audio video head".split())
#: Words of a class that tell an element's state, such as ``comments-open``, not what it is.
_STATES = set("has no with open closed enabled disabled".split())
#: What is related to an article's site, unlike, say, its section on related work.
_RELATED = set("related articles content items links news pages posts stories topics videos box list wrapper".split())
_ROLES = set("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
_READERS = set("comment comments disqus reply replies respond".split())
_LAYOUT = set(
    "ad ads advert advertisement adverts advertising banner sponsor sponsored promo cookie cookies consent gdpr notice sidebar menu "
    "nav navbar navigation breadcrumb breadcrumbs footer masthead share sharing social related newsletter subscribe popup modal".split()
)

_KEPT, _DOUBTED, _DROPPED = 0, 1, 2
#: Text outside the article must be so many times as long to count as the page's own.
_OUTWEIGHS = 3


def _class_words(value: str) -> set[str]:
    """The words of a class or id attribute that say what the element is."""
    found: set[str] = set()
    for name in value.strip("\"'").split():
        words = {w.lower() for w in _WORD.findall(name)}
        if not words & _STATES and not ("related" in words and words - _RELATED):
            found |= words
    return found


def _verdict(tag: str, attributes: str, in_main: bool) -> int:
    """What an element's tag, role and class say of its text: kept, doubted or dropped."""
    if tag in _NEVER or tag == "header" and not in_main:
        return _DROPPED
    words: set[str] = set()
    if "=" in attributes and tag not in ("html", "body"):
        for name, value in _ATTRIBUTE.findall(attributes):
            if name.lower() == "role":
                if value.strip("\"'").lower() in _ROLES:
                    return _DROPPED
            else:
                words |= _class_words(value)
    if words & _READERS:
        return _DROPPED
    if tag in ("article", "main") or not (words & _LAYOUT or tag == "form"):
        return _KEPT
    return _DROPPED if tag in _INLINE else _DOUBTED


class Block(NamedTuple):
    """A block of text, whether it is in the article, and the elements around it whose names speak against them."""

    in_main: bool
    text: str
    doubted: tuple[int, ...]


class Element(NamedTuple):
    """An open element; ``content`` is what its subtree's hash is made of, ``before`` the blocks before it."""

    tag: str
    dropped: bool
    in_main: bool
    doubted: tuple[int, ...]
    content: list[str]
    before: int


def _own_blocks(blocks: list[Block], headed: set[int]) -> list[bool]:
    """Which blocks are the page's: a doubted element must hold most of the text and a heading or the article."""
    sizes: dict[int, int] = {}
    for block in blocks:
        for element in block.doubted:
            sizes[element] = sizes.get(element, 0) + len(block.text)
    total = sum(len(block.text) for block in blocks)
    cleared = {element for element in headed if 2 * sizes.get(element, 0) > total}
    return [cleared.issuperset(block.doubted) for block in blocks]


def _without_templates(blocks: list[Block], repeated: list[tuple[int, int, int]]) -> list[Block]:
    """``blocks`` without the ``repeated`` stretches (first block, end, pages that have it).

    A stretch with more than half of the text stays, and of its parts those that stand on no more
    pages than it does: they are repeated only because the whole is.
    """
    sizes = [0, *accumulate(len(block.text) for block in blocks)]
    kept: list[Block] = []
    done = 0
    own = [(len(blocks), 0)]  # the stretches around this one that stay: end, pages
    for low, high, pages in sorted(repeated, key=lambda r: (r[0], -r[1], r[2])):
        while len(own) > 1 and own[-1][0] <= low:
            own.pop()
        if low < done or pages <= own[-1][1]:
            continue
        if 2 * (sizes[high] - sizes[low]) > sizes[-1]:
            own.append((high, pages))
        else:
            kept += blocks[done:low]
            done = high
    return kept + blocks[done:]


def read_page(html: str, templates: Mapping[int, int] = MappingProxyType({})) -> tuple[list[str], list[int]]:
    """The text blocks of a page, and the hashes of its container subtrees outside the article.

    On a page without an article, or with far more text beside it, subtrees whose hash is in
    ``templates``, with the number of pages that have it, are left out of the text unless they hold most of it.
    """
    blocks: list[Block] = []
    hashes: list[int] = []
    repeated: list[tuple[int, int, int]] = []
    line: list[str] = []
    headed: set[int] = set()
    stack = [Element("", False, False, (), [], 0)]

    def flush() -> None:
        text = " ".join(unescape("".join(line)).split())
        line.clear()
        if text:
            blocks.append(Block(stack[-1].in_main, text, stack[-1].doubted))

    def close() -> None:
        if stack[-1].tag not in _INLINE:
            flush()
        element = stack.pop()
        if element.in_main:
            return
        content = element.content
        if element.tag in _CONTAINERS:
            code = int.from_bytes(blake2b("\0".join([element.tag, *content]).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)
            hashes.append(code)
            if code in templates:
                repeated.append((element.before, len(blocks), templates[code]))
            content = [str(code)]
        stack[-1].content.extend(content)

    for number, token in enumerate(_TOKEN.finditer(html)):
        if text := token["text"]:
            if not stack[-1].in_main:
                stack[-1].content.append(text)
            if not stack[-1].dropped:
                line.append(text)
        elif tag := token["tag"]:
            tag = tag.lower()
            if token["end"]:
                if any(tag == element.tag for element in stack):
                    while stack[-1].tag != tag:
                        close()
                    close()
                elif tag == "p":
                    flush()
                continue
            if tag in _ENDS:
                ended, fence = _ENDS[tag]
                for at in range(len(stack) - 1, 0, -1):
                    if stack[at].tag in ended:
                        while len(stack) > at:
                            close()
                        break
                    if stack[at].tag in fence:
                        break
            if tag in _VOID:
                if tag == "hr":
                    flush()
                line.append(" ")
                continue
            if tag in ("td", "th"):
                line.append(" ")
            elif tag not in _INLINE:
                flush()
            above = stack[-1]
            verdict = _DROPPED if above.dropped else _verdict(tag, token["attributes"], above.in_main)
            article = tag in ("article", "main") and verdict == _KEPT
            if article or tag == "h1" and verdict == _KEPT:
                headed.update(above.doubted)
            doubted = () if article else above.doubted + (number,) if verdict == _DOUBTED else above.doubted
            stack.append(Element(tag, verdict == _DROPPED, above.in_main or article, doubted, [], len(blocks)))
    while len(stack) > 1:
        close()
    flush()

    own = _own_blocks(blocks, headed)
    place = [0, *accumulate(own)]
    blocks = [block for block, kept in zip(blocks, own) if kept]
    everything = _without_templates(blocks, [(place[low], place[high], pages) for low, high, pages in repeated if place[low] < place[high]])
    article = [block.text for block in blocks if block.in_main]
    beside = sum(len(block.text) for block in everything if not block.in_main)
    if article and beside <= _OUTWEIGHS * sum(map(len, article)):
        return article, hashes
    return [block.text for block in everything], hashes


def _subtree_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [list(set(read_page(html)[1])) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("host"), batch.column("page"), pa.array(found, pa.list_(pa.int64()))],
            names=["page_id", "host", "page", "subtrees"],
        )


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            "\n\n".join(read_page(html or "", {t["subtree"]: t["n"] for t in templates or ()})[0])
            for html, templates in zip(batch.column("html").to_pylist(), batch.column("templates").to_pylist())
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
        )


def main_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES, template_share: float = TEMPLATE_SHARE) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    ``text`` has the blocks of the article in page order, two line ends between them, each with
    its character references decoded and its white space folded; it is empty where nothing is
    left, and for null html. On pages without an article, a container that stands on at least
    ``template_pages`` different pages of a host and ``template_share`` of all its pages is the
    site's, not the page's, unless it holds more than half of the page's text. Pages without a host
    are one site. Repeated rows come out as often as they came in.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    subtrees = (
        pages.where("html is not null")
        .select("page_id", host_of("url").alias("host"), F.xxhash64("html").alias("page"), "html")
        .mapInArrow(_subtree_batches, "page_id long, host string, page long, subtrees array<long>")
        # Besides its subtrees, every page has a null, which counts the host's pages.
        .select("page_id", "host", "page", F.explode(F.array_append("subtrees", F.lit(None))).alias("subtree"))
    )
    subtrees = cut_lineage(subtrees)
    counts = cut_lineage(
        subtrees.select("host", "subtree", "page").distinct().groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= template_pages)
    )
    sizes = counts.where("subtree is null").select("host", F.col("n").alias("host_pages"))
    repeated = counts.where("subtree is not null").join(sizes, "host").where(F.col("n") >= template_share * F.col("host_pages"))
    templates = (
        subtrees.join(repeated.select("host", "subtree", "n"), ["host", "subtree"])
        .groupBy("page_id", "subtree")
        .agg(F.max("n").alias("n"))
        .groupBy("page_id")
        .agg(F.collect_list(F.struct("subtree", "n")).alias("templates"))
        .withColumnRenamed("page_id", "_page")
    )
    return pages.join(templates.hint("shuffle_hash"), F.col("page_id") == F.col("_page"), "left").mapInArrow(
        _text_batches, "page_id long, url string, text string"
    )
