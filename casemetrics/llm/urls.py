"""URL rules by host and path prefix, matched in one sorted sweep.

A host written backwards (``example.org`` as ``org.example``) and followed by a path is a key
that turns a rule into an interval: the keys that begin with the rule's own. Rules and URLs are
sorted together, and each URL meets the rules whose intervals are open where it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemetrics.llm import graphs

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _CAPITALS, _SMALL)


def path_of(url: str) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains where the path
    begins with the rule's; the longest one wins (the longer host, then the longer path). ``rule``
    is host and path together, and null where no rule fits: then ``otherwise`` is the verdict, as
    it is for a null URL and one without ``://``, whose host and path are empty.

    Rules with a null are ignored, and of two for the same place the verdict that sorts last
    (``block``) holds. Repeated rows come out as often as they came in.
    """
    parsed = pages.select(F.col("page_id"), host_of("url").alias("host"), path_of("url").alias("path"))
    rules = (
        rules.where("host is not null and path is not null and verdict is not null")
        .select(F.translate("host", _CAPITALS, _SMALL).alias("host"), F.col("path"), "verdict")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(F.reverse(F.split("host", r"\.")).alias("site"), "host", "path", "verdict")
    )

    # Open rules where each rule begins: itself and those of its host with a shorter path.
    starts = F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.substring("path", F.lit(1), n))
    own = F.struct(F.length("path").alias("n"), "path", "host", "verdict")
    opened = (
        rules.select("site", "path", F.explode(starts).alias("start"))
        .join(rules.select("site", F.col("path").alias("start"), own.alias("rule")), ["site", "start"])
        .groupBy("site", "path")
        .agg(F.array_sort(F.collect_list("rule")).alias("open"))
    )

    # A URL stands once under its host and once under each parent domain that has rules.
    labels = F.reverse(F.split("host", r"\."))
    under = F.transform(F.sequence(F.lit(1), F.size("labels")), lambda n: F.slice("labels", 1, n))
    places = (
        parsed.select("host", "path").where("host <> ''").distinct()
        .withColumn("labels", labels)
        .select("host", "path", F.explode(under).alias("site"))
        .join(rules.select("site").distinct(), "site", "left_semi")
    )
    nothing = F.lit(None)
    events = opened.select("site", "path", F.lit(0).alias("kind"), nothing.cast("string").alias("host"), "open").unionByName(
        places.select("site", "path", F.lit(1).alias("kind"), "host", nothing.alias("open")), allowMissingColumns=True
    )
    swept = graphs.ranged(events, [F.col("site"), F.col("path"), F.col("kind"), F.col("host")])

    # The last rule before a place is in its own partition, or else the last of those before it.
    lasts = swept.groupBy("_part").agg(
        F.max_by(F.struct("site", "open"), F.when(F.col("kind") == 0, F.col("_row"))).alias("last")
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select("_part", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    so_far = Window.partitionBy("_part").orderBy("_row")
    last = F.last(F.when(F.col("kind") == 0, F.struct("site", "open")), ignorenulls=True).over(so_far)
    fitting = F.filter("last.open", lambda rule: F.startswith(F.col("path"), rule["path"]))
    found = (
        swept.withColumn("here", last)
        .where("kind = 1")
        .join(carried, "_part")
        .withColumn("last", F.coalesce("here", "carried"))
        .where("last.site = site")
        .select(F.col("host"), F.col("path"), F.size("site").alias("depth"), F.try_element_at(fitting, F.lit(-1)).alias("rule"))
        .where("rule is not null")
        .groupBy("host", "path")
        .agg(F.max_by("rule", F.struct("depth", "rule.n")).alias("won"))
    )
    return parsed.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", F.concat("won.host", "won.path").alias("rule"), F.coalesce("won.verdict", F.lit(otherwise)).alias("verdict")
    )
