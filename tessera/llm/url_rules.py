"""Allowing and blocking web addresses by rules on hosts and paths.

A rule names a host, which stands for its subdomains too, and how the path
begins. The rules form a trie: reversed host labels lead to a host, and path
segments lead on from there. Every task gets the trie and walks it once per
address. The most specific rule decides, whether it allows or blocks: the one
with the longest host, and of those the one with the longest path.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_table

ALLOW, BLOCK = "allow", "block"
#: The trie of so many rules takes some hundred MB in a task. More are joined instead.
LARGEST = 500_000
RULES = "action string, host string, path string"
#: The crawl takes all of .com but the English pages of one site, and no Spanish or French pages of .net.
CRAWL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class Place:
    """A host or a folder: what lies below it, the rules that end here, and for a host the folders of its paths."""

    below: dict[str, Place] = field(default_factory=dict)
    #: Beginnings of the next path segment with the rule and its action.
    ends: dict[str, tuple[str, str]] = field(default_factory=dict)
    paths: Place | None = None

    def down(self, names: list[str]) -> Place:
        place = self
        for name in names:
            place = place.below.setdefault(name, Place())
        return place

    def add(self, action: str, host: str, path: str) -> None:
        at = self.down(host.split(".")[::-1] if host else [])
        at.paths = at.paths or Place()
        *folders, end = path.split("/")
        ends = at.paths.down(folders).ends
        if ends.get(end, ("", ALLOW))[1] == ALLOW:
            ends[end] = (host + path, action)

    def longest(self, segments: list[str]) -> tuple[str, str] | None:
        """The rule with the longest beginning of a path."""
        best, place = None, self
        for segment in segments:
            fitting = [end for end in place.ends if segment.startswith(end)] if len(place.ends) < len(segment) else [
                segment[:n] for n in range(len(segment) + 1) if segment[:n] in place.ends]
            best = place.ends[max(fitting, key=len)] if fitting else best
            if (place := place.below.get(segment)) is None:
                break
        return best

    def decide(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The rule that decides on an address, and its action."""
        best, place, segments = None, self, path.split("/")
        for label in [*(host.split(".")[::-1] if host else []), None]:
            best = (place.paths.longest(segments) if place.paths else None) or best
            if label is None or (place := place.below.get(label)) is None:
                break
        return best or (None, None)


def address(url: Column) -> tuple[Column, Column]:
    """Host and path of an address. Both are empty where it is null or has no ``://``; a port counts as part of the host."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def walked(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Decisions by the trie."""
    trie = Place()
    for r in rules.collect():
        trie.add(r["action"], r["host"], r["path"])
    shared = pages.sparkSession.sparkContext.broadcast(trie)

    @F.pandas_udf("rule string, action string")
    def decide(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.decide(h, p) for h, p in zip(hosts, paths)], columns=["rule", "action"])

    return pages.withColumn("decision", decide("address.host", "address.path"))


def joined(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The same decisions by a join on every host and folder that an address lies in."""
    labels, folders = F.split("address.host", r"\."), F.split("address.path", "/")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels) + 1), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    deepest = rules.agg(F.coalesce(F.max(F.size(F.split("path", "/"))), F.lit(1))).first()[0]
    keys = (pages.select("address").distinct().withColumn("host", F.explode(F.array_distinct(hosts)))
            .withColumn("depth", F.explode(F.sequence(F.lit(1), F.least(F.size(folders), F.lit(deepest)))))
            .withColumn("folder", F.array_join(F.slice(folders, F.lit(1), F.col("depth") - 1), "/")))
    ends = rules.select(F.col("host").alias("of"), "path", "action", F.size(F.split("path", "/")).alias("parts"),
                        F.regexp_replace("path", "/?[^/]*$", "").alias("within"))
    fits = (F.col("host") == F.col("of")) & (F.col("depth") == F.col("parts")) & (F.col("folder") == F.col("within")) & F.startswith("address.path", "path")
    order = F.struct(F.length("of"), F.length("path"), F.col("action"))
    best = keys.join(ends, fits).groupBy(F.col("address").alias("decided")).agg(
        F.max_by(F.struct(F.concat("of", "path").alias("rule"), "action"), order).alias("decision"))
    return pages.join(best, F.col("address") == F.col("decided"), "left").drop("decided")


def with_verdicts(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = ALLOW, largest: int = LARGEST) -> DataFrame:
    """One row per page with its columns as ``page``, and ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns ``action`` (allow or block), ``host`` and ``path``; an
    empty host stands for all. Of two equal rules the one that blocks counts, and
    a null host or path is empty. Where no rule fits, the rule is null and the
    verdict ``otherwise``; this includes pages without an address. Repeated pages
    are judged one by one.
    """
    clean = rules.select("action", *(F.coalesce(c, F.lit("")).alias(c) for c in ("host", "path"))).where(F.col("action").isin(ALLOW, BLOCK))
    host, path = address(F.col(url))
    pages = pages.select(F.struct("*").alias("page"), F.struct(host.alias("host"), path.alias("path")).alias("address"))
    decided = walked(pages, clean) if clean.count() <= largest else joined(pages, clean)
    return decided.select("page", "address.*", "decision.rule", F.coalesce("decision.action", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl may take each page."""
    judged = with_verdicts(read_table(spark, folder, "pages", "page_id", "url"), spark.createDataFrame(CRAWL_RULES, RULES))
    return judged.select("page.page_id", "host", "path", "rule", "verdict")
