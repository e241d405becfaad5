"""URL filter: rules first, then trust and distrust spread over links between hosts.

A url that a rule fits gets the rule's verdict. For all others the host
decides. Hosts are the nodes of a graph whose edges count links between their
pages. Trust is a personalised PageRank from pages that rules allow; distrust
runs along reversed links from pages that rules block, since a host that links
to blocked pages is suspect. A host is blocked when its distrust exceeds its
trust by more than ``BLOCK_SHARE`` of its own share of pages.

Pages are counted per host pair before any shuffle, so a host with a third of
all pages costs one row per task. Null urls, and urls without ``://``, have an
empty host and path; no rule fits them, and as they have no links they are allowed.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingflow.llm.tables import stored

DAMPING = 0.85
BLOCK_SHARE = 0.5
ROUNDS_PER_PLAN = 5
#: Share of its score by which a host may still change when the spreading ends, however small the scores are.
TOLERANCE = 1e-4
_LINKED_HOST = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host with its subdomains, below a path: ``net/es/``."""

    verdict: str
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, below = self.pattern.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + below)


def url_host(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest fitting rule, or null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        found = F.when(rule.fits(host, path), F.struct(
            F.lit(rule.pattern).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, n``: links from pages of one host to another host."""
    target = F.explode(F.regexp_extract_all(F.col("html"), F.lit(_LINKED_HOST), F.lit(1)))
    return (
        pages.select(url_host(F.col("url")).alias("source"), target.alias("target"))
        .withColumn("target", F.translate("target", ascii_uppercase, ascii_lowercase))
        .where((F.col("source") != F.col("target")) & (F.col("source") != ""))
        .groupBy("source", "target").agg(F.count("*").alias("n"))
    )


def spread_scores(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """``host, trust, distrust`` after spreading seed masses over ``links``.

    ``seeds`` has ``host, trust, distrust``. A host passes trust to the hosts
    it links to and distrust to those that link to it, in proportion to the
    number of links. One without such links keeps what it has. The spreading ends when no
    host's score changes any more, so that it reaches every host that links lead to.
    """
    def arcs(start: str, end: str, kind: str) -> DataFrame:
        total = links.groupBy(start).agg(F.sum("n").alias("total"))
        moved = links.join(total, start).select(
            F.col(start).alias("start"), F.col(end).alias("end"), (F.col("n") / F.col("total")).alias("part"))
        ends = nodes.join(total, nodes["host"] == total[start], "left_anti").select("host", "host", F.lit(1.0))
        return moved.union(ends).withColumn("kind", F.lit(kind))

    linked = links.select(F.col("source").alias("host")).union(links.select("target")).distinct()
    nodes = stored(linked.join(seeds, "host", "full").select(
        "host", F.coalesce("trust", F.lit(0.0)).alias("trust_seed"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust_seed")), "hosts")
    routes = stored(arcs("source", "target", "trust").union(arcs("target", "source", "distrust")), "host-arcs")
    scores = nodes.select("host", F.col("trust_seed").alias("trust"), F.col("distrust_seed").alias("distrust"))
    while True:
        before = scores
        for _ in range(ROUNDS_PER_PLAN):
            passed = F.col("part") * F.when(F.col("kind") == "trust", F.col("trust")).otherwise(F.col("distrust"))
            arrived = routes.join(scores, routes["start"] == scores["host"]).groupBy("end").agg(
                *[F.sum(F.when(F.col("kind") == k, passed)).alias(f"{k}_in") for k in ("trust", "distrust")])
            scores = nodes.join(arrived, nodes["host"] == arrived["end"], "left").select("host", *[
                ((1 - DAMPING) * F.col(f"{k}_seed") + DAMPING * F.coalesce(f"{k}_in", F.lit(0.0))).alias(k)
                for k in ("trust", "distrust")])
        scores = stored(scores, "host-scores")
        pair = scores.alias("a").join(before.alias("b"), "host")
        if pair.where(" or ".join(f"abs(a.{k} - b.{k}) > {TOLERANCE} * a.{k}" for k in ("trust", "distrust"))).isEmpty():
            return scores


def judged_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``."""
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumn("found", longest_rule(rules, F.col("host"), F.col("path")))
    counts = stored(urls.groupBy("host").agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("found.verdict") == "allow").alias("allowed"),
        F.count_if(F.col("found.verdict") == "block").alias("blocked")), "host-counts")
    total = counts.agg(F.sum("pages")).first()[0] or 1
    seeds = counts.select("host", (F.col("allowed") / total).alias("trust"), (F.col("blocked") / total).alias("distrust"))
    scores = spread_scores(seeds, host_links(pages))
    hosts = counts.join(scores, "host").select("host", F.when(
        F.col("distrust") - F.col("trust") > BLOCK_SHARE * F.col("pages") / total, "block").otherwise("allow").alias("of_host"))
    return urls.join(hosts, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "of_host").alias("verdict"))
