"""Judging pages by their URLs: reviewed rules first, the link graph for the rest.

A rule names a host and a path prefix and fits that host and its subdomains;
the longest fitting rule decides. Hosts that no rule covers are judged by two
ranks spread over the links between hosts. Trust starts at hosts with allowed
pages and follows links; distrust starts at hosts that a rule blocks entirely
and follows links backwards, since linking to a bad host speaks against the
linking one. A host with more distrust than trust is blocked.

A URL that is null or lacks ``://`` has an empty host and path, fits no rule and
is allowed. Links within a host and null pages add nothing to the graph.
"""

from __future__ import annotations

import string
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import corpus_table, stored

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINKED_HOST = r"(?i)\bhref\s*=\s*[\"']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#\"'\s>]+)"
DAMPING = 0.85
#: Ranks are final once no host gains more than this share of its own rank in a hop.
LEAST_GAIN = 1e-9


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def _lower(c: Column) -> Column:
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    return F.coalesce(_lower(F.regexp_extract(url, URL_PARTS, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest fitting rule as a struct (length, rule, verdict, whole_site), or null."""
    fits = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                   F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"),
                            F.lit(r.verdict).alias("verdict"), F.lit(r.path == "/").alias("whole_site")))
            for r in rules]
    return reduce(lambda a, b: F.greatest(a, b), fits)


def host_links(pages: DataFrame) -> DataFrame:
    """(host, html) rows -> links between different hosts with the number of links."""
    targets = F.array_distinct(F.regexp_extract_all(_lower(F.col("html")), F.lit(LINKED_HOST), F.lit(1)))
    return (pages.select(F.col("host").alias("source"), F.explode(targets).alias("target"))
            .where((F.col("source") != F.col("target")) & (F.col("source") != ""))
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))


def spread_ranks(links: DataFrame, seeds: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Personalised PageRank of both kinds: (kind, host, rank).

    ``seeds`` has (kind, host, weight); distrust walks the links backwards. Each
    hop passes on ``damping`` of what arrived in the last one. Gains are measured
    against each host's own rank, so a host reached for the first time, however
    far from the seeds, always leads to another hop.
    """
    both = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "links") \
        .unionByName(links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"),
                                  F.col("source").alias("next"), "links"))
    out = both.groupBy("kind", "host").agg(F.sum("links").alias("all_links"))
    steps = stored(both.join(out, ["kind", "host"]).select("kind", "host", "next", (F.col("links") / F.col("all_links")).alias("share")))
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = (1 - damping) * F.col("weight") / F.col("total")
    ranks = stored(seeds.join(total, "kind").select("kind", "host", start.alias("rank"), start.alias("gain")))
    while not steps.isEmpty() and not ranks.where(F.col("gain") > LEAST_GAIN * F.col("rank")).isEmpty():
        arrived = (ranks.where(F.col("gain") > 0).join(steps, ["kind", "host"]).groupBy("kind", F.col("next").alias("host"))
                   .agg((damping * F.sum(F.col("gain") * F.col("share"))).alias("gain")))
        ranks = stored(ranks.withColumn("gain", F.lit(0.0)).unionByName(arrived.withColumn("rank", F.col("gain")))
                       .groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("gain").alias("gain")))
    return ranks.select("kind", "host", "rank")


def judge_pages(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """(page_id, url, html) -> page_id, host, path, rule, verdict."""
    placed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    ruled = placed.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    kind = (F.when(F.col("match.verdict") == "allow", F.lit("trust"))
            .when((F.col("match.verdict") == "block") & F.col("match.whole_site"), F.lit("distrust")))
    seeds = (ruled.select(kind.alias("kind"), "host").where(F.col("kind").isNotNull())
             .groupBy("kind", "host").agg(F.count(F.lit(1)).alias("weight")))
    ranks = spread_ranks(host_links(placed), seeds)
    rank = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0))
    bad = (ranks.groupBy("host").agg(rank("trust").alias("trust"), rank("distrust").alias("distrust"))
           .where(F.col("distrust") > F.col("trust")).select("host", F.lit(True).alias("bad")))
    by_graph = F.when(F.col("bad"), F.lit("block")).otherwise(F.lit("allow"))
    return (ruled.drop("html").join(bad, "host", "left")
            .select("page_id", "host", "path", "match.rule", F.coalesce("match.verdict", by_graph).alias("verdict")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page."""
    return judge_pages(corpus_table(spark, tables_dir, "pages"))
