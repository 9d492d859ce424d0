"""URL filter: rules first, then trust and distrust spread over the links between hosts.

Hosts whose pages an allow rule covers pass trust along their links (personalised
PageRank).  Hosts whose pages a block rule covers pass distrust against the
links, because a page that links to blocked hosts is suspect itself.  A page that
no rule covers gets the verdict of its host.  All work is done with DataFrame
functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.session import cut_lineage

ALLOW, BLOCK = "allow", "block"
DAMPING = 0.85
#: Steps along links between two checkpoints.
STEPS_STORED = 4
#: Trust and distrust are settled when they change between two checkpoints by at most this share of the seeds' sum.
TOLERANCE = 1e-6
#: A host is blocked when its distrust exceeds this many times its trust.
THRESHOLD = 1.0
#: The host of each absolute link in a page.
LINK_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    """Verdict for a host with all its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    tail = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    parts = r"^([^/?#]*)([^?#]*)"
    return (F.coalesce(lower_ascii(F.regexp_extract(tail, parts, 1)), F.lit("")),
            F.coalesce(F.regexp_extract(tail, parts, 2), F.lit("")))


def covering_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of the longest rule that fits (``rule`` as host and path, ``verdict``), or null."""
    fitting = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    ]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule: string, verdict: string>")


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: from_host, to_host, links.  Needs ``host`` and ``html``."""
    found = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK_HOST), F.lit(1))).alias("to_host"))
    found = found.select(F.col("host").alias("from_host"), lower_ascii(F.col("to_host")).alias("to_host"))
    return found.where("from_host <> to_host").groupBy("from_host", "to_host").agg(F.count("*").alias("links"))


def spread_trust(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Trust and distrust of every host that a seed reaches: host, trust, distrust.

    ``seeds`` has host, trust and distrust.  In each step a host passes on what it
    has, in proportion to its links: trust to the hosts it links to, distrust to
    those that link to it.  This goes on until the values are settled and no
    further host is reached.
    """
    forward = links.select(F.lit("trust").alias("kind"), F.col("from_host").alias("host"), F.col("to_host").alias("next"), "links")
    backward = links.select(F.lit("distrust").alias("kind"), F.col("to_host").alias("host"), F.col("from_host").alias("next"), "links")
    edges = forward.unionByName(backward)
    total = edges.groupBy("kind", "host").agg(F.sum("links").alias("total"))
    edges = cut_lineage(edges.join(total, ["kind", "host"]).select("kind", "host", "next", (F.col("links") / F.col("total")).alias("share")))
    start = cut_lineage(seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), F.col("trust").cast("double"), F.lit("distrust"), F.col("distrust").cast("double"))).alias("kind", "mass")
    ).where("mass > 0"))
    back = start.select("kind", "host", ((1 - DAMPING) * F.col("mass")).alias("mass"))
    allowed = TOLERANCE * (start.agg(F.sum("mass")).first()[0] or 0.0)
    now, settled = back, False
    while not settled:
        before = now
        for _ in range(STEPS_STORED):
            moved = now.join(edges, ["kind", "host"]).select("kind", F.col("next").alias("host"), (DAMPING * F.col("mass") * F.col("share")).alias("mass"))
            now = moved.unionByName(back).groupBy("kind", "host").agg(F.sum("mass").alias("mass"))
        now = cut_lineage(now)
        both = now.unionByName(before.withColumn("mass", -F.col("mass"))).groupBy("kind", "host")
        change, reached = both.agg(F.sum("mass").alias("mass"), F.count("*").alias("times")).agg(
            F.sum(F.abs("mass")), F.count_if(F.col("times") == 1)).first()
        settled = (change or 0.0) <= allowed and not reached
    part = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("mass"))), F.lit(0.0)).alias(kind)
    return now.groupBy("host").agg(part("trust"), part("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per page: page_id, host, path, the rule that covers it (or null), verdict, trust, distrust.

    Pages that no rule covers, on hosts that no seed reaches, are allowed.
    """
    host, path = host_and_path(F.col("url"))
    named = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    ruled = named.withColumn("covered", covering_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("covered.verdict", F.lit(""))
    seeds = ruled.groupBy("host").agg(F.avg((verdict == ALLOW).cast("double")).alias("trust"),
                                      F.avg((verdict == BLOCK).cast("double")).alias("distrust"))
    hosts = spread_trust(seeds, host_links(named))
    judged = ruled.drop("html").join(hosts, "host", "left")
    by_host = F.when(F.col("distrust") > THRESHOLD * F.col("trust"), BLOCK).otherwise(ALLOW)
    return judged.select("page_id", "host", "path", F.col("covered.rule").alias("rule"),
                         F.coalesce("covered.verdict", by_host).alias("verdict"),
                         F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


#: Rules of the standard page filter.
PAGE_RULES = (
    Rule(ALLOW, "org", "/"), Rule(BLOCK, "example.org", "/es/"), Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"), Rule(BLOCK, "com", "/de/"),
)


def filter_pages(pages: DataFrame) -> DataFrame:
    """The standard page filter's verdict on every page."""
    return judge_urls(pages, PAGE_RULES)
