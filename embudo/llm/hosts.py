"""Allows or blocks URLs by rules, and where none fits by the company their host keeps.

Trust flows from hosts with allowed pages along links: who is linked to by trusted hosts
is trusted. Distrust flows from hosts with blocked pages against the links: who links to
blocked hosts is distrusted. Both are personalised PageRank over the hosts.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embudo.llm.stored import stored

DAMPING = 0.85
# Steps end when they change all scores of a kind, which add up to 1 at most, by less than this together.
TOLERANCE = 1e-5
# Steps between two looks at the change; each look writes the scores.
STEPS_AT_ONCE = 5
LINK = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the path, and the path; both empty without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return lower_ascii(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, such as ``example.com/en/``: that host and its subdomains, and paths that start alike."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        same_host = (host == name) | host.endswith(f".{name}")
        found.append(F.when(same_host & path.startswith(f"/{start}"), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target)`` links between different hosts, from ``(host, html)`` rows.

    A host is also linked with the domain above it, in both directions, as one site
    usually owns both. Single labels, such as ``com``, belong to nobody and are left out.
    """
    targets = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))))
    links = pages.where("html is not null").select(F.col("host").alias("source"), targets.alias("target"))
    links = links.select("source", lower_ascii(F.regexp_replace("target", ":[0-9]+$", "")).alias("target")).distinct()
    known = pages.select("host").unionByName(links.select(F.col("target").alias("host"))).distinct()
    labels = F.split("host", r"\.")
    end_from = lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    steps = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda i: F.struct(end_from(i).alias("source"), end_from(i + 1).alias("target")))
    family = known.where(F.size(labels) > 1).select(F.explode(steps).alias("step")).select("step.*")
    family = family.where(F.col("target").contains(".")).distinct()
    both = family.unionByName(family.select(F.col("target").alias("source"), F.col("source").alias("target")))
    return links.unionByName(both).where("source <> target and source <> '' and target <> ''").distinct()


def host_reputation(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``(host, trust, distrust)`` from ``(host, trusted, distrusted)`` seed weights.

    Each kind of seed weights is scaled to a sum of 1. The weight that reaches a host
    without links ends there. Every step changes the scores by at most ``DAMPING`` times the
    change before it, so the steps come to an end on any graph.
    """
    ways = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), "target").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("target"))
    )
    ways = stored(ways, "hosts")
    degree = ways.groupBy("kind", "host").agg(F.count("*").alias("ways"))
    ways = stored(ways.join(degree, ["kind", "host"]), "hosts")
    kinds = F.expr("stack(2, 'trust', double(trusted), 'distrust', double(distrusted)) as (kind, weight)")
    weights = seeds.select("host", kinds).where("weight > 0")
    sums = weights.groupBy("kind").agg(F.sum("weight").alias("all"))
    start = stored(weights.join(F.broadcast(sums), "kind").select("kind", "host", (F.col("weight") / F.col("all")).alias("score")), "hosts")
    seeded, now, change = start.withColumn("score", F.col("score") * (1 - DAMPING)), start, 1.0
    while change >= tolerance:
        before = now.withColumn("score", -F.col("score"))
        for _ in range(STEPS_AT_ONCE):
            passed = now.join(ways, ["kind", "host"]).select("kind", F.col("target").alias("host"), (F.col("score") / F.col("ways") * DAMPING).alias("score"))
            now = passed.unionByName(seeded).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        now = stored(now, "hosts")
        moved = now.unionByName(before).groupBy("kind", "host").agg(F.abs(F.sum("score")).alias("moved"))
        change = moved.groupBy("kind").agg(F.sum("moved").alias("moved")).agg(F.max("moved")).first()[0] or 0.0
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return now.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: Mapping[str, str], url: str = "url", html: str = "html", ratio: float = 1.0) -> DataFrame:
    """``(page, host, path, rule, verdict, trust, distrust)`` of every page; ``page`` holds the whole input row but its ``html``.

    ``rules`` gives ``allow`` or ``block`` for rules such as ``example.com/en/``. Where none
    fits, the host's reputation decides. Seeds are all hosts with pages that rules decide,
    weighted by the shares of their pages that are allowed and blocked. A host is blocked if
    its distrust exceeds ``ratio`` times its trust. If rules decide some of its pages, the
    others speak for it: its distrust must also outweigh what their share would give if they
    were blocked. Hosts that neither reaches, and URLs without a host, are allowed. Repeated
    pages count each time.
    """
    host, path = host_and_path(F.col(f"`{url}`"))
    own = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != html]).alias("page")
    judged = pages.select(own, host.alias("host"), path.alias("path"), F.col(f"`{html}`").alias("html"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    judged = judged.withColumn("ruled", ruled)
    share = lambda verdict: F.count(F.when(F.col("ruled") == verdict, 1)) / F.count("*")
    seeds = judged.where("host <> ''").groupBy("host").agg(share("allow").alias("trusted"), share("block").alias("distrusted"))
    seeds = stored(seeds.where("trusted + distrusted > 0"), "hosts")
    blocked = seeds.agg(F.sum("distrusted")).first()[0] or 1.0
    spared = (1 - F.col("trusted") - F.col("distrusted")) * (1 - DAMPING) / blocked
    reputation = host_reputation(host_links(judged.select("host", "html")), seeds)
    reputation = stored(reputation.join(seeds.select("host", spared.alias("spared")), "host", "left"), "hosts")
    method = F.when(F.col("distrust") > F.col("trust") * ratio + F.coalesce("spared", F.lit(0.0)), "block").otherwise("allow")
    return judged.drop("html").join(reputation, "host", "left").select(
        "page", "host", "path", "rule", F.coalesce("ruled", method).alias("verdict"), "trust", "distrust"
    )
