"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embudo.session import materialize


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every linked node; a component is named by its smallest node.

    ``links`` has two columns of one type, ``u`` and ``v``, in any direction and with any
    repeats; rows with a null end or equal ends link nothing. Alternates two steps until
    nothing changes: every node points its larger neighbours, then its smaller ones, to
    the smallest node it knows. Each step is a grouped minimum and a join, so a node with
    very many links is combined map-side and split by adaptive execution, never gathered.
    The joins are never broadcast, as the driver would hold a part of the graph for each round.
    The number of rounds grows with the logarithm of the longest chain.
    """
    links = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    links = materialize(links)
    before = _signature(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        moved = larger.join(least.hint("merge"), "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        after = _signature(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
