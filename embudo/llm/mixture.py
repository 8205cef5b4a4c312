"""Draws a training mixture whose sources hold given shares of its tokens.

Weights run down a tree, such as domain, language and source. Every node's budget is
dealt to its children by weight. A child that has too few tokens gives what it cannot use
to its siblings, and only what the whole family cannot use goes back to the relatives of
its parent. Each leaf then takes a prefix of its documents in seeded random order, going
through them again in a new order, an epoch, when its budget exceeds what it has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embudo.llm.stored import stored

# Random order is drawn in this many steps; only the documents of the step in which a
# leaf's budget ends are ever put in order. A leaf of a billion documents has steps of 15,000.
STEPS = 1 << 16


def word_count(text: str | Column) -> Column:
    """Words separated by white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _deal(nodes: DataFrame, family: Sequence[str]) -> DataFrame:
    """Adds ``budget`` to nodes with ``weight``, ``capacity`` and their parent's ``given``.

    The nodes of a family that can use less than their share are those with the least
    capacity for their weight. They are filled up; the others split the rest by weight.
    """
    order = Window.partitionBy(*family).orderBy(F.col("capacity") / F.col("weight"), *nodes.columns)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("given") - F.coalesce(F.sum("capacity").over(before), F.lit(0))) / F.sum("weight").over(onward)
    share = nodes.withColumn("level", level).withColumn("short", F.col("capacity") <= F.col("level") * F.col("weight"))
    full = F.max(F.when(~F.col("short"), F.col("level"))).over(Window.partitionBy(*family))
    return (
        share.withColumn("full", full)
        .withColumn("budget", F.least("capacity", F.coalesce(F.col("full") * F.col("weight"), F.col("capacity").cast("double"))))
        .drop("level", "short", "full", "given")
    )


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], share: float, max_epochs: int
) -> DataFrame:
    """``(levels..., tokens, budget)``: whole tokens that each leaf gives to the mixture.

    ``leaves`` holds one row for each leaf with its ``tokens``. ``weights`` gives by level
    the weight of each value among its siblings; other values, and null, weigh 1, and a
    weight of 0 or less excludes the subtree. ``share`` is the size of the mixture as a
    part of all tokens of the leaves; the mixture is smaller if they cannot fill it.
    """
    leaves = leaves.withColumn("capacity", F.col("tokens") * max_epochs)
    for level in levels:
        known = [F.when(F.col(level) == value, F.lit(float(w))) for value, w in weights.get(level, {}).items()]
        leaves = leaves.withColumn(f"weight of {level}", F.coalesce(*known, F.lit(1.0)))
        leaves = leaves.withColumn("capacity", F.when(F.col(f"weight of {level}") > 0, F.col("capacity")).otherwise(0))
    usable = leaves.where("capacity > 0")
    given = leaves.agg((F.sum("tokens") * share).alias("given"))
    budgets = None
    for depth, level in enumerate(levels, start=1):
        path, family = list(levels[:depth]), list(levels[: depth - 1])
        nodes = usable.groupBy(*path).agg(F.sum("capacity").alias("capacity"), F.first(f"weight of {level}").alias("weight"))
        if budgets is None:
            nodes = nodes.withColumn("given", given.scalar())
        else:
            match = [F.col(f"n.{c}").eqNullSafe(F.col(f"b.{c}")) for c in family]
            nodes = nodes.alias("n").join(budgets.alias("b"), match).select("n.*", F.col("b.budget").alias("given"))
        budgets = _deal(nodes, family or [F.lit(0)]).drop("weight", "capacity")
    match = [F.col(f"n.{c}").eqNullSafe(F.col(f"b.{c}")) for c in levels]
    found = usable.alias("n").join(budgets.alias("b"), match)
    return found.select(*[f"n.{c}" for c in levels], "tokens", F.round("budget").cast("long").alias("budget"))


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    share: float = 0.5,
    max_epochs: int = 1,
    seed: int = 1,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """``(doc, leaf, tokens, epoch)``: the documents of the mixture; ``doc`` holds the whole input row.

    ``levels`` names the levels of the tree from the top and says how a row finds its
    node; a null value is a node of its own. A leaf ends with the document that brings it
    nearest to its budget, so it misses it by half a document at most. A document appears once
    for each ``epoch`` (from 1) that takes it. Documents without words, and null texts,
    are never taken. Rows with equal keys and texts take neighbouring places in the order. An
    empty table gives an empty mixture.
    """
    names = list(levels)
    leaf = F.struct(*[levels[n].alias(n) for n in names])
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        leaf.alias("leaf"),
        F.col(f"`{key}`").alias("key"),
        word_count(F.col(f"`{text}`")).alias("tokens"),
    ).where("tokens > 0")
    slim = stored(rows.drop("doc"), "mixture")
    leaves = slim.groupBy("leaf").agg(F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(leaves.select("leaf.*", "tokens"), names, weights, share, max_epochs)
    epoch = F.expr("explode(sequence(1, cast(ceil(budget / tokens) as int)))").alias("epoch")
    epochs = budgets.where("budget > 0").select(F.struct(*names).alias("leaf"), "tokens", "budget", epoch)
    wanted = F.expr("least(tokens, budget - (epoch - 1) * tokens)").alias("wanted")
    limits = stored(_limits(slim, epochs.select("leaf", "tokens", "epoch", wanted), seed), "mixture")
    taken = rows.join(limits, "leaf").where(_place(seed) <= F.col("place_limit"))
    return taken.select("doc", "leaf", "tokens", "epoch")


def _place(seed: int) -> Column:
    """A row's place in the random order of an epoch, from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "epoch", "key"), 1)


def _limits(slim: DataFrame, epochs: DataFrame, seed: int) -> DataFrame:
    """``(leaf, epoch, place_limit)``: the last place that each epoch of a leaf takes.

    Token sums of the order's steps show the step in which the budget ends. Only the
    documents of that step are sorted."""
    whole = epochs.where("wanted = tokens").select("leaf", "epoch", F.lit((1 << 63) - 1).alias("place_limit"))
    parts = epochs.where("wanted < tokens").drop("tokens")
    placed = slim.join(parts, "leaf").withColumn("place", _place(seed))
    placed = placed.withColumn("step", F.floor(F.col("place") / F.lit((1 << 63) // STEPS)).cast("int"))
    upto = Window.partitionBy("leaf", "epoch").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = placed.groupBy("leaf", "epoch", "wanted", "step").agg(F.sum("tokens").alias("held"))
    steps = steps.withColumn("before", F.coalesce(F.sum("held").over(upto), F.lit(0)))
    last = steps.where("before < wanted and before + held >= wanted").select("leaf", "epoch", "step", "before")
    inside = Window.partitionBy("leaf", "epoch").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    ends = placed.join(last, ["leaf", "epoch", "step"]).withColumn("sum", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
    fits = F.when(F.expr("before + sum + tokens / 2 <= wanted"), F.col("place"))
    width = F.lit((1 << 63) // STEPS)
    cut = ends.groupBy("leaf", "epoch", "step").agg(F.max(fits).alias("place_limit"))
    cut = cut.select("leaf", "epoch", F.coalesce("place_limit", F.col("step") * width - 1).alias("place_limit"))
    return whole.unionByName(cut)
