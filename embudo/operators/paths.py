"""Which sequences of states deals pass through, and how those deals end.

One deal may hold a large share of all history rows, and its path has more states than fit in one
row. So long paths are shortened piece by piece first. No common pattern is lost by that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embudo.config import DEFAULT_TAXONOMY, QUALIFIED, REJECTED, StateTaxonomy
from embudo.functions.columns import classify_outcome
from embudo.operators.history import DEAL_KEYS, key_group, sorting_plan
from embudo.session import materialize

# Share of all paths, in percent, that a pattern needs.
LEAST_PCT = 1
# Paths of more states are shortened within minutes and days before they are put together.
LONG_PATH = 1000
# Stays that one task puts together, on average.
TASK_STAYS = 50_000


def deal_ends(stays: DataFrame, taxonomy: StateTaxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Per deal with at least two stays: when its last one began, its outcome, and how many stays came before it.

    ``path`` has the states of those with a date, in order. It is NULL for deals with very many stays, which are never gathered in one row.
    """
    tasks, large = sorting_plan(stays, "deal_id", TASK_STAYS)
    at = F.struct("changed_at", "history_id", "state_id")
    gathered = stays.where(~large).repartition(tasks, *DEAL_KEYS).groupBy(*DEAL_KEYS).agg(F.array_sort(F.collect_list(at)).alias("all"))
    before = F.filter(F.slice("all", 1, F.size("all") - 1), lambda stay: stay["changed_at"].isNotNull())
    whole = gathered.select(
        *DEAL_KEYS, F.element_at("all", -1).alias("last"), (F.size("all") - 1).cast("long").alias("length"), before["state_id"].alias("path")
    )
    counted = stays.where(large).groupBy(*DEAL_KEYS).agg(F.max(at).alias("last"), (F.count("*") - 1).alias("length"))
    ends = whole.unionByName(counted, allowMissingColumns=True).where("length > 0")
    return ends.select(*DEAL_KEYS, "last", "length", classify_outcome("last.state_id", taxonomy).alias("outcome"), "path")


def longest_pattern(ends: DataFrame, least_pct: float = LEAST_PCT) -> int:
    """The most states that a pattern in ``least_pct`` percent of all paths can have; 0 without paths."""
    # One row for each length that occurs.
    lengths = ends.groupBy("length").agg(F.count("*").alias("n"))
    as_long = F.sum("n").over(Window.orderBy(F.desc("length")))
    total = F.sum("n").over(Window.partitionBy())
    enough = lengths.select("length", (as_long * 100 >= total * least_pct).alias("enough")).where("enough")
    return enough.agg(F.max("length")).first()[0] or 0


def shortened(path: Column, longest: int) -> Column:
    """``path`` without the states that no pattern of up to ``longest`` states needs.

    A pattern is looked for by taking the first fitting place for each of its states in turn. A place's depth is the
    least number of states with which such a search ends there: one more than the least depth since the
    same state occurred before. Deeper places than ``longest`` are never reached, so they can go. This also holds
    for a piece of a path, as a search that enters the piece goes on from its start.
    """
    # The distinct states travel along, as they would be found anew at each step otherwise.
    states = F.array_distinct(path)
    start = F.struct(states.alias("states"), F.transform(states, lambda _: F.lit(0)).alias("near"), F.slice(path, 1, 0).alias("kept"))

    def step(seen: Column, state: Column) -> Column:
        states = seen["states"]
        depth = F.element_at(seen["near"], F.array_position(states, state).cast("int")) + 1
        near = F.zip_with(states, seen["near"], lambda s, least: F.when(s == state, depth).otherwise(F.least(least, depth)))
        kept = F.when(depth <= longest, F.concat(seen["kept"], F.array(state))).otherwise(seen["kept"])
        return F.struct(states.alias("states"), near.alias("near"), kept.alias("kept"))

    return F.aggregate(path, start, step, lambda seen: seen["kept"])


def state_paths(stays: DataFrame, ends: DataFrame, longest: int, long_path: int = LONG_PATH) -> DataFrame:
    """``(path, deals, rechazados, calificados)``: the distinct paths, shortened for patterns of up to ``longest`` states."""
    in_pieces = F.col("path").isNull() | (F.col("length") > long_path)
    whole = ends.where(~in_pieces).where("deal_id is not null and size(path) > 0").select("outcome", shortened(F.col("path"), longest).alias("part"))

    ends = ends.where(in_pieces).drop("path")
    groups = [r[0] for r in ends.select(key_group("deal_id")).distinct().collect()]
    # All stays of the long paths, and few others.
    stays = stays.where(key_group("deal_id").isin(groups))
    tasks = 1 + stays.count() // TASK_STAYS
    # By day, so that no task gets all stays of one deal.
    daily = [*DEAL_KEYS, "day"]
    stays = stays.withColumn("day", F.to_date("changed_at")).repartition(tasks, *daily)
    days = stays.select(*daily).distinct().repartition(tasks, *DEAL_KEYS).join(ends, DEAL_KEYS)
    joined = stays.join(days.repartition(tasks, *daily), daily)
    pieces = joined.where(F.struct("changed_at", "history_id", "state_id") < F.col("last")).select(
        *daily, "outcome", F.struct("changed_at", "history_id").alias("at"), F.array("state_id").alias("part")
    )

    def together(rows: DataFrame, *unit: str) -> DataFrame:
        parts = F.array_sort(F.collect_list(F.struct("at", "part")))
        joined = rows.groupBy(*DEAL_KEYS, "outcome", *unit).agg(F.min("at").alias("first"), parts.alias("parts"))
        path = shortened(F.flatten("parts.part"), longest)
        return joined.select(*DEAL_KEYS, "outcome", *unit, F.col("first").alias("at"), path.alias("part"))

    pieces = pieces.withColumn("minute", F.date_trunc("minute", "at.changed_at"))
    pieces = together(together(pieces, "day", "minute"), "day").repartition(tasks, *DEAL_KEYS)
    paths = whole.unionByName(together(pieces).select("outcome", "part"))
    of = lambda outcome: F.count_if(F.col("outcome") == outcome)
    return paths.groupBy(F.col("part").alias("path")).agg(
        F.count("*").alias("deals"), of(REJECTED).alias("rechazados"), of(QUALIFIED).alias("calificados")
    )


def state_path_patterns(paths: DataFrame, least_pct: float = LEAST_PCT) -> DataFrame:
    """Every pattern in at least ``least_pct`` percent of all paths: its deals, their outcomes, and its lift over all paths.

    ``paths`` comes from :func:`state_paths`. A pattern's states occur in a path in its order, with or without
    others between. Patterns grow by one state a round, and only common ones grow on. Each keeps what is
    left of the paths after its first occurrence, and equal remainders are counted together. So the work depends on the
    number of different paths, not of deals.
    """
    counts = ["deals", "rechazados", "calificados"]
    sums = [F.sum(c).alias(c) for c in counts]
    paths = materialize(paths)
    total, rejected, _ = paths.agg(*sums).first()
    rest = paths.select(F.slice("path", 1, 0).alias("patron"), F.col("path").alias("rest"), *counts)
    found = rest.select("patron", *counts).limit(0)
    while True:
        after = lambda state: F.slice("rest", F.array_position("rest", state).cast("int") + 1, F.size("rest"))
        longer = rest.select("patron", "rest", *counts, F.explode(F.array_distinct("rest")).alias("state"))
        longer = longer.select(F.concat("patron", F.array("state")).alias("patron"), after(F.col("state")).alias("rest"), *counts)
        longer = materialize(longer.groupBy("patron", "rest").agg(*sums))
        common = materialize(longer.groupBy("patron").agg(*sums).where(F.col("deals") * 100 >= F.lit(total or 0) * least_pct))
        if common.isEmpty():
            break
        found = found.unionByName(common)
        rest = longer.join(common.select("patron"), "patron", "left_semi")
    pct = 100 * F.col("rechazados") / F.col("deals")
    overall = F.lit(100 * rejected / total if rejected else None).cast("double")
    return found.select("patron", *counts, pct.alias("pct_rechazo"), (pct / overall).alias("lift"))
