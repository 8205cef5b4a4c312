"""Where qualification drops, how long it takes, and how likely it is from each state."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embudo.config import DEFAULT_TAXONOMY, PENDING, QUALIFIED, QUALIFIED_STATES, REJECTED, StateTaxonomy
from embudo.functions.columns import classify_outcome, ntz
from embudo.operators.history import DEAL_KEYS
from embudo.session import materialize

SEGMENT_COLUMNS = ("fuente", "mkt_channel_medium", "area_metropolitana", "campana")
# Percentage points of the overall rate by which a segment must lower it.
LEAST_FALL = 1.0
# Effects this close to each other are equal.
TIE = 1e-9


def segment_cells(classified: DataFrame, split: dt.date, columns: Sequence[str] = SEGMENT_COLUMNS) -> DataFrame:
    """Rows and qualified rows before ``split`` and from it on, per combination of values."""
    now, good = F.col("fecha_creacion") >= F.lit(split), F.col("estado_categorizado") == QUALIFIED
    return classified.groupBy(*columns).agg(
        F.count_if(~now).alias("n_antes"),
        F.count_if(now).alias("n_ahora"),
        F.count_if(~now & good).alias("c_antes"),
        F.count_if(now & good).alias("c_ahora"),
    )


def anomalous_segments(cells: DataFrame, columns: Sequence[str] = SEGMENT_COLUMNS, least_fall: float = LEAST_FALL) -> DataFrame:
    """The segments that explain a fall of the qualified rate, the one that lowers it most first.

    ``cells`` comes from :func:`segment_cells`. A segment fixes one or more of ``columns``. Its
    effect is what its rows add to the change of the overall rate, beyond what they would at
    the earlier overall rate. The segment with the lowest effect takes its rows, and the search goes on
    among the others until no segment lowers the rate by ``least_fall`` points. Each round
    needs one grouping of the cells. At most ``100 / least_fall`` segments can be found, as
    together they cannot lower the rate by more than 100 points.
    """
    columns = list(columns)
    cells = materialize(cells)
    counts = ["n_antes", "n_ahora", "c_antes", "c_ahora"]
    before, now, good, _ = cells.agg(*[F.sum(c) for c in ("n_antes", "n_ahora", "c_antes", "c_ahora")]).first()
    kinds = {c: cells.schema[c].dataType.simpleString() for c in columns}
    schema = "orden long, fijas array<string>, " + ", ".join(f"`{c}` {k}" for c, k in kinds.items())
    schema += ", creados_antes long, creados_ahora long, efecto double"
    found: list[tuple] = []
    if before and now:
        rate = good / before
        effect = 100 * ((F.col("c_ahora") - rate * F.col("n_ahora")) / now - (F.col("c_antes") - rate * F.col("n_antes")) / before)
        fixed_sets = [list(s) for size in range(1, len(columns) + 1) for s in combinations(columns, size)]
        which = F.coalesce(*[F.when(_fixes(columns, fixed), F.lit(i)) for i, fixed in enumerate(fixed_sets)])
        in_order = lambda row: (row["which"], [(row[c] is not None, row[c]) for c in columns])
        while True:
            cube = cells.groupingSets([[F.col(c) for c in s] for s in fixed_sets], *columns).agg(*[F.sum(c).alias(c) for c in counts], which.alias("which"))
            # At most 100 / least_fall segments of each set of columns pass, for the same reason.
            falls = cube.withColumn("efecto", effect).where(F.col("efecto") <= -least_fall + TIE).collect()
            if not falls:
                break
            lowest = min(row["efecto"] for row in falls)
            best = min((row for row in falls if row["efecto"] <= lowest + TIE), key=in_order)
            fixed = fixed_sets[best["which"]]
            found.append((len(found) + 1, fixed, *[best[c] for c in columns], best["n_antes"], best["n_ahora"], best["efecto"]))
            for c in fixed:
                best_value = F.lit(best[c]).cast(kinds[c])
                same = F.col(c).eqNullSafe(best_value) if c == fixed[0] else same & F.col(c).eqNullSafe(best_value)
            cells = cells.where(~same)
    return cells.sparkSession.createDataFrame(found, schema)


def _fixes(columns: Sequence[str], fixed: Sequence[str]):
    """Whether a row of grouping sets is grouped by exactly the columns ``fixed``."""
    out = F.lit(True)
    for c in columns:
        out = out & (F.grouping(c) == (0 if c in fixed else 1))
    return out


def decided_ages(leads: DataFrame, history: DataFrame, as_of: dt.date, taxonomy: StateTaxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """``(fuente, dia, outcome, n)``: leads by the age in days at which they were decided, or that they have reached undecided.

    A lead is decided by the earliest row of its deal with a qualified or rejected state; at the same
    instant qualified wins. Leads created and rows changed from ``as_of`` on don't count.
    """
    outcome = classify_outcome("state_id", taxonomy)
    rows = history.where(F.col("changed_at") < ntz(as_of)).where(outcome != PENDING)
    first = rows.groupBy("deal_id").agg(F.min(F.struct("changed_at", (outcome != QUALIFIED).alias("rejected"))).alias("first"))
    people = leads.where(F.col("fecha_creacion") < ntz(as_of)).dropDuplicates(["nid"]).select("id_negocio", "fuente", F.to_date("fecha_creacion").alias("made"))
    # Leads without a deal would share the NULL key of the join.
    dealt = people.where("id_negocio is not null").join(first, F.col("id_negocio") == F.col("deal_id"), "left").select("fuente", "made", "first")
    without = people.where("id_negocio is null").select("fuente", "made", F.lit(None).cast(dealt.schema["first"].dataType).alias("first"))
    age = F.greatest(F.datediff(F.coalesce(F.to_date("first.changed_at"), F.lit(as_of)), "made"), F.lit(0)).cast("long")
    state = F.when(F.col("first.rejected"), REJECTED).when(~F.col("first.rejected"), QUALIFIED)
    return dealt.unionByName(without).groupBy("fuente", age.alias("dia"), state.alias("outcome")).agg(F.count("*").alias("n"))


def qualification_survival(ages: DataFrame) -> DataFrame:
    """Per source and age at which leads were decided, the shares still open and qualified by then.

    ``ages`` comes from :func:`decided_ages`. Each age counts the leads that had reached it
    (product-limit estimate with two competing outcomes), so undecided leads count up to
    their age and not as lost. The window holds one row for each source and day.
    """
    of = lambda outcome: F.coalesce(F.sum(F.when(F.col("outcome") == outcome, F.col("n"))), F.lit(0)).cast("long")
    days = ages.groupBy("fuente", "dia").agg(F.sum("n").alias("n"), of(QUALIFIED).alias("calificados"), of(REJECTED).alias("rechazados"))
    source = Window.partitionBy("fuente")
    upto = source.orderBy("dia")
    days = days.withColumn("en_riesgo", F.sum("n").over(source.orderBy(F.desc("dia")))).where("calificados + rechazados > 0")
    left = 1 - (F.col("calificados") + F.col("rechazados")) / F.col("en_riesgo")
    # A product as a sum of logarithms; once nobody is left, the share stays 0.
    open_share = F.when(F.min(left).over(upto) <= 0, 0.0).otherwise(100 * F.exp(F.sum(F.when(left > 0, F.log(left))).over(upto)))
    days = days.withColumn("pct_abierto", open_share)
    before = F.coalesce(F.lag("pct_abierto").over(upto), F.lit(100.0))
    days = days.withColumn("part", before * F.col("calificados") / F.col("en_riesgo"))
    half = F.min(F.when(F.col("pct_abierto") <= 50 + TIE, F.col("dia"))).over(source)
    return days.select(
        "fuente", "dia", "en_riesgo", "calificados", "rechazados", "pct_abierto",
        F.sum("part").over(upto).alias("pct_calificado"), half.alias("mediana_dias"),
    )


def stay_moves(stays: DataFrame) -> DataFrame:
    """``(business_line, state_id, next_state, n)``: how many stays in a state are followed by each state; null if the deal stops.

    ``stays`` has the first row of every stay with its ``prev_state_id``, so a stay's successor
    names the move, and only each deal's last stay is looked up."""
    moved = stays.where("prev_state_id is not null").select("business_line", F.col("prev_state_id").alias("state_id"), F.col("state_id").alias("next_state"))
    last = stays.groupBy(*DEAL_KEYS).agg(F.max(F.struct("changed_at", "history_id", "state_id")).alias("last"))
    stopped = last.select("business_line", "last.state_id", F.lit(None).cast("long").alias("next_state"))
    return moved.unionByName(stopped).groupBy("business_line", "state_id", "next_state").agg(F.count("*").alias("n"))


def eventual_qualification(moves: DataFrame, qualified: Sequence[int] = QUALIFIED_STATES, tolerance: float = 1e-12) -> DataFrame:
    """Per business line and state: stays, stays after which the deal stops, the probability of qualifying in the end, and the expected moves.

    ``moves`` comes from :func:`stay_moves`. The states form a Markov chain that ends when a
    deal qualifies or stops. Each round joins the chain with itself, which doubles the moves it
    looks ahead, until less than ``tolerance`` of every state's deals is still on the way. That
    always comes, as every deal's last stay is followed by a stop.
    """
    moves = moves.where(~F.col("state_id").isin(*qualified))
    whole = moves.groupBy("business_line", "state_id").agg(
        F.sum("n").alias("estancias"), F.coalesce(F.sum(F.when(F.col("next_state").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("detenidas")
    )
    whole = materialize(whole)
    part = moves.join(whole, ["business_line", "state_id"]).withColumn("p", F.col("n") / F.col("estancias"))
    ends = F.col("next_state").isin(*qualified)
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("p"))), F.lit(0.0))
    # What is known after the moves looked ahead so far: qualified share and moves made; and where the others are.
    known = materialize(part.groupBy("business_line", "state_id").agg(total(ends).alias("prob"), total(F.col("next_state").isNotNull()).alias("steps")))
    chain = materialize(part.where(F.col("next_state").isNotNull() & ~ends).select("business_line", "state_id", "next_state", "p"))
    left = F.max("left")
    while (chain.groupBy("business_line", "state_id").agg(F.sum("p").alias("left")).agg(left).first()[0] or 0.0) >= tolerance:
        ahead = known.withColumnRenamed("state_id", "next_state").withColumnsRenamed({"prob": "next_prob", "steps": "next_steps"})
        gained = chain.join(ahead, ["business_line", "next_state"]).groupBy("business_line", "state_id").agg(
            F.sum(F.col("p") * F.col("next_prob")).alias("more_prob"), F.sum(F.col("p") * F.col("next_steps")).alias("more_steps")
        )
        more = lambda c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0.0))
        known = materialize(known.join(gained, ["business_line", "state_id"], "left").select("business_line", "state_id", more("prob").alias("prob"), more("steps").alias("steps")))
        further = chain.select("business_line", F.col("state_id").alias("next_state"), F.col("next_state").alias("then"), F.col("p").alias("q"))
        joined = chain.join(further, ["business_line", "next_state"])
        chain = materialize(joined.groupBy("business_line", "state_id", F.col("then").alias("next_state")).agg(F.sum(F.col("p") * F.col("q")).alias("p")))
    return whole.join(known, ["business_line", "state_id"]).select(
        "business_line", "state_id", "estancias", "detenidas", F.col("prob").alias("prob_calificar"), F.col("steps").alias("pasos")
    )
