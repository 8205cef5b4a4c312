"""Each lead's story in time order, and how many deals stand in each state on each day.

One lead or deal may hold a large share of all rows. The rows of such a lead are put in order within
a day, and only one summary for each day goes through a window over the whole lead. Deals' rows are reduced to one a day first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embudo.operators.history import DEAL_KEYS, sorting_plan, with_state
from embudo.session import materialize

LINES = ("main", "realty")


def lead_steps(leads: DataFrame, history: DataFrame, events: DataFrame, mart: DataFrame) -> DataFrame:
    """``(nid, momento, turn, ref, origen, detalle, entered)``: all steps of all leads; ``turn`` and ``ref`` order those of one instant.

    Copies of source rows give equal steps. Events and assignments without a lead are still among them: :func:`lead_timeline`
    drops both where it brings each lead's steps together, as finding them here would shuffle all rows once more.
    """
    people = materialize(leads.select("nid", "id_negocio", "fecha_creacion", "fecha_a_pricing").dropDuplicates(["nid"]))
    none, no_ref, no_state = F.lit(None).cast("string"), F.lit(0).cast("long"), F.lit(None).cast("long")

    def steps(rows: DataFrame, origin: str, turn, at, ref=no_ref, detail=none, state=no_state) -> DataFrame:
        columns = {"momento": at, "turn": turn, "ref": ref, "origen": F.lit(origin), "detalle": detail, "entered": state}
        return rows.select("nid", *[c.alias(name) for name, c in columns.items()])

    deals = people.where("id_negocio is not null").select("nid", F.col("id_negocio").alias("deal_id"))
    line = F.when(F.col("business_line") == LINES[0], F.lit(2)).otherwise(F.lit(3))
    states = with_state(history).join(deals, "deal_id").select("nid", line.alias("line"), "history_id", "state_id", "changed_at")
    states = materialize(states)
    parts = [
        steps(people, "lead", F.lit(0), F.col("fecha_creacion")),
        steps(people.where("fecha_a_pricing is not null"), "pricing", F.lit(1), F.col("fecha_a_pricing")),
        steps(states, "estado", F.col("line"), F.col("changed_at"), F.col("history_id"), F.col("state_id").cast("string"), F.col("state_id")),
        steps(events.where("nid is not null"), "evento", F.lit(4), F.col("event_at"), F.col("event_id"), F.col("event_name")),
        steps(mart.where("nid is not null"), "mart", F.lit(5), F.col("dia").cast("timestamp_ntz")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def lead_timeline(steps: DataFrame) -> DataFrame:
    """Numbers each lead's steps from 1 in time order and adds the state in force at each. ``steps`` comes from :func:`lead_steps`."""
    tasks, large = sorting_plan(steps, "nid")
    steps = steps.withColumn("day", F.when(large, F.to_date("momento"))).repartition(tasks, "nid", "day")
    order = ["momento", "turn", "ref"]
    together = Window.partitionBy("nid", "day").orderBy(*order, "detalle")
    upto = together.rowsBetween(Window.unboundedPreceding, 0)
    all_rows = together.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    step = F.struct(*order, "detalle")
    rows = steps.withColumns(
        {
            # Copies of a step come next to each other and share its number.
            "number": F.dense_rank().over(together),
            "copy": F.lag(step).over(together).eqNullSafe(step),
            "state": F.last("entered", ignorenulls=True).over(upto),
            "known": F.max(F.col("origen") == "lead").over(all_rows),
        }
    ).where("not copy")
    whole = rows.where(~large).where("known and momento is not null")

    latest = F.max(F.when(F.col("entered").isNotNull(), F.struct(*order, "entered")))["entered"]
    days = rows.where(large).groupBy("nid", "day").agg(F.count("*").alias("n"), latest.alias("left_in"), F.max("known").alias("known"))
    by_lead = Window.partitionBy("nid").orderBy("day")
    earlier = by_lead.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "nid",
        "day",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.last("left_in", ignorenulls=True).over(earlier).alias("held"),
        F.max("known").over(by_lead.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("known"),
    )
    split = rows.where(large).drop("known").join(days.where("known"), ["nid", "day"])
    columns = ["momento", "origen", "detalle"]
    return whole.select("nid", F.col("number").cast("long").alias("paso"), *columns, F.col("state").alias("state_id")).unionByName(
        split.select("nid", (F.col("before") + F.col("number")).alias("paso"), *columns, F.coalesce("state", "held").alias("state_id"))
    )


def daily_moves(history: DataFrame) -> DataFrame:
    """``(business_line, state_id, dia, entradas, salidas)``: deals that a day's end finds in another state than the day before.

    A deal's state on a day is that of its latest row. What happens within a day leaves no trace."""
    rows = with_state(history).withColumn("dia", F.to_date("changed_at"))
    last = rows.groupBy(*DEAL_KEYS, "dia").agg(F.max(F.struct("changed_at", "history_id", "state_id"))["state_id"].alias("state_id"))
    before = F.lag("state_id").over(Window.partitionBy(*DEAL_KEYS).orderBy("dia"))
    moved = last.withColumn("left", before).where(~F.col("state_id").eqNullSafe(F.col("left")))
    both = F.array(F.struct("state_id", F.lit(1).alias("way")), F.struct(F.col("left").alias("state_id"), F.lit(-1).alias("way")))
    cells = moved.select("business_line", "dia", F.inline(both)).where("state_id is not null")
    return cells.groupBy("business_line", "state_id", "dia").agg(F.count_if(F.col("way") > 0).alias("entradas"), F.count_if(F.col("way") < 0).alias("salidas"))


def daily_state_stock(moves: DataFrame, last: dt.date) -> DataFrame:
    """Per business line, state and day up to ``last``: the deals in it at the day's end, and those that came and left.

    ``moves`` comes from :func:`daily_moves`. Days on which a state has no deals and no moves are left out."""
    states = moves.groupBy("business_line", "state_id").agg(F.min("dia").alias("first"))
    days = states.select("business_line", "state_id", F.explode(F.sequence("first", F.lit(last))).alias("dia"))
    rows = days.join(moves, ["business_line", "state_id", "dia"], "left").fillna(0, ["entradas", "salidas"])
    upto = Window.partitionBy("business_line", "state_id").orderBy("dia")
    rows = rows.withColumn("deals", F.sum(F.col("entradas") - F.col("salidas")).over(upto))
    return rows.where("deals > 0 or entradas > 0 or salidas > 0").select("business_line", "state_id", "dia", "deals", "entradas", "salidas")
