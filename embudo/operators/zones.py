"""When zones close and reopen, read from the state histories, and what a reopening adds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embudo.config import FIRST_ASSIGNMENT_EVENT, OUT_OF_ZONE_STATE, QUALIFIED_STATES
from embudo.functions.columns import ntz
from embudo.operators.history import DEAL_KEYS, with_previous

CLOSED, REOPENED = "cierre", "reapertura"
# What a further run must gain in log-likelihood, as a multiple of the logarithm of the number of days.
RUN_PENALTY = 3
# Weeks of a period before or after a reopening, periods before it, and areas that one is compared with.
PERIOD_DAYS, PERIODS_BEFORE, COMPARED = 14, 4, 3


def area_key(area: Column | str) -> Column:
    """An area's name without surrounding spaces and in lower case."""
    return F.lower(F.trim(area))


def zone_rows(history: DataFrame, out_of_zone: int = OUT_OF_ZONE_STATE, qualified: Sequence[int] = QUALIFIED_STATES) -> DataFrame:
    """Out-of-zone and qualified rows, as ``closed`` or not; rows of one kind at the same instant count once."""
    rows = history.where(F.col("state_id").isin(out_of_zone, *qualified))
    return rows.select(*DEAL_KEYS, "changed_at", (F.col("state_id") == out_of_zone).alias("closed")).distinct()


def zone_changes(rows: DataFrame, leads: DataFrame) -> DataFrame:
    """``(area, tipo, deal_id, changed_at)``: a closure is an out-of-zone row right after a qualified one, a reopening the reverse.

    ``rows`` comes from :func:`zone_rows`. At the same instant the qualified row comes first. Deals of
    leads without an area, and of no lead, are left out.
    """
    paired = with_previous(rows, DEAL_KEYS, ["changed_at", "closed"], ["closed"]).where(F.col("closed") != F.col("prev_closed"))
    areas = leads.where("id_negocio is not null and area_metropolitana is not null")
    areas = areas.select(F.col("id_negocio").alias("deal_id"), area_key("area_metropolitana").alias("area")).distinct()
    kind = F.when(F.col("closed"), CLOSED).otherwise(REOPENED)
    return paired.join(areas, "deal_id").select("area", kind.alias("tipo"), "deal_id", "changed_at")


def zone_change_dates(changes: DataFrame, first: dt.date, last: dt.date, penalty: float = RUN_PENALTY) -> DataFrame:
    """Per area and kind of change, the runs of days with more of them than just before.

    The days from ``first`` to ``last`` are cut into runs of an even rate (Poisson counts) so that
    the likelihood, less a penalty for each run, is highest. The cuts are found day by day from the best
    cuts of all earlier days, inside one row for each series: its length is the number of days.
    """
    size = (last - first).days + 1
    at = F.datediff(F.to_date("changed_at"), F.lit(first))
    daily = changes.groupBy("area", "tipo", at.alias("at")).agg(F.count_distinct("deal_id").alias("n"))
    series = daily.groupBy("area", "tipo").agg(F.collect_list(F.struct("at", "n")).alias("cells"))
    upto = f"transform(sequence(0, {size}), t -> aggregate(filter(cells, c -> c.at < t), 0L, (s, c) -> s + c.n))"
    series = series.select("area", "tipo", F.expr(upto).alias("upto"))
    # best[t] is the lowest cost of cutting the first t days, and where the last run of that cut begins.
    held = "(upto[t] - upto[s])"
    cost = f"b.cost + {penalty}D * ln({size}D) - if({held} = 0, 0D, {held} * ln({held} / double(t - s)))"
    best = (
        f"aggregate(sequence(1, {size}), array(named_struct('cost', 0D, 'begin', 0)),"
        f" (best, t) -> concat(best, array(array_min(transform(best, (b, s) -> named_struct('cost', {cost}, 'begin', s))))))"
    )
    series = series.withColumn("best", F.expr(best))
    cuts = f"aggregate(sequence(1, {size}), array({size}), (cuts, i) -> if(cuts[0] = 0, cuts, concat(array(best[cuts[0]].begin), cuts)))"
    series = series.withColumn("cuts", F.expr(cuts))
    runs = "transform(sequence(1, size(cuts) - 1), i -> named_struct('begin', cuts[i - 1], 'end', cuts[i], 'n', upto[cuts[i]] - upto[cuts[i - 1]]))"
    series = series.withColumn("runs", F.expr(runs))
    # Rates are compared as whole numbers, without rounding.
    more = "filter(runs, (r, i) -> i > 0 and r.n * (runs[greatest(i, 1) - 1].end - runs[greatest(i, 1) - 1].begin) > runs[greatest(i, 1) - 1].n * (r.end - r.begin))"
    found = series.select("area", "tipo", F.explode(F.expr(more)).alias("run"))
    day = lambda offset: F.date_add(F.lit(first), offset)
    return found.select("area", "tipo", day(F.col("run.begin")).alias("desde"), day(F.col("run.end") - 1).alias("hasta"), F.col("run.n").alias("deals"))


def reopening_cohort(changes: DataFrame, dates: DataFrame, leads: DataFrame) -> DataFrame:
    """``(area, desde, hasta, nid, recovered_at)``: the leads whose deals came back during each reopening, at their first return."""
    back = changes.where(F.col("tipo") == REOPENED).select("area", "deal_id", "changed_at")
    periods = dates.where(F.col("tipo") == REOPENED).select("area", "desde", "hasta")
    day = F.to_date("changed_at")
    # An area has few reopenings, so the equality on the area bounds the join.
    found = back.join(F.broadcast(periods), "area").where((day >= F.col("desde")) & (day <= F.col("hasta")))
    people = leads.where("id_negocio is not null").select("nid", F.col("id_negocio").alias("deal_id"), area_key("area_metropolitana").alias("area")).distinct()
    return found.join(people, ["deal_id", "area"]).groupBy("area", "desde", "hasta", "nid").agg(F.min("changed_at").alias("recovered_at"))


def checked_cohort(cohort: DataFrame, deals: DataFrame, events: DataFrame, mart: DataFrame) -> DataFrame:
    """Adds whether an owner and an assignment event confirm the lead (``verificado``), and its date ``dia`` in the mart."""
    owned = deals.where("owner_id is not null").select("nid").distinct()
    assigned = events.where(F.col("event_name") == FIRST_ASSIGNMENT_EVENT).select("nid").distinct()
    verified = owned.join(assigned, "nid", "left_semi").withColumn("verificado", F.lit(True))
    known = mart.groupBy("nid").agg(F.min("dia").alias("dia"))
    found = cohort.join(verified, "nid", "left").join(known, "nid", "left")
    return found.withColumn("verificado", F.coalesce("verificado", F.lit(False)))


def reopening_diagnosis(checked: DataFrame, dates: DataFrame) -> DataFrame:
    """Per reopening, its recovered leads: verified, assigned before or after their return, or missing from the mart."""
    day = F.to_date("recovered_at")
    early = F.col("dia") < day
    counts = checked.groupBy("area", "desde", "hasta").agg(
        F.count("*").alias("recuperados"),
        F.count_if("verificado").alias("verificados"),
        F.count_if(early).alias("previa"),
        F.count_if(F.col("dia") >= day).alias("nueva"),
        F.count_if(F.col("dia").isNull()).alias("sin_mart"),
        F.avg(F.when(early, F.datediff(day, "dia"))).alias("lag_medio_dias"),
    )
    whole = dates.where(F.col("tipo") == REOPENED).select("area", "desde", "hasta").join(counts, ["area", "desde", "hasta"], "left")
    numbers = ["recuperados", "verificados", "previa", "nueva", "sin_mart"]
    return whole.select("area", "desde", "hasta", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in numbers], "lag_medio_dias")


def period_measures(leads: DataFrame, history: DataFrame, mart: DataFrame, start: dt.date, qualified: Sequence[int] = QUALIFIED_STATES) -> DataFrame:
    """``(area, medida, counts)``: leads qualified and first assigned in the 14 days from ``start``, then in each period before, the latest first."""
    begin = start - dt.timedelta(days=PERIOD_DAYS * PERIODS_BEFORE)
    end = start + dt.timedelta(days=PERIOD_DAYS)
    people = leads.where("area_metropolitana is not null").select("nid", "id_negocio", area_key("area_metropolitana").alias("area")).distinct()
    inside = (F.col("changed_at") >= ntz(begin)) & (F.col("changed_at") < ntz(end))
    rows = history.where(F.col("state_id").isin(*qualified) & inside).select(F.col("deal_id").alias("id_negocio"), F.to_date("changed_at").alias("day")).distinct()
    good = people.where("id_negocio is not null").join(rows, "id_negocio").select("area", F.lit("calificados").alias("medida"), "nid", "day")
    dated = mart.where((F.col("dia") >= F.lit(begin)) & (F.col("dia") < F.lit(end))).select("nid", F.col("dia").alias("day"))
    assigned = people.select("area", "nid").distinct().join(dated, "nid").select("area", F.lit("asignados").alias("medida"), "nid", "day")
    period = F.floor(F.datediff(F.lit(end - dt.timedelta(days=1)), "day") / PERIOD_DAYS)
    counted = good.unionByName(assigned).groupBy("area", "medida", period.alias("period")).agg(F.count_distinct("nid").alias("n"))
    of = lambda i: F.coalesce(F.sum(F.when(F.col("period") == i, F.col("n"))), F.lit(0)).cast("long")
    return counted.groupBy("area", "medida").agg(F.array(*[of(i) for i in range(PERIODS_BEFORE + 1)]).alias("counts"))


def reopening_effect(measures: DataFrame, reopened: Sequence[str]) -> DataFrame:
    """What a reopening added per area and measure, against the three untouched areas that had developed most alike.

    ``measures`` comes from :func:`period_measures`, ``reopened`` names the areas that reopened, as
    :func:`area_key` writes them. Every other area gets an effect too, as a placebo: ``puesto`` ranks all areas by the size of
    their effect for one lead of their usual level. The areas compared with are gathered in one
    row for each measure; there are as many as metropolitan areas.
    """
    earlier = F.slice("counts", 2, PERIODS_BEFORE)
    base = F.aggregate(earlier, F.lit(0).cast("long"), lambda s, n: s + n) / F.lit(float(PERIODS_BEFORE))
    rows = measures.withColumn("base", base).where("base > 0").withColumns({
        "despues": F.col("counts")[0],
        "shape": F.transform(earlier, lambda n: n / F.col("base")),
        "growth": F.col("counts")[0] / F.col("base"),
    })
    others = rows.where(~F.col("area").isin(*reopened)).groupBy("medida").agg(F.collect_list(F.struct("area", "shape", "growth")).alias("others"))
    apart = lambda o: F.aggregate(F.zip_with(o["shape"], "shape", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)
    ranked = F.array_sort(F.transform(
        F.filter("others", lambda o: o["area"] != F.col("area")),
        lambda o: F.struct(F.round(apart(o), 9).alias("apart"), o["area"].alias("area"), o["growth"].alias("growth")),
    ))
    rows = rows.join(F.broadcast(others), "medida", "left").withColumn("alike", F.slice(ranked, 1, COMPARED))
    growth = F.aggregate("alike", F.lit(0.0), lambda s, o: s + o["growth"]) / F.size("alike")
    rows = rows.withColumn("esperado", F.when(F.size("alike") > 0, F.col("base") * growth))
    rows = rows.withColumn("efecto", F.col("despues") - F.col("esperado")).withColumn("size", F.round(F.abs("efecto") / F.col("base"), 9))
    sizes = rows.groupBy("medida").agg(F.collect_list("size").alias("sizes"))
    larger = F.size(F.filter("sizes", lambda s: s > F.coalesce("size", F.lit(float("inf")))))
    return rows.join(F.broadcast(sizes), "medida").select("area", "medida", "base", "despues", "esperado", "efecto", (larger + 1).cast("long").alias("puesto"))
