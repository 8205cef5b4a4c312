"""Recovered leads: deals that went from out of zone back to qualified.

The cohort is rebuilt from state history, never from the current state id. A
deal is recovered when it has a qualified row in the window and an out-of-zone
row strictly earlier; ``recovered_at`` is the earliest such qualified row. The
audits then check each recovered lead's deal, owner, assignment event and mart
date, and where the recoveries concentrate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embudo.config import (
    DEFAULT_CYCLES,
    FIRST_ASSIGNMENT_EVENT,
    OUT_OF_ZONE_STATE,
    PRICING_STATES,
    QUALIFIED_STATES,
    REASSIGNMENT_EVENT,
    Cycle,
)
from embudo.functions.columns import cycle_label_or_null, ntz, report_pct, week_start
from embudo.operators.history import DEAL_KEYS, with_previous, with_state
from embudo.operators.joins import left_join_nullable_key


def in_days(ts: Column | str, start: dt.date, end: dt.date) -> Column:
    """Whole days ``start``..``end`` of a timestamp (constant bounds, pushed down)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= ntz(start)) & (ts < ntz(end + dt.timedelta(days=1)))


def earliest_after_zone(
    history: DataFrame,
    candidates: Column,
    out_of_zone: int = OUT_OF_ZONE_STATE,
    qualified: Sequence[int] = QUALIFIED_STATES,
    group: dict[str, Column] | None = None,
) -> DataFrame:
    """Per deal (and ``group``), the earliest candidate ``changed_at`` strictly after the
    deal's earliest out-of-zone instant, with the deal's ``first_qualified_at``.

    One aggregate, combined map-side, finds both instants of every deal. The candidates
    are a second scan that their filter prunes. ``group`` maps names to expressions over ``changed_at``.
    """
    group = group or {}
    rows = history.where(F.col("state_id").isin(out_of_zone, *qualified))
    deals = (
        rows.groupBy(*DEAL_KEYS)
        .agg(
            F.min(F.when(F.col("state_id") == out_of_zone, F.col("changed_at"))).alias("_zone_at"),
            F.min(F.when(F.col("state_id") != out_of_zone, F.col("changed_at"))).alias("first_qualified_at"),
        )
        .where(F.col("_zone_at").isNotNull())
    )
    found = history.where(F.col("state_id").isin(*qualified) & candidates).select(*DEAL_KEYS, "changed_at")
    later = found.join(deals, DEAL_KEYS).where(F.col("changed_at") > F.col("_zone_at")).withColumns(group)
    keys = [*DEAL_KEYS, *group]
    return later.groupBy(*keys).agg(F.min("changed_at").alias("changed_at"), F.first("first_qualified_at").alias("first_qualified_at"))


def recovered_leads(
    history: DataFrame,
    start: dt.date,
    end: dt.date,
    out_of_zone: int = OUT_OF_ZONE_STATE,
    qualified: Sequence[int] = QUALIFIED_STATES,
) -> DataFrame:
    """(deal_id, business_line, recovered_at) of deals recovered in the window."""
    return recoveries_detail(history, start, end, out_of_zone, qualified).select(*DEAL_KEYS, "recovered_at")


def net_recoveries(
    history: DataFrame,
    start: dt.date,
    end: dt.date,
    out_of_zone: int = OUT_OF_ZONE_STATE,
    qualified: Sequence[int] = QUALIFIED_STATES,
) -> DataFrame:
    """Recoveries marked 'requalification' when the deal had qualified before, else 'net_new'."""
    detail = recoveries_detail(history, start, end, out_of_zone, qualified)
    return detail.select(*DEAL_KEYS, "recovered_at", "tipo")


def recoveries_detail(
    history: DataFrame,
    start: dt.date,
    end: dt.date,
    out_of_zone: int = OUT_OF_ZONE_STATE,
    qualified: Sequence[int] = QUALIFIED_STATES,
) -> DataFrame:
    """Recovered deals with the deal's first qualified instant and the recovery type."""
    # Rows after the window can neither precede a recovery nor be one.
    known = with_state(history).where(F.col("changed_at") < ntz(end + dt.timedelta(days=1)))
    out = earliest_after_zone(known, in_days("changed_at", start, end), out_of_zone, qualified)
    tipo = F.when(F.col("first_qualified_at") < F.col("changed_at"), F.lit("requalification")).otherwise(F.lit("net_new"))
    return out.select(*DEAL_KEYS, F.col("changed_at").alias("recovered_at"), "first_qualified_at", tipo.alias("tipo"))


def reactivation_episodes(
    history: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    out_of_zone: int = OUT_OF_ZONE_STATE,
    qualified: Sequence[int] = QUALIFIED_STATES,
) -> DataFrame:
    """Every qualified row in the window (by default, ever) whose previous zone-or-qualified row is out
    of zone. At an equal instant qualified rows come first, so a tie never counts."""
    # Repeated (instant, kind) pairs collapse inside the (deal, day) partitioning the
    # previous-row window needs anyway, so the rows are shuffled once.
    kept = (
        with_state(history)
        .where(F.col("state_id").isin(out_of_zone, *qualified))
        .select(
            *DEAL_KEYS,
            "changed_at",
            (F.col("state_id") == out_of_zone).alias("is_zone"),
            F.to_date("changed_at").alias("_day"),
        )
        .repartition(*DEAL_KEYS, "_day")
        .distinct()
    )
    paired = with_previous(kept, DEAL_KEYS, ["changed_at", "is_zone"], ["changed_at", "is_zone"], day="_day")
    episodes = paired.where(~F.col("is_zone") & F.coalesce(F.col("prev_is_zone"), F.lit(False)))
    if start and end:
        episodes = episodes.where(in_days("changed_at", start, end))
    return episodes.select(
        *DEAL_KEYS, F.col("changed_at").alias("episode_at"), F.col("prev_changed_at").alias("zone_at")
    )


def recoveries_by_cycle(
    history: DataFrame,
    cycles: Sequence[Cycle] = DEFAULT_CYCLES,
    out_of_zone: int = OUT_OF_ZONE_STATE,
    qualified: Sequence[int] = QUALIFIED_STATES,
) -> DataFrame:
    """Recovered deals per cycle (a qualified row in the cycle after an earlier
    out-of-zone row) and how many had qualified before; all cycles listed."""
    h = with_state(history)
    lo, hi = min(c.start for c in cycles), max(c.end for c in cycles)
    cycle = {"ciclo": cycle_label_or_null(F.to_date("changed_at"), cycles)}
    rec = earliest_after_zone(h, in_days("changed_at", lo, hi), out_of_zone, qualified, cycle).where(F.col("ciclo").isNotNull())
    counts = rec.groupBy("ciclo").agg(
        F.count(F.lit(1)).alias("recuperados"),
        F.count_if(F.col("first_qualified_at") < F.col("changed_at")).alias("recalificados"),
    )
    spark = history.sparkSession
    labels = spark.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(c.number).alias("n"), F.lit(c.label).alias("ciclo")) for c in cycles]))
    )
    out = labels.join(F.broadcast(counts), "ciclo", "left")
    return out.select(
        "ciclo",
        F.coalesce(F.col("recuperados"), F.lit(0)).cast("long").alias("recuperados"),
        F.coalesce(F.col("recalificados"), F.lit(0)).cast("long").alias("recalificados"),
    )


# --- audits of the recovered cohort -------------------------------------------


def distinct_leads(leads: DataFrame) -> DataFrame:
    """One row per lead id (repeated lead rows are exact copies)."""
    return leads.dropDuplicates(["nid"])


def recovered_lead_attributes(recovered: DataFrame, leads: DataFrame) -> DataFrame:
    """Recovered deals with their lead's id, area and current state.

    The join runs before the deduplication, so only matched lead rows are
    deduplicated.
    """
    lead_cols = leads.select("nid", "id_negocio", "area_metropolitana", "id_ultimo_estado", "estado").where(
        F.col("id_negocio").isNotNull()
    )
    joined = recovered.join(lead_cols, recovered["deal_id"] == lead_cols["id_negocio"], "inner")
    return joined.select(
        "deal_id", "nid", "business_line", "recovered_at", "area_metropolitana", "id_ultimo_estado", "estado"
    ).dropDuplicates(["deal_id", "nid"])


def cohort(attributes: DataFrame) -> DataFrame:
    """Distinct lead ids of the recovered cohort."""
    return attributes.select("nid").distinct()


def first_assignment_leads(events: DataFrame, name: str = FIRST_ASSIGNMENT_EVENT) -> DataFrame:
    """Lead ids with a first-assignment event (exact name) and their earliest one."""
    return (
        events.where(F.col("nid").isNotNull() & (F.col("event_name") == name))
        .groupBy("nid")
        .agg(F.min("event_at").alias("primer_evento"))
    )


def deal_flags(deals: DataFrame, ids: DataFrame) -> DataFrame:
    """Per lead of ``ids``: whether it has an owned deal and its distinct owners."""
    return (
        deals.join(ids, "nid", "left_semi")
        .groupBy("nid")
        .agg(
            F.lit(True).alias("con_deal"),
            F.count_if(F.col("owner_id").isNotNull()).alias("_owned"),
            F.count_distinct("owner_id").alias("owners"),
        )
        .withColumn("con_owner", F.col("_owned") > 0)
        .drop("_owned")
    )


def recovered_by_state(attributes: DataFrame) -> DataFrame:
    """Cohort leads per current state name, with the share of the cohort."""
    ids = attributes.select("nid", "estado").distinct()
    size = cohort(attributes).agg(F.count(F.lit(1))).scalar()
    per = ids.groupBy("estado").agg(F.count_distinct("nid").alias("leads"))
    return per.select("estado", "leads", report_pct("leads", size).alias("pct"))


def area_lift(attributes: DataFrame, leads: DataFrame) -> DataFrame:
    """Per area of the whole lead table: share of recovered leads against share of
    all leads, unrounded. NULL is its own area."""
    base = distinct_leads(leads).groupBy("area_metropolitana").agg(F.count(F.lit(1)).alias("base"))
    rec = (
        attributes.select("nid", "area_metropolitana")
        .distinct()
        .groupBy("area_metropolitana")
        .agg(F.count(F.lit(1)).alias("recuperados"))
    )
    # A lead id carries one area (repeated lead rows are copies), so the totals are
    # the sums of the per-area counts.
    total_rec = rec.agg(F.sum("recuperados")).scalar()
    total_base = base.agg(F.sum("base")).scalar()
    joined = base.join(rec, base["area_metropolitana"].eqNullSafe(rec["area_metropolitana"]), "left").select(
        base["area_metropolitana"], "base", F.coalesce(rec["recuperados"], F.lit(0)).alias("recuperados")
    )
    pct_rec = F.when(F.coalesce(total_rec, F.lit(0)) > 0, F.lit(100.0) * F.col("recuperados") / total_rec)
    pct_base = F.lit(100.0) * F.col("base") / total_base
    return joined.select(
        "area_metropolitana",
        F.col("recuperados").cast("long"),
        F.col("base").cast("long"),
        pct_rec.alias("pct_recuperados"),
        pct_base.alias("pct_base"),
        (pct_rec / pct_base).alias("lift"),
    )


def assignment_coverage(attributes: DataFrame, deals: DataFrame, events: DataFrame) -> DataFrame:
    """Cohort size and how many have a deal, an owned deal and a first-assignment event."""
    ids = cohort(attributes)
    flags = deal_flags(deals, ids)
    event_ids = first_assignment_leads(events.join(ids, "nid", "left_semi")).select("nid", F.lit(True).alias("con_evento"))
    joined = ids.join(flags, "nid", "left").join(event_ids, "nid", "left")
    agg = joined.agg(
        F.count(F.lit(1)).alias("cohorte"),
        F.count_if(F.coalesce(F.col("con_deal"), F.lit(False))).alias("con_deal"),
        F.count_if(F.coalesce(F.col("con_owner"), F.lit(False))).alias("con_owner"),
        F.count_if(F.coalesce(F.col("con_evento"), F.lit(False))).alias("con_evento"),
    )
    return agg.select(
        "cohorte",
        "con_deal",
        "con_owner",
        "con_evento",
        report_pct("con_deal", "cohorte").alias("pct_deal"),
        report_pct("con_owner", "cohorte").alias("pct_owner"),
        report_pct("con_evento", "cohorte").alias("pct_evento"),
    )


def timing_class(dia: Column, recovered_at: Column) -> Column:
    """'previa' if assigned before the recovery date, 'nueva' on or after, 'sin_mart' without a mart row."""
    return (
        F.when(dia.isNull(), F.lit("sin_mart"))
        .when(dia < F.to_date(recovered_at), F.lit("previa"))
        .otherwise(F.lit("nueva"))
    )


def assignment_timing(attributes: DataFrame, mart: DataFrame) -> DataFrame:
    """Cohort split into assigned before recovery, newly assigned and never in the
    mart: always three rows, with shares and mean lag in days."""
    members = attributes.select("nid", "recovered_at").distinct()
    joined = members.join(mart.select("nid", "dia"), "nid", "left")
    joined = joined.withColumns(
        {
            "clase": timing_class(F.col("dia"), F.col("recovered_at")),
            "lag": F.datediff(F.to_date("recovered_at"), F.col("dia")),
        }
    )
    agg = joined.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("clase") == c).alias(f"n_{c}") for c in ("previa", "nueva", "sin_mart")],
        *[F.avg(F.when(F.col("clase") == c, F.col("lag"))).alias(f"lag_{c}") for c in ("previa", "nueva")],
    )
    rows = agg.select(
        "total",
        F.inline(
            F.array(
                F.struct(F.lit("previa").alias("clase"), F.col("n_previa").alias("leads"), F.col("lag_previa").alias("lag_medio_dias")),
                F.struct(F.lit("nueva").alias("clase"), F.col("n_nueva").alias("leads"), F.col("lag_nueva").alias("lag_medio_dias")),
                F.struct(
                    F.lit("sin_mart").alias("clase"),
                    F.col("n_sin_mart").alias("leads"),
                    F.lit(None).cast("double").alias("lag_medio_dias"),
                ),
            )
        ),
    )
    return rows.select(
        "clase", F.col("leads").cast("long"), report_pct("leads", "total").alias("pct"), "lag_medio_dias"
    )


def orphan_leads(attributes: DataFrame, deals: DataFrame) -> DataFrame:
    """Cohort leads with no deal ('sin_deal') or only unowned deals ('sin_owner')."""
    ids = cohort(attributes)
    flags = deal_flags(deals, ids)
    joined = ids.join(flags, "nid", "left")
    motivo = F.when(F.col("con_deal").isNull(), F.lit("sin_deal")).when(~F.col("con_owner"), F.lit("sin_owner"))
    return joined.select("nid", motivo.alias("motivo")).where(F.col("motivo").isNotNull())


def verified_assignments(attributes: DataFrame, deals: DataFrame, events: DataFrame) -> DataFrame:
    """Cohort leads with both an owned deal and a first-assignment event."""
    ids = cohort(attributes)
    owned = (
        deals.where(F.col("owner_id").isNotNull())
        .join(ids, "nid", "left_semi")
        .groupBy("nid")
        .agg(F.count_distinct("owner_id").alias("owners"))
    )
    first = first_assignment_leads(events).join(ids, "nid", "left_semi")
    return owned.join(first, "nid", "inner").select("nid", "owners", "primer_evento")


def missing_from_mart(attributes: DataFrame, mart: DataFrame, events: DataFrame) -> DataFrame:
    """Recovered rows whose lead has no mart row, flagged when the event exists."""
    rows = attributes.select("deal_id", "nid", "recovered_at").join(mart.select("nid"), "nid", "left_anti")
    event_ids = first_assignment_leads(events.join(rows.select("nid"), "nid", "left_semi")).select("nid", F.lit(True).alias("_ev"))
    out = rows.join(event_ids, "nid", "left")
    return out.select("deal_id", "nid", "recovered_at", F.coalesce(F.col("_ev"), F.lit(False)).alias("con_evento"))


def state_owner_mismatch(leads: DataFrame, deals: DataFrame, out_of_zone: int = OUT_OF_ZONE_STATE) -> DataFrame:
    """Leads currently out of zone whose deals still carry an owner."""
    zone = distinct_leads(leads.where(F.col("id_ultimo_estado") == out_of_zone)).select("nid", "area_metropolitana")
    owned = (
        deals.where(F.col("owner_id").isNotNull())
        .join(zone.select("nid"), "nid", "left_semi")
        .groupBy("nid")
        .agg(F.count_distinct("owner_id").alias("owners"))
    )
    return zone.join(owned, "nid", "inner").select("nid", "area_metropolitana", "owners")


def recovery_mix_by_area(net: DataFrame, leads: DataFrame) -> DataFrame:
    """Per area, recovered leads split into net new and requalified."""
    attrs = recovered_lead_attributes(net, leads.select("nid", "id_negocio", "area_metropolitana", "id_ultimo_estado", "estado"))
    tipo = net.select(*DEAL_KEYS, "tipo")
    rows = attrs.join(tipo, DEAL_KEYS, "inner")
    per = rows.groupBy("area_metropolitana").agg(
        F.count_distinct(F.when(F.col("tipo") == "net_new", F.col("nid"))).alias("net_new"),
        F.count_distinct(F.when(F.col("tipo") == "requalification", F.col("nid"))).alias("requalification"),
    )
    return per.select(
        "area_metropolitana",
        "net_new",
        "requalification",
        report_pct("requalification", F.col("net_new") + F.col("requalification")).alias("pct_requalification"),
    )


def recovery_audit(
    net: DataFrame, leads: DataFrame, deals: DataFrame, events: DataFrame, mart: DataFrame
) -> DataFrame:
    """One row per recovered (deal, lead) with every check of the diagnosis."""
    attrs = recovered_lead_attributes(net, leads)
    rows = attrs.join(net.select(*DEAL_KEYS, "tipo"), DEAL_KEYS, "inner")
    ids = rows.select("nid").distinct()
    flags = deal_flags(deals, ids).select("nid", "con_deal", "con_owner")
    event_ids = first_assignment_leads(events).join(ids, "nid", "left_semi").select("nid", F.lit(True).alias("con_evento"))
    dia = mart.join(ids, "nid", "left_semi").select("nid", F.col("dia").alias("dia_mart"))
    out = rows.join(flags, "nid", "left").join(event_ids, "nid", "left").join(dia, "nid", "left")
    return out.select(
        "deal_id",
        "nid",
        "business_line",
        "area_metropolitana",
        "estado",
        "recovered_at",
        "tipo",
        F.coalesce(F.col("con_deal"), F.lit(False)).alias("con_deal"),
        F.coalesce(F.col("con_owner"), F.lit(False)).alias("con_owner"),
        F.coalesce(F.col("con_evento"), F.lit(False)).alias("con_evento"),
        "dia_mart",
        timing_class(F.col("dia_mart"), F.col("recovered_at")).alias("timing"),
    )


def requalification_gap(detail: DataFrame, leads: DataFrame) -> DataFrame:
    """Per area, the requalified recoveries and the whole days between each deal's
    first qualification and its recovery (mean, exact median, range).

    A long gap means the zone reopening re-typed a lead that had already gone
    through the funnel, rather than offering a new one. The median is exact: its
    buffer holds one count per distinct gap in days, not one entry per lead.
    """
    req = detail.where(F.col("tipo") == "requalification").select(
        *DEAL_KEYS,
        "recovered_at",
        F.datediff(F.to_date("recovered_at"), F.to_date("first_qualified_at")).alias("dias"),
    )
    attrs = recovered_lead_attributes(req.select(*DEAL_KEYS, "recovered_at"), leads)
    rows = attrs.join(req.select(*DEAL_KEYS, "dias"), DEAL_KEYS, "inner")
    return rows.groupBy("area_metropolitana").agg(
        F.count_distinct("nid").alias("recalificados"),
        F.avg("dias").alias("dias_medio"),
        F.median("dias").alias("dias_mediana"),
        F.min("dias").alias("dias_min"),
        F.max("dias").alias("dias_max"),
    )


def pricing_followup(attributes: DataFrame, states: Sequence[str] = PRICING_STATES) -> DataFrame:
    """Per area of the cohort, how many recovered leads sit in a pricing state.

    Those leads need pricing (a newly opened zone has no comparables), not an
    owner, so they are not an assignment failure.
    """
    ids = attributes.select("nid", "area_metropolitana", "estado").distinct()
    per = ids.groupBy("area_metropolitana").agg(
        F.count(F.lit(1)).alias("recuperados"),
        F.count_if(F.col("estado").isin(*states)).alias("en_pricing"),
    )
    return per.select("area_metropolitana", "recuperados", "en_pricing", report_pct("en_pricing", "recuperados").alias("pct_pricing"))


def reassignment_after_recovery(attributes: DataFrame, events: DataFrame, name: str = REASSIGNMENT_EVENT) -> DataFrame:
    """Recovered rows whose lead has a reassignment event strictly after the recovery:
    the lead really changed hands, rather than only changing state.

    Events delivered twice count once (same ``event_id``).
    """
    members = attributes.select("deal_id", "nid", "recovered_at").distinct()
    moves = (
        events.where(F.col("nid").isNotNull() & (F.col("event_name") == name))
        .select("nid", "event_id", "event_at")
        .join(members.select("nid"), "nid", "left_semi")
    )
    after = members.join(moves, "nid", "inner").where(F.col("event_at") > F.col("recovered_at"))
    return after.groupBy("deal_id", "nid", "recovered_at").agg(
        F.count_distinct("event_id").alias("reasignaciones"),
        F.min("event_at").alias("primera_reasignacion"),
    )


def weekly_reactivations(
    history: DataFrame,
    leads: DataFrame,
    mart: DataFrame,
    out_of_zone: int = OUT_OF_ZONE_STATE,
    qualified: Sequence[int] = QUALIFIED_STATES,
) -> DataFrame:
    """Per week (Monday) of the whole history, the leads recovered that week split
    by their first-assignment mart date: 'reactivaciones' were already assigned
    before the recovery day, so the one-row-per-lead mart shows nothing new;
    'nuevas' got their first assignment on or after it; 'sin_mart' have no row.

    A recovery needs a new closure: only the first qualified row after an out-of-zone
    row counts. A deal that does this twice in a week counts with the first.
    """
    week = week_start(F.to_date("episode_at")).alias("semana")
    episodes = reactivation_episodes(history, out_of_zone=out_of_zone, qualified=qualified)
    rec = episodes.groupBy(*DEAL_KEYS, week).agg(F.min("episode_at").alias("changed_at"))
    ids = leads.where(F.col("id_negocio").isNotNull()).select("nid", "id_negocio").distinct()
    rows = rec.join(ids, rec["deal_id"] == ids["id_negocio"], "inner").join(mart.select("nid", "dia"), "nid", "left")
    classes = rows.select("semana", "nid", timing_class(F.col("dia"), F.col("changed_at")).alias("clase")).distinct()
    per = classes.groupBy("semana").agg(
        F.count_distinct("nid").alias("recuperados"),
        F.count_if(F.col("clase") == "previa").alias("reactivaciones"),
        F.count_if(F.col("clase") == "nueva").alias("nuevas"),
        F.count_if(F.col("clase") == "sin_mart").alias("sin_mart"),
    )
    return per.select(
        "semana",
        "recuperados",
        "reactivaciones",
        "nuevas",
        "sin_mart",
        report_pct("reactivaciones", "recuperados").alias("pct_reactivaciones"),
    )


def zone_closure_owner_drift(
    history: DataFrame, leads: DataFrame, deals: DataFrame, out_of_zone: int = OUT_OF_ZONE_STATE
) -> DataFrame:
    """Leads currently out of zone, per area and week (Monday) of their deal's latest
    out-of-zone row, and how many still have an owned deal.

    Closing a zone rewrites the state but keeps the owner, so a high share here is
    the decoupling a later reopening turns into apparent "unassigned" recoveries.
    Leads without a deal id, or whose history has no out-of-zone row, get a NULL week.
    """
    closed = (
        with_state(history)
        .where(F.col("state_id") == out_of_zone)
        .groupBy("deal_id")
        .agg(F.max("changed_at").alias("zone_at"))
    )
    zone_leads = distinct_leads(leads.where(F.col("id_ultimo_estado") == out_of_zone)).select("nid", "id_negocio", "area_metropolitana")
    owned = deals.where(F.col("owner_id").isNotNull()).select("nid").join(zone_leads.select("nid"), "nid", "left_semi")
    owned = owned.distinct().select("nid", F.lit(True).alias("_owned"))
    rows = (
        left_join_nullable_key(zone_leads, closed, "id_negocio", "deal_id", spread_by="nid")
        .join(owned, "nid", "left")
        .select(
            "area_metropolitana",
            week_start(F.to_date("zone_at")).alias("semana"),
            F.coalesce(F.col("_owned"), F.lit(False)).alias("con_owner"),
        )
    )
    per = rows.groupBy("area_metropolitana", "semana").agg(
        F.count(F.lit(1)).alias("fuera_de_zona"),
        F.count_if("con_owner").alias("con_owner"),
    )
    return per.select(
        "area_metropolitana", "semana", "fuera_de_zona", "con_owner", report_pct("con_owner", "fuera_de_zona").alias("pct_con_owner")
    )


def late_history_impact(
    history: DataFrame,
    start: dt.date,
    end: dt.date,
    seen_at: dt.datetime,
    out_of_zone: int = OUT_OF_ZONE_STATE,
    qualified: Sequence[int] = QUALIFIED_STATES,
) -> DataFrame:
    """Recoveries that rows loaded after ``seen_at`` created ('nueva') or moved
    earlier ('movida'), against a run that saw only the rows loaded by then.

    More rows can only add a recovery or make it earlier, so a run over the rows
    loaded so far never reports one that disappears later; this lists what it misses.
    """
    known = with_state(history).where(F.col("changed_at") < ntz(end + dt.timedelta(days=1)))
    known = known.withColumn("_seen", F.col("loaded_at") <= ntz(seen_at))
    at = F.col("changed_at")
    zones = known.where(F.col("state_id") == out_of_zone).groupBy(*DEAL_KEYS)
    zones = zones.agg(F.min(at).alias("_zone_at"), F.min(F.when(F.col("_seen"), at)).alias("_zone_seen_at"))
    found = known.where(F.col("state_id").isin(*qualified) & in_days("changed_at", start, end)).select(*DEAL_KEYS, "changed_at", "_seen")
    both = found.join(zones, DEAL_KEYS).groupBy(*DEAL_KEYS).agg(
        F.min(F.when(at > F.col("_zone_at"), at)).alias("recovered_at"),
        F.min(F.when(F.col("_seen") & (at > F.col("_zone_seen_at")), at)).alias("visto_at"),
    )
    changed = both.where(F.col("recovered_at").isNotNull() & ~F.col("recovered_at").eqNullSafe(F.col("visto_at")))
    cambio = F.when(F.col("visto_at").isNull(), F.lit("nueva")).otherwise(F.lit("movida"))
    return changed.select(*DEAL_KEYS, "recovered_at", "visto_at", cambio.alias("cambio"))


def recovery_followup_by_cycle(
    history: DataFrame,
    leads: DataFrame,
    mart: DataFrame,
    events: DataFrame,
    cycles: Sequence[Cycle] = DEFAULT_CYCLES,
    out_of_zone: int = OUT_OF_ZONE_STATE,
    qualified: Sequence[int] = QUALIFIED_STATES,
    pricing_states: Sequence[str] = PRICING_STATES,
    reassignment: str = REASSIGNMENT_EVENT,
) -> DataFrame:
    """Per business cycle (all cycles listed), the leads recovered in it and their
    follow-up: mart timing ('previa', 'nueva', 'sin_mart'), a reassignment event
    after the recovery, and a current pricing state.

    A deal's recovery in a cycle is its earliest qualified row of the cycle after
    its first out-of-zone row. Counts are distinct leads; a lead with two recovered
    deals in one cycle counts once in each class its recoveries fall in.
    """
    lo, hi = min(c.start for c in cycles), max(c.end for c in cycles)
    cycle = {"ciclo": cycle_label_or_null(F.to_date("changed_at"), cycles)}
    rec = earliest_after_zone(with_state(history), in_days("changed_at", lo, hi), out_of_zone, qualified, cycle)
    rec = rec.where(F.col("ciclo").isNotNull())
    ids = leads.where(F.col("id_negocio").isNotNull()).select("nid", "id_negocio", "estado").distinct()
    members = rec.join(ids, rec["deal_id"] == ids["id_negocio"], "inner").select(
        "ciclo", "nid", F.col("changed_at").alias("recovered_at"), "estado"
    )
    keys = ["ciclo", "nid", "recovered_at"]
    moves = (
        events.where(F.col("nid").isNotNull() & (F.col("event_name") == reassignment))
        .select("nid", "event_at")
        .join(members.select("nid"), "nid", "left_semi")
    )
    moved = (
        members.select(*keys)
        .join(moves, "nid", "inner")
        .where(F.col("event_at") > F.col("recovered_at"))
        .select(*keys)
        .distinct()
        .withColumn("_moved", F.lit(True))
    )
    followed = members.join(mart.select("nid", "dia"), "nid", "left").join(moved, keys, "left")
    clase = timing_class(F.col("dia"), F.col("recovered_at"))
    per = followed.groupBy("ciclo").agg(
        F.count_distinct("nid").alias("recuperados"),
        *[F.count_distinct(F.when(clase == c, F.col("nid"))).alias(c) for c in ("previa", "nueva", "sin_mart")],
        F.count_distinct(F.when(F.col("_moved"), F.col("nid"))).alias("reasignados"),
        F.count_distinct(F.when(F.col("estado").isin(*pricing_states), F.col("nid"))).alias("en_pricing"),
    )
    spark = history.sparkSession
    labels = spark.range(1).select(F.inline(F.array(*[F.struct(F.lit(c.label).alias("ciclo")) for c in cycles])))
    # One row per cycle at most, so the broadcast is bounded by the calendar.
    out = labels.join(F.broadcast(per), "ciclo", "left")
    measures = ["recuperados", "previa", "nueva", "sin_mart", "reasignados", "en_pricing"]
    return out.select("ciclo", *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in measures])


def owner_reassignment_lag(attributes: DataFrame, events: DataFrame, name: str = REASSIGNMENT_EVENT) -> DataFrame:
    """Per area of the recovered cohort: leads, leads reassigned after their recovery,
    and the whole days from the recovery to the first reassignment (mean, exact
    median), to tell a working reassignment flow from a stalled one."""
    keys = ["deal_id", "nid", "recovered_at"]
    members = attributes.select(*keys, "area_metropolitana").distinct()
    moved = reassignment_after_recovery(attributes, events, name).select(*keys, "primera_reasignacion")
    rows = members.join(moved, keys, "left")
    dias = F.datediff(F.to_date("primera_reasignacion"), F.to_date("recovered_at"))
    per = rows.groupBy("area_metropolitana").agg(
        F.count_distinct("nid").alias("recuperados"),
        F.count_distinct(F.when(F.col("primera_reasignacion").isNotNull(), F.col("nid"))).alias("reasignados"),
        F.avg(dias).alias("dias_medio"),
        F.median(dias).alias("dias_mediana"),
    )
    return per.select(
        "area_metropolitana",
        "recuperados",
        "reasignados",
        report_pct("reasignados", "recuperados").alias("pct_reasignados"),
        "dias_medio",
        "dias_mediana",
    )
