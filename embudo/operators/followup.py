"""Work lists and the weekly review: which leads need attention, judged by history, owner and events."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embudo.config import DEFAULT_TAXONOMY, OUT_OF_ZONE_STATE, QUALIFIED_STATES
from embudo.functions.columns import week_start
from embudo.operators.assignments import first_assignment_events
from embudo.operators.history import with_state
from embudo.operators.joins import left_join_nullable_key
from embudo.operators.recovery import distinct_leads, reactivation_episodes


def zone_reopening_candidates(
    history: DataFrame,
    leads: DataFrame,
    mart: DataFrame,
    events: DataFrame,
    out_of_zone: int = OUT_OF_ZONE_STATE,
    qualified: Sequence[int] = QUALIFIED_STATES,
    discarded: Sequence[int] = tuple(s for s in DEFAULT_TAXONOMY.rejected if s != OUT_OF_ZONE_STATE),
) -> DataFrame:
    """Leads whose deal is out of zone at its latest instant, with what that deal's and lead's past says.

    ``oportunidad`` is 'nueva' if the deal never qualified, was never discarded for another
    reason and the lead was never assigned, else 'repetida'.
    """
    state = F.col("state_id")
    # Of several rows at the latest instant, one that is out of zone sorts last.
    deals = with_state(history).groupBy("deal_id").agg(
        F.max(F.struct("changed_at", (state == out_of_zone).alias("closed"))).alias("_last"),
        F.max(state.isin(*qualified)).alias("ya_calificado"),
        F.max(state.isin(*discarded)).alias("ya_descartado"),
    )
    ids = leads.where(F.col("id_negocio").isNotNull()).select("nid", "id_negocio", "area_metropolitana")
    found = ids.join(deals.where("_last.closed"), F.col("id_negocio") == F.col("deal_id")).dropDuplicates(["deal_id", "nid"])
    assigned = mart.select("nid").unionByName(first_assignment_events(events).select("nid")).distinct()
    found = found.join(assigned.withColumn("_assigned", F.lit(True)), "nid", "left")
    found = found.withColumn("ya_asignado", F.coalesce("_assigned", F.lit(False)))
    seen = F.col("ya_calificado") | F.col("ya_asignado") | F.col("ya_descartado")
    return found.select(
        "deal_id", "nid", "area_metropolitana", F.col("_last.changed_at").alias("ultimo_cambio"),
        "ya_calificado", "ya_asignado", "ya_descartado", F.when(seen, "repetida").otherwise("nueva").alias("oportunidad"),
    )


def unassigned_qualified_leads(
    leads: DataFrame,
    deals: DataFrame,
    events: DataFrame,
    mart: DataFrame,
    history: DataFrame,
    as_of: dt.date,
    qualified: Sequence[int] = QUALIFIED_STATES,
) -> DataFrame:
    """Qualified leads without both a deal owner and a first-assignment event, with what is missing and their wait in days."""
    cohort = distinct_leads(leads.where(F.col("id_ultimo_estado").isin(*qualified)))
    owned = deals.groupBy("nid").agg(F.max(F.col("owner_id").isNotNull()).alias("_owned"))
    assigned = first_assignment_events(events).select("nid").distinct().withColumn("_event", F.lit(True))
    checked = cohort.join(owned, "nid", "left").join(assigned, "nid", "left")
    reason = (
        F.when(F.col("_owned").isNull(), "sin_deal").when(~F.col("_owned"), "sin_owner").when(F.col("_event").isNull(), "sin_evento")
    )
    missing = checked.withColumn("motivo", reason).where(F.col("motivo").isNotNull())
    last = history.where(F.col("state_id").isin(*qualified)).groupBy("deal_id").agg(F.max("changed_at").alias("calificado_at"))
    out = missing.join(mart.select("nid", F.col("dia").alias("dia_mart")), "nid", "left")
    out = left_join_nullable_key(out, last, "id_negocio", "deal_id", spread_by="nid")
    wait = F.datediff(F.lit(as_of), F.to_date("calificado_at")).cast("long")
    return out.select("nid", "fuente", "area_metropolitana", "motivo", "dia_mart", "calificado_at", wait.alias("dias_espera"))


def weekly_business_review(leads: DataFrame, mart: DataFrame, history: DataFrame) -> DataFrame:
    """Per week (Monday) and source: leads created, first assignments, and leads that came back from
    out of zone, with those of them that the mart already held before they came back."""
    people = distinct_leads(leads.select("nid", "id_negocio", "fuente", "fecha_creacion"))
    week = lambda day: week_start(day).alias("semana")
    measures = ["creados", "asignaciones", "reactivados", "ya_asignados"]

    def counted(rows: DataFrame, **found) -> DataFrame:
        zero = F.lit(0).cast("long")
        return rows.groupBy("semana", "fuente").agg(*[found.get(m, F.max(zero)).alias(m) for m in measures])

    created = counted(people.select(week(F.to_date("fecha_creacion")), "fuente"), creados=F.count("*"))
    assigned = mart.join(people.select("nid", "fuente"), "nid", "left").select(week("dia"), "fuente")
    episodes = reactivation_episodes(history).groupBy("deal_id", week(F.to_date("episode_at"))).agg(F.min("episode_at").alias("_at"))
    back = episodes.join(people.where("id_negocio is not null"), F.col("deal_id") == F.col("id_negocio"))
    back = back.select("semana", "nid", "fuente", "_at").join(mart.select("nid", "dia"), "nid", "left")
    parts = [
        created,
        counted(assigned, asignaciones=F.count("*")),
        counted(back, reactivados=F.count("*"), ya_asignados=F.count_if(F.col("dia") < F.to_date("_at"))),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("semana", "fuente").agg(*[F.sum(m).alias(m) for m in measures])
