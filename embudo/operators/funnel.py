"""Measures beside the report: leads counted once, conflicts between campaign registrations,
dated weekly conversion, and how far leads get in the funnel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embudo.config import DASHBOARD_SOURCES
from embudo.functions.columns import report_pct
from embudo.operators.joins import left_join_nullable_key
from embudo.operators.report import SEGMENT_KEYS, SOURCE_KEYS

# Funnel steps in order, by the exact name of their event.
FUNNEL_STEPS = ("Lead creado", "Contacto", "Primer asignacion", "Visita agendada", "Oferta enviada")
MEASURES = ("filas", "creados", "calificados", "rechazados", "pendientes")


def campaign_conflict_impact(classified: DataFrame, campaigns: DataFrame, captured: str) -> DataFrame:
    """Rows that campaigns registered with differing channel or platform add to each segment.

    A row of a name registered k times stands for 1/k of a row; the rest was added by the
    join. ``captured`` is the column with the lead's campaign name. ``pct_canal`` is the
    added share of all rows of the segment's source and channel.
    """
    pair = F.struct("mkt_channel_medium", "mkt_platform")
    names = campaigns.where(F.col("campana_mercadeo_original").isNotNull()).groupBy(F.col("campana_mercadeo_original").alias("_name"))
    names = names.agg(F.count("*").alias("_k"), F.count_distinct(pair).alias("_pairs")).where(F.col("_pairs") > 1)
    rows = left_join_nullable_key(classified, names, captured, "_name", spread_by="nid")
    added = F.coalesce(1 - 1 / F.col("_k"), F.lit(0.0))
    of = lambda outcome: F.sum(F.when(F.col("estado_categorizado") == outcome, added).otherwise(F.lit(0.0)))
    segments = rows.groupBy(*SEGMENT_KEYS).agg(
        F.count("*").alias("creados"),
        F.sum(added).alias("agregados"),
        of("Calificado").alias("calificados_agregados"),
        of("Rechazado").alias("rechazados_agregados"),
    )
    totals = segments.groupBy(*SOURCE_KEYS).agg((100 * F.sum("agregados") / F.sum("creados")).alias("pct_canal"))
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")) for c in SOURCE_KEYS]
    return segments.alias("s").join(totals.alias("t"), same).select("s.*", "pct_canal")


def unique_lead_summary(classified: DataFrame) -> DataFrame:
    """The report's measures with each lead counted once, in total, per source and per channel.

    ``filas`` is what the report counts: the rows after its joins. A lead has one source
    and one outcome, so sources add up to the total; channels need not add up to their source.
    """
    per_lead = ["nid", "estado_categorizado"]
    channel = classified.groupBy(*SOURCE_KEYS, *per_lead).agg(F.count("*").alias("n"))
    source = channel.groupBy("fuente", *per_lead).agg(F.sum("n").alias("n"))
    of = lambda outcome: F.count_if(F.col("estado_categorizado") == outcome)
    measures = [
        F.coalesce(F.sum("n"), F.lit(0)).alias("filas"),
        F.count("*").alias("creados"),
        of("Calificado").alias("calificados"),
        of("Rechazado").alias("rechazados"),
        of("Pendiente").alias("pendientes"),
    ]
    none = F.lit(None).cast("string")
    levels = [
        source.agg(*measures).select(F.lit("total").alias("nivel"), none.alias("fuente"), none.alias("mkt_channel_medium"), "*"),
        source.groupBy("fuente").agg(*measures).select(F.lit("fuente").alias("nivel"), "fuente", none.alias("mkt_channel_medium"), *MEASURES),
        channel.groupBy(*SOURCE_KEYS).agg(*measures).select(F.lit("canal").alias("nivel"), "*"),
    ]
    rows = levels[0].unionByName(levels[1]).unionByName(levels[2])
    return rows.withColumn("pct_calificados", report_pct("calificados", "creados"))


def week_over_week_conversion(cube: DataFrame, sources: Sequence[str] = DASHBOARD_SOURCES) -> DataFrame:
    """Conversion per shown channel and week (named by its dated Monday), with the change
    against the calendar week before. ``cube`` has whole ``cantidad`` per day."""
    shown = cube.where(F.col("fuente").isin(*sources) & F.col("canal").startswith(F.col("fuente")))
    week = F.date_trunc("week", F.to_date("fecha_creacion")).cast("date").alias("semana")
    weeks = shown.groupBy("fuente", "canal", week).agg(
        F.sum("cantidad").cast("long").alias("total"),
        F.sum(F.when(F.col("estado_especifico") == "Calificado", F.col("cantidad")).otherwise(0)).cast("long").alias("calificados"),
    )
    weeks = weeks.withColumn("cvr", F.when(F.col("total") != 0, F.col("calificados") / F.col("total")))
    order = Window.partitionBy("fuente", "canal").orderBy("semana")
    before = lambda column: F.when(F.lag("semana").over(order) == F.date_sub("semana", 7), F.lag(column).over(order))
    return weeks.select(
        "fuente",
        "canal",
        "semana",
        F.date_format("semana", "dd/MM/yyyy").alias("etiqueta"),
        "total",
        "calificados",
        "cvr",
        F.coalesce(before("total"), F.lit(0)).alias("total_previo"),
        (F.col("cvr") - before("cvr")).alias("cambio_cvr"),
    )


def funnel_conversion(leads: DataFrame, events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Per lead source and funnel step, the leads that got there or further, and those that stopped there."""
    known = F.create_map(*[x for i, name in enumerate(steps, start=1) for x in (F.lit(name), F.lit(i))])
    reached = events.where(F.col("nid").isNotNull() & F.col("event_name").isin(*steps))
    reached = reached.groupBy("nid").agg(F.max(known[F.col("event_name")]).alias("_last"))
    furthest = leads.select("nid", "fuente").dropDuplicates(["nid"]).join(reached, "nid", "left")
    stopped = [F.count_if(F.col("_last") == i) for i in range(1, len(steps) + 1)]
    per = furthest.groupBy("fuente").agg(F.count("*").alias("_all"), F.array(*stopped).alias("_stopped"))
    onward = lambda i: F.aggregate(F.slice("_stopped", i, len(steps)), F.lit(0).cast("long"), lambda a, b: a + b)
    rows = [
        F.struct(
            F.lit(i).cast("long").alias("paso"),
            F.lit(name).alias("evento"),
            onward(i).alias("alcanzados"),
            F.col("_stopped")[i - 1].alias("detenidos"),
            (onward(i - 1) if i > 1 else F.col("_all")).alias("_before"),
        )
        for i, name in enumerate(steps, start=1)
    ]
    found = per.select("fuente", F.inline(F.array(*rows)))
    return found.withColumn("pct_paso", report_pct("alcanzados", "_before")).drop("_before")
