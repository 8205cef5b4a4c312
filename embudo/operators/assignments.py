"""First-assignment mart and funnel-event measures.

The mart holds one row per lead with the date of its first assignment. It is
built from the event log (earliest exact 'Primer asignacion' event per lead),
merged incrementally without rewriting existing rows, and reconciled against the
log lead by lead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embudo.config import FIRST_ASSIGNMENT_EVENT
from embudo.functions.columns import event_name_key, report_pct, week_start
from embudo.operators.recovery import distinct_leads


def first_assignment_events(events: DataFrame, name: str = FIRST_ASSIGNMENT_EVENT) -> DataFrame:
    """Events with a lead id and exactly the first-assignment name (variants excluded)."""
    return events.where(F.col("nid").isNotNull() & (F.col("event_name") == name))


def first_assignment_mart(events: DataFrame, name: str = FIRST_ASSIGNMENT_EVENT) -> DataFrame:
    """One row per lead: the date of its earliest first-assignment event.

    Repeated deliveries and later events change nothing; arrival time plays no part.
    """
    return (
        first_assignment_events(events, name)
        .groupBy("nid")
        .agg(F.to_date(F.min("event_at")).alias("dia"))
    )


def new_mart_rows(mart: DataFrame, events: DataFrame, name: str = FIRST_ASSIGNMENT_EVENT) -> DataFrame:
    """Rows to add to ``mart``: leads with an event and no mart row yet."""
    return first_assignment_mart(events, name).join(mart.select("nid"), "nid", "left_anti")


def mart_reconciliation(mart: DataFrame, events: DataFrame, name: str = FIRST_ASSIGNMENT_EVENT) -> DataFrame:
    """Mart date against event-log date per lead: coincide, difiere, solo_mart, solo_eventos."""
    from_events = first_assignment_mart(events, name).withColumnRenamed("dia", "dia_evento")
    m = mart.select("nid", F.col("dia").alias("dia_mart"))
    joined = m.join(from_events, "nid", "full_outer")
    estado = (
        F.when(F.col("dia_evento").isNull(), F.lit("solo_mart"))
        .when(F.col("dia_mart").isNull(), F.lit("solo_eventos"))
        .when(F.col("dia_mart") == F.col("dia_evento"), F.lit("coincide"))
        .otherwise(F.lit("difiere"))
    )
    return joined.select("nid", "dia_mart", "dia_evento", estado.alias("estado"))


def weekly_first_assignments(mart: DataFrame) -> DataFrame:
    """Mart rows per week (Monday on or before the mart date)."""
    return mart.groupBy(week_start("dia").alias("semana")).agg(F.count(F.lit(1)).alias("asignaciones"))


def assignment_lag_quantiles(leads: DataFrame, mart: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days from creation to first
    assignment, per source, with the exact number of leads.

    ``percentile_approx`` keeps a bounded sketch per source (rank error at most
    1/accuracy of the group), so a large source never gathers its values in one task.
    """
    joined = distinct_leads(leads).select("nid", "fuente", "fecha_creacion").join(mart.select("nid", "dia"), "nid")
    lag = F.datediff(F.col("dia"), F.to_date("fecha_creacion"))
    per = joined.groupBy("fuente").agg(
        F.count(F.lit(1)).alias("leads"),
        F.percentile_approx(lag, [0.5, 0.9], accuracy).alias("_q"),
    )
    return per.select(
        "fuente", "leads", F.col("_q")[0].cast("long").alias("p50_dias"), F.col("_q")[1].cast("long").alias("p90_dias")
    )


def weekly_event_reach(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per event name and week: exact events and approximate distinct leads (HyperLogLog++)."""
    rows = events.where(F.col("nid").isNotNull())
    return rows.groupBy("event_name", week_start(F.to_date("event_at")).alias("semana")).agg(
        F.count(F.lit(1)).alias("eventos"),
        F.approx_count_distinct("nid", rsd).alias("leads_aprox"),
    )


def assignment_event_variants(events: DataFrame, name: str = FIRST_ASSIGNMENT_EVENT) -> DataFrame:
    """First-assignment events spelled differently from the exact name (case,
    surrounding spaces, accents), per week (Monday) and spelling.

    The mart and the coverage checks match the exact name only, so these events
    assign nobody there. ``leads_sin_exacto`` counts the leads that have no
    exact-name event at all: the assignments those checks miss. Repeated
    deliveries count once (same ``event_id``).
    """
    variants = events.where(
        (event_name_key("event_name") == event_name_key(F.lit(name))) & (F.col("event_name") != name)
    ).select("event_id", "nid", "event_name", "event_at")
    exact = (
        first_assignment_events(events, name)
        .select("nid")
        .join(variants.where(F.col("nid").isNotNull()).select("nid"), "nid", "left_semi")
        .distinct()
        .withColumn("_exact", F.lit(True))
    )
    flagged = variants.join(exact, "nid", "left")
    return flagged.groupBy(week_start(F.to_date("event_at")).alias("semana"), "event_name").agg(
        F.count_distinct("event_id").alias("eventos"),
        F.count_distinct("nid").alias("leads"),
        F.count_distinct(F.when(F.col("_exact").isNull(), F.col("nid"))).alias("leads_sin_exacto"),
    )


def pricing_lag(leads: DataFrame) -> DataFrame:
    """Per source and area (raw values, NULL as its own group): distinct leads, how
    many were sent to pricing, how many carry a pricing time before their creation,
    and the whole days from creation to pricing of the others (mean, exact median
    and 90th percentile).

    The exact percentiles keep one count per distinct number of days, not one
    entry per lead, so a large area never gathers its leads in one task.
    """
    rows = distinct_leads(leads).select(
        "fuente",
        "area_metropolitana",
        F.col("fecha_a_pricing").isNotNull().alias("enviado"),
        (F.col("fecha_a_pricing") < F.col("fecha_creacion")).alias("antes"),
        F.datediff(F.to_date("fecha_a_pricing"), F.to_date("fecha_creacion")).alias("dias"),
    )
    lag = F.when(~F.col("antes"), F.col("dias"))
    per = rows.groupBy("fuente", "area_metropolitana").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if("enviado").alias("enviados"),
        F.count_if("antes").alias("antes_de_creacion"),
        F.avg(lag).alias("dias_medio"),
        F.percentile(lag, 0.5).alias("dias_mediana"),
        F.percentile(lag, 0.9).alias("dias_p90"),
    )
    return per.select(
        "fuente",
        "area_metropolitana",
        "leads",
        "enviados",
        "antes_de_creacion",
        report_pct("enviados", "leads").alias("pct_enviados"),
        "dias_medio",
        "dias_mediana",
        "dias_p90",
    )
