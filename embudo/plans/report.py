"""Anti-funnel report jobs: read the lead tables, classify, and build each result.

Each job takes ``(spark, src)`` plus keyword parameters and returns a DataFrame.
``as_of`` defaults to today's date, so a scheduled run reports the last 30 full
days; pass it to reproduce a past run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embudo.config import DEFAULT_CYCLES, Cycle
from embudo.functions.columns import cycle_label_or_null, ntz, report_pct
from embudo.operators import audit, enrich, report
from embudo.sources.publish import publish_snapshot, read_published, write_csv_export
from embudo.sources.tables import Source, scan_campaigns, scan_deals, scan_leads
from embudo.session import checkpoint_root, materialize, new_work_dir


def _tables(spark: SparkSession, src: Source) -> tuple[DataFrame, DataFrame, DataFrame]:
    return scan_leads(spark, src), scan_campaigns(spark, src), scan_deals(spark, src)


def classified(spark: SparkSession, src: Source, as_of: dt.date | None = None, whole_days: bool = False) -> DataFrame:
    leads, campaigns, deals = _tables(spark, src)
    return enrich.classified_leads(leads, campaigns, deals, as_of=as_of, whole_days=whole_days)


def segment_counts(
    spark: SparkSession,
    src: Source,
    as_of: dt.date | None = None,
    whole_days: bool = False,
    segment: Sequence[str] = report.SEGMENT_KEYS,
) -> DataFrame:
    return report.segment_counts(classified(spark, src, as_of, whole_days), segment=segment)


def lead_universe(spark: SparkSession, src: Source, as_of: dt.date | None = None) -> DataFrame:
    """Leads of the six report sources created in the window, enriched (one row per join match)."""
    leads, campaigns, deals = _tables(spark, src)
    return enrich.lead_universe(leads, campaigns, deals, as_of=as_of)


def classified_leads(spark: SparkSession, src: Source, as_of: dt.date | None = None) -> DataFrame:
    """Lead-universe rows with rejection reason and outcome."""
    return classified(spark, src, as_of)


def rejected_leads(spark: SparkSession, src: Source, as_of: dt.date | None = None) -> DataFrame:
    """Classified rows whose outcome is rejected."""
    return enrich.rejected_leads(classified(spark, src, as_of))


def anti_funnel_report(
    spark: SparkSession,
    src: Source,
    as_of: dt.date | None = None,
    whole_days: bool = False,
    publish: bool = False,
    publish_to: str | None = None,
) -> DataFrame:
    """The four-section report; with ``publish`` it replaces the published table and
    returns what was published."""
    result = report.anti_funnel_report(materialize(segment_counts(spark, src, as_of, whole_days)))
    if not publish and publish_to is None:
        return result
    name = "anti_funnel_report_whole_days" if whole_days else "anti_funnel_report"
    path = publish_to or f"{checkpoint_root(spark)}/embudo/published/{name}"
    version = publish_snapshot(result, path)
    return report.order_report(read_published(spark, path, version=version))


def anti_funnel_report_whole_days(spark: SparkSession, src: Source, as_of: dt.date | None = None) -> DataFrame:
    """The report with every time of day on the last day counted."""
    return anti_funnel_report(spark, src, as_of=as_of, whole_days=True)


def executive_summary(spark: SparkSession, src: Source, as_of: dt.date | None = None) -> DataFrame:
    return report.executive_summary(segment_counts(spark, src, as_of, segment=()))


def source_breakdown(spark: SparkSession, src: Source, as_of: dt.date | None = None) -> DataFrame:
    return report.order_by_volume(report.source_breakdown(segment_counts(spark, src, as_of, segment=report.SOURCE_KEYS)), "creados", [*report.SOURCE_KEYS])


def reason_distribution(spark: SparkSession, src: Source, as_of: dt.date | None = None) -> DataFrame:
    return report.reason_distribution(segment_counts(spark, src, as_of, segment=()))


def granular_breakdown(spark: SparkSession, src: Source, as_of: dt.date | None = None) -> DataFrame:
    return report.order_by_volume(report.granular_breakdown(segment_counts(spark, src, as_of)), "creados", [*report.SEGMENT_KEYS])


def attributed_segments(spark: SparkSession, src: Source, as_of: dt.date | None = None) -> DataFrame:
    return report.attributed_segments(report.granular_breakdown(segment_counts(spark, src, as_of)))


def top_rejection_reasons(spark: SparkSession, src: Source, as_of: dt.date | None = None, k: int = 10) -> DataFrame:
    return report.top_reasons(report.reason_distribution(segment_counts(spark, src, as_of, segment=())), k)


def segment_reason_matrix(spark: SparkSession, src: Source, as_of: dt.date | None = None) -> DataFrame:
    return report.segment_reason_matrix(segment_counts(spark, src, as_of))


def area_breakdown(spark: SparkSession, src: Source, as_of: dt.date | None = None) -> DataFrame:
    """Outcomes per metropolitan area (exact text; NULL is its own area)."""
    return report.outcome_breakdown(classified(spark, src, as_of), ["area_metropolitana"])


def preset_bounds(as_of: dt.date, custom: tuple[dt.date, dt.date]) -> list[tuple[str, dt.date, dt.date]]:
    """Named periods as inclusive whole-day bounds relative to ``as_of``.

    hoy: as_of; ayer: the day before; ultimos_7d: the 7 days ending yesterday;
    ultima_semana: Monday to Sunday of the previous week; ultimo_mes: the previous
    calendar month; personalizado: the custom bounds.
    """
    day = dt.timedelta(days=1)
    this_monday = as_of - dt.timedelta(days=as_of.weekday())
    first_of_month = as_of.replace(day=1)
    last_month_end = first_of_month - day
    return [
        ("hoy", as_of, as_of),
        ("ayer", as_of - day, as_of - day),
        ("ultimos_7d", as_of - 7 * day, as_of - day),
        ("ultima_semana", this_monday - 7 * day, this_monday - day),
        ("ultimo_mes", last_month_end.replace(day=1), last_month_end),
        ("personalizado", custom[0], custom[1]),
    ]


def period_preset_summary(
    spark: SparkSession,
    src: Source,
    as_of: dt.date | None = None,
    *,
    custom: tuple[dt.date, dt.date],
) -> DataFrame:
    """Executive totals for the six named periods (whole days of the creation date).

    Rows are classified once over the envelope of all periods and counted per day
    and outcome; each period then sums its days, so the leads are read once.
    """
    as_of = as_of or enrich.today()
    presets = preset_bounds(as_of, custom)
    lo = min(p[1] for p in presets)
    hi = max(p[2] for p in presets)
    leads, campaigns, deals = _tables(spark, src)
    keep = enrich.created_between("fecha_creacion", lo, hi, whole_days=True)
    rows = enrich.enriched_leads(leads, campaigns, deals, keep=keep)
    daily = materialize(
        rows.groupBy(F.col("fecha_creacion").alias("dia"), "estado_categorizado").agg(F.count(F.lit(1)).alias("n"))
    )
    parts = []
    for name, start, end in presets:
        totals = report.totals_between(daily, start, end)
        parts.append(
            totals.select(
                F.lit(name).alias("periodo"),
                F.lit(start).alias("inicio"),
                F.lit(end).alias("fin"),
                "total_creados",
                "total_calificados",
                "total_rechazados",
                "total_pendientes",
                "pct_calificados",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rolling_executive_summary(
    spark: SparkSession,
    src: Source,
    *,
    desde: dt.date,
    hasta: dt.date,
) -> DataFrame:
    """Executive totals for every report date ``desde``..``hasta``, as daily runs would give.

    A lead created at time t is in the window of as_of = d when d-30 00:00 <= t <=
    d-1 00:00, i.e. d runs from date(t)+1 (midnight) or date(t)+2 (later times) to
    date(t)+30. Classified rows are counted per day, midnight flag and outcome,
    each count is expanded to the (at most 30) report dates it belongs to, and the
    counts are summed per report date. Every date of the range gets a row.
    """
    leads, campaigns, deals = _tables(spark, src)
    lo, hi = desde - dt.timedelta(days=30), hasta - dt.timedelta(days=1)
    keep = (F.col("fecha_creacion") >= ntz(lo)) & (F.col("fecha_creacion") <= ntz(hi))
    midnight = F.col("fecha_creacion") == F.to_date("fecha_creacion").cast("timestamp_ntz")
    rows = enrich.enriched_leads(leads, campaigns, deals, keep=keep, extra={"_midnight": midnight})
    daily = rows.groupBy(F.col("fecha_creacion").alias("dia"), "_midnight", "estado_categorizado").agg(
        F.count(F.lit(1)).alias("n")
    )
    first = F.date_add("dia", F.when(F.col("_midnight"), F.lit(1)).otherwise(F.lit(2)))
    expanded = daily.select(
        F.explode(F.sequence(first, F.date_add("dia", 30))).alias("as_of"), "estado_categorizado", "n"
    ).where(F.col("as_of").between(F.lit(desde), F.lit(hasta)))
    per_day = expanded.groupBy("as_of").agg(
        F.sum("n").alias("_total"),
        F.sum(F.when(F.col("estado_categorizado") == "Calificado", F.col("n")).otherwise(0)).alias("_q"),
        F.sum(F.when(F.col("estado_categorizado") == "Rechazado", F.col("n")).otherwise(0)).alias("_r"),
        F.sum(F.when(F.col("estado_categorizado") == "Pendiente", F.col("n")).otherwise(0)).alias("_p"),
    )
    dates = spark.range(1).select(F.explode(F.sequence(F.lit(desde), F.lit(hasta))).alias("as_of"))
    joined_days = dates.join(per_day, "as_of", "left")
    return joined_days.select(
        "as_of",
        F.coalesce(F.col("_total"), F.lit(0)).cast("long").alias("total_creados"),
        F.col("_q").cast("long").alias("total_calificados"),
        F.col("_r").cast("long").alias("total_rechazados"),
        F.col("_p").cast("long").alias("total_pendientes"),
        report_pct(F.col("_q"), F.col("_total")).alias("pct_calificados"),
    )


def cycle_rows(spark: SparkSession, src: Source, cycles: Sequence[Cycle] = DEFAULT_CYCLES) -> DataFrame:
    """Classified rows created in the cycle calendar (whole days), tagged with their cycle."""
    leads, campaigns, deals = _tables(spark, src)
    start, end = min(c.start for c in cycles), max(c.end for c in cycles)
    keep = enrich.created_between("fecha_creacion", start, end, whole_days=True)
    rows = enrich.enriched_leads(leads, campaigns, deals, keep=keep)
    return rows.withColumn("ciclo", cycle_label_or_null("fecha_creacion", cycles)).where(F.col("ciclo").isNotNull())


def cycle_source_summary(spark: SparkSession, src: Source, cycles: Sequence[Cycle] = DEFAULT_CYCLES) -> DataFrame:
    """Outcomes per business cycle and source over the cycle calendar (whole days)."""
    out = report.outcome_breakdown(cycle_rows(spark, src, cycles), ["ciclo", "fuente"], with_pending=False)
    return out.select("ciclo", "fuente", "creados", "calificados", "rechazados", "pct_calificados")


def source_channel_trend(spark: SparkSession, src: Source, cycles: Sequence[Cycle] = DEFAULT_CYCLES) -> DataFrame:
    """The report's source x channel measures per business cycle, so a channel's
    qualification rate and main rejection reason can be followed cycle by cycle."""
    counts = report.segment_counts(cycle_rows(spark, src, cycles), extra_keys=["ciclo"])
    return report.source_trend(counts)


def lead_daily_counts(spark: SparkSession, src: Source, export_to: str | None = None) -> DataFrame:
    """Classified rows of every creation date counted in the daily-counts layout.

    The counts are written to ``export_to`` (default: a new folder under the shared work
    folder) as a UTF-8 CSV export that the dashboard refresh reads.
    """
    leads, campaigns, deals = _tables(spark, src)
    rows = enrich.enriched_leads(leads, campaigns, deals, keep=None)
    out = rows.groupBy(
        F.date_format("fecha_creacion", "yyyy-MM-dd").alias("fecha_creacion"),
        "fuente",
        F.col("mkt_channel_medium").alias("canal"),
        F.col("razon_rechazo").alias("estado_especifico"),
    ).agg(F.count(F.lit(1)).alias("cantidad"))
    out = materialize(out)
    write_csv_export(out, export_to or new_work_dir(spark, "lead_daily_counts"))
    return out


def unregistered_campaigns(spark: SparkSession, src: Source) -> DataFrame:
    return audit.unregistered_campaigns(scan_leads(spark, src), scan_campaigns(spark, src))


def campaign_registration_conflicts(spark: SparkSession, src: Source) -> DataFrame:
    return audit.campaign_registration_conflicts(scan_campaigns(spark, src), scan_leads(spark, src))


def area_label_variants(spark: SparkSession, src: Source) -> DataFrame:
    return audit.area_label_variants(scan_leads(spark, src))


def multiplied_leads(spark: SparkSession, src: Source, as_of: dt.date | None = None) -> DataFrame:
    leads, campaigns, deals = _tables(spark, src)
    keep = enrich.created_between("fecha_creacion", *enrich.report_window(as_of))
    return audit.multiplied_leads(enrich.filter_sources(leads).where(keep), campaigns, deals)
