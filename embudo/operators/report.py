"""Report sections over classified leads.

Every section is a roll-up of one pre-aggregate: classified rows counted per
source, channel, platform, campaign, reason and outcome. The scan and the two
joins therefore run once, the pre-aggregate is map-side combined before its
shuffle, and the sections aggregate a table whose size is bounded by the number
of distinct segments, not by the number of leads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embudo.config import PENDING, QUALIFIED, REJECTED
from embudo.functions.columns import report_pct

SEGMENT_KEYS = ["fuente", "mkt_channel_medium", "plataforma", "campana"]
SOURCE_KEYS = ["fuente", "mkt_channel_medium"]
REPORT_COLUMNS = [
    "seccion",
    "fuente",
    "mkt_channel_medium",
    "creados",
    "calificados",
    "rechazados",
    "pct_calificados",
    "top_razon_rechazo",
]


def segment_counts(classified: DataFrame, extra_keys: Sequence[str] = (), segment: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
    """Rows counted per segment, reason and outcome (column ``n``).

    A result that needs fewer keys than the full segment passes those alone: campaign
    names are many, so leaving them out keeps the shuffled groups few.
    """
    keys = [*segment, *extra_keys, "razon_rechazo", "estado_categorizado"]
    return classified.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def _outcome_sum(outcome: str, weight: str = "n") -> Column:
    return F.sum(F.when(F.col("estado_categorizado") == outcome, F.col(weight)).otherwise(F.lit(0)))


def representative_reason(reason: Column | str, weight: Column | str, rejected: Column | str) -> Column:
    """One non-NULL reason of the group (aggregate), NULL when all are NULL.

    The report asks for "any" reason. A stable answer is the most frequent
    rejection reason, else the most frequent non-NULL reason, ties going to the
    lowest string. ``weight`` is the reason's row count in the group and
    ``rejected`` its rejected-row count.
    """
    reason = F.col(reason) if isinstance(reason, str) else reason
    weight = F.col(weight) if isinstance(weight, str) else weight
    rejected = F.col(rejected) if isinstance(rejected, str) else rejected
    order = F.when(reason.isNotNull(), F.struct((rejected == 0).alias("r"), (-weight).alias("w"), reason.alias("s")))
    return F.min_by(reason, order)


def _sectioned(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Measures per ``keys`` from the pre-aggregate, with the representative reason."""
    per_reason = counts.groupBy(*keys, "razon_rechazo").agg(
        F.sum("n").alias("cnt"),
        _outcome_sum(QUALIFIED).alias("calif"),
        _outcome_sum(REJECTED).alias("rej"),
    )
    return per_reason.groupBy(*keys).agg(
        F.sum("cnt").alias("creados"),
        F.sum("calif").alias("calificados"),
        F.sum("rej").alias("rechazados"),
        representative_reason("razon_rechazo", "cnt", "rej").alias("top_razon_rechazo"),
    ).select(
        *keys,
        "creados",
        "calificados",
        "rechazados",
        report_pct("calificados", "creados").alias("pct_calificados"),
        "top_razon_rechazo",
    )


def executive_summary(counts: DataFrame) -> DataFrame:
    """One row of totals, always; on empty input 0 and four NULLs."""
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_creados"),
        _outcome_sum(QUALIFIED).cast("long").alias("total_calificados"),
        _outcome_sum(REJECTED).cast("long").alias("total_rechazados"),
        _outcome_sum(PENDING).cast("long").alias("total_pendientes"),
    ).withColumn("pct_calificados", report_pct("total_calificados", "total_creados"))


def source_breakdown(counts: DataFrame) -> DataFrame:
    """Measures per source and channel."""
    return _sectioned(counts, SOURCE_KEYS)


def source_trend(counts: DataFrame) -> DataFrame:
    """Measures per cycle, source and channel; ``counts`` carries a ``ciclo`` key."""
    return _sectioned(counts, ["ciclo", *SOURCE_KEYS])


def granular_breakdown(counts: DataFrame) -> DataFrame:
    """Measures per source, channel, platform and campaign."""
    return _sectioned(counts, SEGMENT_KEYS)


def attributed_segments(granular: DataFrame) -> DataFrame:
    """Granular segments whose platform is not exactly 'Sin plataforma' ('' is kept)."""
    return granular.where(F.col("plataforma") != "Sin plataforma")


def reason_distribution(counts: DataFrame) -> DataFrame:
    """Rejected rows per reason with the share of all rejected rows."""
    per_reason = (
        counts.where(F.col("estado_categorizado") == REJECTED)
        .groupBy("razon_rechazo")
        .agg(F.sum("n").cast("long").alias("cantidad"))
    )
    total = per_reason.agg(F.sum("cantidad")).scalar()
    return per_reason.select("razon_rechazo", "cantidad", report_pct("cantidad", total).alias("pct_rechazados"))


def order_by_volume(df: DataFrame, measure: str, keys: Sequence[str] = ()) -> DataFrame:
    """Largest first; ties broken by ``keys``."""
    return df.orderBy(F.desc(measure), *keys)


def top_reasons(distribution: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent reasons with their rank (1 = most frequent).

    The ranking window sees only the ``k`` rows kept by the top-k.
    """
    top = distribution.orderBy(F.desc("cantidad"), F.asc("razon_rechazo")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("cantidad"), F.asc("razon_rechazo")))
    return top.select(rank.cast("long").alias("posicion"), "razon_rechazo", "cantidad", "pct_rechazados")


def _section(df: DataFrame, name: str, **cols: Column) -> DataFrame:
    base = {c: F.col(c) for c in REPORT_COLUMNS[1:]}
    base.update(cols)
    return df.select(F.lit(name).alias("seccion"), *[base[c].alias(c) for c in REPORT_COLUMNS[1:]])


def order_report(report: DataFrame) -> DataFrame:
    """Section name in code-point order, then ``creados`` descending, then the rest."""
    return report.orderBy(
        "seccion",
        F.desc("creados"),
        "fuente",
        "mkt_channel_medium",
        F.desc("calificados"),
        F.desc("rechazados"),
        "top_razon_rechazo",
    )


def anti_funnel_report(counts: DataFrame) -> DataFrame:
    """The four sections stacked in one eight-column table, sorted once."""
    na = F.lit("N/A")
    summary = _section(
        executive_summary(counts),
        "Resumen Ejecutivo",
        fuente=na,
        mkt_channel_medium=na,
        creados=F.col("total_creados"),
        calificados=F.col("total_calificados"),
        rechazados=F.col("total_rechazados"),
        top_razon_rechazo=na,
    )
    reasons = _section(
        reason_distribution(counts),
        "Razones Rechazo",
        fuente=F.col("razon_rechazo"),
        mkt_channel_medium=na,
        creados=F.col("cantidad"),
        calificados=F.lit(0).cast("long"),
        rechazados=F.col("cantidad"),
        pct_calificados=F.col("pct_rechazados"),
        top_razon_rechazo=F.col("razon_rechazo"),
    )
    sources = _section(source_breakdown(counts), "Fuente × Sub-fuente")
    granular = _section(attributed_segments(granular_breakdown(counts)), "Análisis Granular")
    report = summary.unionByName(reasons).unionByName(sources).unionByName(granular)
    return order_report(
        report.select(
            "seccion",
            "fuente",
            "mkt_channel_medium",
            F.col("creados").cast("long").alias("creados"),
            F.col("calificados").cast("long").alias("calificados"),
            F.col("rechazados").cast("long").alias("rechazados"),
            F.col("pct_calificados").cast("double").alias("pct_calificados"),
            "top_razon_rechazo",
        )
    )


def segment_reason_matrix(counts: DataFrame) -> DataFrame:
    """Rows per segment and reason, with the reason's share of the segment.

    The share's denominator is a window over one segment's reasons, a handful of
    rows after the pre-aggregate.
    """
    per = counts.groupBy(*SEGMENT_KEYS, "razon_rechazo").agg(
        F.first("estado_categorizado").alias("estado_categorizado"),
        F.sum("n").cast("long").alias("cantidad"),
    )
    seg_total = F.sum("cantidad").over(Window.partitionBy(*SEGMENT_KEYS))
    return per.select(
        *SEGMENT_KEYS,
        "razon_rechazo",
        "estado_categorizado",
        "cantidad",
        report_pct(F.col("cantidad"), seg_total).alias("pct_segmento"),
    )


def outcome_breakdown(classified: DataFrame, keys: Sequence[str], with_pending: bool = True) -> DataFrame:
    """Rows and outcome counts per ``keys`` with the qualified percentage."""
    outcome = F.col("estado_categorizado")
    aggs = [
        F.count(F.lit(1)).alias("creados"),
        F.count_if(outcome == QUALIFIED).alias("calificados"),
        F.count_if(outcome == REJECTED).alias("rechazados"),
    ]
    if with_pending:
        aggs.append(F.count_if(outcome == PENDING).alias("pendientes"))
    out = classified.groupBy(*keys).agg(*aggs)
    return out.withColumn("pct_calificados", report_pct("calificados", "creados"))


def totals_between(daily: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Executive totals of the whole days ``start``..``end`` of ``daily``, rows counted per date ``dia`` and outcome."""
    return executive_summary(daily.where(F.col("dia").between(F.lit(start), F.lit(end))))
