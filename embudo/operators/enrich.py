"""Lead enrichment and classification: the lead-level table behind every report.

The chain is: keep the report's sources and creation window, attach the
registered campaign (channel, platform) and the deals, then derive the final
state, channel, platform, campaign, rejection reason and outcome.

Neither join side is deduplicated, so a lead with two deals (or a campaign
registered twice, or a repeated lead row) yields several rows, and every report
measure counts rows. That is the report's documented behaviour.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embudo.config import DEFAULT_TAXONOMY, REPORT_SOURCES, StateTaxonomy
from embudo.functions.columns import (
    attribute_channel,
    classify_outcome,
    classify_reason,
    default_platform,
    final_state,
    normalize_campaign,
    ntz,
)
from embudo.operators.joins import left_join_nullable_key

LEAD_UNIVERSE_COLUMNS = [
    "fecha_creacion",
    "fecha_pricing",
    "nid",
    "fuente",
    "area_metropolitana",
    "last_estado_id",
    "estado_final",
    "mkt_channel_medium",
    "plataforma",
    "campana",
]
CLASSIFIED_COLUMNS = LEAD_UNIVERSE_COLUMNS + ["razon_rechazo", "estado_categorizado"]


def today() -> dt.date:
    return dt.date.today()


def report_window(as_of: dt.date | None = None, days: int = 30) -> tuple[dt.date, dt.date]:
    """Default window: ``days`` days ago through yesterday, relative to ``as_of``."""
    as_of = as_of or today()
    return as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)


def created_between(ts: Column | str, start: dt.date, end: dt.date, whole_days: bool = False) -> Column:
    """Creation-time predicate.

    By default the raw timestamp is compared with midnight of both bounds, so on
    the end day only midnight passes (the report's behaviour). ``whole_days``
    keeps every time of day through the end date. Both forms compare the raw
    column with constants, so the bounds reach the Parquet scan.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    if whole_days:
        return (ts >= ntz(start)) & (ts < ntz(end + dt.timedelta(days=1)))
    return (ts >= ntz(start)) & (ts <= ntz(end))


def filter_sources(leads: DataFrame, sources: Sequence[str] = REPORT_SOURCES) -> DataFrame:
    """Keep leads whose source is exactly one of ``sources`` (NULL never passes)."""
    return leads.where(F.col("fuente").isin(*sources))


def join_campaigns(leads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Left join on the exact campaign name; NULL never matches, '' can."""
    lookup = campaigns.select(
        F.col("campana_mercadeo_original").alias("_cmp_name"),
        F.col("mkt_channel_medium").alias("_cmp_medium"),
        F.col("mkt_platform").alias("_cmp_platform"),
    ).where(F.col("_cmp_name").isNotNull())
    return left_join_nullable_key(leads, lookup, "campana_mercadeo", "_cmp_name", spread_by="nid")


def join_deals(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Left join on ``nid`` for every lead; a lead with n deals yields n rows."""
    d = deals.select(F.col("nid").alias("_deal_nid"), F.col("estado").alias("_deal_estado"))
    return leads.join(d, leads["nid"] == d["_deal_nid"], "left")


def project_leads(joined: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The lead-universe columns from the joined rows (plus ``extra`` columns kept as they are)."""
    return joined.select(
        F.col("fecha_creacion").cast("date").alias("fecha_creacion"),
        F.col("fecha_a_pricing").cast("date").alias("fecha_pricing"),
        "nid",
        "fuente",
        "area_metropolitana",
        F.col("id_ultimo_estado").alias("last_estado_id"),
        final_state("estado", "_deal_estado").alias("estado_final"),
        attribute_channel("fuente", "campana_mercadeo", "_cmp_medium").alias("mkt_channel_medium"),
        default_platform("_cmp_platform").alias("plataforma"),
        normalize_campaign("_cmp_name", "campana_mercadeo").alias("campana"),
        *extra,
    )


def classify(universe: DataFrame, taxonomy: StateTaxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Add ``razon_rechazo`` and ``estado_categorizado`` from ``last_estado_id``."""
    return universe.withColumns(
        {
            "razon_rechazo": classify_reason("last_estado_id", taxonomy),
            "estado_categorizado": classify_outcome("last_estado_id", taxonomy),
        }
    )


def enriched_leads(
    leads: DataFrame,
    campaigns: DataFrame,
    deals: DataFrame,
    sources: Sequence[str] = REPORT_SOURCES,
    taxonomy: StateTaxonomy = DEFAULT_TAXONOMY,
    keep: Column | None = None,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Classified rows for leads passing the source filter and the ``keep`` predicate
    (a predicate on the raw lead columns; None keeps every creation time).
    ``extra`` adds columns computed from the raw lead row."""
    base = filter_sources(leads, sources)
    if keep is not None:
        base = base.where(keep)
    if extra:
        base = base.withColumns(extra)
    joined = join_deals(join_campaigns(base, campaigns), deals)
    return classify(project_leads(joined, list(extra or ())), taxonomy)


def lead_universe(
    leads: DataFrame,
    campaigns: DataFrame,
    deals: DataFrame,
    as_of: dt.date | None = None,
    whole_days: bool = False,
    sources: Sequence[str] = REPORT_SOURCES,
) -> DataFrame:
    """Leads of the report sources created in the window, enriched; one row per join match."""
    start, end = report_window(as_of)
    keep = created_between("fecha_creacion", start, end, whole_days)
    return enriched_leads(leads, campaigns, deals, sources, keep=keep).select(*LEAD_UNIVERSE_COLUMNS)


def classified_leads(
    leads: DataFrame,
    campaigns: DataFrame,
    deals: DataFrame,
    as_of: dt.date | None = None,
    whole_days: bool = False,
    sources: Sequence[str] = REPORT_SOURCES,
    taxonomy: StateTaxonomy = DEFAULT_TAXONOMY,
) -> DataFrame:
    """Every lead-universe row with its rejection reason and outcome."""
    start, end = report_window(as_of)
    keep = created_between("fecha_creacion", start, end, whole_days)
    return enriched_leads(leads, campaigns, deals, sources, taxonomy, keep=keep)


def rejected_leads(classified: DataFrame) -> DataFrame:
    """Classified rows whose outcome is rejected."""
    return classified.where(F.col("estado_categorizado") == "Rechazado")
