"""Jobs for the measures beside the report (see ``embudo.operators.funnel``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embudo.operators import enrich, funnel
from embudo.plans.dashboard import cube_of
from embudo.plans.report import classified
from embudo.sources.tables import Source, read_table, scan_campaigns, scan_deals, scan_leads


def campaign_conflict_impact(spark: SparkSession, src: Source, as_of: dt.date | None = None) -> DataFrame:
    """Per report segment, the rows added by campaigns registered with differing channel or platform."""
    campaigns = scan_campaigns(spark, src)
    keep = enrich.created_between("fecha_creacion", *enrich.report_window(as_of))
    captured = {"_captured": F.col("campana_mercadeo")}
    rows = enrich.enriched_leads(scan_leads(spark, src), campaigns, scan_deals(spark, src), keep=keep, extra=captured)
    return funnel.campaign_conflict_impact(rows, campaigns, "_captured")


def unique_lead_summary(spark: SparkSession, src: Source, as_of: dt.date | None = None) -> DataFrame:
    """Report measures with each lead counted once, beside the rows the report counts."""
    return funnel.unique_lead_summary(classified(spark, src, as_of))


def week_over_week_conversion(spark: SparkSession, src: Source) -> DataFrame:
    """Conversion per dashboard channel and dated week, with its change against the week before."""
    return funnel.week_over_week_conversion(cube_of(spark, src))


def funnel_conversion(spark: SparkSession, src: Source) -> DataFrame:
    """Per lead source, how many leads reach each funnel step and how many stop there."""
    return funnel.funnel_conversion(scan_leads(spark, src), read_table(spark, src, "funnel_events"))
