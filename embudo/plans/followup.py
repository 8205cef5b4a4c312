"""Jobs that tell the business what to do next: work lists, the weekly review, trends and lead scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from embudo.operators import campaign_names, enrich, followup, scoring, trends
from embudo.plans.recovery import histories
from embudo.session import materialize
from embudo.sources.tables import Source, read_table, scan_campaigns, scan_deals, scan_leads


def zone_reopening_candidates(spark: SparkSession, src: Source) -> DataFrame:
    """Leads now out of zone that a reopening would offer again, new or seen before."""
    mart, events = read_table(spark, src, "first_assignments"), read_table(spark, src, "funnel_events")
    return followup.zone_reopening_candidates(histories(spark, src), scan_leads(spark, src), mart, events)


def unassigned_qualified_leads(spark: SparkSession, src: Source, as_of: dt.date | None = None) -> DataFrame:
    """Qualified leads without a verified assignment, with what is missing and how long they have waited."""
    mart, events = read_table(spark, src, "first_assignments"), read_table(spark, src, "funnel_events")
    return followup.unassigned_qualified_leads(
        scan_leads(spark, src), scan_deals(spark, src), events, mart, histories(spark, src), as_of or enrich.today()
    )


def weekly_business_review(spark: SparkSession, src: Source) -> DataFrame:
    """Leads created, first assignments and re-activations per week and source."""
    return followup.weekly_business_review(scan_leads(spark, src), read_table(spark, src, "first_assignments"), histories(spark, src))


def cohort_maturity(spark: SparkSession, src: Source, as_of: dt.date | None = None) -> DataFrame:
    """The qualified share of each weekly cohort by age in weeks."""
    return trends.cohort_maturity(scan_leads(spark, src), histories(spark, src), as_of or enrich.today())


def state_dwell_times(spark: SparkSession, src: Source, at: dt.datetime | None = None) -> DataFrame:
    """How long deals stay in each state, and how long those still there have waited."""
    at = at or dt.datetime.now()
    stays = materialize(trends.state_stays(histories(spark, src), at))
    return trends.state_dwell_times(materialize(trends.stay_lengths(stays, at)))


def qualification_change_drivers(spark: SparkSession, src: Source, as_of: dt.date | None = None, days: int = 30) -> DataFrame:
    """Why the qualified rate moved between the last ``days`` days and those before, per source and channel."""
    start, end = enrich.report_window(as_of, days)
    keep = enrich.created_between("fecha_creacion", start - dt.timedelta(days=days), end, whole_days=True)
    rows = enrich.enriched_leads(scan_leads(spark, src), scan_campaigns(spark, src), scan_deals(spark, src), keep=keep)
    return trends.qualification_change_drivers(materialize(trends.period_counts(rows, start)))


def campaign_name_repair(spark: SparkSession, src: Source) -> DataFrame:
    """The registered campaigns nearest to each captured name that matches none."""
    return campaign_names.campaign_name_repair(scan_leads(spark, src), scan_campaigns(spark, src))


def pending_lead_scores(spark: SparkSession, src: Source) -> DataFrame:
    """How likely each pending lead is to qualify, and the same for decided leads kept for testing."""
    features = materialize(scoring.lead_features(scan_leads(spark, src), scan_campaigns(spark, src)))
    return scoring.pending_lead_scores(features)
