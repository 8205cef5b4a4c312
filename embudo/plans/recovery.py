"""Recovered-lead diagnosis and first-assignment jobs.

The recovery window (``start``..``end``, whole days) is required; the out-of-zone
state (3) and the qualified states (20, 63) are arguments with defaults.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from embudo.config import DEFAULT_CYCLES, OUT_OF_ZONE_STATE, PRICING_STATES, QUALIFIED_STATES, Cycle
from embudo.operators import assignments as asg
from embudo.operators import history as hist
from embudo.operators import recovery as rec
from embudo.session import checkpoint_root, materialize, new_work_dir
from embudo.sources.publish import publish_snapshot, read_published
from embudo.sources.tables import Source, read_table, scan_deals, scan_leads

LINES = {"main": "state_history", "realty": "state_history_realty"}


def histories(spark: SparkSession, src: Source) -> DataFrame:
    """Both business lines' histories stacked with a line tag."""
    return hist.combine_histories({line: read_table(spark, src, table) for line, table in LINES.items()})


def combined_state_history(spark: SparkSession, src: Source) -> DataFrame:
    return histories(spark, src)


def state_transition_counts(spark: SparkSession, src: Source) -> DataFrame:
    return hist.transition_counts(histories(spark, src))


def deal_state_as_of(spark: SparkSession, src: Source, *, at: dt.datetime) -> DataFrame:
    return hist.state_as_of(histories(spark, src), at)


def current_state_drift(spark: SparkSession, src: Source) -> DataFrame:
    return hist.current_state_drift(histories(spark, src), scan_leads(spark, src))


def recovered_leads(
    spark: SparkSession,
    src: Source,
    *,
    start: dt.date,
    end: dt.date,
    out_of_zone: int = OUT_OF_ZONE_STATE,
    qualified: Sequence[int] = QUALIFIED_STATES,
) -> DataFrame:
    return rec.recovered_leads(histories(spark, src), start, end, out_of_zone, qualified)


def net_recoveries(
    spark: SparkSession,
    src: Source,
    *,
    start: dt.date,
    end: dt.date,
    out_of_zone: int = OUT_OF_ZONE_STATE,
    qualified: Sequence[int] = QUALIFIED_STATES,
) -> DataFrame:
    return rec.net_recoveries(histories(spark, src), start, end, out_of_zone, qualified)


def reactivation_episodes(
    spark: SparkSession,
    src: Source,
    *,
    start: dt.date,
    end: dt.date,
    out_of_zone: int = OUT_OF_ZONE_STATE,
    qualified: Sequence[int] = QUALIFIED_STATES,
) -> DataFrame:
    return rec.reactivation_episodes(histories(spark, src), start, end, out_of_zone, qualified)


def recoveries_by_cycle(
    spark: SparkSession,
    src: Source,
    cycles: Sequence[Cycle] = DEFAULT_CYCLES,
    out_of_zone: int = OUT_OF_ZONE_STATE,
    qualified: Sequence[int] = QUALIFIED_STATES,
) -> DataFrame:
    return rec.recoveries_by_cycle(histories(spark, src), cycles, out_of_zone, qualified)


def recovered_lead_attributes(spark: SparkSession, src: Source, *, start: dt.date, end: dt.date, **kw) -> DataFrame:
    recovered = recovered_leads(spark, src, start=start, end=end, **kw)
    return rec.recovered_lead_attributes(recovered, scan_leads(spark, src))


def cohort_attributes(spark: SparkSession, src: Source, *, start: dt.date, end: dt.date, **kw) -> DataFrame:
    """Recovered lead attributes computed once, for audits that read the cohort several times."""
    return materialize(recovered_lead_attributes(spark, src, start=start, end=end, **kw))


def recovered_by_state(spark: SparkSession, src: Source, *, start: dt.date, end: dt.date, **kw) -> DataFrame:
    return rec.recovered_by_state(cohort_attributes(spark, src, start=start, end=end, **kw))


def area_lift(spark: SparkSession, src: Source, *, start: dt.date, end: dt.date, **kw) -> DataFrame:
    attrs = cohort_attributes(spark, src, start=start, end=end, **kw)
    return rec.area_lift(attrs, scan_leads(spark, src))


def _events(spark: SparkSession, src: Source) -> DataFrame:
    return read_table(spark, src, "funnel_events")


def _mart(spark: SparkSession, src: Source) -> DataFrame:
    return read_table(spark, src, "first_assignments")


def assignment_coverage(spark: SparkSession, src: Source, *, start: dt.date, end: dt.date, **kw) -> DataFrame:
    attrs = cohort_attributes(spark, src, start=start, end=end, **kw)
    return rec.assignment_coverage(attrs, scan_deals(spark, src), _events(spark, src))


def assignment_timing(spark: SparkSession, src: Source, *, start: dt.date, end: dt.date, **kw) -> DataFrame:
    attrs = cohort_attributes(spark, src, start=start, end=end, **kw)
    return rec.assignment_timing(attrs, _mart(spark, src))


def orphan_leads(spark: SparkSession, src: Source, *, start: dt.date, end: dt.date, **kw) -> DataFrame:
    attrs = cohort_attributes(spark, src, start=start, end=end, **kw)
    return rec.orphan_leads(attrs, scan_deals(spark, src))


def verified_assignments(spark: SparkSession, src: Source, *, start: dt.date, end: dt.date, **kw) -> DataFrame:
    attrs = cohort_attributes(spark, src, start=start, end=end, **kw)
    return rec.verified_assignments(attrs, scan_deals(spark, src), _events(spark, src))


def missing_from_mart(spark: SparkSession, src: Source, *, start: dt.date, end: dt.date, **kw) -> DataFrame:
    attrs = cohort_attributes(spark, src, start=start, end=end, **kw)
    return rec.missing_from_mart(attrs, _mart(spark, src), _events(spark, src))


def state_owner_mismatch(spark: SparkSession, src: Source, out_of_zone: int = OUT_OF_ZONE_STATE) -> DataFrame:
    return rec.state_owner_mismatch(scan_leads(spark, src), scan_deals(spark, src), out_of_zone)


def recovery_mix_by_area(spark: SparkSession, src: Source, *, start: dt.date, end: dt.date, **kw) -> DataFrame:
    net = materialize(net_recoveries(spark, src, start=start, end=end, **kw))
    return rec.recovery_mix_by_area(net, scan_leads(spark, src))


def requalification_gap(
    spark: SparkSession,
    src: Source,
    *,
    start: dt.date,
    end: dt.date,
    out_of_zone: int = OUT_OF_ZONE_STATE,
    qualified: Sequence[int] = QUALIFIED_STATES,
) -> DataFrame:
    detail = rec.recoveries_detail(histories(spark, src), start, end, out_of_zone, qualified)
    return rec.requalification_gap(detail, scan_leads(spark, src))


def pricing_followup(
    spark: SparkSession,
    src: Source,
    *,
    start: dt.date,
    end: dt.date,
    states: Sequence[str] = PRICING_STATES,
    **kw,
) -> DataFrame:
    attrs = cohort_attributes(spark, src, start=start, end=end, **kw)
    return rec.pricing_followup(attrs, states)


def reassignment_after_recovery(spark: SparkSession, src: Source, *, start: dt.date, end: dt.date, **kw) -> DataFrame:
    attrs = cohort_attributes(spark, src, start=start, end=end, **kw)
    return rec.reassignment_after_recovery(attrs, _events(spark, src))


def weekly_reactivations(
    spark: SparkSession,
    src: Source,
    out_of_zone: int = OUT_OF_ZONE_STATE,
    qualified: Sequence[int] = QUALIFIED_STATES,
) -> DataFrame:
    return rec.weekly_reactivations(histories(spark, src), scan_leads(spark, src), _mart(spark, src), out_of_zone, qualified)


def zone_closure_owner_drift(spark: SparkSession, src: Source, out_of_zone: int = OUT_OF_ZONE_STATE) -> DataFrame:
    return rec.zone_closure_owner_drift(histories(spark, src), scan_leads(spark, src), scan_deals(spark, src), out_of_zone)


def recovery_audit(
    spark: SparkSession,
    src: Source,
    *,
    start: dt.date,
    end: dt.date,
    out_of_zone: int = OUT_OF_ZONE_STATE,
    qualified: Sequence[int] = QUALIFIED_STATES,
    write_to: str | None = None,
) -> DataFrame:
    """The whole diagnosis in one table, written as a new version of the audit table
    (by default under the shared checkpoint folder) and read back."""
    net = materialize(net_recoveries(spark, src, start=start, end=end, out_of_zone=out_of_zone, qualified=qualified))
    audit = rec.recovery_audit(net, scan_leads(spark, src), scan_deals(spark, src), _events(spark, src), _mart(spark, src))
    path = write_to or f"{checkpoint_root(spark)}/embudo/published/recovery_audit"
    version = publish_snapshot(audit, path)
    return read_published(spark, path, version=version)


# --- first-assignment mart ------------------------------------------------------


def first_assignment_mart(spark: SparkSession, src: Source) -> DataFrame:
    return asg.first_assignment_mart(_events(spark, src))


def merge_first_assignments(spark: SparkSession, mart_path: str, events: DataFrame) -> DataFrame:
    """Append the leads missing from the mart at ``mart_path``; existing rows are never
    rewritten. The append commits as one job, so a rerun after a stop recomputes the
    missing leads against what was committed and adds no row twice."""
    mart = read_table(spark, {"first_assignments": mart_path}, "first_assignments")
    asg.new_mart_rows(mart, events).write.mode("append").parquet(mart_path)
    return read_table(spark, {"first_assignments": mart_path}, "first_assignments")


def first_assignment_mart_upsert(spark: SparkSession, src: Source, mart_path: str | None = None) -> DataFrame:
    """Merge the event log's first assignments into the mart.

    Without ``mart_path`` the mart of ``src`` is first copied to a new folder under
    the shared checkpoint root, and the merge runs on that copy.
    """
    if mart_path is None:
        mart_path = new_work_dir(spark, "first_assignment_mart")
        _mart(spark, src).write.parquet(mart_path)
    return merge_first_assignments(spark, mart_path, _events(spark, src))


def mart_reconciliation(spark: SparkSession, src: Source) -> DataFrame:
    return asg.mart_reconciliation(_mart(spark, src), _events(spark, src))


def weekly_first_assignments(spark: SparkSession, src: Source) -> DataFrame:
    return asg.weekly_first_assignments(_mart(spark, src))


def assignment_lag_quantiles(spark: SparkSession, src: Source) -> DataFrame:
    return asg.assignment_lag_quantiles(scan_leads(spark, src), _mart(spark, src))


def weekly_event_reach(spark: SparkSession, src: Source) -> DataFrame:
    return asg.weekly_event_reach(_events(spark, src))



def assignment_event_variants(spark: SparkSession, src: Source) -> DataFrame:
    return asg.assignment_event_variants(_events(spark, src))


def pricing_lag(spark: SparkSession, src: Source) -> DataFrame:
    return asg.pricing_lag(scan_leads(spark, src))


def late_history_impact(
    spark: SparkSession,
    src: Source,
    *,
    start: dt.date,
    end: dt.date,
    seen_at: dt.datetime | None = None,
    out_of_zone: int = OUT_OF_ZONE_STATE,
    qualified: Sequence[int] = QUALIFIED_STATES,
) -> DataFrame:
    """By default the cutoff is 08:00 on the day after the window, when a morning run
    would read the history."""
    if seen_at is None:
        seen_at = dt.datetime.combine(end + dt.timedelta(days=1), dt.time(8, 0))
    return rec.late_history_impact(histories(spark, src), start, end, seen_at, out_of_zone, qualified)


def recovery_followup_by_cycle(
    spark: SparkSession,
    src: Source,
    cycles: Sequence[Cycle] = DEFAULT_CYCLES,
    out_of_zone: int = OUT_OF_ZONE_STATE,
    qualified: Sequence[int] = QUALIFIED_STATES,
) -> DataFrame:
    return rec.recovery_followup_by_cycle(
        histories(spark, src), scan_leads(spark, src), _mart(spark, src), _events(spark, src), cycles, out_of_zone, qualified
    )


def owner_reassignment_lag(spark: SparkSession, src: Source, *, start: dt.date, end: dt.date, **kw) -> DataFrame:
    attrs = cohort_attributes(spark, src, start=start, end=end, **kw)
    return rec.owner_reassignment_lag(attrs, _events(spark, src))
