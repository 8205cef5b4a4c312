"""Every job against its DuckDB statement, on the small scale and on the odd rows."""

from __future__ import annotations

import datetime as dt
from functools import partial

import pytest

from embudo.config import DEFAULT_CYCLES
from embudo.plans import dashboard, dashboard_sql, recovery, recovery_sql, report, report_sql
from embudo.streaming import daily_cube as cube_stream
from embudo.streaming import first_assignment as mart_stream
from embudo.streaming import recovery as recovery_stream
from tests.compare import diff, duckdb_connection, rows_of_duckdb, rows_of_spark

AS_OF = dt.date(2026, 7, 22)
START, END = dt.date(2026, 7, 8), dt.date(2026, 7, 21)
AT = dt.datetime(2026, 7, 1)
STAMP = dt.datetime(2026, 7, 22, 8, 0)
CUSTOM = (dt.date(2026, 5, 6), dt.date(2026, 7, 28))
W = {"start": START, "end": END}

CASES = {
    "lead_universe": (partial(report.lead_universe, as_of=AS_OF), report_sql.report_sql(report_sql.LEAD_UNIVERSE_SQL, AS_OF)),
    "classified_leads": (partial(report.classified_leads, as_of=AS_OF), report_sql.report_sql(report_sql.CLASSIFIED_LEADS_SQL, AS_OF)),
    "rejected_leads": (partial(report.rejected_leads, as_of=AS_OF), report_sql.report_sql(report_sql.REJECTED_LEADS_SQL, AS_OF)),
    "anti_funnel_report": (partial(report.anti_funnel_report, as_of=AS_OF), report_sql.report_sql(report_sql.ANTI_FUNNEL_REPORT_SQL, AS_OF)),
    "anti_funnel_report_whole_days": (
        partial(report.anti_funnel_report_whole_days, as_of=AS_OF),
        report_sql.report_sql(report_sql.ANTI_FUNNEL_REPORT_SQL, AS_OF, whole_days=True),
    ),
    "executive_summary": (partial(report.executive_summary, as_of=AS_OF), report_sql.report_sql(report_sql.EXECUTIVE_SUMMARY_SQL, AS_OF)),
    "source_breakdown": (partial(report.source_breakdown, as_of=AS_OF), report_sql.report_sql(report_sql.SOURCE_BREAKDOWN_SQL, AS_OF)),
    "reason_distribution": (partial(report.reason_distribution, as_of=AS_OF), report_sql.report_sql(report_sql.REASON_DISTRIBUTION_SQL, AS_OF)),
    "granular_breakdown": (partial(report.granular_breakdown, as_of=AS_OF), report_sql.report_sql(report_sql.GRANULAR_BREAKDOWN_SQL, AS_OF)),
    "attributed_segments": (partial(report.attributed_segments, as_of=AS_OF), report_sql.report_sql(report_sql.ATTRIBUTED_SEGMENTS_SQL, AS_OF)),
    "top_rejection_reasons": (partial(report.top_rejection_reasons, as_of=AS_OF), report_sql.report_sql(report_sql.TOP_REJECTION_REASONS_SQL, AS_OF)),
    "segment_reason_matrix": (partial(report.segment_reason_matrix, as_of=AS_OF), report_sql.report_sql(report_sql.SEGMENT_REASON_MATRIX_SQL, AS_OF)),
    "area_breakdown": (partial(report.area_breakdown, as_of=AS_OF), report_sql.report_sql(report_sql.AREA_BREAKDOWN_SQL, AS_OF)),
    "multiplied_leads": (partial(report.multiplied_leads, as_of=AS_OF), report_sql.report_sql(report_sql.MULTIPLIED_LEADS_SQL, AS_OF)),
    "rolling_executive_summary": (
        partial(report.rolling_executive_summary, desde=dt.date(2026, 6, 1), hasta=dt.date(2026, 7, 31)),
        report_sql.rolling_executive_summary_sql(dt.date(2026, 6, 1), dt.date(2026, 7, 31)),
    ),
    "period_preset_summary": (
        partial(report.period_preset_summary, as_of=AS_OF, custom=CUSTOM),
        report_sql.period_preset_summary_sql(report.preset_bounds(AS_OF, CUSTOM)),
    ),
    "cycle_source_summary": (report.cycle_source_summary, report_sql.cycle_source_summary_sql(DEFAULT_CYCLES)),
    "source_channel_trend": (report.source_channel_trend, report_sql.source_channel_trend_sql(DEFAULT_CYCLES)),
    "lead_daily_counts": (report.lead_daily_counts, report_sql.report_sql(report_sql.LEAD_DAILY_COUNTS_SQL, None)),
    "unregistered_campaigns": (report.unregistered_campaigns, report_sql.UNREGISTERED_CAMPAIGNS_SQL),
    "campaign_registration_conflicts": (report.campaign_registration_conflicts, report_sql.CAMPAIGN_REGISTRATION_CONFLICTS_SQL),
    "area_label_variants": (report.area_label_variants, report_sql.AREA_LABEL_VARIANTS_SQL),
    "daily_counts_typed": (dashboard.daily_counts_typed, dashboard_sql.DAILY_COUNTS_TYPED_SQL),
    "daily_counts_rejects": (dashboard.daily_counts_rejects, dashboard_sql.DAILY_COUNTS_REJECTS_SQL),
    "daily_cube": (dashboard.daily_cube, dashboard_sql.DAILY_CUBE_SQL),
    "daily_cube_stream": (cube_stream.daily_cube_stream, dashboard_sql.DAILY_CUBE_SQL),
    "date_axis": (dashboard.date_axis, dashboard_sql.DATE_AXIS_SQL),
    "state_axis": (dashboard.state_axis, dashboard_sql.STATE_AXIS_SQL),
    "channels_by_source": (dashboard.channels_by_source, dashboard_sql.CHANNELS_BY_SOURCE_SQL),
    "dashboard_state_series": (dashboard.dashboard_state_series, dashboard_sql.DASHBOARD_STATE_SERIES_SQL),
    "daily_conversion": (dashboard.daily_conversion, dashboard_sql.DAILY_CONVERSION_SQL),
    "date_period_labels": (dashboard.date_period_labels, dashboard_sql.DATE_PERIOD_LABELS_SQL),
    "dashboard_period_groups": (dashboard.dashboard_period_groups, dashboard_sql.DASHBOARD_PERIOD_GROUPS_SQL),
    "period_conversion": (dashboard.period_conversion, dashboard_sql.PERIOD_CONVERSION_SQL),
    "dropped_dashboard_rows": (dashboard.dropped_dashboard_rows, dashboard_sql.DROPPED_DASHBOARD_ROWS_SQL),
    "refresh_summary": (partial(dashboard.refresh_summary, refreshed_at=STAMP), dashboard_sql.refresh_summary_sql("2026-07-22 08:00")),
    "combined_state_history": (recovery.combined_state_history, recovery_sql.COMBINED_STATE_HISTORY_SQL),
    "state_transition_counts": (recovery.state_transition_counts, recovery_sql.state_transition_counts_sql()),
    "deal_state_as_of": (partial(recovery.deal_state_as_of, at=AT), recovery_sql.deal_state_as_of_sql(AT)),
    "current_state_drift": (recovery.current_state_drift, recovery_sql.current_state_drift_sql()),
    "recovered_leads": (partial(recovery.recovered_leads, **W), recovery_sql.recovered_leads_sql(START, END)),
    "recovery_detection_stream": (
        partial(recovery_stream.recovery_detection_stream, **W),
        recovery_sql.recovered_leads_sql(START, END),
    ),
    "net_recoveries": (partial(recovery.net_recoveries, **W), recovery_sql.net_recoveries_sql(START, END)),
    "reactivation_episodes": (partial(recovery.reactivation_episodes, **W), recovery_sql.reactivation_episodes_sql(START, END)),
    "recovered_lead_attributes": (
        partial(recovery.recovered_lead_attributes, **W),
        recovery_sql.recovered_lead_attributes_sql(START, END),
    ),
    "recovered_by_state": (partial(recovery.recovered_by_state, **W), recovery_sql.recovered_by_state_sql(START, END)),
    "area_lift": (partial(recovery.area_lift, **W), recovery_sql.area_lift_sql(START, END)),
    "assignment_coverage": (partial(recovery.assignment_coverage, **W), recovery_sql.assignment_coverage_sql(START, END)),
    "assignment_timing": (partial(recovery.assignment_timing, **W), recovery_sql.assignment_timing_sql(START, END)),
    "orphan_leads": (partial(recovery.orphan_leads, **W), recovery_sql.orphan_leads_sql(START, END)),
    "verified_assignments": (partial(recovery.verified_assignments, **W), recovery_sql.verified_assignments_sql(START, END)),
    "missing_from_mart": (partial(recovery.missing_from_mart, **W), recovery_sql.missing_from_mart_sql(START, END)),
    "state_owner_mismatch": (recovery.state_owner_mismatch, recovery_sql.STATE_OWNER_MISMATCH_SQL),
    "recoveries_by_cycle": (recovery.recoveries_by_cycle, recovery_sql.recoveries_by_cycle_sql(DEFAULT_CYCLES)),
    "recovery_mix_by_area": (partial(recovery.recovery_mix_by_area, **W), recovery_sql.recovery_mix_by_area_sql(START, END)),
    "recovery_audit": (partial(recovery.recovery_audit, **W), recovery_sql.recovery_audit_sql(START, END)),
    "requalification_gap": (partial(recovery.requalification_gap, **W), recovery_sql.requalification_gap_sql(START, END)),
    "pricing_followup": (partial(recovery.pricing_followup, **W), recovery_sql.pricing_followup_sql(START, END)),
    "reassignment_after_recovery": (
        partial(recovery.reassignment_after_recovery, **W),
        recovery_sql.reassignment_after_recovery_sql(START, END),
    ),
    "weekly_reactivations": (recovery.weekly_reactivations, recovery_sql.WEEKLY_REACTIVATIONS_SQL),
    "zone_closure_owner_drift": (recovery.zone_closure_owner_drift, recovery_sql.ZONE_CLOSURE_OWNER_DRIFT_SQL),
    "assignment_event_variants": (recovery.assignment_event_variants, recovery_sql.ASSIGNMENT_EVENT_VARIANTS_SQL),
    "pricing_lag": (recovery.pricing_lag, recovery_sql.PRICING_LAG_SQL),
    "late_history_impact": (
        partial(recovery.late_history_impact, **W, seen_at=STAMP),
        recovery_sql.late_history_impact_sql(START, END, STAMP),
    ),
    "recovery_followup_by_cycle": (recovery.recovery_followup_by_cycle, recovery_sql.recovery_followup_by_cycle_sql(DEFAULT_CYCLES)),
    "owner_reassignment_lag": (partial(recovery.owner_reassignment_lag, **W), recovery_sql.owner_reassignment_lag_sql(START, END)),
    "first_assignment_mart": (recovery.first_assignment_mart, recovery_sql.FIRST_ASSIGNMENT_MART_SQL),
    "first_assignment_stream": (mart_stream.first_assignment_stream, recovery_sql.FIRST_ASSIGNMENT_MART_SQL),
    "first_assignment_mart_upsert": (recovery.first_assignment_mart_upsert, recovery_sql.FIRST_ASSIGNMENT_MART_UPSERT_SQL),
    "mart_reconciliation": (recovery.mart_reconciliation, recovery_sql.MART_RECONCILIATION_SQL),
    "weekly_first_assignments": (recovery.weekly_first_assignments, recovery_sql.WEEKLY_FIRST_ASSIGNMENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_scale(spark, sf001, name):
    job, sql = CASES[name]
    found = diff(rows_of_spark(job(spark, sf001)), rows_of_duckdb(duckdb_connection(sf001), sql))
    assert not found, found


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    found = diff(rows_of_spark(job(spark, odd)), rows_of_duckdb(duckdb_connection(odd), sql))
    assert not found, found
