"""Jobs on how leads turn out: where and when qualification changed, how long it takes and how likely it is."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embudo.operators import enrich, forecast, outcomes, paths, ranking, reach, timeline, trends, zones
from embudo.plans.dashboard import cube_of
from embudo.plans.recovery import histories
from embudo.plans.report import classified
from embudo.session import materialize, new_work_dir
from embudo.sources.tables import Source, read_table, scan_campaigns, scan_deals, scan_leads


def anomalous_segments(spark: SparkSession, src: Source, as_of: dt.date | None = None, days: int = 30) -> DataFrame:
    """The few segments that explain why the qualified rate fell between the last ``days`` days and those before."""
    start, end = enrich.report_window(as_of, days)
    keep = enrich.created_between("fecha_creacion", start - dt.timedelta(days=days), end, whole_days=True)
    rows = enrich.enriched_leads(scan_leads(spark, src), scan_campaigns(spark, src), scan_deals(spark, src), keep=keep)
    return outcomes.anomalous_segments(outcomes.segment_cells(rows, start))


def qualification_survival(spark: SparkSession, src: Source, as_of: dt.date | None = None) -> DataFrame:
    """How long leads take to qualify, per source, with pending leads counted as not yet decided."""
    ages = outcomes.decided_ages(scan_leads(spark, src), histories(spark, src), as_of or enrich.today())
    return outcomes.qualification_survival(ages)


def eventual_qualification(spark: SparkSession, src: Source) -> DataFrame:
    """How likely a deal in each state is to qualify in the end, and after how many moves."""
    stays = materialize(trends.stay_starts(histories(spark, src)))
    return outcomes.eventual_qualification(materialize(outcomes.stay_moves(stays)))


def state_path_patterns(spark: SparkSession, src: Source) -> DataFrame:
    """Which sequences of states are common in deals' paths, and how much more often than others they end in a rejection."""
    stays = materialize(trends.stay_starts(histories(spark, src)))
    ends = materialize(paths.deal_ends(stays))
    return paths.state_path_patterns(paths.state_paths(stays, ends, paths.longest_pattern(ends)))


def _zone_changes(spark: SparkSession, src: Source) -> tuple[DataFrame, DataFrame]:
    """The changes of all zones, and the dates at which they gathered."""
    rows = materialize(zones.zone_rows(histories(spark, src)))
    changes = materialize(zones.zone_changes(rows, scan_leads(spark, src)))
    first, last = rows.agg(F.min(F.to_date("changed_at")), F.max(F.to_date("changed_at"))).first()
    # Without any row there is no change either, and any day will do.
    return changes, zones.zone_change_dates(changes, first or enrich.today(), last or enrich.today())


def zone_change_dates(spark: SparkSession, src: Source) -> DataFrame:
    """When each area's zone closed and reopened, from the state histories alone."""
    return _zone_changes(spark, src)[1]


def reopening_diagnosis(spark: SparkSession, src: Source, missing_path: str | None = None) -> DataFrame:
    """Every reopening found in the histories, and whether its recovered leads were assigned before, newly or not at all.

    The leads missing from the mart are written to ``missing_path`` with their reopening; by default to
    a new folder under the session's shared work folder.
    """
    changes, dates = _zone_changes(spark, src)
    dates = materialize(dates)
    cohort = zones.reopening_cohort(changes, dates, scan_leads(spark, src))
    mart, events = read_table(spark, src, "first_assignments"), read_table(spark, src, "funnel_events")
    checked = materialize(zones.checked_cohort(cohort, scan_deals(spark, src), events, mart))
    missing = checked.where("dia is null").select("nid", "area", "desde", "hasta", "recovered_at")
    missing.write.parquet(missing_path or f"{new_work_dir(spark, 'reopening_diagnosis')}/missing")
    return zones.reopening_diagnosis(checked, dates)


def reopening_effect(spark: SparkSession, src: Source, *, inicio: dt.date, reabiertas: Sequence[str]) -> DataFrame:
    """What a reopening on ``inicio`` added in the areas ``reabiertas``, against comparable areas."""
    measures = zones.period_measures(scan_leads(spark, src), histories(spark, src), read_table(spark, src, "first_assignments"), inicio)
    return zones.reopening_effect(materialize(measures), [a.strip().lower() for a in reabiertas])


def segment_rate_ranking(spark: SparkSession, src: Source, as_of: dt.date | None = None) -> DataFrame:
    """Campaign segments ranked by a qualified rate that small numbers of leads don't distort."""
    return ranking.segment_rate_ranking(materialize(ranking.segment_counts(classified(spark, src, as_of))))


def daily_reach_sketches(spark: SparkSession, src: Source, summaries_path: str | None = None) -> DataFrame:
    """About how many distinct leads reached each funnel event per day, cycle, week, month, quarter and year.

    The events of ``src`` are merged into the daily summaries under ``summaries_path`` first; by default
    a new folder under the session's shared work folder.
    """
    path = summaries_path or new_work_dir(spark, "daily_reach_sketches")
    reach.add_events(spark, read_table(spark, src, "funnel_events"), path)
    return reach.period_reach(reach.stored_summaries(spark, path))


def lead_timeline(spark: SparkSession, src: Source, path: str | None = None) -> DataFrame:
    """Each lead's steps across all systems in time order, with the state in force at each.

    Written as a table to ``path``, by default to a new folder under the session's shared work folder, and read from there.
    """
    mart, events = read_table(spark, src, "first_assignments"), read_table(spark, src, "funnel_events")
    rows = timeline.lead_timeline(timeline.lead_steps(scan_leads(spark, src), histories(spark, src), events, mart))
    path = path or f"{new_work_dir(spark, 'lead_timeline')}/timeline"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def daily_state_stock(spark: SparkSession, src: Source) -> DataFrame:
    """How many deals stand in each state at the end of every day, and how many came and left."""
    history = histories(spark, src)
    last = history.where("state_id is not null").agg(F.max(F.to_date("changed_at"))).first()[0]
    return timeline.daily_state_stock(materialize(timeline.daily_moves(history)), last or enrich.today())


def channel_forecast(spark: SparkSession, src: Source, corte: dt.date | None = None, errors_path: str | None = None) -> DataFrame:
    """The leads expected per dashboard channel on each of the 14 days from ``corte`` on, learned from the days before it.

    The errors of all methods on past days, among them that of repeating the week before, are written to
    ``errors_path``, by default to a new folder under the session's shared work folder.
    """
    corte = corte or enrich.today()
    series = materialize(forecast.channel_series(cube_of(spark, src), corte))
    errors = materialize(forecast.forecast_errors(series))
    errors.write.parquet(errors_path or f"{new_work_dir(spark, 'channel_forecast')}/errors")
    return forecast.channel_forecast(series, {r["metodo"]: r["error"] for r in errors.collect()}, corte)
