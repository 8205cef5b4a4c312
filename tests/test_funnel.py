"""Measures beside the report: hand-worked cases and comparisons with DuckDB. Invented rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from embudo.plans import dashboard, funnel, funnel_sql, recovery, report
from embudo.sources.publish import publish_snapshot, read_published
from embudo.sources.tables import SCHEMAS
from tests.compare import diff, duckdb_connection, rows_of_duckdb, rows_of_spark

AS_OF = dt.date(2026, 7, 22)
T = dt.datetime


def tables(spark, **rows):
    return {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["funnel_conversion", "week_over_week_conversion"])
def test_matches_duckdb(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    expected = rows_of_duckdb(duckdb_connection(path), getattr(funnel_sql, f"{name.upper()}_SQL"))
    assert not diff(rows_of_spark(getattr(funnel, name)(spark, path)), expected)


@pytest.fixture(scope="module")
def conflicts(spark):
    lead = lambda nid, state, name: (nid, None, T(2026, 7, 1), None, "WEB", "A", state, "x", name)
    return tables(
        spark,
        leads=[lead(1, 20, "two"), lead(2, 3, "two"), lead(3, 20, "one"), lead(4, 20, None), lead(5, 20, "same")],
        campaigns=[("two", "WEB Paid", "Search"), ("two", "WEB Organic", "Search"), ("one", "WEB Paid", None), ("same", "WEB Paid", "S"), ("same", "WEB Paid", "S")],
        deals=[(3, "Abierto", 1), (3, "Ganado", 1)],
    )


def test_conflicting_registrations_add_half_rows(spark, conflicts):
    rows = funnel.campaign_conflict_impact(spark, conflicts, AS_OF).collect()
    got = {(r["mkt_channel_medium"], r["campana"]): tuple(r)[4:8] for r in rows}
    # Each of the two registrations of "two" holds both of its leads, one qualified.
    assert got[("WEB Paid", "two")][:3] == got[("WEB Organic", "two")][:3] == (2, 1.0, 0.5)
    assert got[("WEB Paid", "one")] == (2, 0.0, 0.0, 0.0) and got[("WEB Paid", "same")][:2] == (2, 0.0)
    share = {r["mkt_channel_medium"]: r["pct_canal"] for r in rows}
    assert share["WEB Organic"] == 50.0 and share["WEB Paid"] == pytest.approx(100 / 6)


def test_leads_count_once(spark, conflicts):
    got = {tuple(r)[:3]: tuple(r)[3:5] for r in funnel.unique_lead_summary(spark, conflicts, AS_OF).collect()}
    # Nine rows stand for five leads: two registrations of "two" and "same", two deals of lead 3.
    assert got[("total", None, None)] == got[("fuente", "WEB", None)] == (9, 5)
    assert got[("canal", "WEB", "WEB Organic")] == (2, 2)


def test_measures_agree_with_the_report(spark, sf001):
    total = report.executive_summary(spark, sf001, AS_OF).first()["total_creados"]
    assert funnel.campaign_conflict_impact(spark, sf001, AS_OF).agg(F.sum("creados")).first()[0] == total
    rows = funnel.unique_lead_summary(spark, sf001, AS_OF)
    assert rows.where("nivel = 'total'").first()["filas"] == total
    assert rows.where("calificados + rechazados + pendientes <> creados").count() == 0


def test_a_bad_daily_count_fails_even_a_count(spark):
    src = tables(spark, daily_counts=[("2026-07-01", "WEB", "WEB Paid", "Calificado", "3"), ("2026-07-01", "WEB", "WEB Paid", "Calificado", "3.5")])
    with pytest.raises(Exception, match="bad cantidad"):
        dashboard.daily_counts_typed(spark, src).count()


def test_quoted_line_breaks_survive_the_export(spark, scratch):
    row = ("2026-07-01", "WEB", 'WEB "Paid",\nnew', "Calificado", "3")
    path = f"{scratch}/counts.csv"
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write('estado_especifico,cantidad,fecha_creacion,fuente,canal\nCalificado,3,2026-07-01,WEB,"WEB ""Paid"",\nnew"\n')
    got = dashboard.daily_counts_typed(spark, {}, counts_path=path, counts_format="csv").collect()
    assert [tuple(r) for r in got] == [(dt.date(2026, 7, 1), *row[1:4], 3)]


def test_a_publish_that_stopped_halfway_is_not_read(spark, scratch):
    path = f"{scratch}/table"
    publish_snapshot(spark.range(3), path)
    # A later version without its commit marker, as a stopped commit leaves it.
    spark.range(50).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/version=99990101")
    assert read_published(spark, path).count() == 3


def test_a_deal_recovers_again_only_after_a_new_closure(spark):
    at = lambda month, day: T(2026, month, day)
    changes = [(3, at(6, 1)), (20, at(6, 10)), (63, at(6, 17)), (3, at(6, 18)), (20, at(6, 24))]
    src = tables(
        spark,
        state_history=[(i, 7, state, when, when) for i, (state, when) in enumerate(changes)],
        state_history_realty=[],
        leads=[(1, 7, at(1, 1), None, "WEB", "A", 20, "x", None)],
        first_assignments=[(1, dt.date(2026, 5, 1))],
    )
    weeks = sorted(r["semana"] for r in recovery.weekly_reactivations(spark, src).collect())
    assert weeks == [dt.date(2026, 6, 8), dt.date(2026, 6, 22)]


def test_merging_first_assignments_twice_changes_nothing(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/first_assignments.parquet").write.parquet(f"{scratch}/mart")
    once = rows_of_spark(recovery.first_assignment_mart_upsert(spark, sf0001, f"{scratch}/mart"))
    assert not diff(rows_of_spark(recovery.first_assignment_mart_upsert(spark, sf0001, f"{scratch}/mart")), once)
