"""Laws the results must obey, sinks that must read back, and plan shapes."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from embudo.operators import dashboard as dash
from embudo.operators import history as history_operators
from embudo.operators import trends
from embudo.plans import dashboard, recovery, report
from embudo.sources import daily_counts as dc
from embudo.sources.publish import publish_snapshot, read_published
from tests.compare import diff, rows_of_spark

AS_OF = dt.date(2026, 7, 22)
WINDOW = {"start": dt.date(2026, 7, 8), "end": dt.date(2026, 7, 21)}


def test_report_sections_add_up(spark, sf001):
    summary = report.executive_summary(spark, sf001, as_of=AS_OF).first()
    assert summary.total_calificados + summary.total_rechazados + summary.total_pendientes == summary.total_creados
    for section in (report.source_breakdown, report.granular_breakdown):
        total = section(spark, sf001, as_of=AS_OF).agg(F.sum("creados")).first()[0]
        assert total == summary.total_creados
    reasons = report.reason_distribution(spark, sf001, as_of=AS_OF)
    assert reasons.agg(F.sum("cantidad")).first()[0] == summary.total_rechazados
    assert reasons.count() <= 11
    matrix = report.segment_reason_matrix(spark, sf001, as_of=AS_OF).agg(F.sum("cantidad")).first()[0]
    assert matrix == summary.total_creados


def test_whole_days_never_count_less(spark, sf001):
    plain = report.executive_summary(spark, sf001, as_of=AS_OF).first().total_creados
    whole = [r for r in report.anti_funnel_report_whole_days(spark, sf001, as_of=AS_OF).collect() if r.seccion == "Resumen Ejecutivo"]
    assert whole[0].creados >= plain


def test_multiplied_leads_factorise(spark, sf001):
    for r in report.multiplied_leads(spark, sf001, as_of=AS_OF).collect():
        assert r.filas == r.copias * max(r.campanas, 1) * max(r.deals, 1)


def test_result_independent_of_input_partitioning(spark, sf001):
    base = report.anti_funnel_report(spark, sf001, as_of=AS_OF)
    shuffled = {
        name: spark.read.parquet(f"{sf001}/{name}.parquet").repartition(7, F.rand(3))
        for name in ("leads", "campaigns", "deals")
    }
    again = report.anti_funnel_report(spark, shuffled, as_of=AS_OF)
    assert rows_of_spark(base) == rows_of_spark(again)


def test_series_follow_the_axis(spark, sf001):
    cube = dashboard.cube_of(spark, sf001)
    axis = dash.date_axis(cube).count()
    series = dash.state_series(cube)
    assert series.where(F.size("valores") != axis).count() == 0
    totals = series.groupBy("fuente", "canal", "estado").agg(F.sum(F.aggregate("valores", F.lit(0).cast("long"), lambda a, x: a + x)).alias("s"))
    kept = cube.where(dash.kept()).groupBy("fuente", "canal", F.col("estado_especifico").alias("estado")).agg(F.sum("cantidad").alias("s"))
    assert not diff(rows_of_spark(totals.join(kept, ["fuente", "canal", "estado"], "inner").where(totals["s"] != kept["s"])), [])


def test_timing_classes_partition_cohort(spark, sf001):
    timing = recovery.assignment_timing(spark, sf001, **WINDOW).collect()
    cohort = recovery.recovered_lead_attributes(spark, sf001, **WINDOW).select("nid", "recovered_at").distinct().count()
    assert sum(r.leads for r in timing) == cohort
    assert len(timing) == 3


def test_recovered_equals_exists_self_join(spark, sf001):
    history = recovery.histories(spark, sf001).where(F.col("state_id").isNotNull())
    q = history.where(
        F.col("state_id").isin(20, 63)
        & (F.col("changed_at") >= F.lit("2026-07-08").cast("timestamp_ntz"))
        & (F.col("changed_at") < F.lit("2026-07-22").cast("timestamp_ntz"))
    ).alias("q")
    z = history.where(F.col("state_id") == 3).alias("z")
    brute = (
        q.join(z, (F.col("q.deal_id") == F.col("z.deal_id")) & (F.col("q.business_line") == F.col("z.business_line")) & (F.col("z.changed_at") < F.col("q.changed_at")), "left_semi")
        .groupBy("deal_id", "business_line")
        .agg(F.min("changed_at").alias("recovered_at"))
    )
    assert not diff(rows_of_spark(recovery.recovered_leads(spark, sf001, **WINDOW)), rows_of_spark(brute))


def test_approximate_reach_within_five_percent(spark, sf001):
    approx = recovery.weekly_event_reach(spark, sf001)
    events = spark.read.parquet(f"{sf001}/funnel_events.parquet").where(F.col("nid").isNotNull())
    exact = events.groupBy("event_name", F.date_sub(F.to_date("event_at"), F.weekday(F.to_date("event_at"))).alias("semana")).agg(
        F.count_distinct("nid").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    for r in approx.join(exact, ["event_name", "semana"]).collect():
        assert r.eventos == r.n
        assert abs(r.leads_aprox - r.exact) <= 0.05 * r.exact


def test_lag_quantiles_hold_a_valid_rank(spark, sf001):
    leads = spark.read.parquet(f"{sf001}/leads.parquet").dropDuplicates(["nid"])
    mart = spark.read.parquet(f"{sf001}/first_assignments.parquet")
    lags = leads.join(mart, "nid").select("fuente", F.datediff("dia", F.to_date("fecha_creacion")).alias("lag"))
    by_source: dict = {}
    for r in lags.collect():
        by_source.setdefault(r.fuente, []).append(r.lag)
    for r in recovery.assignment_lag_quantiles(spark, sf001).collect():
        values = sorted(by_source[r.fuente])
        assert r.leads == len(values)
        for q, got in ((0.5, r.p50_dias), (0.9, r.p90_dias)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1


def test_csv_export_reads_back_into_the_dashboard(spark, sf001, scratch):
    path = f"{scratch}/export"
    counts = report.lead_daily_counts(spark, sf001, export_to=path)
    back = dc.read_daily_counts(spark, path=path, fmt="csv")
    # NULL reasons are written as empty fields and read back as ''.
    expected = counts.select(
        "fecha_creacion", "fuente", "canal", F.coalesce("estado_especifico", F.lit("")).alias("estado_especifico"), F.col("cantidad").cast("string")
    )
    assert not diff(rows_of_spark(back), rows_of_spark(expected))
    assert dashboard.dashboard_refresh(spark, None, counts_path=path, counts_format="csv", publish_to=f"{scratch}/pub").count() == 1


def test_csv_quotes_and_commas_survive(spark, scratch):
    # Made-up channel names with quotes, commas and trailing spaces.
    rows = [("2026-07-01", "WEB", 'cmp "x", raw', "Calificado", "3"), ("2026-07-01", "WEB", "WEB Paid ", "", "2")]
    df = spark.createDataFrame(rows, dc.TEXT_SCHEMA)
    from embudo.sources.publish import write_csv_export

    write_csv_export(df, f"{scratch}/q")
    assert sorted(rows_of_spark(dc.read_daily_counts(spark, path=f"{scratch}/q", fmt="csv"))) == sorted(rows)


def test_publish_replaces_as_a_whole(spark, scratch):
    path = f"{scratch}/table"
    first = spark.range(3).withColumnRenamed("id", "x")
    second = spark.range(5, 7).withColumnRenamed("id", "x")
    publish_snapshot(first, path)
    publish_snapshot(second, path)
    assert sorted(r.x for r in read_published(spark, path).collect()) == [5, 6]


def test_report_plan_shape(spark, sf001):
    # Long enough that the scan's whole pushed-filter list is printed.
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    counts = report.segment_counts(spark, sf001, as_of=AS_OF)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "GreaterThanOrEqual(fecha_creacion,2026-06-22T00:00)" in plan
    assert "In(fuente, [Broker,Comercial,Estudio Inmueble,Lead Forms,Propiedades,WEB])" in plan
    full = report.anti_funnel_report(spark, sf001, as_of=AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in full and "ArrowEvalPython" not in full


@pytest.mark.parametrize("name", ["leads", "state_history"])
def test_scans_prune_columns(spark, sf001, name):
    if name == "leads":
        df = report.executive_summary(spark, sf001, as_of=AS_OF)
        unused = "area_metropolitana"
    else:
        df = recovery.recovered_leads(spark, sf001, **WINDOW)
        unused = "loaded_at"
    plan = df._jdf.queryExecution().executedPlan().toString()
    read_schemas = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert read_schemas and all(unused not in line for line in read_schemas)


@pytest.mark.parametrize("job", ["transitions", "starts", "lengths"])
def test_histories_are_sorted_by_more_tasks_the_longer_they_are(spark, monkeypatch, capsys, job):
    monkeypatch.setattr(history_operators, "SORTED_ROWS", 10)
    start = dt.datetime(2026, 1, 1)
    rows = [(i, i % 7, 1 + i % 5, start + dt.timedelta(hours=i), start, "main") for i in range(125)]
    history = spark.createDataFrame(rows, "history_id long, deal_id long, state_id long, changed_at timestamp_ntz, loaded_at timestamp_ntz, business_line string")
    jobs = {
        "transitions": lambda: history_operators.transition_counts(history),
        "starts": lambda: trends.stay_starts(history),
        "lengths": lambda: trends.stay_lengths(history.drop("loaded_at"), dt.datetime(2026, 3, 1)),
    }
    found = jobs[job]()
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count(", 13), REPARTITION_BY_NUM") >= 2 and "REPARTITION_BY_COL" not in plan
    assert (found.agg(F.sum("transiciones")).first()[0] if job == "transitions" else found.count()) == (118 if job == "transitions" else 125)
