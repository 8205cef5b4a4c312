"""Work lists, trends and lead scores: comparisons with DuckDB and hand-worked cases. Invented rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
from functools import partial

import pytest
from pyspark.sql import functions as F

from embudo.operators import history as history_operators
from embudo.operators import trends
from embudo.plans import dashboard, followup, report
from embudo.plans import followup_sql as sql
from embudo.plans.recovery import histories
from embudo.sources.tables import SCHEMAS
from tests.compare import diff, duckdb_connection, rows_of_duckdb, rows_of_spark
from tests.conftest import data_root

AS_OF = dt.date(2026, 8, 5)
AT = dt.datetime(2026, 8, 5)
T = dt.datetime

CASES = {
    "zone_reopening_candidates": (followup.zone_reopening_candidates, sql.ZONE_REOPENING_CANDIDATES_SQL),
    "unassigned_qualified_leads": (partial(followup.unassigned_qualified_leads, as_of=AS_OF), sql.unassigned_qualified_leads_sql(AS_OF)),
    "weekly_business_review": (followup.weekly_business_review, sql.WEEKLY_BUSINESS_REVIEW_SQL),
    "cohort_maturity": (partial(followup.cohort_maturity, as_of=AS_OF), sql.cohort_maturity_sql(AS_OF)),
    "state_dwell_times": (partial(followup.state_dwell_times, at=AT), sql.state_dwell_times_sql(AT)),
    "campaign_name_repair": (followup.campaign_name_repair, sql.CAMPAIGN_NAME_REPAIR_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_duckdb(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    job, statement = CASES[name]
    assert not diff(rows_of_spark(job(spark, path)), rows_of_duckdb(duckdb_connection(path), statement))


def tables(spark, **rows):
    return {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()}


def lead(nid, created, state=2, source="WEB", campaign=None, deal=None, area="A"):
    return (nid, deal, created, None, source, area, state, "x", campaign)


def changes(deal, *steps):
    return [(deal * 100 + i, deal, state, when, when) for i, (state, when) in enumerate(steps)]


def test_stays_join_equal_states_and_the_last_one_is_open(spark):
    day = lambda d, hour=0: T(2026, 7, d, hour)
    history = changes(1, (2, day(1)), (2, day(2)), (3, day(4)), (2, day(5))) + changes(2, (2, day(10, 12)), (3, day(11)))
    src = tables(spark, state_history=history)
    got = {r["state_id"]: tuple(r)[2:] for r in followup.state_dwell_times(spark, src, T(2026, 7, 15)).collect()}
    # State 2: closed stays of 3 and 0.5 days, one open for 10 days. State 3: closed after 1 day, open for 4.
    assert got == {2: (2, 1, 1.75, 3.0, 10.0), 3: (1, 1, 1.0, 1.0, 4.0)}


@pytest.mark.parametrize("sorted_rows", [250_000, 10])
def test_lengths_do_not_depend_on_how_deals_are_dealt(spark, monkeypatch, sorted_rows):
    # Deals are put in order whole, or all of them day by day.
    monkeypatch.setattr(history_operators, "SORTED_ROWS", sorted_rows)
    day = lambda d: T(2026, 7, d)
    # Made-up rows: all come twice, one has no deal, one no date and one comes too late.
    history = changes(1, (2, day(1)), (2, day(2)), (3, day(2)), (2, day(5))) + changes(2, (2, day(1)), (3, day(4)), (2, day(20)))
    history += [(9001, None, 3, day(8), day(8)), (9002, 2, 7, None, day(8))]
    src = tables(spark, state_history=history * 2)
    got = {r["state_id"]: tuple(r)[2:] for r in followup.state_dwell_times(spark, src, day(10)).collect()}
    # State 2: closed stays of 1 and 3 days, one open for 5. State 3: closed after 3 days, open for 6 and 2.
    assert got == {2: (2, 1, 2.0, 3.0, 5.0), 3: (1, 2, 3.0, 3.0, 4.0)}


def test_stays_are_shuffled_once_for_their_lengths_and_not_for_the_medians(spark, capsys):
    history = changes(1, (2, T(2026, 7, 1)), (3, T(2026, 7, 2)), (2, T(2026, 7, 5)))
    stays = trends.state_stays(histories(spark, tables(spark, state_history=history)), AT).localCheckpoint()
    lengths = trends.stay_lengths(stays, AT)
    lengths.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    # Lengths are counted by the hour; single lengths are shuffled only for the hours that hold a median or percentile.
    trends.state_dwell_times(lengths.localCheckpoint()).explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_a_lead_counts_from_the_week_after_it_qualified(spark):
    made = T(2026, 6, 3, 10)  # a Wednesday
    leads = [lead(1, made, deal=1), lead(2, made, deal=2), lead(3, made), lead(1, made, deal=1)]
    history = changes(1, (20, made + dt.timedelta(days=7))) + changes(2, (63, made - dt.timedelta(days=1)), (3, made))
    rows = followup.cohort_maturity(spark, tables(spark, leads=leads, state_history=history), dt.date(2026, 6, 22)).collect()
    # Exactly seven days is not earlier than the first week's end.
    assert sorted(tuple(r) for r in rows) == [(dt.date(2026, 6, 1), 1, 3, 1, 33.33), (dt.date(2026, 6, 1), 2, 3, 2, 66.67)]


def test_a_deal_closed_at_its_latest_instant_is_a_candidate(spark):
    day = lambda d: T(2026, 7, d)
    history = changes(1, (20, day(1)), (3, day(2)), (2, day(2))) + changes(2, (3, day(1)), (2, day(2))) + changes(3, (3, day(1)))
    leads = [lead(n, day(1), deal=n) for n in (1, 2, 3)]
    rows = followup.zone_reopening_candidates(spark, tables(spark, leads=leads, state_history=history)).collect()
    assert {(r["deal_id"], r["ya_calificado"], r["oportunidad"]) for r in rows} == {(1, True, "repetida"), (3, False, "nueva")}


def test_names_are_repaired_within_three_edits(spark):
    captured = ["Venta_Centro", "https://x.mx/?utm_campaign=venta_cntro&b=1", "centro_venta", "bc", "?utm_campaign=", "vénta_centro_26"]
    leads = [lead(i, T(2026, 7, 1), campaign=name) for i, name in enumerate(captured)]
    names = [(name, None, None) for name in ("venta_centro", "VENTA_CENTRO", "ab", "", None)]
    found = followup.campaign_name_repair(spark, tables(spark, leads=leads, campaigns=names)).collect()
    got = {r["campana_mercadeo"]: (r["distancia"], r["sugerencias"]) for r in found}
    both = ["VENTA_CENTRO", "venta_centro"]
    assert got == dict(zip(captured, [(0, both), (1, both), (None, []), (2, ["ab"]), (2, ["ab"]), (None, [])]))


def test_effects_add_up_to_the_change(spark, sf001):
    as_of = dt.date(2026, 7, 22)
    rows = followup.qualification_change_drivers(spark, sf001, as_of).toPandas()
    before, now = rows["creados_antes"], rows["creados_ahora"]
    overall = lambda rate, n: (rate.fillna(0) * n).sum() / n.sum()
    change = overall(rows["tasa_ahora"], now) - overall(rows["tasa_antes"], before)
    assert rows["efecto_tasa"].sum() + rows["efecto_mezcla"].sum() == pytest.approx(change)
    assert now.sum() == report.classified(spark, sf001, as_of, whole_days=True).count()


def test_change_drivers_by_hand(spark):
    old, new = T(2026, 6, 1), T(2026, 7, 21, 23)
    leads = [lead(1, old, 20), lead(2, old, 3), lead(3, new, 20), lead(4, new, 20, "Broker")]
    rows = followup.qualification_change_drivers(spark, tables(spark, leads=leads), dt.date(2026, 7, 22)).collect()
    got = {r["fuente"]: tuple(r)[2:] for r in rows}
    # The overall rate rose from 50 to 100. Broker is new, so it counts as if it had had 50 before.
    assert got == {"WEB": (2, 1, 50.0, 100.0, 25.0, 0.0), "Broker": (0, 1, None, 100.0, 25.0, 0.0)}
    empty = followup.qualification_change_drivers(spark, tables(spark, leads=leads[:2]), dt.date(2026, 7, 22)).first()
    assert empty["efecto_tasa"] is None and empty["efecto_mezcla"] is None


def test_the_dashboard_shows_channels_as_the_leads_have_them(spark, scratch):
    odd_name = 'WEB "a",\r\nb\\ '
    leads = [lead(1, T(2026, 7, 1), 20), lead(2, T(2026, 7, 2), None, campaign=odd_name), lead(3, T(2026, 7, 3), 3, "Broker")]
    src = tables(spark, leads=leads)
    run = lambda: dashboard.dashboard_from_leads(spark, src, T(2026, 7, 22, 8), f"{scratch}/published").first()
    row = run()
    data = json.loads(row["datos"])
    assert data["fuentes"]["WEB"] == [odd_name, "WEB Direct"] and data["fechas"] == ["2026-07-03", "2026-07-02", "2026-07-01"]
    assert data["data"][f"WEB|{odd_name}"][""] == [0, 1, 0]
    assert run() == row


def test_scores_are_as_good_as_area_rates(spark):
    path = f"{data_root()}/sf0.1"
    rows = followup.pending_lead_scores(spark, path).toPandas()
    assert rows["nid"].is_unique and rows["probabilidad"].between(0, 1).all() and set(rows["conjunto"]) == {"pendiente", "prueba"}
    sources = "('WEB', 'Estudio Inmueble', 'Lead Forms', 'Broker', 'Comercial', 'Propiedades')"
    decided = spark.read.parquet(f"{path}/leads.parquet").where(f"fuente in {sources}").dropDuplicates(["nid"])
    decided = decided.where("id_ultimo_estado in (20, 63, 1, 3, 7, 10, 16, 33, 38, 55, 56, 61, 64)")
    decided = decided.select("nid", F.coalesce("area_metropolitana", F.lit("(none)")).alias("area"), F.expr("int(id_ultimo_estado in (20, 63))").alias("y")).toPandas()
    training, test = decided[decided["nid"] % 5 != 0], decided[decided["nid"] % 5 == 0].merge(rows, on="nid")
    per = training.groupby("area")["y"].agg(["sum", "count"])
    base = ((per["sum"] + 1) / (per["count"] + 2)).reindex(test["area"]).fillna(0.5).to_numpy()
    loss = lambda p: sum(-math.log(max(1e-15, a if y else 1 - a)) for a, y in zip(p, test["y"])) / len(test)
    assert len(test) == (decided["nid"] % 5 == 0).sum() and loss(test["probabilidad"]) <= 1.02 * loss(base)


def test_scores_without_two_outcomes_are_the_smoothed_share(spark):
    leads = [lead(1, T(2026, 7, 1), 20), lead(2, T(2026, 7, 1), 2)]
    assert [tuple(r) for r in followup.pending_lead_scores(spark, tables(spark, leads=leads)).collect()] == [(2, "pendiente", pytest.approx(2 / 3))]
