"""Hand-worked cases: small tables built here, results worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from embudo.plans import dashboard, recovery, report
from embudo.sources.tables import SCHEMAS

D = dt.date
T = dt.datetime


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


# --- Case A: anti-funnel report ---------------------------------------------------


def day(month: int, dom: int, hour: int = 0) -> dt.datetime:
    return T(2026, month, dom, hour)


@pytest.fixture(scope="module")
def case_a(spark):
    leads = [
        (1, None, day(7, 1), None, "WEB", "A", 20, "Cierre", "c1"),
        (2, None, day(7, 1), None, "WEB", "A", 3, "Cierre", "c1"),
        (3, None, day(6, 22), None, "Lead Forms", "A", 61, "x", None),
        (4, None, day(7, 21), None, "Lead Forms", "A", 3, "x", ""),
        (5, None, day(7, 2), None, "Broker", "A", None, "x", None),
        (6, None, day(7, 2), None, "WEB", "A", 99, "x", "c2"),
        (7, None, day(7, 21, 9), None, "WEB", "A", 63, "x", "c1"),
        (8, None, day(7, 2), None, "Otro", "A", 20, "x", None),
    ]
    campaigns = [("c1", "WEB Paid", "Search"), ("c2", "", None)]
    deals = [(1, "Ganado", 7), (1, "Perdido", 8), (2, None, None)]
    return {
        "leads": frame(spark, "leads", leads),
        "campaigns": frame(spark, "campaigns", campaigns),
        "deals": frame(spark, "deals", deals),
    }


def test_case_a_report(spark, case_a):
    rows = [tuple(r) for r in report.anti_funnel_report(spark, case_a, as_of=D(2026, 7, 22)).collect()]
    assert rows == [
        ("Análisis Granular", "WEB", "WEB Paid", 3, 2, 1, 66.67, "Fuera de zona"),
        ("Fuente × Sub-fuente", "WEB", "WEB Paid", 3, 2, 1, 66.67, "Fuera de zona"),
        ("Fuente × Sub-fuente", "Lead Forms", "Leadform Paid", 2, 0, 2, 0.0, "Fuera de zona"),
        ("Fuente × Sub-fuente", "Broker", "Broker Direct", 1, 0, 0, 0.0, None),
        ("Fuente × Sub-fuente", "WEB", "c2", 1, 0, 0, 0.0, "Otro (estado_id: 99)"),
        ("Razones Rechazo", "Fuera de zona", "N/A", 2, 0, 2, 66.67, "Fuera de zona"),
        ("Razones Rechazo", "Otro (estado_id: 61)", "N/A", 1, 0, 1, 33.33, "Otro (estado_id: 61)"),
        ("Resumen Ejecutivo", "N/A", "N/A", 7, 2, 3, 28.57, "N/A"),
    ]


def test_case_a_lead_universe_details(spark, case_a):
    rows = {
        (r.nid, r.estado_final, r.campana, r.mkt_channel_medium)
        for r in report.lead_universe(spark, case_a, as_of=D(2026, 7, 22)).collect()
    }
    assert (1, "Ganado", "c1", "WEB Paid") in rows and (1, "Perdido", "c1", "WEB Paid") in rows
    assert (2, "Cierre", "c1", "WEB Paid") in rows
    assert (4, "x", "", "Leadform Paid") in rows
    assert (3, "x", "Sin campaña", "Leadform Paid") in rows
    assert (6, "x", "c2", "c2") in rows
    assert not {r[0] for r in rows} & {7, 8}


def test_case_a_whole_days_counts_last_day(spark, case_a):
    rows = report.anti_funnel_report_whole_days(spark, case_a, as_of=D(2026, 7, 22)).collect()
    summary = [r for r in rows if r.seccion == "Resumen Ejecutivo"][0]
    assert summary.creados == 8 and summary.calificados == 3


def test_case_a_empty_window(spark, case_a):
    rows = [tuple(r) for r in report.anti_funnel_report(spark, case_a, as_of=D(2020, 1, 1)).collect()]
    assert rows == [("Resumen Ejecutivo", "N/A", "N/A", 0, None, None, None, "N/A")]
    summary = report.executive_summary(spark, case_a, as_of=D(2020, 1, 1)).collect()
    assert [tuple(r) for r in summary] == [(0, None, None, None, None)]


def test_case_a_presets(spark, case_a):
    got = {r.periodo: r for r in report.period_preset_summary(spark, case_a, as_of=D(2026, 7, 22), custom=(D(2026, 7, 1), D(2026, 7, 2))).collect()}
    assert set(got) == {"hoy", "ayer", "ultimos_7d", "ultima_semana", "ultimo_mes", "personalizado"}
    # Whole days: lead 7 (09:00 on 07-21) counts yesterday.
    assert got["ayer"].total_creados == 2 and got["ayer"].total_calificados == 1
    assert got["hoy"].total_creados == 0 and got["hoy"].total_calificados is None
    assert (got["ultima_semana"].inicio, got["ultima_semana"].fin) == (D(2026, 7, 13), D(2026, 7, 19))
    assert (got["ultimo_mes"].inicio, got["ultimo_mes"].fin) == (D(2026, 6, 1), D(2026, 6, 30))
    assert got["personalizado"].total_creados == 5


def test_case_a_rolling_matches_single_runs(spark, case_a):
    rolling = {
        r.as_of: tuple(r)[1:]
        for r in report.rolling_executive_summary(spark, case_a, desde=D(2026, 7, 20), hasta=D(2026, 7, 24)).collect()
    }
    for day, values in rolling.items():
        single = report.executive_summary(spark, case_a, as_of=day).collect()[0]
        assert values == tuple(single), day


# --- Case B: dashboard dataset -----------------------------------------------------


@pytest.fixture(scope="module")
def case_b(spark):
    rows = [
        ("2026-05-06", "WEB", "WEB Paid", "Calificado", "1"),
        ("2026-05-06", "WEB", "WEB Paid", "Duplicado", "30"),
        ("2026-05-06", "WEB", "WEB Paid", "Duplicado", "1"),
        ("2026-07-29", "WEB", "WEB Paid", "Calificado", "1"),
        ("2026-07-29", "WEB", "WEB Paid", "Duplicado", "159"),
        ("2026-05-05", "Broker", "Broker Direct", "Antigüedad", "4"),
        ("2020-05-06", "Lead Forms", "Leadform Paid", "Calificado", "9"),
    ]
    return {"daily_counts": frame(spark, "daily_counts", rows)}


def test_case_b_data_document(spark, case_b):
    doc = json.loads(dashboard.dashboard_data_document(spark, case_b, refreshed_at=T(2026, 7, 22, 8, 0)).first()[0])
    assert doc["fechas"] == ["2026-07-29", "2026-05-06", "2026-05-05", "2020-05-06"]
    assert doc["estados_orden"] == ["Calificado", "Antigüedad", "Duplicado"]
    assert doc["fuentes"] == {"WEB": ["WEB Paid"], "Lead Forms": [], "Estudio Inmueble": []}
    assert doc["data"] == {"WEB|WEB Paid": {"Calificado": [1, 1, 0, 0], "Antigüedad": [0, 0, 0, 0], "Duplicado": [159, 31, 0, 0]}}
    days = doc["porcentajes"]["WEB|WEB Paid"]
    assert days["2026-07-29"] == {"total": 160, "calificados": 1, "no_calificados": 159, "pct_calificados": 0.62, "cvr": 0.0063}
    assert days["2026-05-06"] == {"total": 32, "calificados": 1, "no_calificados": 31, "pct_calificados": 3.12, "cvr": 0.0312}
    assert days["2026-05-05"] == {"total": 0, "calificados": 0, "no_calificados": 0, "pct_calificados": 0, "cvr": 0}
    assert doc["actualizado"] == "2026-07-22 08:00"


def test_case_b_groupings_document(spark, case_b):
    doc = json.loads(dashboard.dashboard_groupings_document(spark, case_b).first()[0])
    assert doc["por_dia"] == ["2026-07-29", "2026-05-06", "2026-05-05", "2020-05-06"]
    assert doc["por_ciclo"] == [
        ["Anterior", ["2026-07-29", "2026-05-05", "2020-05-06"]],
        ["C19 (05-06 → 05-12)", ["2026-05-06"]],
    ]
    assert doc["por_semana"] == [["27/07", ["2026-07-29"]], ["04/05", ["2026-05-06", "2026-05-05", "2020-05-06"]]]
    assert [b[0] for b in doc["por_mes"]] == ["Julio 2026", "Mayo 2026", "Mayo 2020"]
    assert [b[0] for b in doc["por_trimestre"]] == ["Q3 2026", "Q2 2026", "Q2 2020"]
    assert [b[0] for b in doc["por_ano"]] == ["2026", "2020"]


def test_case_b_refresh_publishes_both(spark, case_b, scratch):
    row = dashboard.dashboard_refresh(spark, case_b, refreshed_at=T(2026, 7, 22, 8, 0), publish_to=f"{scratch}/pub").first()
    assert json.loads(row.datos)["fechas"][0] == "2026-07-29"
    assert json.loads(row.agrupaciones)["por_ano"][0][0] == "2026"


@pytest.mark.parametrize(
    "bad",
    [("2026-05-06", "5.0"), ("2026-05-06", ""), ("06/05/2026", "1"), ("2026-02-30", "1"), ("2026-5-6", "1"), ("2026-05-06", "1_000")],
)
def test_case_b_malformed_rows_fail(spark, scratch, bad):
    rows = [("2026-05-06", "WEB", "WEB Paid", "Calificado", "1"), (bad[0], "WEB", "WEB Paid", "Calificado", bad[1])]
    src = {"daily_counts": frame(spark, "daily_counts", rows)}
    with pytest.raises(Exception, match="daily counts: bad"):
        dashboard.dashboard_refresh(spark, src, refreshed_at=T(2026, 7, 22, 8), publish_to=f"{scratch}/pub").collect()
    rejects = dashboard.daily_counts_rejects(spark, src).collect()
    assert len(rejects) == 1 and rejects[0].problema == ("fecha" if bad[1] == "1" else "cantidad")


def test_case_b_counts_allow_sign_and_spaces(spark):
    rows = [("2026-05-06", "WEB", "WEB Paid", "Calificado", " +7 "), ("2026-05-06", "WEB", "WEB Paid", "Calificado", "-2")]
    src = {"daily_counts": frame(spark, "daily_counts", rows)}
    assert [r.cantidad for r in dashboard.daily_cube(spark, src).collect()] == [5]


# --- Case C: recovered leads ---------------------------------------------------------


@pytest.fixture(scope="module")
def case_c(spark):
    histories = {
        1: [(20, D(2026, 4, 1)), (3, D(2026, 5, 1)), (20, D(2026, 7, 10))],
        2: [(3, D(2026, 5, 1)), (63, D(2026, 7, 10))],
        3: [(3, D(2026, 5, 1)), (7, D(2026, 6, 1)), (20, D(2026, 7, 12))],
        4: [(20, D(2026, 7, 10)), (3, D(2026, 7, 11))],
        5: [(3, D(2026, 1, 1)), (20, D(2026, 2, 1))],
        6: [(3, D(2026, 7, 10)), (20, D(2026, 7, 10))],
        7: [(10, D(2026, 5, 1)), (20, D(2026, 7, 10))],
        8: [(3, D(2026, 5, 1)), (20, D(2026, 7, 9)), (3, D(2026, 7, 10)), (20, D(2026, 7, 15))],
    }
    hist_rows, hid = [], 0
    for deal, changes in histories.items():
        for state, day in changes:
            hid += 1
            at = T(day.year, day.month, day.day)
            hist_rows.append((hid, deal, state, at, at))
    # A repeated history row changes nothing.
    hist_rows.append(hist_rows[0])
    leads = [
        (n, n, T(2026, 1, 1), None, "WEB", "A" if n <= 2 else "B", changes[-1][0], "No gestionado", None)
        for n, changes in histories.items()
    ]
    leads.append(leads[0])
    deals = [(1, "Abierto", 11), (2, "Abierto", 12), (3, "Abierto", None), (4, "Abierto", 14), (5, "Abierto", 15)]
    events = [
        (100 + n, n, "Primer asignacion", T(2026, 4, 1), T(2026, 4, 1)) for n in (1, 2, 4, 5)
    ] + [(200, 3, "Primer asignación", T(2026, 7, 1), T(2026, 7, 1))]
    mart = [(1, D(2026, 4, 1)), (2, D(2026, 7, 11)), (4, D(2026, 7, 10)), (5, D(2026, 2, 1))]
    return {
        "state_history": frame(spark, "state_history", hist_rows),
        "state_history_realty": frame(spark, "state_history_realty", []),
        "leads": frame(spark, "leads", leads),
        "deals": frame(spark, "deals", deals),
        "funnel_events": frame(spark, "funnel_events", events),
        "first_assignments": frame(spark, "first_assignments", mart),
    }


WINDOW = {"start": D(2026, 7, 8), "end": D(2026, 7, 21)}


def test_case_c_recovered(spark, case_c):
    got = {r.deal_id: r.recovered_at for r in recovery.recovered_leads(spark, case_c, **WINDOW).collect()}
    assert got == {1: T(2026, 7, 10), 2: T(2026, 7, 10), 3: T(2026, 7, 12), 8: T(2026, 7, 9)}
    tipos = {r.deal_id: r.tipo for r in recovery.net_recoveries(spark, case_c, **WINDOW).collect()}
    assert tipos == {1: "requalification", 2: "net_new", 3: "net_new", 8: "net_new"}


def test_case_c_other_out_of_zone_id(spark, case_c):
    got = {r.deal_id for r in recovery.recovered_leads(spark, case_c, out_of_zone=10, **WINDOW).collect()}
    assert got == {7}


def test_case_c_episodes(spark, case_c):
    got = sorted((r.deal_id, r.episode_at) for r in recovery.reactivation_episodes(spark, case_c, **WINDOW).collect())
    assert got == [
        (1, T(2026, 7, 10)),
        (2, T(2026, 7, 10)),
        (3, T(2026, 7, 12)),
        (8, T(2026, 7, 9)),
        (8, T(2026, 7, 15)),
    ]


def test_case_c_audits(spark, case_c):
    timing = {r.clase: (r.leads, r.pct) for r in recovery.assignment_timing(spark, case_c, **WINDOW).collect()}
    assert timing == {"previa": (1, 25.0), "nueva": (1, 25.0), "sin_mart": (2, 50.0)}
    cov = recovery.assignment_coverage(spark, case_c, **WINDOW).first()
    assert (cov.cohorte, cov.con_deal, cov.con_owner, cov.con_evento, cov.pct_evento) == (4, 3, 2, 2, 50.0)
    orphans = {r.nid: r.motivo for r in recovery.orphan_leads(spark, case_c, **WINDOW).collect()}
    assert orphans == {3: "sin_owner", 8: "sin_deal"}
    lift = {r.area_metropolitana: r.lift for r in recovery.area_lift(spark, case_c, **WINDOW).collect()}
    assert lift["A"] == pytest.approx(2.0) and lift["B"] == pytest.approx(2 / 3)
    missing = {r.nid for r in recovery.missing_from_mart(spark, case_c, **WINDOW).collect()}
    assert missing == {3, 8}
    verified = {r.nid for r in recovery.verified_assignments(spark, case_c, **WINDOW).collect()}
    assert verified == {1, 2}
    mismatch = {r.nid for r in recovery.state_owner_mismatch(spark, case_c).collect()}
    assert mismatch == {4}


def test_case_c_cycles_and_transitions(spark, case_c):
    cycles = {r.ciclo: (r.recuperados, r.recalificados) for r in recovery.recoveries_by_cycle(spark, case_c).collect()}
    assert len(cycles) == 12
    assert cycles["C28 (07-08 → 07-14)"] == (4, 1)
    assert cycles["C29 (07-15 → 07-21)"] == (1, 1)
    trans = {(r.desde, r.hacia): r.transiciones for r in recovery.state_transition_counts(spark, case_c).collect()}
    assert trans[(3, 20)] == 5 and trans[(20, 3)] == 3


def test_case_c_weekly_reactivations(spark, case_c):
    got = {r.semana: tuple(r)[1:] for r in recovery.weekly_reactivations(spark, case_c).collect()}
    # Deal 5 recovers on Sunday 1 February and enters the mart that same day. In the
    # week of Monday 6 July, deal 1 was assigned in April (a re-activation), deal 2
    # enters the mart the next day, and deals 3 and 8 have no mart row. Deal 8
    # recovers again the following week; deal 6's tie at one instant never counts.
    assert got == {
        D(2026, 1, 26): (1, 0, 1, 0, 0.0),
        D(2026, 7, 6): (4, 1, 1, 2, 25.0),
        D(2026, 7, 13): (1, 0, 0, 1, 0.0),
    }


# --- Case D: follow-up of the recovered cohort -------------------------------------


@pytest.fixture(scope="module")
def case_d(spark):
    histories = {
        11: [(20, T(2026, 3, 1)), (3, T(2026, 5, 1)), (20, T(2026, 7, 10, 10))],
        12: [(63, T(2026, 4, 10)), (3, T(2026, 6, 1)), (63, T(2026, 7, 12))],
        13: [(3, T(2026, 5, 1)), (20, T(2026, 7, 15))],
        14: [(20, T(2026, 7, 1, 23)), (3, T(2026, 7, 5)), (20, T(2026, 7, 9, 1))],
    }
    hist_rows = [
        (i, deal, state, at, at)
        for i, (deal, state, at) in enumerate(((d, s, a) for d, ch in histories.items() for s, a in ch), start=1)
    ]
    states = {11: "No gestionado", 12: "Sin pricing inicial", 13: "Sin pricing inicial", 14: "Sin datos para comparar"}
    leads = [
        (deal + 90, deal, T(2026, 1, 1), None, "WEB", None if deal == 14 else "Q", 20, states[deal], None)
        for deal in histories
    ]
    # An exact copy of a lead row changes nothing.
    leads.append(leads[1])
    events = [
        (1, 101, "Reasignacion", T(2026, 7, 11), T(2026, 7, 11)),
        (1, 101, "Reasignacion", T(2026, 7, 11), T(2026, 7, 11)),
        (2, 101, "Reasignacion", T(2026, 7, 12), T(2026, 7, 12)),
        # Same instant as the recovery: not after it.
        (3, 102, "Reasignacion", T(2026, 7, 12), T(2026, 7, 12)),
        # Another spelling, an earlier event, no lead, another event name.
        (4, 103, "Reasignacion ", T(2026, 7, 20), T(2026, 7, 20)),
        (5, 104, "Reasignacion", T(2026, 7, 1), T(2026, 7, 1)),
        (6, None, "Reasignacion", T(2026, 7, 20), T(2026, 7, 20)),
        (7, 104, "Contacto", T(2026, 7, 20), T(2026, 7, 20)),
    ]
    return {
        "state_history": frame(spark, "state_history", hist_rows),
        "state_history_realty": frame(spark, "state_history_realty", []),
        "leads": frame(spark, "leads", leads),
        "deals": frame(spark, "deals", [(101, "Abierto", 1)]),
        "funnel_events": frame(spark, "funnel_events", events),
        "first_assignments": frame(spark, "first_assignments", [(101, D(2026, 3, 2))]),
    }


def test_case_d_requalification_gap(spark, case_d):
    got = {tuple(r)[0]: tuple(r)[1:] for r in recovery.requalification_gap(spark, case_d, **WINDOW).collect()}
    # Deal 11: March 1 to July 10; deal 12: April 10 to July 12; deal 14: July 1 to July 9
    # (whole days, the time of day is ignored). Deal 13 qualified for the first time.
    assert got == {"Q": (2, 112.0, 112.0, 93, 131), None: (1, 8.0, 8.0, 8, 8)}


def test_case_d_pricing_followup(spark, case_d):
    got = {tuple(r)[0]: tuple(r)[1:] for r in recovery.pricing_followup(spark, case_d, **WINDOW).collect()}
    assert got == {"Q": (3, 2, 66.67), None: (1, 1, 100.0)}


def test_case_d_reassignment_after_recovery(spark, case_d):
    got = [tuple(r) for r in recovery.reassignment_after_recovery(spark, case_d, **WINDOW).collect()]
    assert got == [(11, 101, T(2026, 7, 10, 10), 2, T(2026, 7, 11))]


def test_source_channel_trend_rolls_up_to_cycle_summary(spark, sf001):
    trend = report.source_channel_trend(spark, sf001)
    rolled = {
        (r.ciclo, r.fuente): (r.creados, r.calificados, r.rechazados)
        for r in trend.groupBy("ciclo", "fuente").sum("creados", "calificados", "rechazados")
        .toDF("ciclo", "fuente", "creados", "calificados", "rechazados")
        .collect()
    }
    summary = {
        (r.ciclo, r.fuente): (r.creados, r.calificados, r.rechazados)
        for r in report.cycle_source_summary(spark, sf001).collect()
    }
    assert rolled == summary and len(summary) > 0


def test_zone_closure_owner_drift(spark):
    def hist(rows):
        return [(i, deal, state, at, at) for i, (deal, state, at) in enumerate(rows, start=1)]

    main = hist([(21, 3, T(2026, 3, 2)), (21, 20, T(2026, 4, 1)), (21, 3, T(2026, 5, 6)), (22, 3, T(2026, 5, 5)), (23, 2, T(2026, 5, 5))])
    realty = hist([(24, 3, T(2026, 5, 7))])
    leads = [
        (121, 21, T(2026, 1, 1), None, "WEB", "Q", 3, "Fuera de la zona", None),
        (121, 21, T(2026, 1, 1), None, "WEB", "Q", 3, "Fuera de la zona", None),
        (122, 22, T(2026, 1, 1), None, "WEB", "Q", 3, "Fuera de la zona", None),
        # The stored state says out of zone; the history has no such row.
        (123, 23, T(2026, 1, 1), None, "WEB", "Q", 3, "Fuera de la zona", None),
        (124, None, T(2026, 1, 1), None, "WEB", None, 3, "Fuera de la zona", None),
        (125, 25, T(2026, 1, 1), None, "WEB", "Q", 20, "No gestionado", None),
        (126, 24, T(2026, 1, 1), None, "WEB", "R", 3, "Fuera de la zona", None),
    ]
    deals = [(121, "Abierto", 1), (122, "Abierto", None), (126, "Abierto", 2), (126, "Perdido", 3)]
    src = {
        "state_history": frame(spark, "state_history", main),
        "state_history_realty": frame(spark, "state_history_realty", realty),
        "leads": frame(spark, "leads", leads),
        "deals": frame(spark, "deals", deals),
    }
    got = {(r.area_metropolitana, r.semana): tuple(r)[2:] for r in recovery.zone_closure_owner_drift(spark, src).collect()}
    # Lead 124 has no deal id yet, so its closure cannot be dated.
    # Deal 21's latest closure (Wednesday 6 May) and deal 22's (Tuesday 5 May) share the
    # week of Monday 4 May; only lead 121 kept an owner.
    assert got == {
        ("Q", D(2026, 5, 4)): (2, 1, 50.0),
        ("Q", None): (1, 0, 0.0),
        ("R", D(2026, 5, 4)): (1, 1, 100.0),
        (None, None): (1, 0, 0.0),
    }


def test_assignment_event_variants(spark):
    events = [
        (1, 1, "Primer asignación", T(2026, 7, 6), T(2026, 7, 6)),
        (1, 1, "Primer asignación", T(2026, 7, 6), T(2026, 7, 6)),
        (2, 2, "Primer asignacion ", T(2026, 7, 7), T(2026, 7, 7)),
        (3, 2, "Primer asignacion", T(2026, 7, 8), T(2026, 7, 8)),
        (4, None, "Primer asignación", T(2026, 7, 9), T(2026, 7, 9)),
        (5, 3, "PRIMER ASIGNACION", T(2026, 7, 13), T(2026, 7, 13)),
        (6, 4, "Primer asignacion", T(2026, 7, 13), T(2026, 7, 13)),
        (7, 5, "Primer asignaciones", T(2026, 7, 13), T(2026, 7, 13)),
        (8, 6, "Reasignacion", T(2026, 7, 13), T(2026, 7, 13)),
    ]
    src = {"funnel_events": frame(spark, "funnel_events", events)}
    got = {(r.semana, r.event_name): tuple(r)[2:] for r in recovery.assignment_event_variants(spark, src).collect()}
    # Lead 2 also has the exact event, so only leads 1 and 3 are missed by exact matching.
    assert got == {
        (D(2026, 7, 6), "Primer asignación"): (2, 1, 1),
        (D(2026, 7, 6), "Primer asignacion "): (1, 1, 0),
        (D(2026, 7, 13), "PRIMER ASIGNACION"): (1, 1, 1),
    }


def test_pricing_lag(spark):
    leads = [
        (1, None, T(2026, 7, 1, 10), T(2026, 7, 3, 9), "WEB", "A", 2, "Nuevo", None),
        (1, None, T(2026, 7, 1, 10), T(2026, 7, 3, 9), "WEB", "A", 2, "Nuevo", None),
        (2, None, T(2026, 7, 1), None, "WEB", "A", 2, "Nuevo", None),
        # Priced four hours before it was created.
        (3, None, T(2026, 7, 5, 12), T(2026, 7, 5, 8), "WEB", "A", 2, "Nuevo", None),
        (4, None, T(2026, 7, 1), T(2026, 7, 11), "WEB", "A", 2, "Nuevo", None),
        (5, None, T(2026, 7, 1), T(2026, 7, 2), None, None, 2, "Nuevo", None),
    ]
    got = {(r.fuente, r.area_metropolitana): tuple(r)[2:] for r in recovery.pricing_lag(spark, {"leads": frame(spark, "leads", leads)}).collect()}
    # Lags of 2 and 10 days: the 90th percentile interpolates to 2 + 0.9 * 8.
    assert got[("WEB", "A")] == pytest.approx((4, 3, 1, 75.0, 6.0, 6.0, 9.2))
    assert got[(None, None)] == (1, 1, 0, 100.0, 1.0, 1.0, 1.0)


def test_late_history_impact(spark):
    rows = [
        # (deal, state, changed, loaded)
        (31, 3, T(2026, 5, 1), T(2026, 5, 1)),
        (31, 20, T(2026, 7, 10), T(2026, 7, 10)),
        (31, 20, T(2026, 7, 9), T(2026, 7, 25)),
        (32, 3, T(2026, 5, 1), T(2026, 7, 30)),
        (32, 20, T(2026, 7, 12), T(2026, 7, 12)),
        (33, 3, T(2026, 5, 1), T(2026, 5, 1)),
        (33, 20, T(2026, 7, 15), T(2026, 7, 15)),
        (34, 3, T(2026, 5, 1), None),
        (34, 20, T(2026, 7, 11), T(2026, 7, 11)),
    ]
    src = {
        "state_history": frame(spark, "state_history", [(i, *r) for i, r in enumerate(rows, start=1)]),
        "state_history_realty": frame(spark, "state_history_realty", []),
    }
    got = {r.deal_id: (r.recovered_at, r.visto_at, r.cambio) for r in recovery.late_history_impact(spark, src, **WINDOW).collect()}
    # The default cutoff is 08:00 on 22 July: deal 31's earlier qualified row, deal 32's
    # out-of-zone row and deal 34's row with no load time are not seen by then.
    assert got == {
        31: (T(2026, 7, 9), T(2026, 7, 10), "movida"),
        32: (T(2026, 7, 12), None, "nueva"),
        34: (T(2026, 7, 11), None, "nueva"),
    }


def test_recovery_followup_by_cycle(spark, case_c, case_d):
    c = {r.ciclo: tuple(r)[1:] for r in recovery.recovery_followup_by_cycle(spark, case_c).collect()}
    assert len(c) == 12
    # Deals 1, 2, 3 and 8 recover in cycle 28 (deal 1 assigned in April, deal 2 the day
    # after); deal 8 recovers again in cycle 29.
    assert c["C28 (07-08 → 07-14)"] == (4, 1, 1, 2, 0, 0)
    assert c["C29 (07-15 → 07-21)"] == (1, 0, 0, 1, 0, 0)
    assert c["C27 (07-01 → 07-07)"] == (0, 0, 0, 0, 0, 0)
    d = {r.ciclo: tuple(r)[1:] for r in recovery.recovery_followup_by_cycle(spark, case_d).collect()}
    # Lead 101 was reassigned after its recovery; leads 102 and 104 wait on pricing.
    assert d["C28 (07-08 → 07-14)"] == (3, 1, 0, 2, 1, 2)
    assert d["C29 (07-15 → 07-21)"] == (1, 0, 0, 1, 0, 1)


def test_owner_reassignment_lag(spark, case_d):
    got = {r.area_metropolitana: tuple(r)[1:] for r in recovery.owner_reassignment_lag(spark, case_d, **WINDOW).collect()}
    # Lead 101 recovered on 10 July and was first reassigned on 11 July; lead 102's
    # event falls at its recovery instant, so it does not count.
    assert got == {"Q": (3, 1, 33.33, 1.0, 1.0), None: (1, 0, 0.0, None, None)}


def test_area_label_variants(spark):
    def lead(nid, area):
        return (nid, None, T(2026, 7, 1), None, "WEB", area, 2, "Nuevo", None)

    leads = [
        lead(1, "Valle Central"),
        lead(1, "Valle Central"),
        lead(2, "Valle Central"),
        lead(3, " Valle Central"),
        lead(4, "VALLE CENTRAL "),
        # An inner space is a different label, not a variant.
        lead(5, "Valle  Central"),
        lead(6, "Norte"),
        lead(7, "Sur"),
        lead(8, "sur"),
        lead(9, None),
        lead(10, None),
    ]
    src = {"leads": frame(spark, "leads", leads)}
    got = {r.area_metropolitana: (r.clave, r.leads, r.variantes, r.leads_clave) for r in report.area_label_variants(spark, src).collect()}
    assert got == {
        "Valle Central": ("valle central", 2, 3, 4),
        " Valle Central": ("valle central", 1, 3, 4),
        "VALLE CENTRAL ": ("valle central", 1, 3, 4),
        "Sur": ("sur", 1, 2, 2),
        "sur": ("sur", 1, 2, 2),
    }
