"""Outcome jobs against brute-force versions over the tables, and hand-worked cases. Invented rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from embudo.operators import enrich, paths, ranking, timeline, trends, zones
from embudo.operators import history as history_operators
from embudo.plans import outcomes
from embudo.plans.recovery import histories
from embudo.plans.report import classified
from embudo.sources.tables import SCHEMAS, read_table, scan_campaigns, scan_deals, scan_leads

T, D = dt.datetime, dt.date
DAY = dt.timedelta(days=1)


def tables(spark, **rows):
    return {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()}


def lead(nid, created, deal=None, area="A", source="WEB", state=2, campaign=None):
    return (nid, deal, created, None, source, area, state, "x", campaign)


def changes(deal, *steps):
    return [(deal * 1000 + i, deal, state, when, when) for i, (state, when) in enumerate(steps)]


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def outcome(state):
    return "Calificado" if state in (20, 63) else "Rechazado" if state in (1, 3, 7, 10, 16, 33, 38, 55, 56, 61, 64) else None


def stays_of(rows):
    """Per line and deal the states of its stays."""
    deals = defaultdict(set)
    for r in rows:
        if r["state_id"] is not None:
            deals[r["business_line"], r["deal_id"]].add((r["changed_at"], r["history_id"], r["state_id"]))
    return {key: [s for i, s in enumerate(states) if not i or states[i - 1] != s] for key, found in deals.items() if (states := [s for *_, s in sorted(found)])}


def test_segments_match_an_exhaustive_search(spark, folder):
    as_of, names = D(2026, 5, 11), ("fuente", "mkt_channel_medium", "area_metropolitana", "campana")
    keep = enrich.created_between("fecha_creacion", as_of - 60 * DAY, as_of - DAY, whole_days=True)
    rows = enrich.enriched_leads(scan_leads(spark, folder), scan_campaigns(spark, folder), scan_deals(spark, folder), keep=keep)
    rows = [(tuple(r[n] for n in names), r["fecha_creacion"] >= as_of - 30 * DAY, r["estado_categorizado"] == "Calificado") for r in rows.collect()]
    total, rate = Counter(r[1] for r in rows), sum(good for _, now, good in rows if not now) / sum(not now for _, now, _ in rows)
    wanted = []
    while True:
        effects, held = defaultdict(float), defaultdict(Counter)
        for values, now, good in rows:
            for size in range(1, 5):
                for fixed in combinations(range(4), size):
                    segment = (size, fixed, tuple((values[i] is not None, values[i]) if i in fixed else (False, None) for i in range(4)))
                    effects[segment] += 100 * (good - rate) / total[now] * (1 if now else -1)
                    held[segment][now] += 1
        low = min(effects.values(), default=0)
        if low > -1 + 1e-9:
            break
        best = min(s for s, e in effects.items() if e <= low + 1e-9)
        wanted.append((len(wanted) + 1, [names[i] for i in best[1]], *[v for _, v in best[2]], held[best][False], held[best][True], round(effects[best], 6)))
        rows = [r for r in rows if any(r[0][i] != best[2][i][1] for i in best[1])]
    found = sorted(tuple(r) for r in outcomes.anomalous_segments(spark, folder, as_of).collect())
    assert [(*r[:-1], round(r[-1], 6)) for r in found] == wanted and wanted


def test_no_segments_without_an_earlier_period(spark):
    src = tables(spark, leads=[lead(1, T(2026, 5, 1), state=3)])
    assert outcomes.anomalous_segments(spark, src, D(2026, 5, 11)).count() == 0


def test_survival_counts_undecided_leads_up_to_their_age(spark):
    made = T(2026, 6, 1, 15)
    at = lambda days: made + dt.timedelta(days=days)
    # Ages: 1 qualified (despite the rejection at the same instant), 1 undecided, 2 rejected, 3 qualified, and one undecided since 9 days.
    leads = [lead(1, made, 1), lead(1, made, 1), lead(2, at(8), 2), lead(3, made, 3), lead(4, made, 4), lead(5, made)]
    history = changes(1, (3, at(1)), (20, at(1)), (3, at(2))) + changes(2, (2, at(8))) + changes(3, (7, at(2))) + changes(4, (2, at(0)), (63, at(3)), (20, at(30)))
    rows = outcomes.qualification_survival(spark, tables(spark, leads=leads, state_history=history), D(2026, 6, 10)).orderBy("dia").collect()
    found = [(r["dia"], r["en_riesgo"], r["calificados"], r["rechazados"], round(r["pct_abierto"], 6), round(r["pct_calificado"], 6), r["mediana_dias"]) for r in rows]
    assert found == [(1, 5, 1, 0, 80.0, 20.0, 3), (2, 3, 0, 1, 53.333333, 20.0, 3), (3, 2, 1, 0, 26.666667, 46.666667, 3)]


def test_survival_matches_a_direct_count(spark, folder):
    as_of = D(2026, 8, 5)
    first = {}
    for r in histories(spark, folder).collect():
        if outcome(r["state_id"]) and r["changed_at"].date() < as_of:
            key = (r["changed_at"], outcome(r["state_id"]))
            first[r["deal_id"]] = min(first.get(r["deal_id"], key), key)
    ages = defaultdict(list)
    for r in {r["nid"]: r for r in scan_leads(spark, folder).collect() if r["fecha_creacion"].date() < as_of}.values():
        when, what = first.get(r["id_negocio"], (None, None)) if r["id_negocio"] is not None else (None, None)
        ages[r["fuente"]].append((max(0, ((when.date() if when else as_of) - r["fecha_creacion"].date()).days), what))
    wanted = {}
    for source, found in ages.items():
        still, done = 1.0, 0.0
        for day in sorted({a for a, what in found if what}):
            risk, good, all_ = sum(a >= day for a, _ in found), sum(x == (day, "Calificado") for x in found), sum(a == day and what is not None for a, what in found)
            done += still * good / risk
            still *= 1 - all_ / risk
            wanted[source, day] = (risk, good, all_ - good, round(100 * still, 6), round(100 * done, 6))
    rows = outcomes.qualification_survival(spark, folder, as_of).collect()
    assert {(r["fuente"], r["dia"]): (*tuple(r)[2:5], round(r["pct_abierto"], 6), round(r["pct_calificado"], 6)) for r in rows} == wanted
    half = {s: min((d for (x, d), v in wanted.items() if x == s and v[3] <= 50), default=None) for s in ages}
    assert all(r["mediana_dias"] == half[r["fuente"]] for r in rows)


def test_chances_match_the_solved_chain(spark, folder):
    moves = defaultdict(Counter)
    for (line, _), states in stays_of(histories(spark, folder).collect()).items():
        for state, then in zip(states, [*states[1:], None]):
            if state not in (20, 63):
                moves[line, state][then] += 1
    found = {(r["business_line"], r["state_id"]): r for r in outcomes.eventual_qualification(spark, folder).collect()}
    assert found.keys() == moves.keys()
    keys = sorted(moves)
    system, good, steps = np.eye(len(keys)), np.zeros(len(keys)), np.zeros(len(keys))
    for i, key in enumerate(keys):
        n = sum(moves[key].values())
        assert (found[key]["estancias"], found[key]["detenidas"]) == (n, moves[key][None])
        for then, m in moves[key].items():
            good[i] += m / n * (then in (20, 63))
            steps[i] += m / n * (then is not None)
            if (key[0], then) in moves:
                system[i, keys.index((key[0], then))] -= m / n
    assert np.allclose([found[k]["prob_calificar"] for k in keys], np.linalg.solve(system, good), atol=1e-9)
    assert np.allclose([found[k]["pasos"] for k in keys], np.linalg.solve(system, steps), atol=1e-9)


def holds(path, pattern) -> bool:
    left = iter(path)
    return all(state in left for state in pattern)


def test_patterns_match_a_direct_search(spark, folder):
    deals = [(stays[:-1], outcome(stays[-1])) for stays in stays_of(histories(spark, folder).collect()).values() if len(stays) > 1]
    # A path of more than ten states is no help here: such paths are fewer than one in a hundred.
    assert sum(len(path) > 10 for path, _ in deals) * 100 < len(deals)
    candidates = {tuple(path[i] for i in places) for path, _ in deals if len(path) <= 10 for n in range(1, 11) for places in combinations(range(len(path)), n)}
    overall = sum(end == "Rechazado" for _, end in deals) / len(deals)
    wanted = {}
    for pattern in candidates:
        ends = [end for path, end in deals if holds(path, pattern)]
        if len(ends) * 100 >= len(deals):
            rejected = ends.count("Rechazado")
            wanted[pattern] = (len(ends), rejected, ends.count("Calificado"), 100 * rejected / len(ends), rejected / len(ends) / overall)
    found = {tuple(r["patron"]): tuple(r)[1:] for r in outcomes.state_path_patterns(spark, folder).collect()}
    assert found.keys() == wanted.keys() and len(found) > 20
    for pattern, values in found.items():
        assert values == pytest.approx(wanted[pattern])


def test_shortened_paths_keep_all_short_patterns(spark):
    draw = np.random.default_rng(5)
    rows = [([int(s) for s in draw.integers(0, kinds, size)], ) for kinds in (1, 2, 3, 5) for size in (0, 1, 7, 60)]
    for longest in (1, 3):
        for path, short in spark.createDataFrame(rows, "path array<long>").select("path", paths.shortened("path", longest)).collect():
            patterns = {p for n in range(1, longest + 1) for p in product(set(path), repeat=n)}
            assert {p for p in patterns if holds(short, p)} == {p for p in patterns if holds(path, p)}
            assert holds(path, short) and len(short) <= 40


def test_long_paths_are_put_together_from_pieces(spark):
    # Made-up deals: one goes round three states every 50 seconds, over several days.
    steps = [(i, 1, [2, 3, 4][i % 3] if i < 9000 else 5, T(2026, 1, 1) + i * dt.timedelta(seconds=50), "main") for i in range(9001)]
    steps += [(10_000 + d * 10 + i, d, s, T(2026, 1, d, i), "main") for d in (2, 3) for i, s in enumerate([2, 4, 3, 1])]
    stays = spark.createDataFrame(steps, "history_id long, deal_id long, state_id long, changed_at timestamp_ntz, business_line string")
    ends = paths.deal_ends(stays)
    assert paths.longest_pattern(ends) == 9000 and paths.longest_pattern(ends, 50) == 3
    rows = paths.state_path_patterns(paths.state_paths(stays, ends, 3), 50).collect()
    # Of the 39 patterns of up to three states, the large deal has all; two of three deals share those of 2, 4, 3.
    assert {tuple(r["patron"]): r["deals"] for r in rows} == {p: 3 for p in [(2,), (3,), (4,), (2, 4), (2, 3), (4, 3), (2, 4, 3)]}


def test_stays_of_one_deal_are_dealt_to_many_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(paths, "TASK_STAYS", 10)
    steps = [(i, 1, 2 + i % 3, T(2026, 1, 1) + i * dt.timedelta(hours=5), "main") for i in range(125)]
    stays = spark.createDataFrame(steps, "history_id long, deal_id long, state_id long, changed_at timestamp_ntz, business_line string")
    paths.state_paths(stays, paths.deal_ends(stays), 3, 20).explain()
    dealt = re.findall(r"hashpartitioning\(deal_id#\d+L, business_line#\d+, (?:day#\d+, )?13\), REPARTITION_BY_NUM", capsys.readouterr().out)
    assert any("day" in how for how in dealt) and any("day" not in how for how in dealt)


@pytest.mark.parametrize("task_rows", [50_000, 10])
def test_patterns_do_not_depend_on_how_deals_are_dealt(spark, monkeypatch, task_rows):
    # Deals are put together whole, or all of them day by day.
    monkeypatch.setattr(paths, "TASK_STAYS", task_rows)
    monkeypatch.setattr(history_operators, "SORTED_ROWS", task_rows)
    on = lambda day: T(2026, 1, day)
    made = T(2026, 1, 1)
    # Made-up rows: all come twice, some have no deal and some no date.
    history = changes(1, (2, on(1)), (2, on(2)), (3, on(2)), (2, on(3)), (20, on(9))) + changes(2, (2, on(4)), (3, on(4)), (7, on(5)))
    history += changes(3, (2, on(1))) + [(9001, None, 2, on(1), made), (9002, None, 3, on(2), made)]
    history += [(9003, 4, 2, None, made), (9004, 4, 3, on(1), made), (9005, 4, 20, on(2), made), (9006, 5, 2, None, made), (9007, 5, 3, on(1), made)]
    rows = outcomes.state_path_patterns(spark, tables(spark, state_history=history * 2)).collect()
    found = {tuple(r["patron"]): (r["deals"], r["rechazados"], r["calificados"]) for r in rows}
    assert found == {(2,): (2, 1, 1), (3,): (3, 1, 2), (2, 3): (2, 1, 1), (3, 2): (1, 0, 1), (2, 2): (1, 0, 1), (2, 3, 2): (1, 0, 1)}


def test_short_deals_are_shuffled_once_for_their_stays_and_once_for_their_paths(spark, capsys):
    shuffles = lambda rows: (rows.explain(), capsys.readouterr().out.count("Exchange"))[1]
    history = histories(spark, tables(spark, state_history=changes(1, (2, T(2026, 1, 1)), (3, T(2026, 1, 2)), (7, T(2026, 1, 3)))))
    stays = trends.stay_starts(history)
    assert shuffles(stays) == 1
    ends = paths.deal_ends(stays.localCheckpoint())
    assert shuffles(ends) == 1
    # What is left is to count equal paths.
    assert shuffles(paths.state_paths(stays.localCheckpoint(), ends.localCheckpoint(), 3)) == 1


def test_no_patterns_without_paths(spark):
    src = tables(spark, state_history=changes(1, (2, T(2026, 1, 1)), (2, T(2026, 1, 2))))
    assert outcomes.state_path_patterns(spark, src).count() == 0


def cheapest_runs(counts: list[int]) -> tuple[float, list[tuple[int, int]]]:
    """The best cut of a daily series, over all last runs of all shorter series."""
    fee = 3 * math.log(len(counts))
    best = [(0.0, [])]
    for t in range(1, len(counts) + 1):
        options = []
        for s in range(t):
            n = sum(counts[s:t])
            options.append((best[s][0] + fee - (n * math.log(n / (t - s)) if n else 0), [*best[s][1], (s, t)]))
        best.append(min(options))
    return best[-1]


def test_dates_match_the_cheapest_cut(spark, folder):
    kept, leads = defaultdict(set), defaultdict(set)
    for r in histories(spark, folder).collect():
        if r["state_id"] in (3, 20, 63):
            kept[r["business_line"], r["deal_id"]].add((r["changed_at"], r["state_id"] == 3))
    for r in scan_leads(spark, folder).collect():
        if r["id_negocio"] is not None and r["area_metropolitana"] is not None:
            leads[r["id_negocio"]].add(r["area_metropolitana"].strip(" ").lower())
    days = [at.date() for rows in kept.values() for at, _ in rows]
    first, size = min(days), (max(days) - min(days)).days + 1
    series = defaultdict(lambda: [set() for _ in range(size)])
    for (_, deal), rows in kept.items():
        rows = sorted(rows)
        for (_, before), (at, closed) in zip(rows, rows[1:]):
            for area in leads[deal] if before != closed else ():
                series[area, "cierre" if closed else "reapertura"][(at.date() - first).days].add(deal)
    wanted = set()
    for (area, kind), found in series.items():
        counts = [len(d) for d in found]
        runs = cheapest_runs(counts)[1]
        rates = [sum(counts[a:b]) / (b - a) for a, b in runs]
        wanted |= {(area, kind, first + a * DAY, first + (b - 1) * DAY, sum(counts[a:b])) for (a, b), r, before in zip(runs[1:], rates[1:], rates) if r > before}
    assert {tuple(r) for r in outcomes.zone_change_dates(spark, folder).collect()} == wanted


def reopened_zone():
    """A zone that closes for twenty deals and takes them back in the first week of July; an even trickle elsewhere."""
    start = T(2026, 5, 1, 9)
    history, leads = [], []
    for i in range(1, 21):
        history += changes(i, (20, start + i * DAY), (3, T(2026, 6, 1, 8)), (63, T(2026, 7, 1 + i % 7, 10)))
        leads.append(lead(i, start, i, " Norte "))
    for i in range(21, 51):
        history += changes(i, (20, start), (3, start + (i - 20) * 3 * DAY))
        leads.append(lead(i, start, i, "SUR"))
    return leads, history


def test_planted_dates_are_found_and_even_series_have_none(spark):
    leads, history = reopened_zone()
    found = {tuple(r) for r in outcomes.zone_change_dates(spark, tables(spark, leads=leads, state_history=history)).collect()}
    assert found == {("norte", "cierre", D(2026, 6, 1), D(2026, 6, 1), 20), ("norte", "reapertura", D(2026, 7, 1), D(2026, 7, 7), 20)}
    assert outcomes.zone_change_dates(spark, tables(spark)).count() == 0


def test_diagnosis_sorts_the_leads_of_each_reopening(spark, scratch):
    leads, history = reopened_zone()
    deals = [(1, "Abierto", 5), (1, "Abierto", None), (2, "Abierto", None), (3, None, 9)]
    events = [(1, 1, "Primer asignacion", T(2026, 5, 2), T(2026, 5, 2)), (2, 2, "Primer asignacion", T(2026, 5, 2), T(2026, 5, 2)), (3, 3, "Primer asignación", T(2026, 5, 2), T(2026, 5, 2))]
    mart = [(1, D(2026, 6, 22)), (2, D(2026, 7, 3)), (3, D(2026, 7, 9))]  # the returns are on July 2, 3 and 4
    src = tables(spark, leads=leads + leads[:1], state_history=history, deals=deals, funnel_events=events, first_assignments=mart)
    found = [tuple(r) for r in outcomes.reopening_diagnosis(spark, src, f"{scratch}/missing").collect()]
    assert found == [("norte", D(2026, 7, 1), D(2026, 7, 7), 20, 1, 1, 2, 17, 10.0)]
    assert {r["nid"] for r in spark.read.parquet(f"{scratch}/missing").collect()} == set(range(4, 21))


def test_effects_match_a_direct_comparison(spark, folder):
    start, reopened = D(2026, 7, 8), "sierra alta"
    area = lambda r: r["area_metropolitana"].strip(" ").lower()
    people = [r for r in scan_leads(spark, folder).collect() if r["area_metropolitana"] is not None]
    good = defaultdict(set)
    for r in histories(spark, folder).collect():
        if r["state_id"] in (20, 63):
            good[r["deal_id"]].add(r["changed_at"].date())
    mart = {r["nid"]: {r["dia"]} for r in read_table(spark, folder, "first_assignments").collect()}
    wanted = {}
    for name, days_of in {"calificados": lambda r: good.get(r["id_negocio"], ()), "asignados": lambda r: mart.get(r["nid"], ())}.items():
        held = defaultdict(lambda: [set() for _ in range(5)])
        for r in people:
            for day in days_of(r):
                if -4 <= (period := (day - start).days // 14) <= 0:
                    held[area(r)][-period].add(r["nid"])
        counts = {a: [len(x) for x in c] for a, c in held.items() if any(c[1:])}
        base = {a: sum(c[1:]) / 4 for a, c in counts.items()}
        effect = {}
        for a, c in counts.items():
            apart = lambda b: (round(sum((x / base[a] - y / base[b]) ** 2 for x, y in zip(c[1:], counts[b][1:])), 9), b)
            alike = sorted(apart(b) for b in counts if b not in (a, reopened))[:3]
            expected = base[a] * sum(counts[b][0] / base[b] for _, b in alike) / len(alike) if alike else None
            effect[a] = (expected, None if expected is None else c[0] - expected)
        for a in counts:
            size = lambda b: abs(effect[b][1]) / base[b] if effect[b][1] is not None else -1
            place = 1 + sum(size(b) > size(a) + 1e-9 for b in counts) if effect[a][1] is not None else 1
            wanted[a, name] = (base[a], counts[a][0], effect[a][0], effect[a][1], place)
    found = {(r["area"], r["medida"]): tuple(r)[2:] for r in outcomes.reopening_effect(spark, folder, inicio=start, reabiertas=["Sierra Alta "]).collect()}
    assert found.keys() == wanted.keys() and wanted
    for key, row in wanted.items():
        assert found[key] == pytest.approx(row, abs=1e-9), key


def test_areas_that_grow_alike_show_no_effect(spark):
    rows = [(a, "calificados", [2 * n * k for n in (6, 1, 2, 3, 4)]) for k, a in enumerate("abcde", 1)]
    measures = spark.createDataFrame(rows, "area string, medida string, counts array<long>")
    assert all(abs(r["efecto"]) < 1e-9 and r["puesto"] == 1 for r in zones.reopening_effect(measures, ["a"]).collect())


def log_likelihood(counts, mean, strength):
    beta = lambda a, b: math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    a, b = strength * mean, strength * (1 - mean)
    return sum(beta(a + good, b + n - good) - beta(a, b) for n, good in counts)


def test_strength_is_the_most_likely(spark):
    rng = np.random.default_rng(4)
    counts = [(int(n), int(rng.binomial(n, rng.beta(12, 28)))) for n in rng.integers(1, 200, 400)]
    mean = sum(g for _, g in counts) / sum(n for n, _ in counts)
    rows = spark.createDataFrame([("WEB", "c", None, str(i), n, g) for i, (n, g) in enumerate(counts)], "fuente string, mkt_channel_medium string, plataforma string, campana string, creados long, calificados long")
    strength = ranking.prior_strength(rows, mean)
    assert 25 < strength < 60  # the rates were drawn with a strength of 40
    at = log_likelihood(counts, mean, strength)
    assert all(at >= log_likelihood(counts, mean, strength * factor) for factor in (0.5, 0.99, 0.9999, 1.0001, 1.01, 2))
    found = ranking.segment_rate_ranking(rows).collect()
    for r in found:
        assert r["tasa_ajustada"] == pytest.approx(100 * (r["calificados"] + strength * mean) / (r["creados"] + strength))
        assert r["puesto"] == 1 + sum(x["tasa_ajustada"] > r["tasa_ajustada"] for x in found)
    same = rows.withColumn("calificados", rows["creados"])
    assert {r["tasa_ajustada"] for r in ranking.segment_rate_ranking(same).collect()} == {100.0} and ranking.segment_rate_ranking(rows.limit(0)).count() == 0


def test_ranking_counts_each_lead_once(spark, folder):
    held = defaultdict(lambda: (set(), set()))
    for r in classified(spark, folder, D(2026, 7, 22)).collect():
        every, good = held[tuple(r[k] for k in ranking.SEGMENT_KEYS)]
        every.add(r["nid"])
        if r["estado_categorizado"] == "Calificado":
            good.add(r["nid"])
    found = outcomes.segment_rate_ranking(spark, folder, D(2026, 7, 22)).collect()
    assert {tuple(r)[:4]: tuple(r)[4:6] for r in found} == {k: (len(a), len(b)) for k, (a, b) in held.items()}


def reached(rows) -> dict:
    """Distinct leads per event name and period."""
    found = defaultdict(set)
    for nid, name, day in rows:
        week, quarter = day - day.weekday() * DAY, (day.month - 1) // 3 * 3 + 1
        starts = {"dia": day, "semana": week, "mes": day.replace(day=1), "trimestre": D(day.year, quarter, 1), "ano": D(day.year, 1, 1)}
        if D(2026, 5, 6) <= day <= D(2026, 7, 28):
            starts["ciclo"] = day - (day - D(2026, 5, 6)).days % 7 * DAY
        for grain, start in starts.items():
            found[name, grain, start].add(nid)
    return {key: len(nids) for key, nids in found.items()}


def test_reach_is_close_to_the_exact_count(spark, sf001):
    rows = read_table(spark, sf001, "funnel_events").where("nid is not null").collect()
    exact = reached((r["nid"], r["event_name"], r["event_at"].date()) for r in rows)
    found = {tuple(r)[:3]: r["leads_aprox"] for r in outcomes.daily_reach_sketches(spark, sf001).collect()}
    assert found.keys() == exact.keys() and all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_new_events_change_only_their_own_days(spark, scratch):
    event = lambda i, nid, day: (i, nid, "Contacto", T(2026, 7, day), T(2026, 7, day))
    path, first = f"{scratch}/summaries", [event(1, 1, 1), event(2, 2, 1), event(3, 1, 2), event(4, None, 2)]
    src = lambda rows: tables(spark, funnel_events=rows)
    outcomes.daily_reach_sketches(spark, src(first), path)
    found = outcomes.daily_reach_sketches(spark, src([event(2, 2, 1), event(5, 3, 1)]), path).collect()
    assert {r["inicio"].day: r["leads_aprox"] for r in found if r["grano"] == "dia"} == {1: 3, 2: 1}
    assert {r["leads_aprox"] for r in found if r["grano"] == "mes"} == {3}
    written = spark.read.parquet(path).where("batch = 1").collect()
    assert [r["dia"] for r in written] == [D(2026, 7, 1)]


def test_timeline_matches_a_direct_sort(spark, folder):
    leads = {r["nid"]: r for r in scan_leads(spark, folder).collect()}
    of_deal, steps = defaultdict(list), defaultdict(set)
    for nid, r in leads.items():
        of_deal[r["id_negocio"]].append(nid)
        steps[nid].add((r["fecha_creacion"], 0, 0, "lead", None, None))
        if r["fecha_a_pricing"]:
            steps[nid].add((r["fecha_a_pricing"], 1, 0, "pricing", None, None))
    for r in histories(spark, folder).where("state_id is not null").collect():
        for nid in of_deal.get(r["deal_id"], ()):
            steps[nid].add((r["changed_at"], 2 + (r["business_line"] == "realty"), r["history_id"], "estado", str(r["state_id"]), r["state_id"]))
    for r in read_table(spark, folder, "funnel_events").collect():
        if r["nid"] in leads:
            steps[r["nid"]].add((r["event_at"], 4, r["event_id"], "evento", r["event_name"], None))
    for r in read_table(spark, folder, "first_assignments").collect():
        if r["nid"] in leads:
            steps[r["nid"]].add((T.combine(r["dia"], dt.time()), 5, 0, "mart", None, None))
    wanted = set()
    for nid, found in steps.items():
        state = None
        for number, (at, _, _, origin, detail, entered) in enumerate(sorted(found, key=lambda x: x[:3]), 1):
            state = state if entered is None else entered
            wanted.add((nid, number, at, origin, detail, state))
    rows = [tuple(r) for r in outcomes.lead_timeline(spark, folder).collect()]
    assert len(rows) == len(wanted) and set(rows) == wanted


def busy_leads(spark):
    """Made-up tables: lead 1 has 40 events and copies of all rows, lead 3 no date of creation; two events and a mart row have no lead."""
    at = lambda hours: T(2026, 1, 1) + dt.timedelta(hours=hours)
    event = lambda i, nid, when: (i, nid, "visita", when, when)
    leads = [lead(1, at(0), 1), lead(2, at(3), 2), lead(3, None)]
    history = changes(1, (2, at(1)), (3, at(51)), (20, at(121))) + changes(2, (2, at(4)))
    events = [event(i, 1, at(5 * i)) for i in range(40)] + [event(90, None, at(1)), event(91, 9, at(1)), event(92, 3, at(1))]
    return tables(spark, leads=leads * 2, state_history=history * 2, funnel_events=events * 2, first_assignments=[(2, D(2026, 1, 2)), (9, D(2026, 1, 2))])


@pytest.mark.parametrize("sorted_rows", [250_000, 1000, 10])
def test_timelines_do_not_depend_on_how_leads_are_dealt(spark, monkeypatch, sorted_rows):
    # Put in order whole; lead 1 day by day; every lead day by day.
    monkeypatch.setattr(history_operators, "SORTED_ROWS", sorted_rows)
    found = defaultdict(list)
    for r in sorted(outcomes.lead_timeline(spark, busy_leads(spark)).collect()):
        found[r["nid"]].append((r["paso"], r["origen"], r["state_id"]))
    assert [n for n, *_ in found[1]] == list(range(1, 45))
    assert [state for *_, state in found[1]] == [None] * 2 + [2] * 11 + [3] * 15 + [20] * 16
    assert found[2] == [(1, "lead", None), (2, "estado", 2), (3, "mart", 2)]
    # A step without a date comes first and is counted, but not shown.
    assert found[3] == [(2, "evento", None)] and found.keys() == {1, 2, 3}


def test_steps_are_shuffled_once_to_be_numbered(spark, capsys):
    src = busy_leads(spark)
    timeline.lead_timeline(timeline.lead_steps(src["leads"], histories(spark, src), src["funnel_events"], src["first_assignments"])).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_stock_matches_a_daily_count(spark, folder):
    latest = defaultdict(dict)
    for r in histories(spark, folder).where("state_id is not null").collect():
        held, day, row = latest[r["business_line"], r["deal_id"]], r["changed_at"].date(), (r["changed_at"], r["history_id"], r["state_id"])
        held[day] = max(held.get(day, row), row)
    first, last = min(min(h) for h in latest.values()), max(max(h) for h in latest.values())
    stock, moves = Counter(), defaultdict(Counter)
    for (line, _), held in latest.items():
        state, day = None, first
        while day <= last:
            now = held[day][2] if day in held else state
            if now is not None:
                stock[line, now, day] += 1
            if now != state:
                moves[line, now, day]["in"] += 1
                if state is not None:
                    moves[line, state, day]["out"] += 1
            state, day = now, day + DAY
    wanted = {(*key, stock[key], moves[key]["in"], moves[key]["out"]) for key in stock.keys() | moves.keys()}
    assert {tuple(r) for r in outcomes.daily_state_stock(spark, folder).collect()} == wanted


def test_forecast_holds_up_against_what_came(spark, sf001, scratch):
    cutoff = D(2026, 7, 22)
    totals = Counter()
    for r in read_table(spark, sf001, "daily_counts").collect():
        if r["fuente"] in ("WEB", "Lead Forms", "Estudio Inmueble") and r["canal"].startswith(r["fuente"]):
            totals[r["fuente"], r["canal"], D.fromisoformat(r["fecha_creacion"])] += int(r["cantidad"])
    channels = {(source, channel) for source, channel, day in totals if day < cutoff}
    found = {tuple(r)[:3]: r["pronostico"] for r in outcomes.channel_forecast(spark, sf001, cutoff, f"{scratch}/errors").collect()}
    assert found.keys() == {(*c, cutoff + i * DAY) for c in channels for i in range(14)} and min(found.values()) >= 0
    recent = lambda s, c, day: sum(totals[s, c, day - 7 * k * DAY] for k in range(1 + (day - cutoff).days // 7, 9 + (day - cutoff).days // 7)) / 8
    error = lambda guess: sum((guess(*key) - totals[key]) ** 2 for key in found)
    assert error(lambda *key: found[key]) <= 1.05 * error(recent)
    errors = {r["metodo"]: r["error"] for r in spark.read.parquet(f"{scratch}/errors").collect()}
    assert min(errors.values()) < errors["semana anterior"]


def test_forecast_of_an_even_week_repeats_it(spark):
    days = [D(2026, 7, 21) - i * DAY for i in range(100)]
    rows = [(str(day), "WEB", "WEB Paid", "Duplicado", str(1 + day.weekday())) for day in days] + [("2026-07-21", "Otro", "Otro", "x", "9")]
    src = tables(spark, daily_counts=rows)
    for r in outcomes.channel_forecast(spark, src, D(2026, 7, 22)).collect():
        assert (r["fuente"], r["pronostico"]) == ("WEB", pytest.approx(1 + r["fecha"].weekday()))
    assert outcomes.channel_forecast(spark, src, D(2020, 1, 1)).count() == 0
