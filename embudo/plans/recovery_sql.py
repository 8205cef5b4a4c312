"""DuckDB statements of the diagnosis results, written as direct (brute-force)
definitions: EXISTS for "an earlier out-of-zone row", ordered windows for
previous rows. They cross-check the Spark jobs, which avoid whole-deal windows.
"""

from __future__ import annotations

import datetime as dt


def _history() -> str:
    return """
h AS (
  SELECT *, 'main' AS business_line FROM state_history
  UNION ALL
  SELECT *, 'realty' AS business_line FROM state_history_realty
)"""


def _recovered(start: dt.date, end: dt.date) -> str:
    stop = end + dt.timedelta(days=1)
    return f"""{_history()},
rec AS (
  SELECT q.deal_id, q.business_line, min(q.changed_at) AS recovered_at
  FROM h AS q
  WHERE q.state_id IN (20, 63)
    AND q.changed_at >= TIMESTAMP '{start}' AND q.changed_at < TIMESTAMP '{stop}'
    AND EXISTS (SELECT 1 FROM h AS z
                WHERE z.deal_id = q.deal_id AND z.business_line = q.business_line
                  AND z.state_id = 3 AND z.changed_at < q.changed_at)
  GROUP BY q.deal_id, q.business_line
),
net AS (
  SELECT r.*, CASE WHEN EXISTS (SELECT 1 FROM h AS p WHERE p.deal_id = r.deal_id AND p.business_line = r.business_line
                                  AND p.state_id IN (20, 63) AND p.changed_at < r.recovered_at)
                   THEN 'requalification' ELSE 'net_new' END AS tipo
  FROM rec AS r
),
attrs AS (
  SELECT r.deal_id, l.nid, r.business_line, r.recovered_at, l.area_metropolitana, l.id_ultimo_estado, l.estado
  FROM rec AS r JOIN (SELECT DISTINCT * FROM leads) AS l ON l.id_negocio = r.deal_id
),
ev AS (SELECT DISTINCT nid FROM funnel_events WHERE nid IS NOT NULL AND event_name = 'Primer asignacion')"""


def recovered_leads_sql(start: dt.date, end: dt.date) -> str:
    return f"WITH {_recovered(start, end)} SELECT * FROM rec"


def net_recoveries_sql(start: dt.date, end: dt.date) -> str:
    return f"WITH {_recovered(start, end)} SELECT * FROM net"


def recovered_lead_attributes_sql(start: dt.date, end: dt.date) -> str:
    return f"WITH {_recovered(start, end)} SELECT * FROM attrs"


def recovered_by_state_sql(start: dt.date, end: dt.date) -> str:
    return f"""WITH {_recovered(start, end)}
SELECT estado, CAST(count(DISTINCT nid) AS BIGINT) AS leads,
       CAST((20000 * count(DISTINCT nid) + (SELECT count(DISTINCT nid) FROM attrs))
            // (2 * (SELECT count(DISTINCT nid) FROM attrs)) AS DOUBLE) / 100 AS pct
FROM attrs GROUP BY estado"""


def area_lift_sql(start: dt.date, end: dt.date) -> str:
    return f"""WITH {_recovered(start, end)},
b AS (SELECT area_metropolitana, count(DISTINCT nid) AS base FROM leads GROUP BY 1),
r AS (SELECT area_metropolitana, count(DISTINCT nid) AS rec FROM attrs GROUP BY 1),
tr AS (SELECT count(DISTINCT nid) AS n FROM attrs),
tb AS (SELECT count(DISTINCT nid) AS n FROM leads)
SELECT b.area_metropolitana, CAST(coalesce(r.rec, 0) AS BIGINT) AS recuperados, CAST(b.base AS BIGINT) AS base,
       CASE WHEN tr.n > 0 THEN 100.0 * coalesce(r.rec, 0) / tr.n END AS pct_recuperados,
       100.0 * b.base / tb.n AS pct_base,
       (CASE WHEN tr.n > 0 THEN 100.0 * coalesce(r.rec, 0) / tr.n END) / (100.0 * b.base / tb.n) AS lift
FROM b LEFT JOIN r ON b.area_metropolitana IS NOT DISTINCT FROM r.area_metropolitana, tr, tb"""


def assignment_coverage_sql(start: dt.date, end: dt.date) -> str:
    return f"""WITH {_recovered(start, end)},
c AS (SELECT DISTINCT nid FROM attrs),
f AS (
  SELECT c.nid,
         EXISTS (SELECT 1 FROM deals d WHERE d.nid = c.nid) AS con_deal,
         EXISTS (SELECT 1 FROM deals d WHERE d.nid = c.nid AND d.owner_id IS NOT NULL) AS con_owner,
         c.nid IN (SELECT nid FROM ev) AS con_evento
  FROM c
)
SELECT CAST(count(*) AS BIGINT) AS cohorte,
       CAST(count(*) FILTER (WHERE con_deal) AS BIGINT) AS con_deal,
       CAST(count(*) FILTER (WHERE con_owner) AS BIGINT) AS con_owner,
       CAST(count(*) FILTER (WHERE con_evento) AS BIGINT) AS con_evento,
       CASE WHEN count(*) > 0 THEN CAST((20000 * count(*) FILTER (WHERE con_deal) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END,
       CASE WHEN count(*) > 0 THEN CAST((20000 * count(*) FILTER (WHERE con_owner) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END,
       CASE WHEN count(*) > 0 THEN CAST((20000 * count(*) FILTER (WHERE con_evento) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END
FROM f"""


def assignment_timing_sql(start: dt.date, end: dt.date) -> str:
    return f"""WITH {_recovered(start, end)},
c AS (SELECT DISTINCT a.nid, a.recovered_at, m.dia FROM attrs AS a LEFT JOIN first_assignments AS m ON m.nid = a.nid),
k AS (SELECT *, CASE WHEN dia IS NULL THEN 'sin_mart' WHEN dia < CAST(recovered_at AS DATE) THEN 'previa' ELSE 'nueva' END AS clase,
             CAST(recovered_at AS DATE) - dia AS lag FROM c),
classes(clase) AS (VALUES ('previa'), ('nueva'), ('sin_mart'))
SELECT classes.clase, CAST(count(k.nid) AS BIGINT) AS leads,
       CASE WHEN (SELECT count(*) FROM c) > 0
            THEN CAST((20000 * count(k.nid) + (SELECT count(*) FROM c)) // (2 * (SELECT count(*) FROM c)) AS DOUBLE) / 100 END AS pct,
       CASE WHEN classes.clase <> 'sin_mart' THEN avg(k.lag) END AS lag_medio_dias
FROM classes LEFT JOIN k ON k.clase = classes.clase
GROUP BY classes.clase"""


def orphan_leads_sql(start: dt.date, end: dt.date) -> str:
    return f"""WITH {_recovered(start, end)}
SELECT nid, CASE WHEN NOT EXISTS (SELECT 1 FROM deals d WHERE d.nid = c.nid) THEN 'sin_deal' ELSE 'sin_owner' END AS motivo
FROM (SELECT DISTINCT nid FROM attrs) AS c
WHERE NOT EXISTS (SELECT 1 FROM deals d WHERE d.nid = c.nid AND d.owner_id IS NOT NULL)"""


def verified_assignments_sql(start: dt.date, end: dt.date) -> str:
    return f"""WITH {_recovered(start, end)}
SELECT c.nid,
       (SELECT CAST(count(DISTINCT owner_id) AS BIGINT) FROM deals d WHERE d.nid = c.nid) AS owners,
       (SELECT min(event_at) FROM funnel_events e WHERE e.nid = c.nid AND e.event_name = 'Primer asignacion') AS primer_evento
FROM (SELECT DISTINCT nid FROM attrs) AS c
WHERE EXISTS (SELECT 1 FROM deals d WHERE d.nid = c.nid AND d.owner_id IS NOT NULL) AND c.nid IN (SELECT nid FROM ev)"""


def missing_from_mart_sql(start: dt.date, end: dt.date) -> str:
    return f"""WITH {_recovered(start, end)}
SELECT deal_id, nid, recovered_at, nid IN (SELECT nid FROM ev) AS con_evento
FROM attrs WHERE nid NOT IN (SELECT nid FROM first_assignments)"""


def recovery_mix_by_area_sql(start: dt.date, end: dt.date) -> str:
    return f"""WITH {_recovered(start, end)},
x AS (SELECT a.area_metropolitana, a.nid, n.tipo FROM attrs AS a JOIN net AS n USING (deal_id, business_line))
SELECT area_metropolitana,
       CAST(count(DISTINCT nid) FILTER (WHERE tipo = 'net_new') AS BIGINT) AS net_new,
       CAST(count(DISTINCT nid) FILTER (WHERE tipo = 'requalification') AS BIGINT) AS requalification,
       CAST((20000 * count(DISTINCT nid) FILTER (WHERE tipo = 'requalification')
             + count(DISTINCT nid) FILTER (WHERE tipo = 'net_new') + count(DISTINCT nid) FILTER (WHERE tipo = 'requalification'))
            // (2 * (count(DISTINCT nid) FILTER (WHERE tipo = 'net_new') + count(DISTINCT nid) FILTER (WHERE tipo = 'requalification')))
            AS DOUBLE) / 100 AS pct_requalification
FROM x GROUP BY area_metropolitana"""


def recovery_audit_sql(start: dt.date, end: dt.date) -> str:
    return f"""WITH {_recovered(start, end)}
SELECT a.deal_id, a.nid, a.business_line, a.area_metropolitana, a.estado, a.recovered_at, n.tipo,
       EXISTS (SELECT 1 FROM deals d WHERE d.nid = a.nid) AS con_deal,
       EXISTS (SELECT 1 FROM deals d WHERE d.nid = a.nid AND d.owner_id IS NOT NULL) AS con_owner,
       a.nid IN (SELECT nid FROM ev) AS con_evento,
       m.dia AS dia_mart,
       CASE WHEN m.dia IS NULL THEN 'sin_mart' WHEN m.dia < CAST(a.recovered_at AS DATE) THEN 'previa' ELSE 'nueva' END AS timing
FROM attrs AS a JOIN net AS n USING (deal_id, business_line) LEFT JOIN first_assignments AS m ON m.nid = a.nid"""


def reactivation_episodes_sql(start: dt.date, end: dt.date) -> str:
    stop = end + dt.timedelta(days=1)
    return f"""WITH {_history()},
k AS (SELECT DISTINCT deal_id, business_line, changed_at, state_id = 3 AS is_zone FROM h WHERE state_id IN (3, 20, 63)),
o AS (SELECT *, lag(is_zone) OVER w AS prev_zone, lag(changed_at) OVER w AS prev_at
      FROM k WINDOW w AS (PARTITION BY deal_id, business_line ORDER BY changed_at, is_zone))
SELECT deal_id, business_line, changed_at AS episode_at, prev_at AS zone_at
FROM o WHERE NOT is_zone AND prev_zone AND changed_at >= TIMESTAMP '{start}' AND changed_at < TIMESTAMP '{stop}'"""


def recoveries_by_cycle_sql(cycles) -> str:
    values = ", ".join(f"('{c.label}', TIMESTAMP '{c.start}', TIMESTAMP '{c.end + dt.timedelta(days=1)}')" for c in cycles)
    return f"""WITH {_history()},
cy(ciclo, lo, hi) AS (VALUES {values}),
r AS (
  SELECT cy.ciclo, q.deal_id, q.business_line, min(q.changed_at) AS at
  FROM cy JOIN h AS q ON q.changed_at >= cy.lo AND q.changed_at < cy.hi AND q.state_id IN (20, 63)
  WHERE EXISTS (SELECT 1 FROM h AS z WHERE z.deal_id = q.deal_id AND z.business_line = q.business_line
                  AND z.state_id = 3 AND z.changed_at < q.changed_at)
  GROUP BY ALL
)
SELECT cy.ciclo, CAST(count(r.deal_id) AS BIGINT) AS recuperados,
       CAST(count(r.deal_id) FILTER (WHERE EXISTS (SELECT 1 FROM h AS p WHERE p.deal_id = r.deal_id
              AND p.business_line = r.business_line AND p.state_id IN (20, 63) AND p.changed_at < r.at)) AS BIGINT) AS recalificados
FROM cy LEFT JOIN r ON r.ciclo = cy.ciclo GROUP BY cy.ciclo"""


def state_transition_counts_sql() -> str:
    return f"""WITH {_history()},
t AS (SELECT DISTINCT ON (business_line, history_id) * FROM h WHERE state_id IS NOT NULL),
p AS (SELECT business_line, deal_id, state_id AS hacia,
             lag(state_id) OVER (PARTITION BY deal_id, business_line ORDER BY changed_at, history_id) AS desde FROM t)
SELECT business_line, desde, hacia, CAST(count(*) AS BIGINT) AS transiciones, CAST(count(DISTINCT deal_id) AS BIGINT) AS deals
FROM p WHERE desde IS NOT NULL GROUP BY ALL"""


def deal_state_as_of_sql(at: dt.datetime) -> str:
    return f"""WITH {_history()},
s AS (SELECT * FROM h WHERE state_id IS NOT NULL AND changed_at <= TIMESTAMP '{at}'),
m AS (SELECT deal_id, business_line, max(changed_at) AS changed_at FROM s GROUP BY ALL)
SELECT m.deal_id, m.business_line, m.changed_at, list_sort(list(DISTINCT s.state_id)) AS state_ids
FROM m JOIN s USING (deal_id, business_line, changed_at) GROUP BY ALL"""


def current_state_drift_sql() -> str:
    return f"""WITH {_history()},
s AS (SELECT * FROM h WHERE state_id IS NOT NULL),
m AS (SELECT deal_id, max(changed_at) AS changed_at FROM s GROUP BY ALL),
u AS (SELECT m.deal_id, m.changed_at, list_sort(list(DISTINCT s.state_id)) AS ultimos
      FROM m JOIN s USING (deal_id, changed_at) GROUP BY ALL)
SELECT l.nid, l.id_negocio, l.id_ultimo_estado, u.ultimos, u.changed_at AS ultimo_cambio
FROM (SELECT DISTINCT * FROM leads WHERE id_negocio IS NOT NULL) AS l JOIN u ON u.deal_id = l.id_negocio
WHERE l.id_ultimo_estado IS NULL OR NOT list_contains(u.ultimos, l.id_ultimo_estado)"""


COMBINED_STATE_HISTORY_SQL = f"WITH {_history()} SELECT * FROM h"

STATE_OWNER_MISMATCH_SQL = """
SELECT l.nid, l.area_metropolitana,
       (SELECT CAST(count(DISTINCT owner_id) AS BIGINT) FROM deals d WHERE d.nid = l.nid) AS owners
FROM (SELECT DISTINCT * FROM leads WHERE id_ultimo_estado = 3) AS l
WHERE EXISTS (SELECT 1 FROM deals d WHERE d.nid = l.nid AND d.owner_id IS NOT NULL)
"""

FIRST_ASSIGNMENT_MART_SQL = """
SELECT nid, CAST(min(event_at) AS DATE) AS dia
FROM funnel_events WHERE nid IS NOT NULL AND event_name = 'Primer asignacion' GROUP BY nid
"""

FIRST_ASSIGNMENT_MART_UPSERT_SQL = f"""
SELECT nid, dia FROM first_assignments
UNION ALL
SELECT * FROM ({FIRST_ASSIGNMENT_MART_SQL}) WHERE nid NOT IN (SELECT nid FROM first_assignments)
"""

MART_RECONCILIATION_SQL = f"""
SELECT coalesce(m.nid, e.nid) AS nid, m.dia AS dia_mart, e.dia AS dia_evento,
       CASE WHEN e.dia IS NULL THEN 'solo_mart' WHEN m.dia IS NULL THEN 'solo_eventos'
            WHEN m.dia = e.dia THEN 'coincide' ELSE 'difiere' END AS estado
FROM first_assignments AS m FULL OUTER JOIN ({FIRST_ASSIGNMENT_MART_SQL}) AS e ON e.nid = m.nid
"""

WEEKLY_FIRST_ASSIGNMENTS_SQL = """
SELECT CAST(date_trunc('week', dia) AS DATE) AS semana, CAST(count(*) AS BIGINT) AS asignaciones
FROM first_assignments GROUP BY 1
"""


def requalification_gap_sql(start: dt.date, end: dt.date) -> str:
    return f"""WITH {_recovered(start, end)},
fq AS (SELECT deal_id, business_line, min(changed_at) AS at FROM h WHERE state_id IN (20, 63) GROUP BY ALL),
g AS (
  SELECT a.area_metropolitana, a.nid, CAST(a.recovered_at AS DATE) - CAST(fq.at AS DATE) AS dias
  FROM attrs AS a JOIN net AS n USING (deal_id, business_line) JOIN fq USING (deal_id, business_line)
  WHERE n.tipo = 'requalification'
)
SELECT area_metropolitana, CAST(count(DISTINCT nid) AS BIGINT) AS recalificados, avg(dias) AS dias_medio,
       CAST(median(dias) AS DOUBLE) AS dias_mediana, min(dias) AS dias_min, max(dias) AS dias_max
FROM g GROUP BY area_metropolitana"""


def pricing_followup_sql(start: dt.date, end: dt.date) -> str:
    return f"""WITH {_recovered(start, end)},
c AS (SELECT DISTINCT nid, area_metropolitana, estado FROM attrs),
k AS (SELECT area_metropolitana, count(*) AS n,
             count(*) FILTER (WHERE estado IN ('Sin pricing inicial', 'Sin datos para comparar')) AS p
      FROM c GROUP BY area_metropolitana)
SELECT area_metropolitana, CAST(n AS BIGINT) AS recuperados, CAST(p AS BIGINT) AS en_pricing,
       CAST((20000 * p + n) // (2 * n) AS DOUBLE) / 100 AS pct_pricing
FROM k"""


def reassignment_after_recovery_sql(start: dt.date, end: dt.date) -> str:
    return f"""WITH {_recovered(start, end)},
m AS (SELECT DISTINCT deal_id, nid, recovered_at FROM attrs)
SELECT m.deal_id, m.nid, m.recovered_at, CAST(count(DISTINCT e.event_id) AS BIGINT) AS reasignaciones,
       min(e.event_at) AS primera_reasignacion
FROM m JOIN funnel_events AS e ON e.nid = m.nid AND e.event_name = 'Reasignacion' AND e.event_at > m.recovered_at
GROUP BY m.deal_id, m.nid, m.recovered_at"""


WEEKLY_REACTIVATIONS_SQL = f"""WITH {_history()},
e AS (SELECT DISTINCT deal_id, business_line, changed_at, state_id = 3 AS is_zone FROM h WHERE state_id IN (3, 20, 63)),
o AS (SELECT *, lag(is_zone) OVER (PARTITION BY deal_id, business_line ORDER BY changed_at, is_zone) AS prev_zone FROM e),
q AS (
  SELECT deal_id, business_line, CAST(date_trunc('week', changed_at) AS DATE) AS semana, min(changed_at) AS at
  FROM o WHERE NOT is_zone AND prev_zone GROUP BY ALL
),
k AS (
  SELECT DISTINCT q.semana, l.nid,
         CASE WHEN m.dia IS NULL THEN 'sin_mart' WHEN m.dia < CAST(q.at AS DATE) THEN 'previa' ELSE 'nueva' END AS clase
  FROM q JOIN (SELECT DISTINCT nid, id_negocio FROM leads) AS l ON l.id_negocio = q.deal_id
  LEFT JOIN first_assignments AS m ON m.nid = l.nid
)
SELECT semana, CAST(count(DISTINCT nid) AS BIGINT) AS recuperados,
       CAST(count(*) FILTER (WHERE clase = 'previa') AS BIGINT) AS reactivaciones,
       CAST(count(*) FILTER (WHERE clase = 'nueva') AS BIGINT) AS nuevas,
       CAST(count(*) FILTER (WHERE clase = 'sin_mart') AS BIGINT) AS sin_mart,
       CAST((20000 * count(*) FILTER (WHERE clase = 'previa') + count(DISTINCT nid)) // (2 * count(DISTINCT nid)) AS DOUBLE)
         / 100 AS pct_reactivaciones
FROM k GROUP BY semana"""


ZONE_CLOSURE_OWNER_DRIFT_SQL = f"""WITH {_history()},
c AS (SELECT deal_id, max(changed_at) AS zone_at FROM h WHERE state_id = 3 GROUP BY deal_id),
z AS (SELECT DISTINCT nid, id_negocio, area_metropolitana FROM leads WHERE id_ultimo_estado = 3),
k AS (
  SELECT z.area_metropolitana, CAST(date_trunc('week', c.zone_at) AS DATE) AS semana,
         EXISTS (SELECT 1 FROM deals d WHERE d.nid = z.nid AND d.owner_id IS NOT NULL) AS con_owner
  FROM z LEFT JOIN c ON c.deal_id = z.id_negocio
)
SELECT area_metropolitana, semana, CAST(count(*) AS BIGINT) AS fuera_de_zona,
       CAST(count(*) FILTER (WHERE con_owner) AS BIGINT) AS con_owner,
       CAST((20000 * count(*) FILTER (WHERE con_owner) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS pct_con_owner
FROM k GROUP BY area_metropolitana, semana"""


ASSIGNMENT_EVENT_VARIANTS_SQL = """
WITH v AS (
  SELECT * FROM funnel_events
  WHERE lower(trim(translate(event_name, 'ÁÉÍÓÚáéíóú', 'AEIOUaeiou'))) = 'primer asignacion'
    AND event_name <> 'Primer asignacion'
)
SELECT CAST(date_trunc('week', event_at) AS DATE) AS semana, event_name,
       CAST(count(DISTINCT event_id) AS BIGINT) AS eventos, CAST(count(DISTINCT nid) AS BIGINT) AS leads,
       CAST(count(DISTINCT nid) FILTER (WHERE nid NOT IN (SELECT nid FROM funnel_events
                                                          WHERE nid IS NOT NULL AND event_name = 'Primer asignacion'))
            AS BIGINT) AS leads_sin_exacto
FROM v GROUP BY ALL
"""


PRICING_LAG_SQL = """
WITH l AS (
  SELECT fuente, area_metropolitana, fecha_a_pricing IS NOT NULL AS enviado, fecha_a_pricing < fecha_creacion AS antes,
         CAST(fecha_a_pricing AS DATE) - CAST(fecha_creacion AS DATE) AS dias
  FROM (SELECT DISTINCT * FROM leads)
)
SELECT fuente, area_metropolitana, CAST(count(*) AS BIGINT) AS leads,
       CAST(count(*) FILTER (WHERE enviado) AS BIGINT) AS enviados,
       CAST(count(*) FILTER (WHERE antes) AS BIGINT) AS antes_de_creacion,
       CAST((20000 * count(*) FILTER (WHERE enviado) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS pct_enviados,
       avg(dias) FILTER (WHERE NOT antes) AS dias_medio,
       CAST(quantile_cont(dias, 0.5) FILTER (WHERE NOT antes) AS DOUBLE) AS dias_mediana,
       CAST(quantile_cont(dias, 0.9) FILTER (WHERE NOT antes) AS DOUBLE) AS dias_p90
FROM l GROUP BY fuente, area_metropolitana
"""


def late_history_impact_sql(start: dt.date, end: dt.date, seen_at: dt.datetime) -> str:
    stop = end + dt.timedelta(days=1)

    def recovered(name: str) -> str:
        return f"""
  SELECT q.deal_id, q.business_line, min(q.changed_at) AS recovered_at
  FROM {name} AS q
  WHERE q.state_id IN (20, 63)
    AND q.changed_at >= TIMESTAMP '{start}' AND q.changed_at < TIMESTAMP '{stop}'
    AND EXISTS (SELECT 1 FROM {name} AS z
                WHERE z.deal_id = q.deal_id AND z.business_line = q.business_line
                  AND z.state_id = 3 AND z.changed_at < q.changed_at)
  GROUP BY q.deal_id, q.business_line"""

    return f"""WITH {_history()},
hs AS (SELECT * FROM h WHERE loaded_at <= TIMESTAMP '{seen_at}'),
f AS ({recovered("h")}),
s AS ({recovered("hs")})
SELECT f.deal_id, f.business_line, f.recovered_at, s.recovered_at AS visto_at,
       CASE WHEN s.recovered_at IS NULL THEN 'nueva' ELSE 'movida' END AS cambio
FROM f LEFT JOIN s USING (deal_id, business_line)
WHERE s.recovered_at IS NULL OR s.recovered_at <> f.recovered_at"""


def recovery_followup_by_cycle_sql(cycles) -> str:
    values = ", ".join(f"('{c.label}', TIMESTAMP '{c.start}', TIMESTAMP '{c.end + dt.timedelta(days=1)}')" for c in cycles)
    return f"""WITH {_history()},
cy(ciclo, lo, hi) AS (VALUES {values}),
r AS (
  SELECT cy.ciclo, q.deal_id, q.business_line, min(q.changed_at) AS at
  FROM cy JOIN h AS q ON q.changed_at >= cy.lo AND q.changed_at < cy.hi AND q.state_id IN (20, 63)
  WHERE EXISTS (SELECT 1 FROM h AS z WHERE z.deal_id = q.deal_id AND z.business_line = q.business_line
                  AND z.state_id = 3 AND z.changed_at < q.changed_at)
  GROUP BY ALL
),
m AS (SELECT DISTINCT r.ciclo, l.nid, r.at, l.estado
      FROM r JOIN (SELECT DISTINCT nid, id_negocio, estado FROM leads) AS l ON l.id_negocio = r.deal_id),
k AS (
  SELECT m.*, CASE WHEN f.dia IS NULL THEN 'sin_mart' WHEN f.dia < CAST(m.at AS DATE) THEN 'previa' ELSE 'nueva' END AS clase,
         EXISTS (SELECT 1 FROM funnel_events AS e WHERE e.nid = m.nid AND e.event_name = 'Reasignacion'
                   AND e.event_at > m.at) AS moved
  FROM m LEFT JOIN first_assignments AS f ON f.nid = m.nid
)
SELECT cy.ciclo, CAST(count(DISTINCT k.nid) AS BIGINT) AS recuperados,
       CAST(count(DISTINCT k.nid) FILTER (WHERE k.clase = 'previa') AS BIGINT) AS previa,
       CAST(count(DISTINCT k.nid) FILTER (WHERE k.clase = 'nueva') AS BIGINT) AS nueva,
       CAST(count(DISTINCT k.nid) FILTER (WHERE k.clase = 'sin_mart') AS BIGINT) AS sin_mart,
       CAST(count(DISTINCT k.nid) FILTER (WHERE k.moved) AS BIGINT) AS reasignados,
       CAST(count(DISTINCT k.nid) FILTER (WHERE k.estado IN ('Sin pricing inicial', 'Sin datos para comparar')) AS BIGINT)
         AS en_pricing
FROM cy LEFT JOIN k ON k.ciclo = cy.ciclo GROUP BY cy.ciclo"""


def owner_reassignment_lag_sql(start: dt.date, end: dt.date) -> str:
    return f"""WITH {_recovered(start, end)},
m AS (SELECT DISTINCT deal_id, nid, recovered_at, area_metropolitana FROM attrs),
x AS (
  SELECT m.*, (SELECT min(e.event_at) FROM funnel_events AS e
               WHERE e.nid = m.nid AND e.event_name = 'Reasignacion' AND e.event_at > m.recovered_at) AS primera
  FROM m
)
SELECT area_metropolitana, CAST(count(DISTINCT nid) AS BIGINT) AS recuperados,
       CAST(count(DISTINCT nid) FILTER (WHERE primera IS NOT NULL) AS BIGINT) AS reasignados,
       CAST((20000 * count(DISTINCT nid) FILTER (WHERE primera IS NOT NULL) + count(DISTINCT nid))
            // (2 * count(DISTINCT nid)) AS DOUBLE) / 100 AS pct_reasignados,
       avg(CAST(primera AS DATE) - CAST(recovered_at AS DATE)) AS dias_medio,
       CAST(median(CAST(primera AS DATE) - CAST(recovered_at AS DATE)) AS DOUBLE) AS dias_mediana
FROM x GROUP BY area_metropolitana"""
