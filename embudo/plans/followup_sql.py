"""DuckDB statements that compute the results of ``embudo.plans.followup`` over the same tables."""

from __future__ import annotations

import datetime as dt

HISTORY = """h AS (
  SELECT DISTINCT 'main' AS business_line, history_id, deal_id, state_id, changed_at FROM state_history WHERE state_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'realty', history_id, deal_id, state_id, changed_at FROM state_history_realty WHERE state_id IS NOT NULL)"""

ZONE_REOPENING_CANDIDATES_SQL = f"""
WITH {HISTORY},
u AS (SELECT deal_id, max(changed_at) AS ultimo FROM h GROUP BY deal_id),
c AS (SELECT DISTINCT deal_id, ultimo FROM u JOIN h USING (deal_id) WHERE changed_at = ultimo AND state_id = 3),
l AS (SELECT DISTINCT nid, id_negocio, area_metropolitana FROM leads),
r AS (SELECT deal_id, nid, area_metropolitana, ultimo,
  EXISTS (FROM h WHERE h.deal_id = c.deal_id AND state_id IN (20, 63)) AS q,
  nid IN (SELECT nid FROM first_assignments UNION SELECT nid FROM funnel_events WHERE event_name = 'Primer asignacion' AND nid IS NOT NULL) AS a,
  EXISTS (FROM h WHERE h.deal_id = c.deal_id AND state_id IN (1, 7, 10, 16, 33, 38, 55, 56, 61, 64)) AS d
  FROM c JOIN l ON l.id_negocio = c.deal_id)
SELECT deal_id, nid, area_metropolitana, ultimo, q, a, d, CASE WHEN q OR a OR d THEN 'repetida' ELSE 'nueva' END FROM r"""

WEEKLY_BUSINESS_REVIEW_SQL = f"""
WITH {HISTORY},
l AS (SELECT DISTINCT nid, id_negocio, fuente, fecha_creacion FROM leads),
z AS (SELECT DISTINCT business_line, deal_id, changed_at, state_id = 3 AS zona FROM h WHERE state_id IN (3, 20, 63)),
p AS (SELECT *, lag(zona) OVER (PARTITION BY business_line, deal_id ORDER BY changed_at, zona) AS previa FROM z),
e AS (SELECT nid, fuente, CAST(date_trunc('week', changed_at) AS DATE) AS semana, CAST(min(changed_at) AS DATE) AS dia_e
      FROM p JOIN l ON l.id_negocio = p.deal_id WHERE previa AND NOT zona GROUP BY ALL),
k AS (
  SELECT CAST(date_trunc('week', fecha_creacion) AS DATE) AS semana, fuente, 1 AS c, 0 AS a, 0 AS r, 0 AS y FROM l
  UNION ALL SELECT CAST(date_trunc('week', dia) AS DATE), fuente, 0, 1, 0, 0 FROM first_assignments LEFT JOIN l USING (nid)
  UNION ALL SELECT semana, fuente, 0, 0, 1, CASE WHEN dia < dia_e THEN 1 ELSE 0 END FROM e LEFT JOIN first_assignments USING (nid))
SELECT semana, fuente, CAST(sum(c) AS BIGINT), CAST(sum(a) AS BIGINT), CAST(sum(r) AS BIGINT), CAST(sum(y) AS BIGINT) FROM k GROUP BY ALL"""

CAMPAIGN_NAME_REPAIR_SQL = """
WITH n AS (SELECT DISTINCT campana_mercadeo_original AS nombre FROM campaigns WHERE campana_mercadeo_original <> ''),
c AS (SELECT campana_mercadeo AS v, count(DISTINCT nid) AS leads FROM leads
      WHERE campana_mercadeo <> '' AND campana_mercadeo NOT IN (SELECT nombre FROM n) GROUP BY ALL),
t AS (SELECT v, leads, CASE WHEN contains(v, 'utm_campaign=') THEN regexp_extract(v, 'utm_campaign=([^&]*)', 1) ELSE v END AS texto FROM c),
d AS (SELECT v, nombre, levenshtein(lower(texto), lower(nombre)) AS d FROM t, n WHERE abs(length(texto) - length(nombre)) <= 3),
b AS (SELECT v, min(d) AS d FROM d WHERE d <= 3 GROUP BY v),
s AS (SELECT v, d, list_sort(list(nombre)) AS nombres FROM b JOIN d USING (v, d) GROUP BY ALL)
SELECT t.v, texto, d, coalesce(nombres, []), leads FROM t LEFT JOIN s USING (v)"""


def unassigned_qualified_leads_sql(as_of: dt.date) -> str:
    return f"""
WITH {HISTORY},
l AS (SELECT DISTINCT nid, id_negocio, fuente, area_metropolitana FROM leads WHERE id_ultimo_estado IN (20, 63)),
q AS (SELECT deal_id AS id_negocio, max(changed_at) AS en FROM h WHERE state_id IN (20, 63) GROUP BY ALL),
m AS (SELECT *, CASE WHEN nid NOT IN (SELECT nid FROM deals) THEN 'sin_deal'
                     WHEN nid NOT IN (SELECT nid FROM deals WHERE owner_id IS NOT NULL) THEN 'sin_owner'
                     WHEN nid NOT IN (SELECT nid FROM funnel_events WHERE event_name = 'Primer asignacion' AND nid IS NOT NULL) THEN 'sin_evento' END AS motivo
      FROM l)
SELECT nid, fuente, area_metropolitana, motivo, dia, en, date_diff('day', CAST(en AS DATE), DATE '{as_of}')
FROM m LEFT JOIN first_assignments USING (nid) LEFT JOIN q USING (id_negocio) WHERE motivo IS NOT NULL"""


def cohort_maturity_sql(as_of: dt.date) -> str:
    return f"""
WITH {HISTORY},
q AS (SELECT deal_id AS id_negocio, min(changed_at) AS en FROM h WHERE state_id IN (20, 63) GROUP BY ALL),
l AS (SELECT DISTINCT nid, fecha_creacion, en, CAST(date_trunc('week', fecha_creacion) AS DATE) AS cohorte FROM leads LEFT JOIN q USING (id_negocio)),
a AS (SELECT cohorte, edad, count(*) AS leads, count(*) FILTER (WHERE en < fecha_creacion + to_days(CAST(7 * edad AS INTEGER))) AS calificados
      FROM l, range(1, 1000) r(edad) WHERE cohorte + CAST(7 * (edad + 1) AS INTEGER) <= DATE '{as_of}' GROUP BY ALL)
SELECT cohorte, edad, leads, calificados, CAST((20000 * calificados + leads) // (2 * leads) AS DOUBLE) / 100 FROM a"""


def state_dwell_times_sql(at: dt.datetime) -> str:
    return f"""
WITH {HISTORY},
p AS (SELECT *, lag(state_id) OVER w AS previo FROM h WHERE changed_at < TIMESTAMP '{at}' WINDOW w AS (PARTITION BY business_line, deal_id ORDER BY changed_at, history_id)),
s AS (SELECT *, lead(changed_at) OVER (PARTITION BY business_line, deal_id ORDER BY changed_at, history_id) AS fin FROM p WHERE previo IS DISTINCT FROM state_id),
d AS (SELECT business_line, state_id, fin IS NULL AS abierta, date_diff('microsecond', changed_at, coalesce(fin, TIMESTAMP '{at}')) / 86400000000 AS dias FROM s)
SELECT business_line, state_id, count(*) FILTER (WHERE NOT abierta), count(*) FILTER (WHERE abierta), median(dias) FILTER (WHERE NOT abierta),
       quantile_disc(dias, 0.9) FILTER (WHERE NOT abierta), median(dias) FILTER (WHERE abierta)
FROM d GROUP BY ALL"""
