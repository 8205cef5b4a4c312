"""DuckDB statements of the report results, used to cross-check the Spark jobs.

Each constant is the final SELECT of one result; :func:`report_sql` prefixes the
shared CTEs (``classified_rows.sql``, ``report_sections.sql``) with the window
bound in. The tables ``leads``, ``campaigns`` and ``deals`` must be registered.
"""

from __future__ import annotations

import datetime as dt
from importlib.resources import files
from string import Template


def _text(name: str) -> str:
    return files("embudo.plans").joinpath(name).read_text(encoding="utf-8")


LEAD_UNIVERSE_SQL = """
SELECT fecha_creacion, fecha_pricing, nid, fuente, area_metropolitana, last_estado_id, estado_final,
       mkt_channel_medium, plataforma, campana
FROM classified
"""

CLASSIFIED_LEADS_SQL = """
SELECT * EXCLUDE (created_raw) FROM classified
"""

REJECTED_LEADS_SQL = """
SELECT * EXCLUDE (created_raw) FROM classified WHERE estado_categorizado = 'Rechazado'
"""

EXECUTIVE_SUMMARY_SQL = "SELECT * FROM summary"

SOURCE_BREAKDOWN_SQL = "SELECT * FROM sources"

GRANULAR_BREAKDOWN_SQL = "SELECT * FROM granular"

ATTRIBUTED_SEGMENTS_SQL = "SELECT * FROM granular WHERE plataforma <> 'Sin plataforma'"

REASON_DISTRIBUTION_SQL = "SELECT * FROM reasons"

TOP_REJECTION_REASONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cantidad DESC, razon_rechazo) AS BIGINT) AS posicion,
       razon_rechazo, cantidad, pct_rechazados
FROM reasons
ORDER BY cantidad DESC, razon_rechazo
LIMIT 10
"""

ANTI_FUNNEL_REPORT_SQL = """
SELECT * FROM (
  SELECT 'Resumen Ejecutivo' AS seccion, 'N/A' AS fuente, 'N/A' AS mkt_channel_medium,
         total_creados AS creados, total_calificados AS calificados, total_rechazados AS rechazados,
         pct_calificados, 'N/A' AS top_razon_rechazo
  FROM summary
  UNION ALL
  SELECT 'Razones Rechazo', razon_rechazo, 'N/A', cantidad, CAST(0 AS BIGINT), cantidad, pct_rechazados, razon_rechazo
  FROM reasons
  UNION ALL
  SELECT 'Fuente × Sub-fuente', fuente, mkt_channel_medium, creados, calificados, rechazados, pct_calificados,
         top_razon_rechazo
  FROM sources
  UNION ALL
  SELECT 'Análisis Granular', fuente, mkt_channel_medium, creados, calificados, rechazados, pct_calificados,
         top_razon_rechazo
  FROM granular WHERE plataforma <> 'Sin plataforma'
)
ORDER BY seccion, creados DESC
"""

AREA_BREAKDOWN_SQL = """
SELECT area_metropolitana, CAST(count(*) AS BIGINT) AS creados,
       CAST(count(*) FILTER (WHERE estado_categorizado = 'Calificado') AS BIGINT) AS calificados,
       CAST(count(*) FILTER (WHERE estado_categorizado = 'Rechazado') AS BIGINT) AS rechazados,
       CAST(count(*) FILTER (WHERE estado_categorizado = 'Pendiente') AS BIGINT) AS pendientes,
       CAST((20000 * count(*) FILTER (WHERE estado_categorizado = 'Calificado') + count(*)) // (2 * count(*)) AS DOUBLE)
         / 100 AS pct_calificados
FROM classified GROUP BY area_metropolitana
"""

SEGMENT_REASON_MATRIX_SQL = """
SELECT fuente, mkt_channel_medium, plataforma, campana, razon_rechazo,
       any_value(estado_categorizado) AS estado_categorizado, CAST(sum(cnt) AS BIGINT) AS cantidad,
       CAST((20000 * sum(cnt) + any_value(seg)) // (2 * any_value(seg)) AS DOUBLE) / 100 AS pct_segmento
FROM (
  SELECT *, count(*) OVER (PARTITION BY fuente, mkt_channel_medium, plataforma, campana) AS seg, 1 AS cnt
  FROM classified
)
GROUP BY fuente, mkt_channel_medium, plataforma, campana, razon_rechazo
"""

MULTIPLIED_LEADS_SQL = """
SELECT m.nid, m.filas,
       (SELECT CAST(count(*) AS BIGINT) FROM leads l WHERE l.nid = m.nid) AS copias,
       coalesce((SELECT CAST(count(*) AS BIGINT) FROM campaigns c
                 WHERE c.campana_mercadeo_original = (SELECT any_value(campana_mercadeo) FROM leads l2 WHERE l2.nid = m.nid)), 0) AS campanas,
       (SELECT CAST(count(*) AS BIGINT) FROM deals d WHERE d.nid = m.nid) AS deals
FROM (SELECT nid, CAST(count(*) AS BIGINT) AS filas FROM classified GROUP BY nid HAVING count(*) > 1) AS m
"""


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.startswith("--"))


def window_predicate(as_of: dt.date, whole_days: bool = False, days: int = 30) -> str:
    start = as_of - dt.timedelta(days=days)
    end = as_of - dt.timedelta(days=1)
    if whole_days:
        return f"CAST(l.fecha_creacion AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'"
    return (
        f"l.fecha_creacion >= CAST(DATE '{start}' AS TIMESTAMP) "
        f"AND l.fecha_creacion <= CAST(DATE '{end}' AS TIMESTAMP)"
    )


def report_sql(select: str, as_of: dt.date | None, whole_days: bool = False) -> str:
    """A full statement: the shared CTEs for ``as_of`` followed by ``select``.
    Without ``as_of`` every creation date is kept."""
    template = Template(_strip_comments(_text("classified_rows.sql")))
    window = "TRUE" if as_of is None else window_predicate(as_of, whole_days)
    classified = template.substitute(window=window)
    sections = _strip_comments(_text("report_sections.sql"))
    return f"WITH {classified},\n{sections}\n{select}"


def rolling_executive_summary_sql(desde: dt.date, hasta: dt.date) -> str:
    """Every report date with the totals of its 30-day window (brute force)."""
    select = f"""
, days AS (SELECT CAST(d AS DATE) AS as_of
           FROM range(DATE '{desde}', DATE '{hasta}' + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d))
SELECT days.as_of, CAST(count(c.nid) AS BIGINT) AS total_creados,
       CAST(sum(CASE WHEN c.nid IS NULL THEN NULL WHEN c.estado_categorizado = 'Calificado' THEN 1 ELSE 0 END) AS BIGINT),
       CAST(sum(CASE WHEN c.nid IS NULL THEN NULL WHEN c.estado_categorizado = 'Rechazado' THEN 1 ELSE 0 END) AS BIGINT),
       CAST(sum(CASE WHEN c.nid IS NULL THEN NULL WHEN c.estado_categorizado = 'Pendiente' THEN 1 ELSE 0 END) AS BIGINT),
       CASE WHEN count(c.nid) > 0 THEN CAST((20000 * count(c.nid) FILTER (WHERE c.estado_categorizado = 'Calificado')
            + count(c.nid)) // (2 * count(c.nid)) AS DOUBLE) / 100 END
FROM days LEFT JOIN classified AS c
  ON c.created_raw >= CAST(days.as_of - 30 AS TIMESTAMP) AND c.created_raw <= CAST(days.as_of - 1 AS TIMESTAMP)
GROUP BY days.as_of
"""
    return report_sql(select, None)


def period_preset_summary_sql(presets: list[tuple[str, dt.date, dt.date]]) -> str:
    values = ", ".join(f"('{n}', DATE '{a}', DATE '{b}')" for n, a, b in presets)
    select = f"""
, p(periodo, inicio, fin) AS (VALUES {values})
SELECT p.periodo, p.inicio, p.fin, CAST(count(c.nid) AS BIGINT) AS total_creados,
       CAST(sum(CASE WHEN c.nid IS NULL THEN NULL WHEN c.estado_categorizado = 'Calificado' THEN 1 ELSE 0 END) AS BIGINT),
       CAST(sum(CASE WHEN c.nid IS NULL THEN NULL WHEN c.estado_categorizado = 'Rechazado' THEN 1 ELSE 0 END) AS BIGINT),
       CAST(sum(CASE WHEN c.nid IS NULL THEN NULL WHEN c.estado_categorizado = 'Pendiente' THEN 1 ELSE 0 END) AS BIGINT),
       CASE WHEN count(c.nid) > 0 THEN CAST((20000 * count(c.nid) FILTER (WHERE c.estado_categorizado = 'Calificado')
            + count(c.nid)) // (2 * count(c.nid)) AS DOUBLE) / 100 END
FROM p LEFT JOIN classified AS c ON c.fecha_creacion BETWEEN p.inicio AND p.fin
GROUP BY p.periodo, p.inicio, p.fin
"""
    return report_sql(select, None)


def cycle_source_summary_sql(cycles) -> str:
    values = ", ".join(f"('{c.label}', DATE '{c.start}', DATE '{c.end}')" for c in cycles)
    select = f"""
, cy(ciclo, lo, hi) AS (VALUES {values})
SELECT cy.ciclo, c.fuente, CAST(count(*) AS BIGINT) AS creados,
       CAST(count(*) FILTER (WHERE c.estado_categorizado = 'Calificado') AS BIGINT) AS calificados,
       CAST(count(*) FILTER (WHERE c.estado_categorizado = 'Rechazado') AS BIGINT) AS rechazados,
       CAST((20000 * count(*) FILTER (WHERE c.estado_categorizado = 'Calificado') + count(*)) // (2 * count(*)) AS DOUBLE)
         / 100 AS pct_calificados
FROM classified AS c JOIN cy ON c.fecha_creacion BETWEEN cy.lo AND cy.hi
GROUP BY cy.ciclo, c.fuente
"""
    return report_sql(select, None)


def source_channel_trend_sql(cycles) -> str:
    values = ", ".join(f"('{c.label}', DATE '{c.start}', DATE '{c.end}')" for c in cycles)
    select = f"""
, cy(ciclo, lo, hi) AS (VALUES {values}),
pr AS (
  SELECT cy.ciclo, c.fuente, c.mkt_channel_medium, c.razon_rechazo, count(*) AS cnt,
         count(*) FILTER (WHERE c.estado_categorizado = 'Calificado') AS calif,
         count(*) FILTER (WHERE c.estado_categorizado = 'Rechazado') AS rej
  FROM classified AS c JOIN cy ON c.fecha_creacion BETWEEN cy.lo AND cy.hi
  GROUP BY ALL
)
SELECT ciclo, fuente, mkt_channel_medium,
       CAST(sum(cnt) AS BIGINT) AS creados, CAST(sum(calif) AS BIGINT) AS calificados,
       CAST(sum(rej) AS BIGINT) AS rechazados,
       CAST((20000 * sum(calif) + sum(cnt)) // (2 * sum(cnt)) AS DOUBLE) / 100 AS pct_calificados,
       arg_min(razon_rechazo, (rej = 0, -cnt, razon_rechazo)) FILTER (WHERE razon_rechazo IS NOT NULL) AS top_razon_rechazo
FROM pr GROUP BY ciclo, fuente, mkt_channel_medium
"""
    return report_sql(select, None)


LEAD_DAILY_COUNTS_SQL = """
SELECT strftime(created_raw, '%Y-%m-%d') AS fecha_creacion, fuente, mkt_channel_medium AS canal,
       razon_rechazo AS estado_especifico, CAST(count(*) AS BIGINT) AS cantidad
FROM classified GROUP BY ALL
"""

UNREGISTERED_CAMPAIGNS_SQL = """
SELECT campana_mercadeo, CAST(count(DISTINCT nid) AS BIGINT) AS leads,
       min(fecha_creacion) AS primera, max(fecha_creacion) AS ultima
FROM leads
WHERE coalesce(campana_mercadeo, '') <> ''
  AND campana_mercadeo NOT IN (SELECT campana_mercadeo_original FROM campaigns WHERE campana_mercadeo_original IS NOT NULL)
GROUP BY campana_mercadeo
"""

CAMPAIGN_REGISTRATION_CONFLICTS_SQL = """
SELECT c.campana_mercadeo_original, CAST(count(*) AS BIGINT) AS registros,
       coalesce(list_sort(list(DISTINCT c.mkt_channel_medium) FILTER (WHERE c.mkt_channel_medium IS NOT NULL)),
                CAST([] AS VARCHAR[])) AS canales,
       coalesce(list_sort(list(DISTINCT c.mkt_platform) FILTER (WHERE c.mkt_platform IS NOT NULL)),
                CAST([] AS VARCHAR[])) AS plataformas,
       (SELECT CAST(count(DISTINCT l.nid) AS BIGINT) FROM leads AS l
        WHERE l.campana_mercadeo = c.campana_mercadeo_original) AS leads_afectados
FROM campaigns AS c
WHERE c.campana_mercadeo_original IS NOT NULL
GROUP BY c.campana_mercadeo_original
HAVING count(*) > 1
"""


# Raw area labels that share their trimmed, lower-cased key with another label.
AREA_LABEL_VARIANTS_SQL = """
WITH l AS (
  SELECT lower(trim(area_metropolitana)) AS clave, area_metropolitana, CAST(count(DISTINCT nid) AS BIGINT) AS leads
  FROM leads WHERE area_metropolitana IS NOT NULL
  GROUP BY 1, 2
)
SELECT clave, area_metropolitana, leads,
       CAST(count(*) OVER (PARTITION BY clave) AS BIGINT) AS variantes,
       CAST(sum(leads) OVER (PARTITION BY clave) AS BIGINT) AS leads_clave
FROM l
QUALIFY count(*) OVER (PARTITION BY clave) > 1
"""
