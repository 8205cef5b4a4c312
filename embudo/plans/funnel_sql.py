"""DuckDB statements that compute the results of ``embudo.plans.funnel`` over the same tables."""

from __future__ import annotations

FUNNEL_CONVERSION_SQL = """
WITH s(paso, evento) AS (VALUES (1, 'Lead creado'), (2, 'Contacto'), (3, 'Primer asignacion'), (4, 'Visita agendada'), (5, 'Oferta enviada')),
l AS (SELECT DISTINCT nid, fuente FROM leads),
u AS (SELECT e.nid, max(s.paso) AS ultimo FROM funnel_events e JOIN s ON s.evento = e.event_name GROUP BY e.nid),
f AS (SELECT l.fuente, l.nid, coalesce(u.ultimo, 0) AS ultimo FROM l LEFT JOIN u USING (nid)),
k AS (SELECT f.fuente, s.paso, s.evento, count(*) FILTER (WHERE ultimo >= paso) AS alcanzados,
             count(*) FILTER (WHERE ultimo = paso) AS detenidos, count(*) FILTER (WHERE ultimo >= paso - 1) AS antes
      FROM f, s GROUP BY ALL)
SELECT fuente, CAST(paso AS BIGINT), evento, alcanzados, detenidos,
       CASE WHEN antes > 0 THEN CAST((20000 * alcanzados + antes) // (2 * antes) AS DOUBLE) / 100 END AS pct_paso
FROM k"""

WEEK_OVER_WEEK_CONVERSION_SQL = """
WITH w AS (
  SELECT fuente, canal, CAST(date_trunc('week', CAST(fecha_creacion AS DATE)) AS DATE) AS semana,
         CAST(sum(CAST(cantidad AS BIGINT)) AS BIGINT) AS total,
         CAST(coalesce(sum(CAST(cantidad AS BIGINT)) FILTER (WHERE estado_especifico = 'Calificado'), 0) AS BIGINT) AS calificados
  FROM daily_counts WHERE fuente IN ('WEB', 'Lead Forms', 'Estudio Inmueble') AND starts_with(canal, fuente) GROUP BY ALL
)
SELECT a.fuente, a.canal, a.semana, strftime(a.semana, '%d/%m/%Y'), a.total, a.calificados, a.calificados / nullif(a.total, 0),
       coalesce(b.total, 0), a.calificados / nullif(a.total, 0) - b.calificados / nullif(b.total, 0)
FROM w a LEFT JOIN w b ON b.fuente = a.fuente AND b.canal = a.canal AND b.semana = a.semana - 7"""
