"""DuckDB statements of the dashboard results, used to cross-check the Spark jobs.

They read the ``daily_counts`` table as registered. Rates use ``printf`` on the
exact double, which rounds halves to even like the dashboard.
"""

from __future__ import annotations

from collections.abc import Sequence

from embudo.config import DASHBOARD_SOURCES, DEFAULT_CYCLES, SPANISH_MONTHS, Cycle


def _sources(sources: Sequence[str] = DASHBOARD_SOURCES) -> str:
    return ", ".join(f"'{s}'" for s in sources)


KEPT = f"fuente IN ({_sources()}) AND starts_with(canal, fuente)"

CUBE_CTE = """
cube AS (
  SELECT fuente, canal, estado_especifico, fecha_creacion,
         CAST(sum(CAST(trim(cantidad, ' \t\n\r') AS BIGINT)) AS BIGINT) AS cantidad
  FROM daily_counts GROUP BY ALL
)
"""

DAILY_CUBE_SQL = f"WITH {CUBE_CTE} SELECT * FROM cube"

DAILY_COUNTS_TYPED_SQL = """
SELECT CAST(fecha_creacion AS DATE) AS fecha_creacion, fuente, canal, estado_especifico,
       CAST(trim(cantidad, ' \t\n\r') AS BIGINT) AS cantidad
FROM daily_counts
"""

DAILY_COUNTS_REJECTS_SQL = """
SELECT *, CASE WHEN NOT regexp_full_match(fecha_creacion, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    OR try_strptime(fecha_creacion, '%Y-%m-%d') IS NULL THEN 'fecha'
               ELSE 'cantidad' END AS problema
FROM daily_counts
WHERE NOT regexp_full_match(fecha_creacion, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   OR try_strptime(fecha_creacion, '%Y-%m-%d') IS NULL
   OR NOT regexp_full_match(cantidad, '\\s*[+-]?[0-9]+\\s*')
"""

DATE_AXIS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY fecha DESC) - 1 AS BIGINT) AS posicion, fecha
FROM (SELECT DISTINCT fecha_creacion AS fecha FROM daily_counts)
"""

STATE_AXIS_SQL = """
SELECT CAST(0 AS BIGINT) AS posicion, 'Calificado' AS estado
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY estado) AS BIGINT), estado
FROM (SELECT DISTINCT estado_especifico AS estado FROM daily_counts WHERE estado_especifico <> 'Calificado')
"""

CHANNELS_BY_SOURCE_SQL = f"""
WITH s(orden, fuente) AS (VALUES {", ".join(f"({i}, '{s}')" for i, s in enumerate(DASHBOARD_SOURCES))}),
k AS (SELECT DISTINCT fuente, canal FROM daily_counts WHERE {KEPT})
SELECT CAST(s.orden AS BIGINT) AS orden, s.fuente,
       coalesce((SELECT list_sort(list(k.canal)) FROM k WHERE k.fuente = s.fuente), CAST([] AS VARCHAR[])) AS canales
FROM s
"""

_GRID = f"""
WITH {CUBE_CTE},
dates AS (SELECT DISTINCT fecha_creacion AS fecha FROM daily_counts),
states AS (SELECT 'Calificado' AS estado UNION SELECT DISTINCT estado_especifico FROM daily_counts),
k AS (SELECT DISTINCT fuente, canal FROM daily_counts WHERE {KEPT})
"""

DASHBOARD_STATE_SERIES_SQL = f"""
{_GRID}
SELECT k.fuente || '|' || k.canal AS clave, k.fuente, k.canal, s.estado,
       list(coalesce(c.cantidad, 0) ORDER BY d.fecha DESC) AS valores
FROM k CROSS JOIN states AS s CROSS JOIN dates AS d
LEFT JOIN cube AS c ON c.fuente = k.fuente AND c.canal = k.canal AND c.estado_especifico = s.estado
                   AND c.fecha_creacion = d.fecha
GROUP BY k.fuente, k.canal, s.estado
"""


def _rates(total: str, qualified: str) -> str:
    return (
        f"CAST({total} - {qualified} AS BIGINT) AS no_calificados, "
        f"CASE WHEN {total} > 0 THEN CAST(printf('%.2f', {qualified} / {total} * 100) AS DOUBLE) ELSE 0.0 END AS pct_calificados, "
        f"CASE WHEN {total} > 0 THEN CAST(printf('%.4f', {qualified} / {total}) AS DOUBLE) ELSE 0.0 END AS cvr"
    )


DAILY_CONVERSION_SQL = f"""
{_GRID},
t AS (
  SELECT k.fuente, k.canal, d.fecha,
         CAST(coalesce(sum(c.cantidad), 0) AS BIGINT) AS total,
         CAST(coalesce(sum(c.cantidad) FILTER (WHERE c.estado_especifico = 'Calificado'), 0) AS BIGINT) AS calificados
  FROM k CROSS JOIN dates AS d
  LEFT JOIN cube AS c ON c.fuente = k.fuente AND c.canal = k.canal AND c.fecha_creacion = d.fecha
  GROUP BY ALL
)
SELECT fuente || '|' || canal AS clave, fuente, canal, fecha, total, calificados, {_rates("total", "calificados")}
FROM t
"""


def cycle_case(column: str, cycles: Sequence[Cycle] = DEFAULT_CYCLES) -> str:
    arms = " ".join(
        f"WHEN {column} BETWEEN DATE '{c.start}' AND DATE '{c.end}' THEN '{c.label}'" for c in cycles
    )
    return f"CASE {arms} ELSE 'Anterior' END"


def labels_sql(cycles: Sequence[Cycle] = DEFAULT_CYCLES) -> str:
    months = "[" + ", ".join(f"'{m}'" for m in SPANISH_MONTHS) + "]"
    return f"""
SELECT fecha,
       {cycle_case("d", cycles)} AS ciclo,
       strftime(d - CAST(isodow(d) - 1 AS INTEGER), '%d/%m') AS semana,
       {months}[month(d)] || ' ' || CAST(year(d) AS VARCHAR) AS mes,
       'Q' || CAST(quarter(d) AS VARCHAR) || ' ' || CAST(year(d) AS VARCHAR) AS trimestre,
       substr(fecha, 1, 4) AS ano
FROM (SELECT DISTINCT fecha_creacion AS fecha, CAST(fecha_creacion AS DATE) AS d FROM daily_counts)
"""


DATE_PERIOD_LABELS_SQL = labels_sql()

_LONG_LABELS = f"""
labels AS ({DATE_PERIOD_LABELS_SQL}),
long AS (UNPIVOT labels ON ciclo, semana, mes, trimestre, ano INTO NAME grano VALUE etiqueta)
"""

DASHBOARD_PERIOD_GROUPS_SQL = f"""
WITH {_LONG_LABELS}
SELECT grano, etiqueta,
       CAST(row_number() OVER (PARTITION BY grano ORDER BY max(fecha) DESC) - 1 AS BIGINT) AS orden,
       list(fecha ORDER BY fecha DESC) AS fechas
FROM long GROUP BY grano, etiqueta
"""

PERIOD_CONVERSION_SQL = f"""
WITH {CUBE_CTE}, {_LONG_LABELS},
k AS (SELECT DISTINCT fuente, canal FROM daily_counts WHERE {KEPT}),
buckets AS (SELECT DISTINCT grano, etiqueta FROM long),
t AS (
  SELECT k.fuente, k.canal, b.grano, b.etiqueta,
         CAST(coalesce(sum(c.cantidad), 0) AS BIGINT) AS total,
         CAST(coalesce(sum(c.cantidad) FILTER (WHERE c.estado_especifico = 'Calificado'), 0) AS BIGINT) AS calificados
  FROM k CROSS JOIN buckets AS b
  LEFT JOIN long AS l ON l.grano = b.grano AND l.etiqueta = b.etiqueta
  LEFT JOIN cube AS c ON c.fuente = k.fuente AND c.canal = k.canal AND c.fecha_creacion = l.fecha
  GROUP BY ALL
)
SELECT fuente, canal, grano, etiqueta, total, calificados, {_rates("total", "calificados")} FROM t
"""

DROPPED_DASHBOARD_ROWS_SQL = f"""
SELECT fuente, canal,
       CASE WHEN fuente NOT IN ({_sources()}) THEN 'fuente' ELSE 'canal' END AS motivo,
       CAST(count(*) AS BIGINT) AS filas,
       CAST(sum(CAST(trim(cantidad, ' \t\n\r') AS BIGINT)) AS BIGINT) AS cantidad
FROM daily_counts
WHERE NOT ({KEPT})
GROUP BY ALL
"""


def refresh_summary_sql(stamp: str) -> str:
    return f"""
SELECT CAST(count(*) AS BIGINT) AS filas, CAST(count(DISTINCT fecha_creacion) AS BIGINT) AS fechas,
       [{_sources()}] AS fuentes, '{stamp}' AS actualizado
FROM daily_counts
"""
