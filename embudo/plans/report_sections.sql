-- Report sections over `classified` (DuckDB). pct(p, w) rounds half away from zero
-- exactly: floor((20000 p + w) / (2 w)) / 100.
per_reason AS (
  SELECT fuente, mkt_channel_medium, plataforma, campana, razon_rechazo,
         count(*) AS cnt,
         count(*) FILTER (WHERE estado_categorizado = 'Calificado') AS calif,
         count(*) FILTER (WHERE estado_categorizado = 'Rechazado') AS rej
  FROM classified GROUP BY ALL
),
sources AS (
  SELECT fuente, mkt_channel_medium,
         CAST(sum(cnt) AS BIGINT) AS creados, CAST(sum(calif) AS BIGINT) AS calificados,
         CAST(sum(rej) AS BIGINT) AS rechazados,
         CAST((20000 * sum(calif) + sum(cnt)) // (2 * sum(cnt)) AS DOUBLE) / 100 AS pct_calificados,
         arg_min(razon_rechazo, (rej = 0, -cnt, razon_rechazo)) FILTER (WHERE razon_rechazo IS NOT NULL) AS top_razon_rechazo
  FROM (SELECT fuente, mkt_channel_medium, razon_rechazo, sum(cnt) AS cnt, sum(calif) AS calif, sum(rej) AS rej
        FROM per_reason GROUP BY ALL)
  GROUP BY ALL
),
granular AS (
  SELECT fuente, mkt_channel_medium, plataforma, campana,
         CAST(sum(cnt) AS BIGINT) AS creados, CAST(sum(calif) AS BIGINT) AS calificados,
         CAST(sum(rej) AS BIGINT) AS rechazados,
         CAST((20000 * sum(calif) + sum(cnt)) // (2 * sum(cnt)) AS DOUBLE) / 100 AS pct_calificados,
         arg_min(razon_rechazo, (rej = 0, -cnt, razon_rechazo)) FILTER (WHERE razon_rechazo IS NOT NULL) AS top_razon_rechazo
  FROM per_reason GROUP BY ALL
),
reasons AS (
  SELECT razon_rechazo, CAST(count(*) AS BIGINT) AS cantidad,
         CAST((20000 * count(*) + t.total) // (2 * t.total) AS DOUBLE) / 100 AS pct_rechazados
  FROM classified, (SELECT count(*) AS total FROM classified WHERE estado_categorizado = 'Rechazado') AS t
  WHERE estado_categorizado = 'Rechazado'
  GROUP BY razon_rechazo, t.total
),
summary AS (
  SELECT CAST(count(*) AS BIGINT) AS total_creados,
         CAST(sum(CASE WHEN estado_categorizado = 'Calificado' THEN 1 ELSE 0 END) AS BIGINT) AS total_calificados,
         CAST(sum(CASE WHEN estado_categorizado = 'Rechazado' THEN 1 ELSE 0 END) AS BIGINT) AS total_rechazados,
         CAST(sum(CASE WHEN estado_categorizado = 'Pendiente' THEN 1 ELSE 0 END) AS BIGINT) AS total_pendientes,
         CASE WHEN count(*) > 0 THEN CAST((20000 * sum(CASE WHEN estado_categorizado = 'Calificado' THEN 1 ELSE 0 END) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS pct_calificados
  FROM classified
)
