-- Classified lead rows of a creation window (DuckDB). The window predicate on the
-- raw creation time is substituted for the placeholder below.
-- One row per lead row x campaign match x deal match.
classified AS (
  SELECT
    CAST(l.fecha_creacion AS DATE) AS fecha_creacion,
    CAST(l.fecha_a_pricing AS DATE) AS fecha_pricing,
    l.nid,
    l.fuente,
    l.area_metropolitana,
    l.id_ultimo_estado AS last_estado_id,
    CASE WHEN l.estado = 'Cierre' AND d.estado IS NOT NULL THEN d.estado ELSE l.estado END AS estado_final,
    CASE
      WHEN coalesce(l.campana_mercadeo, '') = '' THEN
        CASE WHEN l.fuente = 'Lead Forms' THEN 'Leadform Paid' ELSE l.fuente || ' Direct' END
      WHEN coalesce(c.mkt_channel_medium, '') = '' THEN l.campana_mercadeo
      ELSE c.mkt_channel_medium
    END AS mkt_channel_medium,
    coalesce(c.mkt_platform, 'Sin plataforma') AS plataforma,
    coalesce(c.campana_mercadeo_original, l.campana_mercadeo, 'Sin campaña') AS campana,
    CASE
      WHEN l.id_ultimo_estado IS NULL THEN NULL
      WHEN r.reason IS NOT NULL THEN r.reason
      WHEN l.id_ultimo_estado IN (20, 63) THEN 'Calificado'
      WHEN l.id_ultimo_estado IN (2, 4, 5, 6, 8, 9, 11, 12, 13, 14, 15) THEN 'Pendiente'
      ELSE 'Otro (estado_id: ' || CAST(l.id_ultimo_estado AS VARCHAR) || ')'
    END AS razon_rechazo,
    CASE
      WHEN l.id_ultimo_estado IN (20, 63) THEN 'Calificado'
      WHEN l.id_ultimo_estado IN (1, 3, 7, 10, 16, 33, 38, 55, 56, 61, 64) THEN 'Rechazado'
      ELSE 'Pendiente'
    END AS estado_categorizado,
    l.fecha_creacion AS created_raw
  FROM leads AS l
  LEFT JOIN campaigns AS c ON c.campana_mercadeo_original = l.campana_mercadeo
  LEFT JOIN deals AS d ON d.nid = l.nid
  LEFT JOIN (VALUES (1, 'Duplicado'), (3, 'Fuera de zona'), (7, 'Datos incompletos'), (10, 'Precio elevado'),
                    (16, 'Antigüedad propiedad'), (33, 'Datos de dirección inválidos'), (38, 'Inmueble no elegible'),
                    (55, 'Tipo propiedad no elegible'), (56, 'Zona restringida')) AS r(state_id, reason)
         ON r.state_id = l.id_ultimo_estado
  WHERE l.fuente IN ('WEB', 'Estudio Inmueble', 'Lead Forms', 'Broker', 'Comercial', 'Propiedades')
    AND $window
)
