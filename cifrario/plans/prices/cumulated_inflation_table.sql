WITH rates AS (
  SELECT id_area, fecha, bool_or(indicador = 'ipc_online') AS has_online,
    max(valor) FILTER (indicador = 'ipc_nacion') AS ipc_nacion,
    max(valor) FILTER (indicador = 'ipc_nea') AS ipc_nea,
    max(valor) FILTER (indicador = 'ipc_caba') AS ipc_caba,
    max(valor) FILTER (indicador = 'ipc_online') AS ipc_online,
    max(valor) FILTER (indicador = 'ipc_rem') AS ipc_rem
  FROM series_mensuales
  WHERE indicador IN ('ipc_nacion', 'ipc_nea', 'ipc_caba', 'ipc_online', 'ipc_rem')
  GROUP BY ALL
),
months AS (
  SELECT id_area, unnest(
    generate_series(min(fecha) FILTER (has_online), max(fecha), INTERVAL 1 MONTH))::DATE AS fecha
  FROM rates GROUP BY id_area
)
SELECT * EXCLUDE (has_online),
  if(ipc_nacion IS NULL, NULL, product(1 + ipc_nacion / 100) OVER w - 1) * 100 AS ipc_nacion_acum,
  if(ipc_nea IS NULL, NULL, product(1 + ipc_nea / 100) OVER w - 1) * 100 AS ipc_nea_acum,
  if(ipc_caba IS NULL, NULL, product(1 + ipc_caba / 100) OVER w - 1) * 100 AS ipc_caba_acum,
  if(ipc_online IS NULL, NULL, product(1 + ipc_online / 100) OVER w - 1) * 100 AS ipc_online_acum,
  if(ipc_rem IS NULL, NULL, product(1 + ipc_rem / 100) OVER w - 1) * 100 AS ipc_rem_acum
FROM months LEFT JOIN rates USING (id_area, fecha)
WINDOW w AS (PARTITION BY id_area ORDER BY fecha)
