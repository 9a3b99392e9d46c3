WITH baskets AS (
  SELECT id_area, fecha,
    max(valor) FILTER (indicador = 'cba_adulto') AS cba_adulto,
    max(valor) FILTER (indicador = 'cbt_adulto') AS cbt_adulto,
    max(valor) FILTER (indicador = 'cba_nea') AS cba_nea,
    max(valor) FILTER (indicador = 'cbt_nea') AS cbt_nea
  FROM series_mensuales
  WHERE indicador IN ('cba_adulto', 'cbt_adulto', 'cba_nea', 'cbt_nea')
  GROUP BY ALL
),
paired AS (
  SELECT *, (
    SELECT i FROM own_indices i WHERE id_region = 5 AND id_subdivision = 1
    ORDER BY abs(i.fecha - b.fecha), i.fecha LIMIT 1) AS ipc
  FROM baskets b
)
SELECT b.* EXCLUDE (ipc), b.cba_nea * 3.09 AS cba_nea_familia, b.cbt_nea * 3.09 AS cbt_nea_familia,
  b.cba_nea / nullif(lag(b.cba_nea) OVER w, 0) - 1 AS vmensual_cba,
  b.cba_nea / nullif(lag(b.cba_nea, 12) OVER w, 0) - 1 AS vinter_cba,
  b.cba_nea / nullif(d.cba_nea, 0) - 1 AS vacum_cba,
  b.cbt_nea / nullif(lag(b.cbt_nea) OVER w, 0) - 1 AS vmensual_cbt,
  b.cbt_nea / nullif(lag(b.cbt_nea, 12) OVER w, 0) - 1 AS vinter_cbt,
  b.cbt_nea / nullif(d.cbt_nea, 0) - 1 AS vacum_cbt,
  ipc.fecha AS ipc_fecha, ipc.valor AS ipc_valor,
  ipc.valor / nullif(lag(ipc.valor) OVER w, 0) - 1 AS vmensual_ipc,
  ipc.valor / nullif(lag(ipc.valor, 12) OVER w, 0) - 1 AS vinter_ipc
FROM paired b
LEFT JOIN baskets d ON d.id_area = b.id_area AND d.fecha = make_date(year(b.fecha) - 1, 12, 1)
WINDOW w AS (PARTITION BY b.id_area ORDER BY b.fecha)
