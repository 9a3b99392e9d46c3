WITH baskets AS (
  SELECT id_area, fecha, max(valor) FILTER (indicador = 'cba_nea') AS cba_nea,
    max(valor) FILTER (indicador = 'cbt_nea') AS cbt_nea
  FROM series_mensuales WHERE indicador IN ('cba_nea', 'cbt_nea') GROUP BY ALL
)
SELECT b.*, cba_nea / nullif(f.valor, 0) AS cba_deflactada,
  cbt_nea / nullif(g.valor, 0) AS cbt_deflactada
FROM baskets b
LEFT JOIN own_indices f ON f.fecha = b.fecha AND f.id_region = 5 AND f.id_subdivision = 3
LEFT JOIN own_indices g ON g.fecha = b.fecha AND g.id_region = 5 AND g.id_subdivision = 1
