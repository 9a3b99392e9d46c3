WITH ends AS (
  SELECT id_area, indicador, sector, count(DISTINCT fecha) AS meses, max(fecha) AS ultima_fecha,
    last(valor ORDER BY fecha) AS ultimo_valor, ultimo_valor IS NULL AS reparar
  FROM series_mensuales GROUP BY id_area, indicador, sector
)
SELECT *, id_area IN (
  SELECT id_area FROM ends
  WHERE indicador IN ('cba_adulto', 'cbt_adulto', 'cba_nea', 'cbt_nea') AND sector = 0
    AND NOT reparar
  GROUP BY id_area, ultima_fecha HAVING count(*) = 4) AS area_lista
FROM ends
