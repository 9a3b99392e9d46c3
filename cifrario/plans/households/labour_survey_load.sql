SELECT libro_id, fila, max(t) FILTER (columna = 0) AS region,
  max(t) FILTER (columna = 1) AS aglomerado, max(small) FILTER (columna = 2) AS anio,
  max(slash_date) FILTER (columna = 3) AS fecha, max(t) FILTER (columna = 4) AS trimestre,
  max(fraction) FILTER (columna = 6) AS tasa_actividad,
  max(fraction) FILTER (columna = 7) AS tasa_empleo,
  max(fraction) FILTER (columna = 8) AS tasa_desocupacion
FROM sheet_cells WHERE fuente = 'eph' AND hoja = 0 AND fila >= 1
GROUP BY ALL HAVING bool_or(columna = 5 AND t = 'FINALIZADO')
