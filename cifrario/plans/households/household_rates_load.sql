SELECT libro_id, fila, max(slash_date) FILTER (columna = 0) AS fecha,
  max(t) FILTER (columna = 1) AS trimestre, max(t) FILTER (columna = 2) AS aglomerado,
  max(fraction) FILTER (columna = 8) AS tasa_empleo,
  max(fraction) FILTER (columna = 9) AS tasa_desocupacion,
  max(fraction) FILTER (columna = 10) AS tasa_actividad,
  max(fraction) FILTER (columna = 11) AS tasa_inactividad
FROM sheet_cells WHERE fuente = 'ecv' AND hoja = 0 AND fila >= 1
GROUP BY ALL HAVING bool_or(columna = 50)
