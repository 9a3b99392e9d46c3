SELECT libro_id, fila,
  max(make_date(TRY_CAST(right(t, 4) AS INT), list_position(
    ['ene', 'feb', 'mar', 'abr', 'may', 'jun', 'jul', 'ago', 'sept', 'oct', 'nov', 'dic'],
    regexp_extract(lower(t), '^([a-z]+)-[0-9]{4}$', 1)), 1)) FILTER (columna = 0) AS fecha,
  max(fraction) FILTER (columna = 1) AS var_general,
  max(fraction) FILTER (columna = 2) AS var_alimentos,
  max(fraction) FILTER (columna = 3) AS var_textil,
  max(fraction) FILTER (columna = 4) AS var_maderas,
  max(fraction) FILTER (columna = 5) AS var_min_no_metalicos,
  max(fraction) FILTER (columna = 6) AS var_metales
FROM sheet_cells WHERE fuente = 'ipi_provincial' AND hoja = 0 AND fila >= 2
GROUP BY libro_id, fila
HAVING bool_or(columna = 7 AND t = 'FINALIZADO') AND fecha IS NOT NULL
