WITH cells AS (
  SELECT *, CASE WHEN fraction IS NOT NULL THEN
    trunc(replace(rtrim(t, '%'), ',', '.')::DECIMAL(36, 15) * 10)::DOUBLE / 1000 END AS v
  FROM sheet_cells WHERE fuente = 'semaforo' AND hoja = 0 AND columna >= 1
  QUALIFY columna <= max(columna) FILTER (fila BETWEEN 2 AND 11) OVER (PARTITION BY libro_id)
)
SELECT libro_id, columna,
  max(make_date(2000 + TRY_CAST(right(t, 2) AS INT), list_position(
    ['ene', 'feb', 'mar', 'abr', 'may', 'jun', 'jul', 'ago', 'sep', 'oct', 'nov', 'dic'],
    regexp_extract(lower(t), '^([a-z]+)-[0-9]{2}$', 1)), 1)) FILTER (fila = 1) AS fecha,
  max(v) FILTER (fila = 2) AS combustible, max(v) FILTER (fila = 3) AS autos,
  max(v) FILTER (fila = 4) AS motos, max(v) FILTER (fila = 5) AS pasajeros_terminal,
  max(v) FILTER (fila = 6) AS pasajeros_aeropuerto, max(v) FILTER (fila = 7) AS supermercados,
  max(v) FILTER (fila = 8) AS exportaciones_dolares,
  max(v) FILTER (fila = 9) AS exportaciones_toneladas,
  max(v) FILTER (fila = 10) AS empleo_privado, max(v) FILTER (fila = 11) AS industria
FROM cells GROUP BY libro_id, columna HAVING fecha IS NOT NULL
