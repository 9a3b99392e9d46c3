WITH cleaned AS (
  SELECT *, regexp_replace(t, '[^0-9,]', '', 'g') AS bare,
    TRY_CAST(replace(bare, ',', '.') AS DOUBLE) AS v
  FROM sheet_cells WHERE fuente = 'censo' AND hoja = 0 AND fila >= 1 AND columna <= 36
)
SELECT libro_id, fila, max(TRY_CAST(bare AS BIGINT)) FILTER (columna = 0) AS id_departamento,
  max(t) FILTER (columna = 1) AS departamento,
  max(v) FILTER (columna = 2) AS poblacion_2010, max(v) FILTER (columna = 3) AS poblacion_2022,
  max(v) FILTER (columna = 4) AS variacion_relativa, max(v) FILTER (columna = 5) AS densidad,
  list(v ORDER BY columna) FILTER (columna >= 6) AS indicadores
FROM cleaned
WHERE columna = 1 OR regexp_full_match(bare, if(columna = 0, '[0-9]{1,18}', '[0-9]+(,[0-9]+)?'))
GROUP BY ALL HAVING count(*) = 37
