WITH complete AS (
  SELECT * FROM sheet_cells
  WHERE fuente = 'ipi' AND hoja IN (2, 3, 4) AND fila >= if(hoja = 2, 6, 17)
    AND columna IN (3, 4, 21, 30, 40, 53, 64)
  QUALIFY count(*) OVER (PARTITION BY libro_id, hoja, fila) = 7
),
dated AS (
  SELECT libro_id, hoja, columna, dot, last_value(dot IGNORE NULLS) OVER w AS known,
    (if(hoja = 2, DATE '2016-01-01', DATE '2017-01-01')
      + to_months(row_number() OVER w::INT - 1))::DATE AS fecha
  FROM complete
  WINDOW w AS (PARTITION BY libro_id, hoja, columna ORDER BY fila)
),
measures AS (
  SELECT libro_id, ['indice', 'var_interanual', 'var_acumulada'][hoja - 1] AS medida, fecha,
    columna, if(hoja = 3, dot / 100, dot) AS v
  FROM dated
  UNION ALL
  SELECT libro_id, 'var_mensual', fecha, columna,
    known / nullif(lag(known) OVER (PARTITION BY libro_id, columna ORDER BY fecha), 0) - 1
  FROM dated WHERE hoja = 2
)
SELECT libro_id, medida, fecha,
  max(v) FILTER (columna = 3) AS manufacturero, max(v) FILTER (columna = 4) AS alimentos,
  max(v) FILTER (columna = 21) AS textil, max(v) FILTER (columna = 30) AS maderas,
  max(v) FILTER (columna = 40) AS sustancias, max(v) FILTER (columna = 53) AS min_no_metalicos,
  max(v) FILTER (columna = 64) AS metales
FROM measures GROUP BY ALL
