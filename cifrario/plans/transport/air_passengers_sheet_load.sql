WITH cells AS (SELECT * FROM sheet_cells WHERE fuente = 'aeropuertos'),
passenger_table AS (
  SELECT *, fila - min(fila) FILTER (t = 'TABLA 11') OVER (PARTITION BY libro_id) AS below
  FROM cells WHERE hoja = 0 QUALIFY below BETWEEN 2 AND 59
),
months AS (
  SELECT DISTINCT libro_id, columna, (DATE '2018-12-01' + to_months(
    dense_rank() OVER (PARTITION BY libro_id ORDER BY columna)::INT))::DATE AS fecha
  FROM passenger_table WHERE columna >= 1
),
corrections AS (
  SELECT libro_id, fila, max(t) FILTER (columna = 0) AS label,
    max(sheet_date) FILTER (columna = 1) AS fecha, max(dot) FILTER (columna = 2) AS figure
  FROM cells WHERE hoja = 1 GROUP BY ALL
),
figures AS (
  SELECT a.libro_id, a.fila, a.t, m.fecha, v.dot, (
    SELECT arg_max(figure, c.fila) FROM corrections c
    WHERE c.libro_id = a.libro_id AND c.label = a.t AND c.fecha = m.fecha AND figure IS NOT NULL
  ) AS corrected
  FROM passenger_table a
  JOIN months m USING (libro_id)
  LEFT JOIN passenger_table v
    ON v.libro_id = a.libro_id AND v.fila = a.fila AND v.columna = m.columna
  WHERE a.columna = 0 AND a.below <= 58
)
SELECT libro_id, fila,
  regexp_replace(strip_accents(lower(t)), '[^a-z0-9]+', '_', 'g') AS aeropuerto,
  fecha, coalesce(corrected, dot * 1000) AS pasajeros, corrected IS NOT NULL AS corregido
FROM figures
