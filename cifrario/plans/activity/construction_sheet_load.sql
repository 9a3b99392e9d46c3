WITH cells AS (
  SELECT *, if(t = '...' AND columna > 2, 0, dot) AS v,
    max(fila) OVER (PARTITION BY libro_id, hoja) AS last_fila
  FROM sheet_cells WHERE fuente = 'construccion'
),
dated AS (
  SELECT libro_id, hoja, fila, max(sheet_date) FILTER (columna = 0) AS fecha,
    map(list(columna), list(v)) AS v, unnest([0, 1]) AS side
  FROM cells
  WHERE (hoja = 0 AND fila >= 5) OR (hoja = 1 AND fila BETWEEN 6 AND last_fila - 3)
  GROUP BY libro_id, hoja, fila
  HAVING fecha IS NOT NULL AND (hoja = 1 OR count(*) FILTER (columna <= 4) = 5)
)
SELECT libro_id, if(hoja = 0, 'empresas', 'puestos') AS tabla, fila,
  if(side = 0, 'provincia', 'pais') AS ambito, fecha, v[1 + side] AS cantidad,
  if(hoja = 0, NULL, v[3 + 3 * side]) AS var_mensual,
  if(hoja = 0, v[3 + side], v[4 + 3 * side]) AS var_interanual,
  if(hoja = 0, NULL, v[5 + 3 * side]) AS var_acumulada
FROM dated
