SELECT libro_id, hoja, fila, columna, max(t) FILTER (columna = 0) OVER w AS etiqueta,
  t AS texto, dot AS valor
FROM sheet_cells
WINDOW w AS (PARTITION BY libro_id, hoja, fila)
QUALIFY columna > 0 AND columna = max(columna) OVER w
