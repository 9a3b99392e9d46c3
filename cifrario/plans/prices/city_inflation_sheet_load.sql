SELECT libro_id, fila, d.sheet_date AS fecha, v.dot AS var_mensual
FROM sheet_cells d
JOIN sheet_cells v USING (libro_id, fuente, hoja, fila)
WHERE fuente = 'ipc_ciudad' AND hoja = 0 AND fila >= 5
  AND d.columna = 0 AND d.sheet_date IS NOT NULL AND v.columna = 5
