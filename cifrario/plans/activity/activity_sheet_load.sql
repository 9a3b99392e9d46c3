WITH cells AS (SELECT * FROM sheet_cells WHERE fuente = 'emae' AND hoja IN (0, 1)),
months AS (
  SELECT libro_id, hoja, unnest(generate_series(5, max(fila) - 1 - hoja))::INT AS fila,
    if(hoja = 0, generate_series(2, max(columna)), [3, 5]) AS columnas
  FROM cells GROUP BY libro_id, hoja
)
SELECT libro_id,
  CASE WHEN hoja = 0 THEN 'indice' WHEN columna = 3 THEN 'variacion_interanual'
    ELSE 'variacion_mensual' END AS medida,
  if(hoja = 0, columna - 1, 0) AS sector,
  (DATE '2004-01-01' + to_months(fila - 5 + hoja))::DATE AS fecha,
  if(hoja = 1 AND t IS NULL, 0, dot) AS valor
FROM (SELECT *, unnest(columnas)::INT AS columna FROM months)
LEFT JOIN cells USING (libro_id, hoja, fila, columna)
