WITH cells AS (SELECT * FROM sheet_cells WHERE fuente = 'productos' AND hoja = 0 AND fila >= 6)
SELECT libro_id, fila, codigo AS id_region, p.t AS producto,
  (DATE '2017-05-01' + to_months(
    row_number() OVER (PARTITION BY libro_id, fila ORDER BY v.columna)::INT))::DATE AS fecha,
  v.dot AS valor
FROM cells v
JOIN cells r USING (libro_id, fila)
JOIN cells p USING (libro_id, fila)
JOIN catalogo ON dominio = 'region' AND nombre = r.t
WHERE r.columna = 0 AND p.columna = 1 AND v.columna >= 3
