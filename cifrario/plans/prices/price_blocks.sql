-- The coded figures of the variation sheet and the index sheet.
WITH cells AS (SELECT * FROM sheet_cells WHERE fuente = 'ipc' AND hoja IN (0, 2)),
markers AS (
  SELECT c.libro_id, c.hoja, c.fila, coalesce(r.codigo, 1) AS id_region,
    lead(c.fila, 1, 2147483647) OVER (PARTITION BY c.libro_id, c.hoja ORDER BY c.fila) AS until_fila
  FROM cells c
  LEFT JOIN catalogo r ON r.dominio = 'region' AND c.t = 'Región ' || r.nombre
  WHERE c.columna = 0 AND (c.t = 'Total nacional' OR r.codigo IS NOT NULL)
)
SELECT m.libro_id, m.hoja, d.sheet_date AS fecha, m.id_region, s.id_categoria, s.id_division,
  s.codigo AS id_subdivision, v.dot AS valor
FROM markers m
JOIN cells i ON i.libro_id = m.libro_id AND i.hoja = m.hoja AND i.columna = 0
  AND i.fila > m.fila AND i.fila < m.until_fila
JOIN catalogo s ON s.dominio = 'subdivision' AND s.nombre = i.t
JOIN cells d ON d.libro_id = m.libro_id AND d.hoja = m.hoja AND d.fila = m.fila
  AND d.sheet_date IS NOT NULL
LEFT JOIN cells v ON v.libro_id = m.libro_id AND v.hoja = m.hoja AND v.fila = i.fila
  AND v.columna = d.columna
