WITH cells AS (SELECT * FROM sheet_cells WHERE fuente = 'ipc' AND hoja = 2),
markers AS (
  SELECT libro_id, codigo AS id_region, min(fila) AS fila
  FROM cells JOIN catalogo ON dominio = 'region' AND t = 'Región ' || nombre
  WHERE columna = 0 AND codigo BETWEEN 2 AND 7
  GROUP BY libro_id, codigo
)
SELECT m.libro_id, m.id_region, s.codigo AS id_subdivision, d.columna, d.sheet_date AS fecha,
  s.id_categoria, s.id_division, v.dot AS valor,
  coalesce(l.t = s.nombre, false) AS etiqueta_coincide
FROM markers m
JOIN catalogo s ON s.dominio = 'subdivision' AND s.codigo BETWEEN 1 AND 45
JOIN cells d ON d.libro_id = m.libro_id AND d.fila = m.fila AND d.sheet_date IS NOT NULL
LEFT JOIN cells v ON v.libro_id = m.libro_id AND v.fila = m.fila + 1 + s.codigo
  AND v.columna = d.columna
LEFT JOIN cells l ON l.libro_id = m.libro_id AND l.fila = m.fila + 1 + s.codigo AND l.columna = 0
