WITH cells AS (SELECT * FROM sheet_cells WHERE fuente = 'supermercado' AND hoja = 5),
months AS (
  SELECT libro_id, fila - 5 AS month FROM cells c
  WHERE columna = 2 AND fila >= 5 AND fila - 4 = (
    SELECT count(*) FROM cells above
    WHERE above.libro_id = c.libro_id AND above.columna = 2 AND above.fila BETWEEN 5 AND c.fila)
),
blocks AS (
  SELECT libro_id, codigo, id_provincia, id_region, min(fila) AS label_fila
  FROM cells JOIN catalogo ON dominio = 'bloque' AND nombre = t
  WHERE columna = 0 GROUP BY ALL
)
SELECT b.libro_id, id_provincia, id_region, (DATE '2017-01-01' + to_months(month))::DATE AS fecha,
  max(dot) FILTER (columna = 3) AS total_facturacion,
  max(dot) FILTER (columna = 4) AS bebidas,
  max(dot) FILTER (columna = 5) AS almacen,
  max(dot) FILTER (columna = 6) AS panaderia,
  max(dot) FILTER (columna = 7) AS lacteos,
  max(dot) FILTER (columna = 8) AS carnes,
  max(dot) FILTER (columna = 9) AS verduleria_fruteria,
  max(dot) FILTER (columna = 10) AS alimentos_preparados_rostiseria,
  max(dot) FILTER (columna = 11) AS articulos_limpieza_perfumeria,
  max(dot) FILTER (columna = 12) AS indumentaria_calzado_textiles_hogar,
  max(dot) FILTER (columna = 13) AS electronica_hogar,
  max(dot) FILTER (columna = 14) AS otros
FROM blocks b
JOIN months USING (libro_id)
LEFT JOIN cells c ON c.libro_id = b.libro_id AND c.fila = label_fila + 1 + month
GROUP BY b.libro_id, codigo, id_provincia, id_region, month
