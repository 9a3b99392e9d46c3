WITH latest AS (
  SELECT * FROM price_variations WHERE id_producto = 0
  QUALIFY fecha = max(fecha) OVER (PARTITION BY id_region)
),
categories AS (
  SELECT l.*, nombre
  FROM latest l JOIN catalogo ON dominio = 'categoria' AND codigo = l.id_categoria
  QUALIFY id_subdivision = min(id_subdivision) OVER (PARTITION BY l.id_region, l.id_categoria)
),
ranked AS (
  SELECT *,
    row_number() OVER (w ORDER BY mensual DESC NULLS LAST, id_categoria) AS by_month,
    row_number() OVER (w ORDER BY interanual DESC NULLS LAST, id_categoria) AS by_year,
    row_number() OVER (w ORDER BY acumulada DESC NULLS LAST, id_categoria) AS by_december
  FROM categories
  WINDOW w AS (PARTITION BY id_region)
)
SELECT m.id_region, m.by_month::INT AS puesto, m.fecha,
  m.nombre AS nombre_mensual, m.mensual AS var_mensual,
  y.nombre AS nombre_interanual, y.interanual AS var_interanual,
  d.nombre AS nombre_acumulada, d.acumulada AS var_acumulada
FROM ranked m
JOIN ranked y ON y.id_region = m.id_region AND y.by_year = m.by_month
JOIN ranked d ON d.id_region = m.id_region AND d.by_december = m.by_month
