WITH parts AS (
  SELECT 'combustible' AS indicador, id_provincia, fecha, cantidad AS valor FROM coded_fuel_lines
  UNION ALL
  SELECT 'supermercados', id_provincia, s.fecha, total_facturacion / nullif(i.valor / 100, 0)
  FROM (SELECT DISTINCT * FROM supermercado_encuesta) s
  LEFT JOIN own_indices i ON i.id_subdivision = 1 AND i.id_region = s.id_region
    AND i.fecha = s.fecha
  UNION ALL
  SELECT 'empleo', id_provincia, fecha, cantidad_con_estacionalidad * 1000
  FROM (SELECT DISTINCT * FROM sipa_valores) WHERE id_tipo_registro = 1
),
totals AS (
  SELECT indicador, id_provincia, fecha, sum(valor) AS valor
  FROM parts WHERE id_provincia <> 1 AND fecha >= '2018-12-01' GROUP BY ALL
)
SELECT t.*, t.valor / nullif(y.valor, 0) - 1 AS var_interanual
FROM totals t
LEFT JOIN totals y ON y.indicador = t.indicador AND y.id_provincia = t.id_provincia
  AND y.fecha = t.fecha - INTERVAL 1 YEAR
