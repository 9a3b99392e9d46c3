WITH costs AS (
  SELECT b.indicador AS referente, b.fecha, avg(b.valor / nullif(p.valor, 0) - 1) AS suba
  FROM (SELECT DISTINCT * FROM series_mensuales) b
  JOIN (SELECT DISTINCT * FROM series_mensuales) p
    ON p.id_area = b.id_area AND p.indicador = b.indicador AND p.fecha = b.fecha - INTERVAL 1 MONTH
  WHERE b.indicador IN ('cba_nea', 'cbt_nea')
  GROUP BY ALL
  UNION ALL
  SELECT 'ipc_nea', fecha, mensual / 100 FROM price_variations
  WHERE id_region = 5 AND id_subdivision = 1 AND id_producto = 0
),
turnover AS (SELECT DISTINCT * FROM supermercado_encuesta WHERE id_region = 5),
growth AS (
  SELECT t.id_cadena, t.id_provincia, t.fecha,
    t.total_facturacion / nullif(p.total_facturacion, 0) - 1 AS crecimiento
  FROM turnover t
  JOIN turnover p ON p.id_cadena = t.id_cadena AND p.id_provincia = t.id_provincia
    AND p.fecha = t.fecha - INTERVAL 1 MONTH
)
SELECT id_cadena, id_provincia, referente, count(*) AS meses,
  CASE WHEN stddev_pop(suba) > 1e-9 * (1 + abs(avg(suba)))
    AND stddev_pop(crecimiento) > 1e-9 * (1 + abs(avg(crecimiento)))
    THEN corr(crecimiento, suba) END AS correlacion,
  CASE WHEN stddev_pop(suba) > 1e-9 * (1 + abs(avg(suba)))
    THEN regr_slope(crecimiento, suba) END AS pendiente
FROM growth JOIN costs USING (fecha)
WHERE crecimiento IS NOT NULL AND suba IS NOT NULL
GROUP BY ALL
