WITH pay AS (SELECT DISTINCT id_area, fecha, valor FROM series_mensuales WHERE indicador = 'ripte')
SELECT p.id_area, p.fecha,
  row_number() OVER (PARTITION BY p.id_area ORDER BY p.fecha DESC)::INT AS orden,
  p.valor, format('{:,}', trunc(p.valor)::BIGINT) AS valor_texto,
  (p.valor / nullif(lag(p.valor) OVER (PARTITION BY p.id_area ORDER BY p.fecha), 0) - 1) * 100
    AS var_mensual,
  (p.valor / nullif(y.valor, 0) - 1) * 100 AS var_interanual,
  (p.valor / nullif(d.valor, 0) - 1) * 100 AS var_acumulada
FROM pay p
LEFT JOIN pay y ON y.id_area = p.id_area AND y.fecha = p.fecha - INTERVAL 1 YEAR
LEFT JOIN pay d ON d.id_area = p.id_area AND d.fecha = make_date(year(p.fecha) - 1, 12, 1)
QUALIFY orden <= 13
