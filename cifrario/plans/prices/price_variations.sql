-- Every stored price with its three calendar variations, unrounded.
WITH prices AS (SELECT DISTINCT *, (id_region, id_subdivision, id_producto) AS s FROM ipc_valores)
SELECT p.* EXCLUDE (s),
  (p.valor / nullif(m.valor, 0) - 1) * 100 AS mensual,
  (p.valor / nullif(y.valor, 0) - 1) * 100 AS interanual,
  (p.valor / nullif(d.valor, 0) - 1) * 100 AS acumulada
FROM prices p
LEFT JOIN prices m ON m.s = p.s AND m.fecha = p.fecha - INTERVAL 1 MONTH
LEFT JOIN prices y ON y.s = p.s AND y.fecha = p.fecha - INTERVAL 1 YEAR
LEFT JOIN prices d ON d.s = p.s AND d.fecha = make_date(year(p.fecha) - 1, 12, 1)
