WITH items AS (
  SELECT * FROM (SELECT * EXCLUDE (total_facturacion) FROM supermarket_deflation)
  UNPIVOT INCLUDE NULLS (
    valor FOR rubro IN (COLUMNS(* EXCLUDE (id_cadena, id_provincia, id_region, fecha))))
)
SELECT id_cadena, id_provincia, id_region, a.rubro AS rubro_a, b.rubro AS rubro_b,
  count(a.valor + b.valor) AS meses,
  CASE WHEN count(DISTINCT a.valor) FILTER (b.valor IS NOT NULL) > 1
    AND count(DISTINCT b.valor) FILTER (a.valor IS NOT NULL) > 1
    THEN corr(a.valor, b.valor) END AS correlacion
FROM items a
JOIN items b USING (id_cadena, id_provincia, id_region, fecha)
WHERE a.rubro < b.rubro
GROUP BY ALL
