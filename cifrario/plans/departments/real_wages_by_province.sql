WITH wages AS (
  SELECT ambito, id_provincia, fecha, sum(puestos)::BIGINT AS puestos,
    sum(puestos::BIGINT * w_mean) / sum(puestos) AS salario
  FROM current_panel WHERE puestos > 0 AND w_mean > 0 GROUP BY ALL
),
constant_prices AS (
  SELECT w.*, salario / nullif(i.valor / 100, 0) AS salario_real
  FROM wages w
  JOIN catalogo p ON p.dominio = 'provincia' AND p.codigo = w.id_provincia
  LEFT JOIN own_indices i ON i.id_subdivision = 1 AND i.id_region = p.id_region
    AND i.fecha = w.fecha
)
SELECT w.*, (w.salario_real / y.salario_real - 1) * 100 AS var_real_interanual
FROM constant_prices w
LEFT JOIN constant_prices y ON y.ambito = w.ambito AND y.id_provincia = w.id_provincia
  AND y.fecha = w.fecha - INTERVAL 1 YEAR
