-- Private jobs of the four north-eastern provinces and their sum (0), on every branch date.
WITH stored AS (
  SELECT DISTINCT id_rama, fecha, id_provincia, cantidad_con_estacionalidad * 1000 AS puestos
  FROM sipa_valores WHERE id_tipo_registro = 1 AND id_provincia IN (18, 22, 34, 54)
),
provinces AS (
  SELECT *
  FROM (SELECT DISTINCT id_rama, fecha, unnest([18, 22, 34, 54]) AS id_provincia FROM stored)
  LEFT JOIN stored USING (id_rama, fecha, id_provincia)
)
SELECT * FROM provinces
UNION ALL
SELECT id_rama, fecha, 0, if(count(puestos) = 4, sum(puestos ORDER BY id_provincia), NULL)
FROM provinces GROUP BY id_rama, fecha
