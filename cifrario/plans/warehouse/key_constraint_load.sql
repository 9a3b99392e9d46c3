WITH codes AS (
  SELECT 'ipc_valores' AS tabla, fecha, id_region::VARCHAR AS one, id_categoria::VARCHAR AS other,
    id_region IN (SELECT codigo FROM catalogo WHERE dominio = 'region') AS one_known,
    id_categoria IN (SELECT codigo FROM catalogo WHERE dominio = 'categoria') AS other_known
  FROM ipc_valores
  UNION ALL
  SELECT 'sipa_valores', fecha, id_provincia, id_tipo_registro,
    id_provincia IN (SELECT codigo FROM catalogo WHERE dominio = 'provincia'),
    id_tipo_registro IN (SELECT codigo FROM catalogo WHERE dominio = 'registro')
  FROM sipa_valores
  UNION ALL
  SELECT 'dp_empleo', fecha, clae2, id_departamento,
    regexp_full_match(clae2, '[0-9]+')
      AND TRY_CAST(clae2 AS INT) IN (SELECT codigo FROM catalogo WHERE dominio = 'sector'),
    id_departamento IN (SELECT id_departamento FROM localidades)
  FROM dp_empleo
),
judged AS (
  SELECT tabla, fecha, [one IS NULL, other IS NULL] AS is_null,
    [one IS NOT NULL AND one_known IS NOT TRUE,
      other IS NOT NULL AND other_known IS NOT TRUE] AS bad
  FROM codes
),
lines AS (
  SELECT *, unnest([1, 2]) AS carga
  FROM (VALUES ('ipc_valores', 'id_region', 1), ('ipc_valores', 'id_categoria', 2),
    ('sipa_valores', 'id_provincia', 1), ('sipa_valores', 'id_tipo_registro', 2),
    ('dp_empleo', 'clae2', 1), ('dp_empleo', 'id_departamento', 2)) AS coded(tabla, columna, place)
),
counted AS (
  SELECT l.tabla, carga, columna, count(*) FILTER (is_null[place]) AS nulos,
    count(*) FILTER (bad[place]) AS desconocidos, count(j.tabla) AS filas,
    count(*) FILTER (bad[1] OR bad[2]) AS infractoras
  FROM lines l LEFT JOIN judged j ON j.tabla = l.tabla AND (carga = 2 OR fecha < '2024-01-01')
  GROUP BY ALL
)
SELECT *, carga = 1 OR infractoras = 0 AS aceptada,
  if(infractoras = 0, filas,
    first(filas - infractoras) OVER (PARTITION BY tabla, columna ORDER BY carga)) AS guardadas
FROM counted
