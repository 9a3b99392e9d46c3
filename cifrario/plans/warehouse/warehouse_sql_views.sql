WITH shown AS (
  SELECT 'censo' AS vista, provincia AS zona, fecha, poblacion::DOUBLE AS measure
  FROM census_labelled_view
  UNION ALL
  SELECT 'sipa', provincia, fecha, cantidad_con_estacionalidad FROM employment_labelled_view
  UNION ALL
  SELECT 'ipc_valores', region, fecha, valor FROM price_labelled_view
  UNION ALL
  SELECT unnest(['puestos_', 'salario_']) || ambito, provincia, fecha, unnest([puestos, salario])
  FROM department_labelled_views WHERE ambito IN ('privado', 'total')
)
SELECT carga, vista, zona, year(fecha)::INT AS anio, count(*) AS filas, avg(measure) AS promedio
FROM (SELECT *, unnest(if(fecha < '2023-07-01', [1, 2], [2])) AS carga FROM shown) GROUP BY ALL
