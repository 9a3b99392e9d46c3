SELECT fila, ambito, fecha, id_departamento, id_provincia, clae2,
  if(ambito = 'privado' AND puestos = -99, 0, puestos) AS puestos,
  row_number() OVER (PARTITION BY ambito ORDER BY fila) > stored AS nueva
FROM dp_empleo
JOIN (
  SELECT ambito, count(*) FILTER (entrega < '2024-01-01') AS stored FROM dp_empleo GROUP BY ambito
) USING (ambito)
