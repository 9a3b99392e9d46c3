SELECT j.id_departamento, j.fecha, p.id_provincia, j.puestos, p.poblacion,
  j.puestos * 1000 / nullif(p.poblacion, 0) AS puestos_cada_mil
FROM (
  SELECT id_departamento, fecha, sum(if(puestos > 0, puestos, 0))::BIGINT AS puestos
  FROM current_panel WHERE ambito = 'total' GROUP BY ALL
) j
JOIN census_estimates_load p
  ON p.id_departamento = j.id_departamento AND year(p.fecha) = year(j.fecha)
