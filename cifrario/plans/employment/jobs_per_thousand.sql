SELECT id_rama, s.id_provincia, s.fecha, poblacion,
  sum(cantidad_sin_estacionalidad) * 1000 / nullif(poblacion, 0) * 1000 AS puestos_cada_mil
FROM (SELECT DISTINCT * FROM sipa_valores) s
JOIN census_estimates_load p ON p.id_departamento = p.id_provincia
  AND p.id_provincia = s.id_provincia AND p.fecha = s.fecha
WHERE year(s.fecha) BETWEEN 2010 AND 2024
GROUP BY id_rama, s.id_provincia, s.fecha, poblacion
