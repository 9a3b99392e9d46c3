SELECT id_departamento, year(fecha)::INT AS anio, poblacion, media, desvio,
  (poblacion - media) / nullif(desvio, 0) AS z
FROM census_estimates_load
JOIN (
  SELECT id_departamento, avg(poblacion) AS media,
    stddev_samp(poblacion ORDER BY fecha) AS desvio
  FROM census_estimates_load GROUP BY ALL
) USING (id_departamento)
