SELECT year(fecha)::INT AS anio,
  year(fecha) = (
    SELECT max(anio) FROM descargas WHERE fuente = 'patentamientos' AND anio BETWEEN 1 AND 9999
  ) AS reescrito,
  count(DISTINCT id_origen) AS clases, count(*) AS filas, sum(cantidad::DOUBLE) AS cantidad
FROM vehicle_registrations_year_refresh GROUP BY ALL
