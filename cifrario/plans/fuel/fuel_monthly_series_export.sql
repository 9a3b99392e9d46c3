SELECT id_provincia, list(fecha ORDER BY fecha) AS meses, list(total ORDER BY fecha) AS cantidades
FROM (
  SELECT id_provincia, fecha, coalesce(sum(cantidad), 0) AS total
  FROM coded_fuel_lines WHERE id_provincia IS NOT NULL AND fecha >= '2018-12-01' GROUP BY ALL
)
GROUP BY id_provincia
