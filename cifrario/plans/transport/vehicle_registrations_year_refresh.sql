WITH resizing AS (
  SELECT id_origen, anio, descarga_id FROM registration_cells WHERE cantidad > 0
  GROUP BY id_origen, anio, descarga_id
  QUALIFY count(*) <> lag(count(*), 1, 0) OVER (PARTITION BY id_origen, anio ORDER BY descarga_id)
)
SELECT id_origen, id_provincia, fecha, cantidad, descarga_id
FROM registration_cells
WHERE cantidad > 0
  AND descarga_id IN (SELECT max(descarga_id) FROM resizing GROUP BY id_origen, anio)
