SELECT id_origen, id_provincia, fecha, coalesce(cantidad, 0) AS cantidad
FROM registration_cells
QUALIFY descarga_id = max(descarga_id) OVER (PARTITION BY id_origen, anio)
