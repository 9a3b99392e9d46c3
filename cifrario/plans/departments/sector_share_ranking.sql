SELECT ambito, fecha, clae2, id_departamento, puestos,
  puestos * 100::DOUBLE / sum(puestos) OVER sector AS parte_del_sector,
  puestos * 100::DOUBLE / sum(puestos) OVER department AS parte_del_departamento,
  row_number() OVER (sector ORDER BY puestos DESC, id_departamento) AS rango
FROM current_panel WHERE puestos > 0
WINDOW sector AS (PARTITION BY ambito, fecha, clae2),
  department AS (PARTITION BY ambito, fecha, id_departamento)
