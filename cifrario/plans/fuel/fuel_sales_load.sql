SELECT fila, fecha, producto, id_provincia,
  if(id_provincia IS NULL, provincia, NULL) AS provincia_sin_codigo, cantidad
FROM coded_fuel_lines
WHERE fecha IS NOT NULL AND coalesce(provincia, '') NOT IN ('S/D', 'no aplica', 'Provincia')
