SELECT id_departamento, id_provincia, make_date(unnest(anios), 1, 1) AS fecha,
  poblacion[generate_subscripts(anios, 1)] AS poblacion
FROM localidades
