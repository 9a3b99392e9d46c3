SELECT id_departamento, fecha, provincia, nombre_departamento AS departamento, poblacion
FROM census_estimates_load JOIN locality_dictionary_load USING (id_departamento)
WHERE provincia IS NOT NULL
