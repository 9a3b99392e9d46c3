SELECT fila, ambito, fecha, p.nombre AS provincia, l.nombre_departamento AS localidad,
  s.nombre AS sector, if(ambito = 'privado' AND puestos = -99, 0, puestos) AS puestos,
  if(w_mean < 0, 0, w_mean) AS salario
FROM dp_empleo
JOIN localidades l USING (id_departamento)
JOIN catalogo p ON p.dominio = 'provincia' AND p.codigo = l.id_provincia
JOIN catalogo s ON s.dominio = 'sector' AND s.codigo = TRY_CAST(clae2 AS INT)
WHERE regexp_full_match(clae2, '[0-9]+')
