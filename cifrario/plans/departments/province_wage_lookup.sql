SELECT fila, fecha, nombre_departamento AS localidad, clae2, if(w_mean < 0, 0, w_mean) AS salario
FROM dp_empleo JOIN localidades l USING (id_departamento)
WHERE ambito = 'privado' AND year(fecha) = 2023 AND l.id_provincia = 18
ORDER BY fila LIMIT 3000
