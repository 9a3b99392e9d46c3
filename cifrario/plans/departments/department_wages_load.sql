SELECT fila, ambito, fecha, id_departamento, id_provincia, clae2,
  if(w_mean < 0, 0, w_mean) AS salario
FROM dp_empleo
