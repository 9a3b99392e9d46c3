SELECT fila, entrega, ambito, fecha, id_departamento, clae2, puestos, w_mean
FROM dp_empleo WHERE id_departamento IS NOT NULL AND clae2 IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY ambito, fecha, id_departamento, clae2
  ORDER BY entrega >= '2024-01-01' DESC, fila DESC
) = 1
