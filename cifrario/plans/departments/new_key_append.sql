SELECT fila, ambito, fecha, id_departamento, clae2, puestos, w_mean
FROM dp_empleo
WINDOW w AS (PARTITION BY ambito, fecha, id_departamento, clae2)
QUALIFY min(entrega) OVER w >= '2024-01-01' AND fila = min(fila) OVER w
