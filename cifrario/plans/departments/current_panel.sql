-- The row that arrived last for each complete key.
SELECT * FROM dp_empleo
WHERE id_departamento IS NOT NULL AND clae2 IS NOT NULL
QUALIFY fila = max(fila) OVER (PARTITION BY ambito, fecha, id_departamento, clae2)
