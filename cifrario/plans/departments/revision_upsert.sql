WITH sides AS (
  SELECT *, entrega >= '2024-01-01' AS incoming FROM dp_empleo
  WHERE id_departamento IS NOT NULL AND clae2 IS NOT NULL
  QUALIFY fila = max(fila) OVER (PARTITION BY ambito, fecha, id_departamento, clae2, incoming)
)
SELECT ambito, fecha, id_departamento, clae2,
  last(puestos ORDER BY incoming) AS puestos, last(w_mean ORDER BY incoming) AS w_mean,
  CASE
    WHEN bool_and(incoming) THEN 'insertada'
    WHEN count(*) = 1 THEN 'conservada'
    WHEN count(DISTINCT [puestos, w_mean]) = 1 THEN 'igual'
    ELSE 'actualizada'
  END AS accion
FROM sides GROUP BY ambito, fecha, id_departamento, clae2
