WITH zeroed AS (
  SELECT * REPLACE (coalesce(puestos, 0) AS puestos, coalesce(w_mean, 0) AS w_mean)
  FROM dp_empleo WHERE id_departamento IS NOT NULL AND clae2 IS NOT NULL
),
earlier AS (
  SELECT ambito, fecha, id_departamento, clae2,
    arg_max(puestos, fila) AS puestos, arg_max(w_mean, fila) AS w_mean
  FROM zeroed WHERE entrega < '2024-01-01' GROUP BY ALL
),
later AS (
  SELECT ambito, fecha, id_departamento, clae2,
    arg_max(puestos, fila) AS puestos, arg_max(w_mean, fila) AS w_mean
  FROM zeroed GROUP BY ALL
)
SELECT 'anterior' AS lado, * FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT 'nueva', * FROM (FROM later EXCEPT FROM earlier)
