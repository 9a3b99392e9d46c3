WITH sums AS (
  SELECT id_region, id_categoria, fecha, sum(valor) AS valor
  FROM (SELECT DISTINCT * FROM ipc_valores) GROUP BY ALL
),
months AS (
  SELECT id_region, id_categoria, fecha, coalesce(valor, 0) AS valor, nullif(valor, 0) AS known
  FROM (
    SELECT id_region, id_categoria,
      unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 MONTH))::DATE AS fecha
    FROM sums GROUP BY id_region, id_categoria
  )
  LEFT JOIN sums USING (id_region, id_categoria, fecha)
),
varied AS (
  SELECT *, list_transform(
    [lag(known) OVER w, lag(known, 12) OVER w, lag(known, month(fecha)) OVER w],
    lambda base: floor(round((known / base - 1) * 100, 6)::DECIMAL(30, 6) * 10)::DOUBLE / 10) AS v
  FROM months
  WINDOW w AS (PARTITION BY id_region, id_categoria ORDER BY fecha)
)
SELECT id_region, id_categoria, last_day(fecha) AS fecha, valor,
  v[1] AS var_mensual, v[2] AS var_interanual, v[3] AS var_acumulada
FROM varied
