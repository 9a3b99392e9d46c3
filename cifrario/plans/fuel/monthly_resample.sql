WITH lines AS (
  SELECT * FROM coded_fuel_lines
  WHERE empresa IS NOT NULL AND unidad IS NOT NULL AND year(fecha) BETWEEN 1900 AND 2100
),
months AS (
  SELECT empresa, unidad,
    unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 MONTH))::DATE AS fecha
  FROM lines GROUP BY empresa, unidad
)
SELECT empresa, unidad, last_day(fecha) AS fecha, count(fila) AS lineas,
  coalesce(sum(cantidad), 0) AS cantidad
FROM months LEFT JOIN lines USING (empresa, unidad, fecha)
GROUP BY ALL
