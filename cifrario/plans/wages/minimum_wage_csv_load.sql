WITH wages AS (
  SELECT id_origen, posicion, fecha, numbers[2] AS mensual, numbers[3] AS diario,
    numbers[4] AS hora, descarga_id
  FROM accumulated_lines WHERE fuente = 'salario_minimo'
),
bases AS (
  SELECT id_origen, year(fecha) AS anio, month(fecha) AS mes,
    first(mensual ORDER BY posicion) AS base
  FROM wages GROUP BY ALL
)
SELECT w.*, (w.mensual / nullif(p.mensual, 0) - 1) * 100 AS var_mensual,
  (w.mensual / nullif(y.base, 0) - 1) * 100 AS var_interanual,
  (w.mensual / nullif(d.base, 0) - 1) * 100 AS var_acumulada
FROM wages w
LEFT JOIN wages p ON p.id_origen = w.id_origen AND p.posicion = w.posicion - 1
LEFT JOIN bases y ON y.id_origen = w.id_origen AND y.anio = year(w.fecha) - 1
  AND y.mes = month(w.fecha)
LEFT JOIN bases d ON d.id_origen = w.id_origen AND d.anio = year(w.fecha) - 1 AND d.mes = 12
