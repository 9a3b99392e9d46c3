WITH jobs AS (
  SELECT ambito, id_departamento, clae2, fecha, if(puestos >= 0, puestos, NULL) AS puestos,
    (ambito, id_departamento, clae2) AS s
  FROM current_panel
)
SELECT j.* EXCLUDE (s),
  j.puestos::BIGINT - m.puestos AS dif_mensual,
  j.puestos::BIGINT - y.puestos AS dif_interanual,
  j.puestos::BIGINT - d.puestos AS dif_acumulada,
  (j.puestos / nullif(m.puestos, 0) - 1) * 100 AS var_mensual,
  (j.puestos / nullif(y.puestos, 0) - 1) * 100 AS var_interanual,
  (j.puestos / nullif(d.puestos, 0) - 1) * 100 AS var_acumulada,
  (j.puestos / nullif(lag(j.puestos, 12) OVER (PARTITION BY j.s ORDER BY j.fecha), 0) - 1) * 100
    AS var_12_filas
FROM jobs j
LEFT JOIN jobs m ON m.s = j.s AND m.fecha = j.fecha - INTERVAL 1 MONTH
LEFT JOIN jobs y ON y.s = j.s AND y.fecha = j.fecha - INTERVAL 1 YEAR
LEFT JOIN jobs d ON d.s = j.s AND d.fecha = make_date(year(j.fecha) - 1, 12, 1)
