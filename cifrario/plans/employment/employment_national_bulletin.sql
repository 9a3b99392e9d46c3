SELECT id_rama, fecha, nombre || ' del ' || year(fecha) AS periodo,
  round(empleo_total * 1000)::BIGINT AS puestos,
  puestos - lag(puestos) OVER w AS dif_mensual, puestos - lag(puestos, 12) OVER w AS dif_interanual,
  vmensual_total AS var_mensual, vinter_total AS var_interanual, COLUMNS('^p_')
FROM employment_national_shares
JOIN month_names ON mes = month(fecha)
WINDOW w AS (PARTITION BY id_rama ORDER BY fecha)
QUALIFY fecha = max(fecha) OVER (PARTITION BY id_rama)
