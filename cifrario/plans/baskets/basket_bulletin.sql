WITH priced AS (
  SELECT *, (
    SELECT i.valor FROM own_indices i WHERE id_region = 5 AND id_subdivision = 1
    ORDER BY abs(i.fecha - b.fecha), i.fecha LIMIT 1) AS ipc
  FROM deflated_baskets b
),
inflation AS (
  SELECT *, (ipc / nullif(lag(ipc) OVER area, 0) - 1) * 100 AS monthly,
    (ipc / nullif(lag(ipc, 12) OVER area, 0) - 1) * 100 AS yearly
  FROM priced WINDOW area AS (PARTITION BY id_area ORDER BY fecha)
)
SELECT id_area, fecha, canasta, adulto, adulto * 3.09 AS familia,
  lag(adulto) OVER w * 3.09 AS familia_anterior,
  (adulto / nullif(lag(adulto) OVER w, 0) - 1) * 100 AS var_mensual,
  (adulto / nullif(lag(adulto, 12) OVER w, 0) - 1) * 100 AS var_interanual,
  if(yearly IS NULL, NULL, monthly) AS inflacion_mensual,
  if(monthly IS NULL, NULL, yearly) AS inflacion_interanual,
  nombre || ' del ' || year(fecha) AS periodo,
  CASE var_mensual < 0 WHEN true THEN 'disminuyó' WHEN false THEN 'aumentó' END AS sentido_mensual,
  CASE var_interanual < 0 WHEN true THEN 'disminuyó' WHEN false THEN 'aumentó' END
    AS sentido_interanual
FROM (FROM inflation UNPIVOT INCLUDE NULLS (adulto FOR canasta IN (cba_nea, cbt_nea)))
JOIN month_names ON mes = month(fecha)
WINDOW w AS (PARTITION BY id_area, canasta ORDER BY fecha)
QUALIFY fecha = max(fecha) OVER (PARTITION BY id_area)
