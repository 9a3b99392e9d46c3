WITH latest AS (
  SELECT * FROM industry_index_sheet_load
  QUALIFY fecha = max(fecha) OVER (PARTITION BY libro_id, medida)
),
branches AS (
  SELECT libro_id, max(fecha) FILTER (medida = 'var_interanual') AS fecha, rama,
    max(v) FILTER (medida = 'indice') AS indice,
    max(v) FILTER (medida = 'var_mensual') * 100 AS var_mensual,
    max(v) FILTER (medida = 'var_interanual') * 100 AS var_interanual,
    max(v) FILTER (medida = 'var_acumulada') AS var_acumulada,
    max(fecha) FILTER (medida = 'indice') AS fecha_indice,
    max(fecha) FILTER (medida = 'var_acumulada') AS fecha_acumulada
  FROM latest UNPIVOT INCLUDE NULLS (v FOR rama IN (COLUMNS(* EXCLUDE (libro_id, medida, fecha))))
  GROUP BY libro_id, rama HAVING count(*) = 4
)
SELECT libro_id, fecha, nombre || ' del ' || year(fecha) AS periodo, b.* EXCLUDE (libro_id, fecha)
FROM branches b JOIN month_names ON mes = month(fecha)
