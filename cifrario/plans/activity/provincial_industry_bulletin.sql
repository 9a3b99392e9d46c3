WITH latest AS (
  SELECT * FROM provincial_industry_sheet_load QUALIFY fila = max(fila) OVER (PARTITION BY libro_id)
),
branches AS (
  SELECT *, round(round(v * 100, 6)::DECIMAL(30, 6), 2) AS shown
  FROM latest UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS('^var_')))
)
SELECT libro_id, fecha, nombre || ' del ' || year(fecha) AS periodo, name[5:] AS rama,
  v * 100 AS var_interanual, if(shown > 0, '+', '') || shown || '%' AS etiqueta
FROM branches JOIN month_names ON mes = month(fecha)
