WITH forecasts AS (
  SELECT *, date_trunc('month', TRY_CAST(periodo AS DATE))::DATE AS target
  FROM expectativas
  WHERE variable = 'Precios minoristas' AND referencia = '% mensual'
    AND regexp_full_match(periodo, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  QUALIFY fila = min(fila) OVER (PARTITION BY id_panel, fecha_pronostico, target)
)
SELECT id_panel, date_diff('month', fecha_pronostico, target)::INT AS horizonte,
  count(*) AS pronosticos, avg(mediana - mensual) AS sesgo,
  avg(abs(mediana - mensual)) AS error_absoluto
FROM forecasts
JOIN price_variations ON fecha = target AND id_region = 1 AND id_subdivision = 1 AND id_producto = 0
WHERE mediana - mensual IS NOT NULL
GROUP BY ALL
