WITH recent AS (
  SELECT id_area, indicador, fecha, if(indicador IN ('oficial', 'blue'), compra, valor) AS precio,
    last_value(precio IGNORE NULLS) OVER (PARTITION BY id_area, indicador ORDER BY fecha) AS known
  FROM fx_daily_upsert WHERE fecha >= (SELECT max(fecha) - 30 FROM fx_daily_upsert)
),
varied AS (
  SELECT * EXCLUDE (known), (known / nullif(lag(known) OVER w, 0) - 1) * 100 AS variacion,
    round(round(variacion, 6)::DECIMAL(30, 6), 2) AS shown
  FROM recent
  WINDOW w AS (PARTITION BY id_area, indicador ORDER BY fecha)
)
SELECT * EXCLUDE (shown), if(shown > 0, '+', '') || shown || '%' AS etiqueta FROM varied
