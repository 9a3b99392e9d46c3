SELECT id_area, indicador, leido::DATE AS fecha, compra, venta, valor, lectura_id
FROM reading_amounts WHERE indicador IN ('oficial', 'blue', 'mep', 'ccl')
QUALIFY row_number()
  OVER (PARTITION BY id_area, indicador, fecha ORDER BY leido DESC, lectura_id DESC) = 1
