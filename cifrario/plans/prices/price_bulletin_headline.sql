SELECT id_region, id_subdivision, id_producto, fecha, nombre || ' del ' || year(fecha) AS periodo,
  valor,
  trunc(round(mensual, 6)::DECIMAL(30, 6) * 10)::DOUBLE / 10 AS var_mensual,
  trunc(round(interanual, 6)::DECIMAL(30, 6) * 10)::DOUBLE / 10 AS var_interanual,
  trunc(round(acumulada, 6)::DECIMAL(30, 6) * 10)::DOUBLE / 10 AS var_acumulada
FROM price_variations
JOIN month_names ON mes = month(fecha)
QUALIFY fecha = max(fecha) OVER (PARTITION BY id_region, id_subdivision, id_producto)
