WITH latest AS (
  SELECT *, list_transform(
    list_transform([var_mensual, var_interanual, var_acumulada],
      lambda v: round(round(v, 6)::DECIMAL(30, 6), 2)),
    lambda shown: if(shown > 0, '+', '') || shown || '%') AS labels
  FROM minimum_wage_csv_load QUALIFY posicion = max(posicion) OVER (PARTITION BY id_origen)
)
SELECT id_origen, fecha, nombre || ' del ' || year(fecha) AS periodo, mensual,
  var_mensual, var_interanual, var_acumulada,
  labels[1] AS etiqueta_mensual, labels[2] AS etiqueta_interanual, labels[3] AS etiqueta_acumulada
FROM latest JOIN month_names ON mes = month(fecha)
