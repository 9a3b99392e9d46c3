WITH horizons AS (
  SELECT *, if(variable = 'Tipo de cambio', 'cambio', 'ipc') AS serie,
    row_number() OVER (PARTITION BY id_panel, variable, fecha_pronostico ORDER BY fila) AS place,
    max(fecha_pronostico) OVER (PARTITION BY id_panel, variable) AS latest
  FROM expectativas
  WHERE [variable, referencia] IN (['Precios minoristas', '% mensual'], ['Tipo de cambio', '$/USD'])
)
SELECT id_panel, serie, fecha_pronostico AS fecha, mediana AS valor, false AS adelanto
FROM horizons WHERE place = 1
UNION ALL
SELECT id_panel, serie, last_day(latest) + 1, mediana, true
FROM horizons WHERE place = 2 AND fecha_pronostico = latest
