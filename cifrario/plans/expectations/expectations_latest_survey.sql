SELECT id_panel, variable,
  row_number() OVER (PARTITION BY id_panel, variable, fecha_pronostico ORDER BY fila)::INT AS id,
  CASE
    WHEN regexp_full_match(periodo, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(periodo AS DATE)
    WHEN regexp_full_match(periodo, '[0-9]{4}') THEN TRY_CAST(periodo || '-01-30' AS DATE)
    WHEN periodo = '12 meses' THEN last_day(fecha_pronostico + INTERVAL 1 YEAR)
  END AS fecha,
  periodo AS fecha_resguardo, mediana
FROM expectativas WHERE variable IN ('Precios minoristas', 'Tipo de cambio')
QUALIFY fecha_pronostico = max(fecha_pronostico) OVER (PARTITION BY id_panel, variable)
