WITH lines AS (
  SELECT descarga_id, generate_subscripts(found, 1) AS n, unnest(found) AS line
  FROM (SELECT *, regexp_split_to_array(contenido, '\r?\n') AS found FROM descargas)
  WHERE fuente = 'presupuesto'
),
parsed AS (
  SELECT *, if(n = 5, '', line) AS searched,
    (SELECT max(mes) FROM month_names WHERE contains(line, upper(nombre))) AS named_month,
    [TRY_CAST(replace(regexp_extract(
      regexp_replace(regexp_extract_all(line, '[^ \t\r\n]+')[-2], '[$.]', '', 'g'),
      '^-?[0-9]+(,[0-9]+)?$'), ',', '.') AS DOUBLE)] AS spent
  FROM lines
)
SELECT descarga_id, ruta, anio,
  last(named_month ORDER BY n) FILTER (searched LIKE 'Ministerio%') AS mes,
  max(TRY_CAST(regexp_extract(line, '^[^0-9]*([0-9]{1,9})([^0-9]|$)', 1) AS INT)) FILTER (n = 5)
    AS jurisdiccion,
  coalesce(arg_max(spent, n) FILTER (searched LIKE '100 %'), [0])[1] AS gastos_en_personal,
  coalesce(arg_max(spent, n) FILTER (searched LIKE '200 %'), [0])[1] AS bienes_de_consumo,
  coalesce(arg_max(spent, n) FILTER (searched LIKE '300 %'), [0])[1] AS servicios_no_personales,
  coalesce(arg_max(spent, n) FILTER (searched LIKE '400 %'), [0])[1] AS bienes_de_uso
FROM descargas LEFT JOIN parsed USING (descarga_id)
WHERE fuente = 'presupuesto'
GROUP BY descarga_id, ruta, anio
