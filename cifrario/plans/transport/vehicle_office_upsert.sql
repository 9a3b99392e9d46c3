SELECT id_origen, split_part(label, ' ', 1)::INT AS codigo, fecha,
  label[position(' - ' IN label) + 3:] AS registro, cantidad, descarga_id
FROM page_months WHERE fuente = 'registros' AND regexp_full_match(label, '[0-9]{1,9} - .+')
QUALIFY row_number()
  OVER (PARTITION BY id_origen, codigo, fecha ORDER BY descarga_id DESC, fila DESC) = 1
