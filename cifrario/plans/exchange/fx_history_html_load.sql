WITH quotes AS (
  SELECT id_origen, try_strptime(texts[1], '%d/%m/%Y')::DATE AS fecha,
    CASE WHEN regexp_full_match(texts[2], '-?[0-9]+([.,][0-9]+)?')
      THEN replace(texts[2], ',', '.')::DOUBLE END AS valor, descarga_id
  FROM page_rows
  WHERE fuente = 'dolar_html' AND regexp_full_match(texts[1], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND fecha IS NOT NULL
  QUALIFY fila = min(fila) OVER (PARTITION BY descarga_id, fecha)
)
SELECT * FROM quotes q
WHERE NOT EXISTS (
  SELECT 1 FROM quotes earlier
  WHERE earlier.id_origen = q.id_origen AND earlier.descarga_id < q.descarga_id
    AND earlier.fecha >= q.fecha)
