-- The twelve monthly counts of every row of the vehicle registry's pages.
SELECT descarga_id, fuente, id_origen, anio, table_rows, fila, texts[1] AS label,
  make_date(anio, mes, 1) AS fecha,
  TRY_CAST(regexp_extract(replace(texts[mes + 1], '.', ''), '^[0-9]{1,18}$') AS BIGINT) AS cantidad
FROM (SELECT *, unnest(generate_series(1, 12)) AS mes FROM page_rows WHERE anio IS NOT NULL)
