-- Each non-blank cell once, with its trimmed text `t` read under every text form.
SELECT *,
  CASE WHEN regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(t AS DOUBLE) END AS dot,
  CASE WHEN regexp_full_match(t, '-?[0-9]+([.,][0-9]+)?')
    THEN TRY_CAST(replace(t, ',', '.') AS DOUBLE) END AS comma,
  CASE WHEN regexp_full_match(t, '-?[0-9]+([.,][0-9]+)?%?')
    THEN TRY_CAST(replace(rtrim(t, '%'), ',', '.') AS DOUBLE) / 100 END AS fraction,
  CASE WHEN regexp_full_match(t, '[0-9]{1,4}') THEN TRY_CAST(t AS INT) END AS small,
  CASE
    WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
      THEN TRY_CAST(left(t, 10) AS DATE)
    WHEN regexp_full_match(t, '[0-9]{5}') THEN DATE '1899-12-30' + TRY_CAST(t AS INT)
  END AS sheet_date,
  CASE WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    THEN try_strptime(t, '%d/%m/%Y')::DATE END AS slash_date
FROM (
  SELECT DISTINCT libro_id, fuente, hoja, fila, columna, trim(valor, E' \t\r\n') AS t FROM celdas
)
WHERE t <> ''
