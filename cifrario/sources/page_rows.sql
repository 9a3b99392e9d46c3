-- Each row of a downloaded page's table, with the markup and the text of its cells.
SELECT * EXCLUDE (markup), cells AS markup,
  list_transform(cells, lambda cell: trim(regexp_replace(
    replace(replace(regexp_replace(cell, '<[^>]*>', '', 'g'), '&nbsp;', ' '), '&amp;', '&'),
    '[ \t\r\n]+', ' ', 'g'), ' ')) AS texts
FROM (
  SELECT *, regexp_extract_all(markup, '(?is)<t[hd](\s[^>]*)?>.*?</t[hd]\s*>') AS cells
  FROM (
    SELECT descarga_id, fuente, id_origen, anio, len(found) AS table_rows,
      (generate_subscripts(found, 1) - 1)::INT AS fila, unnest(found) AS markup
    FROM (
      SELECT *, regexp_extract_all(contenido, '(?is)<tr(\s[^>]*)?>.*?</tr\s*>') AS found
      FROM descargas
    )
  )
)
