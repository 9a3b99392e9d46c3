-- Each non-blank line after a delimited file's header, with its trimmed fields.
SELECT *,
  list_transform(
    string_split(line, CASE fuente WHEN 'salario_minimo' THEN ',' ELSE ';' END),
    lambda field: trim(field, E' \t\r\n')) AS fields
FROM (
  SELECT descarga_id, fuente, id_origen, generate_subscripts(lines, 1) AS line_number,
    trim(unnest(lines), E' \t\r\n') AS line
  FROM (SELECT *, string_split(contenido, chr(10)) AS lines FROM descargas)
  WHERE fuente IN ('dolar_csv', 'indice_salarios', 'salario_minimo')
)
WHERE line_number > 1 AND line <> ''
