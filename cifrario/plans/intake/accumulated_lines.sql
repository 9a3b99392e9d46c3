-- Each position of an origin's table, from the first file that has that many valid lines.
WITH valid AS (
  SELECT *,
    CASE
      WHEN fuente = 'salario_minimo' THEN
        TRY_CAST(regexp_extract(fields[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE)
      ELSE try_strptime(regexp_extract(fields[1], '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'), '%d/%m/%Y')
    END::DATE AS fecha,
    list_transform(fields, lambda field: CASE WHEN regexp_full_match(field, '-?[0-9]+([.,][0-9]+)?')
      THEN replace(field, ',', '.')::DOUBLE END) AS numbers,
    row_number() OVER (PARTITION BY descarga_id ORDER BY line_number)::INT AS posicion
  FROM file_lines
  WHERE fecha IS NOT NULL AND len(fields) = if(fuente = 'indice_salarios', 6, 4)
)
SELECT * FROM valid QUALIFY descarga_id = min(descarga_id) OVER (PARTITION BY id_origen, posicion)
