WITH cells AS (SELECT * FROM sheet_cells WHERE fuente = 'sipa' AND hoja IN (3, 4, 13, 14)),
headers AS (
  SELECT libro_id, hoja, codigo, min(columna) AS columna
  FROM cells
  JOIN catalogo ON lower(regexp_replace(t, '[ \t\r\n]+', ' ', 'g'))
    = lower(trim(regexp_replace(nombre, '[ \t\r\n]+', ' ', 'g')))
  WHERE fila = 1
    AND if(hoja > 10, dominio = 'provincia', dominio = 'registro' AND codigo BETWEEN 2 AND 8)
  GROUP BY ALL
),
months AS (
  SELECT libro_id, hoja,
    unnest(generate_series(2, max(fila) - MAP {13: 5, 14: 6, 3: 6, 4: 8}[hoja]))::INT AS fila
  FROM cells GROUP BY libro_id, hoja
),
figures AS (
  SELECT libro_id, hoja, codigo, fila, comma
  FROM headers
  JOIN months USING (libro_id, hoja)
  LEFT JOIN cells USING (libro_id, hoja, fila, columna)
)
SELECT libro_id,
  (if(u.hoja = 13, DATE '2009-01-01', DATE '2012-01-01') + to_months(fila - 2))::DATE AS fecha,
  if(u.hoja = 13, codigo, 1) AS id_provincia, if(u.hoja = 13, 1, codigo) AS id_tipo_registro,
  u.comma AS cantidad_con_estacionalidad, a.comma AS cantidad_sin_estacionalidad
FROM figures u JOIN figures a USING (libro_id, codigo, fila)
WHERE a.hoja = u.hoja + 1
