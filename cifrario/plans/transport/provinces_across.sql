-- Each kind of page as monthly rows, every column from the last page and row that list it.
WITH mapped AS (
  SELECT fuente, id_origen, fecha, if(label = 'TOTAL', 0, codigo) AS area, cantidad
  FROM page_months
  LEFT JOIN catalogo ON dominio = 'provincia' AND codigo <> 1 AND upper(nombre) = label
  WHERE fila >= 2 AND area IS NOT NULL
  QUALIFY row_number()
    OVER (PARTITION BY id_origen, fecha, area ORDER BY descarga_id DESC, fila DESC) = 1
)
SELECT * FROM mapped
PIVOT (max(cantidad) FOR area IN (
  2 AS p2, 6 AS p6, 10 AS p10, 14 AS p14, 18 AS p18, 22 AS p22, 26 AS p26, 30 AS p30,
  34 AS p34, 38 AS p38, 42 AS p42, 46 AS p46, 50 AS p50, 54 AS p54, 58 AS p58, 62 AS p62,
  66 AS p66, 70 AS p70, 74 AS p74, 78 AS p78, 82 AS p82, 86 AS p86, 90 AS p90, 94 AS p94,
  0 AS total))
