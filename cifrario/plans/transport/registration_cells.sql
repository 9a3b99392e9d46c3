-- The province rows of every usable registration page, month by month.
SELECT *, CASE fila WHEN 2 THEN 6 WHEN 3 THEN 2 ELSE 4 * fila - 6 END AS id_provincia
FROM page_months WHERE fuente = 'patentamientos' AND table_rows >= 26 AND fila BETWEEN 2 AND 25
