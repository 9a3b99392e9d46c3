-- The fuel lines with their month, if it is real, and their province's code, if it is known.
SELECT v.* REPLACE (if(isnan(cantidad), NULL, cantidad) AS cantidad), codigo AS id_provincia,
  CASE WHEN anio BETWEEN 1 AND 9999 AND mes BETWEEN 1 AND 12 THEN make_date(anio, mes, 1) END
    AS fecha
FROM ventas_combustible v LEFT JOIN catalogo ON dominio = 'provincia' AND nombre = provincia
