SELECT libro_id, hoja, fila, columna, if(mark, NULL, comma) AS numero,
  CASE WHEN NOT mark AND regexp_full_match(bare, '-?[0-9]+(,[0-9]+)?')
    THEN replace(bare, ',', '.')::DOUBLE END AS importe,
  CASE WHEN regexp_full_match(replace(t, '.', ''), '[0-9]{1,18}')
    THEN replace(t, '.', '')::BIGINT END AS entero,
  if(ends_with(t, '%'), fraction, NULL) AS fraccion, mark AS es_marca
FROM (
  SELECT *, regexp_replace(t, '[$ .]', '', 'g') AS bare,
    t IN ('///', '...', 's', 'S/D', 's/d', 'NA', '-99') AS mark
  FROM sheet_cells
)
