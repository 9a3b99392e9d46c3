WITH cells AS (SELECT * FROM sheet_cells WHERE fuente = 'ecv' AND hoja BETWEEN 1 AND 13),
headers AS (
  SELECT libro_id, hoja, columna, if(t = 'Semestre', 'Trimestre', t) AS header,
    header IN ('Aglomerado', 'Año', 'Fecha', 'Trimestre', 'Quintil', 'Estado del dato') AS is_key,
    columna = min(columna) OVER (PARTITION BY libro_id, hoja, header) AS is_leftmost
  FROM cells WHERE fila = 0
),
finalised AS (
  SELECT libro_id, hoja, fila, max(t) FILTER (header = 'Aglomerado') AS aglomerado,
    max(small) FILTER (header = 'Año') AS anio, max(slash_date) FILTER (header = 'Fecha') AS fecha,
    max(t) FILTER (header = 'Trimestre') AS periodo,
    max(small) FILTER (header = 'Quintil') AS quintil
  FROM cells JOIN headers USING (libro_id, hoja, columna)
  WHERE fila > 0 AND is_leftmost
  GROUP BY ALL HAVING bool_or(header = 'Estado del dato' AND t = 'FINALIZADO')
)
SELECT libro_id, hoja, fila, columna, aglomerado, anio, fecha, periodo, quintil, header AS medida,
  CASE
    WHEN ends_with(t, '%') THEN fraction
    WHEN starts_with(t, '$') THEN TRY_CAST(
      regexp_extract(regexp_replace(t, '[$ ,]', '', 'g'), '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE)
    ELSE comma
  END AS valor
FROM finalised
JOIN headers USING (libro_id, hoja)
LEFT JOIN cells USING (libro_id, hoja, fila, columna)
WHERE NOT is_key
