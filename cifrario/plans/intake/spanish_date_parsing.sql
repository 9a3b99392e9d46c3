WITH worded AS (
  SELECT *, regexp_extract(lower(t), '^([a-z]+)([- ])([0-9]{4}|[0-9]{2})$', ['w', 'sep', 'y']) AS p
  FROM sheet_cells
),
dated AS (
  SELECT libro_id, hoja, fila, columna,
    CASE WHEN slash_date IS NOT NULL THEN 'barras' WHEN p.sep = '-' THEN 'abreviada'
      WHEN p.sep = ' ' THEN 'nombre' WHEN len(t) = 5 THEN 'serial' ELSE 'iso' END AS forma,
    coalesce(sheet_date, slash_date,
      make_date(TRY_CAST(p.y AS INT) + if(len(p.y) = 2, 2000, 0), mes, 1)) AS fecha
  FROM worded
  LEFT JOIN month_names ON CASE p.sep
    WHEN '-' THEN p.w = lower(nombre[:3]) OR (p.w = 'sept' AND mes = 9)
    WHEN ' ' THEN p.w = lower(nombre) AND len(p.y) = 4 END
)
SELECT d.*, nombre || ' del ' || year(fecha) AS etiqueta
FROM dated d JOIN month_names ON mes = month(fecha)
