WITH files AS (
  SELECT d.descarga_id, d.id_origen, count(line) AS filas,
    coalesce(list(line ORDER BY line) FILTER (line IS NOT NULL), []) AS lines
  FROM descargas d LEFT JOIN file_lines USING (descarga_id)
  WHERE d.fuente IN ('dolar_csv', 'indice_salarios', 'salario_minimo')
  GROUP BY ALL
)
SELECT descarga_id, id_origen, filas,
  filas > coalesce(max(filas) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
    AS recarga_si_crece,
  filas <> lag(filas, 1, 0) OVER w AS recarga_si_cambia_cuenta,
  lines <> coalesce(lag(lines) OVER w, []) AS recarga_si_difiere
FROM files
WINDOW w AS (PARTITION BY id_origen ORDER BY descarga_id)
