WITH known AS (
  SELECT * FROM regional_jobs
  UNION
  SELECT id_rama, fecha, 1, cantidad_con_estacionalidad * 1000
  FROM sipa_valores WHERE id_provincia = 1 AND id_tipo_registro = 2
),
jobs AS (
  SELECT *
  FROM (
    SELECT DISTINCT id_rama, fecha, unnest([0, 1, 18, 22, 34, 54]) AS id_provincia
    FROM regional_jobs
  )
  LEFT JOIN known USING (id_rama, fecha, id_provincia)
)
SELECT j.id_rama, j.id_provincia, j.fecha, j.puestos,
  j.puestos - lag(j.puestos) OVER w AS dif_mensual,
  j.puestos - lag(j.puestos, 12) OVER w AS dif_interanual,
  j.puestos - d.puestos AS dif_acumulada,
  j.puestos * 100 / nullif(whole.puestos, 0) AS participacion
FROM jobs j
LEFT JOIN known d ON d.id_rama = j.id_rama AND d.id_provincia = j.id_provincia
  AND d.fecha = make_date(year(j.fecha) - 1, 12, 1)
LEFT JOIN known whole ON whole.id_rama = j.id_rama AND whole.fecha = j.fecha
  AND whole.id_provincia = CASE WHEN j.id_provincia = 0 THEN 1 WHEN j.id_provincia > 1 THEN 0 END
WINDOW w AS (PARTITION BY j.id_rama, j.id_provincia ORDER BY j.fecha)
QUALIFY j.fecha = max(j.fecha) OVER (PARTITION BY j.id_rama)
