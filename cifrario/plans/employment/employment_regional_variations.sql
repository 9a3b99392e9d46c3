SELECT j.*,
  (j.puestos / nullif(lag(j.puestos) OVER w, 0) - 1) * 100 AS vmensual,
  (j.puestos / nullif(lag(j.puestos, 12) OVER w, 0) - 1) * 100 AS vinter,
  (j.puestos / nullif(d.puestos, 0) - 1) * 100 AS vacum
FROM regional_jobs j
LEFT JOIN regional_jobs d ON d.id_rama = j.id_rama AND d.id_provincia = j.id_provincia
  AND d.fecha = make_date(year(j.fecha) - 1, 12, 1)
WINDOW w AS (PARTITION BY j.id_rama, j.id_provincia ORDER BY j.fecha)
