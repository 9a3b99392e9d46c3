SELECT v.* EXCLUDE (hoja, valor), v.valor AS var_mensual,
  (SELECT max(i.valor) FROM price_blocks i
   WHERE i.hoja = 2 AND i.libro_id = v.libro_id AND i.id_region = v.id_region
     AND i.id_subdivision = v.id_subdivision AND i.fecha = v.fecha) AS valor
FROM price_blocks v
WHERE v.hoja = 0
