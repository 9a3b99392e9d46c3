WITH indices AS (
  SELECT id_region, fecha, map(list(id_subdivision), list(valor / 100)) AS of_item
  FROM own_indices GROUP BY ALL
)
SELECT id_cadena, id_provincia, s.id_region, s.fecha,
  total_facturacion / nullif(i.of_item[1], 0) AS total_facturacion,
  bebidas / nullif((i.of_item[13] + i.of_item[15]) / 2, 0) AS bebidas,
  almacen / nullif((i.of_item[4] + i.of_item[7] + i.of_item[10]) / 3, 0) AS almacen,
  panaderia / nullif(i.of_item[4], 0) AS panaderia,
  lacteos / nullif(i.of_item[6], 0) AS lacteos,
  carnes / nullif(i.of_item[5], 0) AS carnes,
  verduleria_fruteria / nullif(i.of_item[9], 0) AS verduleria_fruteria,
  alimentos_preparados_rostiseria / nullif(i.of_item[43], 0) AS alimentos_preparados_rostiseria,
  articulos_limpieza_perfumeria / nullif((i.of_item[26] + i.of_item[45]) / 2, 0)
    AS articulos_limpieza_perfumeria,
  indumentaria_calzado_textiles_hogar / nullif(i.of_item[17], 0)
    AS indumentaria_calzado_textiles_hogar,
  electronica_hogar / nullif(capital.of_item[38], 0) AS electronica_hogar,
  otros / nullif(i.of_item[1], 0) AS otros
FROM (SELECT DISTINCT * FROM supermercado_encuesta WHERE id_provincia <> 1) s
LEFT JOIN indices i ON i.fecha = s.fecha AND i.id_region = s.id_region
LEFT JOIN indices capital ON capital.fecha = s.fecha AND capital.id_region = 2
