SELECT id_rama, id_provincia, fecha, month(fecha) || '-' || year(fecha) AS periodo,
  cantidad_con_estacionalidad * 1000 AS puestos
FROM sipa_valores
WHERE [id_provincia, id_tipo_registro] IN ([1, 2], [18, 1])
  AND cantidad_con_estacionalidad IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY id_rama, id_provincia ORDER BY cantidad_con_estacionalidad DESC, fecha) = 1
