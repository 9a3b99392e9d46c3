SELECT id_rama, fecha, p.nombre AS provincia, r.nombre AS registro,
  cantidad_con_estacionalidad, cantidad_sin_estacionalidad
FROM sipa_valores s
JOIN catalogo p ON p.dominio = 'provincia' AND p.codigo = s.id_provincia
JOIN catalogo r ON r.dominio = 'registro' AND r.codigo = s.id_tipo_registro
