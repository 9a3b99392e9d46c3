SELECT p.fecha, r.nombre AS region, c.nombre AS categoria, d.nombre AS division,
  s.nombre AS subdivision, p.id_producto, p.valor
FROM ipc_valores p
JOIN catalogo r ON r.dominio = 'region' AND r.codigo = p.id_region
JOIN catalogo c ON c.dominio = 'categoria' AND c.codigo = p.id_categoria
JOIN catalogo d ON d.dominio = 'division' AND d.codigo = p.id_division
JOIN catalogo s ON s.dominio = 'subdivision' AND s.codigo = p.id_subdivision
