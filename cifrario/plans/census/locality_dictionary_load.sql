SELECT id_departamento, nombre_departamento, l.id_provincia, nombre_provincia, nombre AS provincia
FROM localidades l LEFT JOIN catalogo ON dominio = 'provincia' AND codigo = l.id_provincia
WHERE id_departamento <> l.id_provincia
