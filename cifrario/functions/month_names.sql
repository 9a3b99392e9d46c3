SELECT generate_subscripts(names, 1)::INT AS mes, unnest(names) AS nombre
FROM (
  SELECT ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto',
    'Septiembre', 'Octubre', 'Noviembre', 'Diciembre'] AS names
)
