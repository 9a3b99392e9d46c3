SELECT descarga_id, fila, (generate_subscripts(texts, 1) - 1)::INT AS columna,
  unnest(markup) ILIKE '<th%' AS encabezado, unnest(texts) AS valor
FROM page_rows WHERE fuente IN ('patentamientos', 'registros', 'parque', 'dolar_html')
