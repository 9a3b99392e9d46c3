WITH listed AS (
  SELECT *, fila - if(hoja = 4, 0, 6) AS posicion
  FROM sheet_cells
  WHERE fuente = 'canasta' AND posicion >= 1
    AND [hoja, columna] IN ([0, 0], [0, 1], [0, 3], [3, 2], [3, 6], [4, 1], [4, 2])
  QUALIFY posicion = dense_rank() OVER (PARTITION BY libro_id, hoja ORDER BY fila)
),
baskets AS (
  SELECT libro_id, posicion, max(sheet_date) FILTER (hoja = 0 AND columna = 0) AS fecha,
    max(dot) FILTER (hoja = 0 AND columna = 1) AS cba_adulto,
    max(dot) FILTER (hoja = 0 AND columna = 3) AS cbt_adulto,
    max(dot) FILTER (hoja = 3 AND columna = 2) AS cba_hogar,
    max(dot) FILTER (hoja = 3 AND columna = 6) AS cbt_hogar,
    max(dot) FILTER (hoja = 4 AND columna = 1) AS cba_nea,
    max(dot) FILTER (hoja = 4 AND columna = 2) AS cbt_nea
  FROM listed GROUP BY ALL
),
ratios AS (
  SELECT libro_id,
    if(count(cba_nea + cba_adulto) = count(*), sum(cba_nea) / nullif(sum(cba_adulto), 0), NULL)
      AS food,
    if(count(cbt_nea + cbt_adulto) = count(*), sum(cbt_nea) / nullif(sum(cbt_adulto), 0), NULL)
      AS total
  FROM (
    SELECT * FROM baskets WHERE fecha <= '2023-12-01'
    QUALIFY row_number() OVER (PARTITION BY libro_id ORDER BY posicion DESC) <= 6
  )
  GROUP BY libro_id
)
SELECT b.* REPLACE (
    if(fecha > '2023-12-01', cba_adulto * r.food, cba_nea) AS cba_nea,
    if(fecha > '2023-12-01', cbt_adulto * r.total, cbt_nea) AS cbt_nea),
  coalesce(fecha > '2023-12-01', false) AS estimado
FROM baskets b LEFT JOIN ratios r USING (libro_id)
