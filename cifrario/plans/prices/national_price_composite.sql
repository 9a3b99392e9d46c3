SELECT fecha, 1 AS id_region, id_categoria, id_division, id_subdivision,
  coalesce(sum(weighted), 0) AS valor, count(weighted) AS regiones
FROM (
  SELECT *, valor * [NULL, 0.447, 0.342, 0.045, 0.069, 0.052, 0.046][id_region] AS weighted
  FROM own_indices
)
WHERE [id_categoria, id_division, id_subdivision] IN (
  [1, 1, 1], [2, 2, 2], [3, 5, 14], [4, 8, 17], [5, 11, 20], [6, 15, 25], [7, 17, 27],
  [8, 20, 30], [9, 24, 35], [10, 26, 37], [11, 30, 41], [12, 31, 42], [13, 33, 44])
GROUP BY fecha, id_categoria, id_division, id_subdivision
