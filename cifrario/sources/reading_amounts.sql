-- Each reading once, with its three texts read as amounts.
SELECT lectura_id, id_area, indicador, leido,
  amounts[1] AS compra, amounts[2] AS venta, amounts[3] AS valor
FROM (
  SELECT *,
    list_transform(
      list_transform([compra, venta, valor], lambda text: regexp_replace(text, '[$ .]', '', 'g')),
      lambda text: CASE WHEN regexp_full_match(text, '-?[0-9]+(,[0-9]+)?')
        THEN TRY_CAST(replace(text, ',', '.') AS DOUBLE) END) AS amounts
  FROM (SELECT DISTINCT * FROM lecturas)
)
