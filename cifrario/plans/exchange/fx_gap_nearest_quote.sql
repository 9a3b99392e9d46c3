WITH priced AS (
  SELECT *, if(indicador IN ('oficial', 'blue'), venta, valor) AS precio
  FROM reading_amounts WHERE precio > 0
),
official AS (SELECT * FROM priced WHERE indicador = 'oficial')
SELECT p.lectura_id, id_area, p.indicador, p.precio, o.lectura_id AS oficial_id,
  o.precio AS precio_oficial, (p.precio / o.precio - 1) * 100 AS brecha
FROM priced p LEFT JOIN official o USING (id_area)
WHERE p.indicador IN ('blue', 'mep', 'ccl')
QUALIFY row_number() OVER (
  PARTITION BY p.lectura_id
  ORDER BY abs(epoch_us(p.leido) - epoch_us(o.leido)), o.leido, o.lectura_id DESC) = 1
