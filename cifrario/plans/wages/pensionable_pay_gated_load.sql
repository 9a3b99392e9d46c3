WITH RECURSIVE history AS (
  SELECT DISTINCT id_area, fecha, valor FROM series_mensuales WHERE indicador = 'ripte'
),
readings AS (
  SELECT *, row_number() OVER (PARTITION BY id_area ORDER BY leido, lectura_id) AS step
  FROM reading_amounts WHERE indicador = 'ripte' AND valor IS NOT NULL
),
walk AS (
  SELECT id_area, 0::BIGINT AS step, false AS moved, max(fecha) AS fecha,
    arg_max(valor, fecha) FILTER (valor IS NOT NULL) AS valor, NULL::BIGINT AS lectura_id
  FROM history GROUP BY id_area HAVING count(history.valor) > 0
  UNION ALL
  SELECT r.id_area, r.step, abs(round(r.valor * 100) - round(w.valor * 100)) >= 199 AS is_news,
    if(is_news, w.fecha + INTERVAL 1 MONTH, w.fecha)::DATE, if(is_news, r.valor, w.valor),
    r.lectura_id
  FROM walk w JOIN readings r ON r.id_area = w.id_area AND r.step = w.step + 1
)
SELECT id_area, fecha, valor, lectura_id FROM walk WHERE moved
UNION ALL
SELECT *, NULL FROM history
