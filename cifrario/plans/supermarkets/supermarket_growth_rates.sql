WITH amounts AS (
  SELECT * FROM (SELECT DISTINCT * FROM supermercado_encuesta)
  UNPIVOT INCLUDE NULLS (
    valor FOR rubro IN (COLUMNS(* EXCLUDE (id_cadena, id_provincia, id_region, fecha))))
),
padded AS (
  SELECT *, last_value(valor IGNORE NULLS)
    OVER (PARTITION BY id_cadena, id_provincia, id_region, rubro ORDER BY fecha) AS known
  FROM amounts
)
SELECT id_cadena, id_provincia, id_region, rubro, fecha, valor,
  known / nullif(lag(known) OVER w, 0) - 1 AS variacion,
  CASE WHEN variacion > 0 THEN ln(variacion) END AS log_variacion
FROM padded
WINDOW w AS (PARTITION BY id_cadena, id_provincia, id_region, rubro ORDER BY fecha)
