WITH sectors AS (
  SELECT DISTINCT id_area, sector, nombre, fecha, valor,
    max(year(fecha)) OVER (PARTITION BY id_area) AS latest_year
  FROM series_mensuales JOIN catalogo ON dominio = 'actividad' AND codigo = sector
  WHERE indicador = 'emae'
),
latest AS (
  SELECT s.* EXCLUDE (latest_year),
    (s.valor / nullif(lag(s.valor) OVER w, 0) - 1) * 100 AS var_mensual,
    (s.valor / nullif(lag(s.valor, 12) OVER w, 0) - 1) * 100 AS var_interanual,
    (s.valor / nullif(d.valor, 0) - 1) * 100 AS var_acumulada
  FROM sectors s
  LEFT JOIN sectors d ON d.id_area = s.id_area AND d.sector = s.sector
    AND d.fecha = make_date(s.latest_year - 1, 12, 1)
  WINDOW w AS (PARTITION BY s.id_area, s.sector ORDER BY s.fecha)
  QUALIFY s.fecha = max(s.fecha) OVER (PARTITION BY s.id_area, s.sector)
)
SELECT *,
  row_number() OVER (area ORDER BY var_mensual DESC NULLS LAST, sector)::INT AS puesto_mensual,
  row_number() OVER (area ORDER BY var_interanual DESC NULLS LAST, sector)::INT
    AS puesto_interanual,
  row_number() OVER (area ORDER BY var_acumulada DESC NULLS LAST, sector)::INT AS puesto_acumulada
FROM latest
WINDOW area AS (PARTITION BY id_area)
