WITH months AS (
  SELECT id_rama, fecha,
    trunc((max(v) FILTER (id_tipo_registro = 8))::VARCHAR::DECIMAL(34, 20) * 1000)::DOUBLE / 1000
      AS empleo_total,
    max(v) FILTER (id_tipo_registro = 2) AS empleo_privado,
    max(v) FILTER (id_tipo_registro = 3) AS empleo_publico,
    max(v) FILTER (id_tipo_registro = 4) AS empleo_casas_particulares,
    max(v) FILTER (id_tipo_registro = 5) AS empleo_autonomo,
    max(v) FILTER (id_tipo_registro = 6) AS empleo_monotributo,
    max(v) FILTER (id_tipo_registro = 7) AS empleo_monotributo_social
  FROM (SELECT *, cantidad_con_estacionalidad AS v FROM sipa_valores WHERE id_provincia = 1)
  GROUP BY ALL HAVING bool_or(id_tipo_registro = 8)
)
SELECT m.*,
  m.empleo_privado * 100 / nullif(m.empleo_total, 0) AS p_privado,
  m.empleo_publico * 100 / nullif(m.empleo_total, 0) AS p_publico,
  m.empleo_casas_particulares * 100 / nullif(m.empleo_total, 0) AS p_casas_particulares,
  m.empleo_autonomo * 100 / nullif(m.empleo_total, 0) AS p_autonomo,
  m.empleo_monotributo * 100 / nullif(m.empleo_total, 0) AS p_monotributo,
  m.empleo_monotributo_social * 100 / nullif(m.empleo_total, 0) AS p_monotributo_social,
  (m.empleo_total / nullif(lag(m.empleo_total) OVER w, 0) - 1) * 100 AS vmensual_total,
  (m.empleo_total / nullif(lag(m.empleo_total, 12) OVER w, 0) - 1) * 100 AS vinter_total,
  (m.empleo_total / nullif(d.empleo_total, 0) - 1) * 100 AS vacum_total,
  (m.empleo_privado / nullif(lag(m.empleo_privado) OVER w, 0) - 1) * 100 AS vmensual_privado,
  (m.empleo_privado / nullif(lag(m.empleo_privado, 12) OVER w, 0) - 1) * 100 AS vinter_privado,
  (m.empleo_privado / nullif(d.empleo_privado, 0) - 1) * 100 AS vacum_privado
FROM months m
LEFT JOIN months d ON d.id_rama = m.id_rama AND d.fecha = make_date(year(m.fecha) - 1, 12, 1)
WINDOW w AS (PARTITION BY m.id_rama ORDER BY m.fecha)
