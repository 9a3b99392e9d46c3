SELECT ambito, entrega, count(*) AS filas, min(fecha) AS fecha_min, max(fecha) AS fecha_max,
  count(DISTINCT d.id_departamento) AS departamentos, count(DISTINCT clae2) AS sectores,
  count(*) - count(d.id_departamento) AS sin_departamento,
  count(d.id_departamento) - count(l.id_departamento) AS desconocidas,
  count(*) FILTER (puestos = -99) AS reservadas,
  (sum(count(*)) OVER (PARTITION BY ambito ORDER BY entrega))::BIGINT AS filas_acumuladas
FROM dp_empleo d LEFT JOIN localidades l ON l.id_departamento = d.id_departamento
GROUP BY ambito, entrega
