SELECT fila,
  to_json(struct_pack(ambito, clae2, fecha, id_departamento, id_provincia, puestos))::VARCHAR
    AS registro
FROM dp_empleo
