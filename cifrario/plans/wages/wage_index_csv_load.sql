SELECT id_origen, posicion, fecha AS periodo, numbers[2] AS is_sector_privado_registrado,
  numbers[3] AS is_sector_publico, numbers[4] AS is_total_registrado,
  numbers[5] AS is_sector_no_registrado, numbers[6] AS is_indice_total, descarga_id
FROM accumulated_lines WHERE fuente = 'indice_salarios'
