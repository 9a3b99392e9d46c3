SELECT id_origen, posicion, fecha, numbers[2] AS compra, numbers[3] AS venta, descarga_id
FROM accumulated_lines WHERE fuente = 'dolar_csv'
