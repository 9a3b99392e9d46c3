SELECT DISTINCT * EXCLUDE (id_producto) FROM ipc_valores WHERE id_producto = 0
