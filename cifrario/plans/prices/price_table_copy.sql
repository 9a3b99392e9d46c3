SELECT * FROM ipc_valores
