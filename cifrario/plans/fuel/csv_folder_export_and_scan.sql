SELECT fila, anio AS carpeta, mes, empresa, producto, provincia, pais, cantidad
FROM ventas_combustible
