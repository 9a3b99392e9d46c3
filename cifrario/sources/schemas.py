"""Declared schemas of the input tables. In monthly data, `fecha` is the first day of the month."""

from collections.abc import Iterable

SUPERMARKET_ITEMS = (
    "bebidas",
    "almacen",
    "panaderia",
    "lacteos",
    "carnes",
    "verduleria_fruteria",
    "alimentos_preparados_rostiseria",
    "articulos_limpieza_perfumeria",
    "indumentaria_calzado_textiles_hogar",
    "electronica_hogar",
    "otros",
)
SUPERMARKET_AMOUNTS = ("total_facturacion", *SUPERMARKET_ITEMS)


def build_columns_ddl(sql_type: str, names: Iterable[str]) -> str:
    """Build the DDL for several columns of the same type."""
    return ", ".join(f"{name} {sql_type}" for name in names)


# Row id column of each table whose rows are numbered in file order.
ROW_ID_COLUMNS = dict.fromkeys(
    ["dp_empleo", "expectativas", "ventas_combustible"], "fila"
)

SCHEMAS = {
    # Manually maintained lookup data: regions, provinces, sectors and the price classification.
    "catalogo": (
        "nombre string, dominio string, codigo int, id_region int, id_provincia int,"
        " id_categoria int, id_division int"
    ),
    # Decoded workbooks, one row per cell.
    "celdas": "libro_id bigint, fuente string, hoja int, fila int, columna int, valor string",
    # Downloaded pages and text files; id_origen identifies a series that is fetched repeatedly.
    "descargas": (
        "descarga_id bigint, fuente string, id_origen bigint, anio int,"
        " recibido timestamp_ntz, ruta string, contenido string"
    ),
    # Jobs and mean wage by department, sector and month; a higher fila means a later arrival.
    "dp_empleo": (
        "fila bigint, entrega date, ambito string, fecha date, id_departamento bigint,"
        " id_provincia int, clae2 string, puestos int, w_mean int"
    ),
    # Successive workbook editions, each a full snapshot with the same layout as celdas.
    "ediciones": (
        "libro_id bigint, edicion int, fuente string, hoja int, fila int, columna int, valor string"
    ),
    # Market analyst forecasts, in file order.
    "expectativas": (
        "fila bigint, id_panel bigint, fecha_pronostico date, variable string,"
        " referencia string, periodo string, mediana double, promedio double, desvio double,"
        " participantes int"
    ),
    # Budget reports as raw PDF bytes.
    "informes_pdf": "descarga_id bigint, anio int, ruta string, contenido binary",
    # Consumer price indices; id_producto 0 is the subdivision-level index.
    "ipc_valores": (
        "fecha date, id_region int, id_categoria int, id_division int, id_subdivision int,"
        " id_producto bigint, valor double"
    ),
    # Values scraped from web pages, as unparsed strings.
    "lecturas": (
        "lectura_id bigint, id_area bigint, indicador string, leido timestamp_ntz,"
        " compra string, venta string, valor string"
    ),
    # Departments with yearly population estimates.
    "localidades": (
        "id_departamento bigint, nombre_departamento string, id_provincia int,"
        " nombre_provincia string, anios array<int>, poblacion array<bigint>"
    ),
    # Baskets, pensionable pay, activity and inflation rates by reporting area.
    "series_mensuales": "id_area bigint, indicador string, sector int, fecha date, valor double",
    # Registered employment in thousands.
    "sipa_valores": (
        "id_rama bigint, fecha date, id_provincia int, id_tipo_registro int,"
        " cantidad_con_estacionalidad double, cantidad_sin_estacionalidad double"
    ),
    # Supermarket turnover at current prices.
    "supermercado_encuesta": (
        "id_cadena bigint, id_provincia int, id_region int, fecha date, "
        + build_columns_ddl("double", SUPERMARKET_AMOUNTS)
    ),
    # Reported fuel sales line items.
    "ventas_combustible": (
        "fila bigint, anio int, mes int, empresa string, tipodecomercializacion string,"
        " subtipodecomercializacion string, producto string, unidad string, provincia string,"
        " pais string, cantidad double, indice_tiempo string"
    ),
}
