"""Load the published price workbooks.

An index sheet consists of consecutive regional blocks. Each block starts with a marker row holding
the region name and the dates, followed by one row per subdivision of the price classification.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, row_number, sequence, when

from cifrario.functions.dates import months_after, sheet_date
from cifrario.functions.numbers import dot_number
from cifrario.operators import sheets
from cifrario.operators.keyed import join_summary
from cifrario.operators.ordering import last_before, with_prefix_aggregates
from cifrario.operators.sheets import CELL_KEYS, ROW_KEYS, SHEET_KEYS, Field
from cifrario.plans.job import Outcome, run_on_empty_store
from cifrario.runtime import run_concurrently, stage
from cifrario.sinks.policies import append_surplus, reload_grown
from cifrario.sinks.store import Store, Table
from cifrario.sources.catalog import NATION, entries
from cifrario.sources.inputs import Inputs

KIND, VARIATION_SHEET, INDEX_SHEET = "ipc", 0, 2
NATIONAL_MARKER = "Total nacional"
REGIONAL_MARKER = "Región "
SUBDIVISIONS_PER_BLOCK = 45
PRODUCTS_START = datetime.date(2017, 6, 1)

_BASE_SCHEMA = (
    "libro_id bigint, fecha date, id_region int, id_categoria int, id_division int,"
    " id_subdivision int"
)
INDICES = Table("ipc_indices", f"{_BASE_SCHEMA}, valor double")
VARIATIONS = Table(
    "ipc_variaciones",
    f"{_BASE_SCHEMA}, var_mensual double, valor double",
    key=("libro_id",),
)
PRODUCT_PRICES = Table(
    "ipc_productos",
    "libro_id bigint, fila int, id_region int, producto string, fecha date, valor double",
)


def parse_block_values(
    grid_df: DataFrame, catalog: DataFrame, *sheet_numbers: int
) -> DataFrame:
    """Return the codes and value for each subdivision row and block date; bad values are null."""
    cells_df = sheets.get_non_blank_cells(grid_df, KIND, *sheet_numbers)
    marker_row = when(col("region_marcada").isNotNull(), col("fila"))
    subdivision_rows_df = with_prefix_aggregates(
        _classify_row_labels(cells_df, catalog).drop("valor"),
        SHEET_KEYS,
        ["fila"],
        fila_bloque=last_before(marker_row),
        id_region=last_before("region_marcada"),
    ).filter("id_subdivision IS NOT NULL")
    return _join_cell_values(subdivision_rows_df, cells_df)


def find_unknown_labels(grid_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return index-sheet rows that match no marker or subdivision, e.g. titles, notes and typos."""
    labels_df = _classify_row_labels(
        sheets.get_non_blank_cells(grid_df, KIND, INDEX_SHEET), catalog
    )
    unmatched_df = labels_df.filter("region_marcada IS NULL AND id_subdivision IS NULL")
    return unmatched_df.select("libro_id", "fila", col("valor").alias("etiqueta"))


def join_variations_to_indices(values: DataFrame) -> DataFrame:
    """Left-join each variation to its index value, using the maximum if there are several.

    `values` is the output of `parse_block_values` for both sheets.
    """
    join_keys = ["libro_id", "id_region", "id_subdivision", "fecha"]
    sheet_col = col("hoja")
    indices_df = (
        values.filter(sheet_col == INDEX_SHEET)
        .groupBy(*join_keys)
        .agg(F.max("valor").alias("valor"))
    )
    variations_df = values.filter(sheet_col == VARIATION_SHEET).withColumnRenamed(
        "valor", "var_mensual"
    )
    return join_summary(variations_df, indices_df, join_keys, "left")


def parse_values_by_position(grid_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Assign codes to rows by their offset from a region's first marker instead of by label.

    This tolerates misspelt labels but not inserted rows, so `etiqueta_coincide` flags whether
    each row's label matches the one expected at that position.
    """
    cells_df = sheets.get_non_blank_cells(grid_df, KIND, INDEX_SHEET)
    first_column_df = cells_df.filter("columna = 0")
    regions_df = _get_region_markers(catalog, "id_region").filter(
        "id_region BETWEEN 2 AND 7"
    )
    labels_df = first_column_df.select(
        *ROW_KEYS, col("valor").alias("etiqueta")
    ).distinct()
    subdivision_ids = sequence(lit(1), lit(SUBDIVISIONS_PER_BLOCK))
    subdivision_rows_df = (
        sheets.find_labels(first_column_df, regions_df)
        .withColumnRenamed("fila", "fila_bloque")
        .withColumn("id_subdivision", explode(subdivision_ids))
        .join(_get_subdivisions(catalog, "nombre"), "id_subdivision")
        .withColumn("fila", col("fila_bloque") + 1 + col("id_subdivision"))
        .join(labels_df, ROW_KEYS, "left")
        .withColumn("etiqueta_coincide", col("etiqueta").eqNullSafe(col("nombre")))
    )
    return _join_cell_values(subdivision_rows_df, cells_df).select(
        "libro_id",
        "id_region",
        "id_subdivision",
        "columna",
        "fecha",
        "id_categoria",
        "id_division",
        "valor",
        "etiqueta_coincide",
    )


def parse_product_prices(grid_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parse prices per region and product, treating non-blank cells as consecutive months."""
    cells_df = sheets.get_non_blank_cells(grid_df, "productos", 0).filter("fila >= 6")
    products_df = sheets.read_rows(
        cells_df, {"region": Field(0), "producto": Field(1)}, required=[1]
    )
    regions_df = entries(catalog, "region", region="nombre", id_region="codigo")
    prices_df = (
        cells_df.filter("columna >= 3")
        .withColumn("valor", dot_number("valor"))
        .distinct()
    )
    month_offset = (
        row_number().over(Window.partitionBy(*ROW_KEYS).orderBy("columna")) - 1
    )
    dated_prices_df = prices_df.withColumn(
        "fecha", months_after(PRODUCTS_START, month_offset)
    )
    return dated_prices_df.join(products_df.join(regions_df, "region"), ROW_KEYS)


def load_price_indices(inputs: Inputs, store: Store) -> Outcome:
    """Append new index values from workbooks whose row count grew, and report unknown labels."""
    grid_df = sheets.stage_cells(inputs.table("celdas"), KIND, INDEX_SHEET)
    values_df = parse_block_values(grid_df, inputs.catalog, INDEX_SHEET)
    keys = ["fecha", "id_region", "id_subdivision"]
    order_by = ["fila", "columna"]
    load, _ = run_concurrently(
        lambda: append_surplus(store, INDICES, values_df, ["libro_id"], keys, order_by),
        lambda: store.report(
            "ipc_etiquetas_desconocidas", find_unknown_labels(grid_df, inputs.catalog)
        ),
    )
    return Outcome.of(store, load)


def load_price_variations(inputs: Inputs, store: Store) -> Outcome:
    """Reload the national and regional variations of workbooks whose row count grew."""
    grid_df = sheets.stage_cells(
        inputs.table("celdas"), KIND, VARIATION_SHEET, INDEX_SHEET
    )
    values_df = stage(
        parse_block_values(grid_df, inputs.catalog, VARIATION_SHEET, INDEX_SHEET)
    )
    return Outcome.of(
        store, reload_grown(store, VARIATIONS, join_variations_to_indices(values_df))
    )


def load_product_prices(inputs: Inputs, store: Store) -> Outcome:
    """Overwrite the product price table, recording its row count before and after."""
    rows_before = store.count(PRODUCT_PRICES)
    load = store.replace(
        PRODUCT_PRICES, parse_product_prices(inputs.table("celdas"), inputs.catalog)
    )
    return Outcome.of(
        store, load, counts={"rows_before": rows_before, "rows_after": load.rows}
    )


def price_index_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price indices by region and subdivision, parsed from the published workbooks."""
    return run_on_empty_store(load_price_indices, spark, data_dir)


def price_variation_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published monthly price variations joined to their index values."""
    return run_on_empty_store(load_price_variations, spark, data_dir)


def product_price_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly average prices of individual products by region."""
    return run_on_empty_store(load_product_prices, spark, data_dir)


def price_sheet_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regional price indices parsed by row position, flagging mismatched labels."""
    inputs = Inputs(spark, data_dir)
    grid_df = sheets.stage_cells(inputs.table("celdas"), KIND, INDEX_SHEET)
    return parse_values_by_position(grid_df, inputs.catalog)


def _get_region_markers(catalog: DataFrame, code_col: str) -> DataFrame:
    marker_text = concat(lit(REGIONAL_MARKER), "nombre")
    return entries(catalog, "region", valor=marker_text, **{code_col: "codigo"})


def _get_subdivisions(catalog: DataFrame, label_col: str) -> DataFrame:
    aliases = {"id_subdivision": "codigo", label_col: "nombre"}
    return entries(catalog, "subdivision", "id_categoria", "id_division", **aliases)


def _classify_row_labels(cells_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each row's label with the region marker or subdivision it matches, if any."""
    region_id = when(col("valor") == NATIONAL_MARKER, NATION).otherwise(
        col("region_marcada")
    )
    return (
        cells_df.filter("columna = 0")
        .select(*ROW_KEYS, "valor")
        .distinct()
        .join(_get_region_markers(catalog, "region_marcada"), "valor", "left")
        .join(_get_subdivisions(catalog, "valor"), "valor", "left")
        .withColumn("region_marcada", region_id)
    )


def _join_cell_values(subdivision_rows_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Join each subdivision row to the dates in its marker row, then left-join the cell values."""
    data_cells_df = cells_df.filter("columna > 0")
    dates_df = sheets.parse_cells(data_cells_df, sheet_date, "fecha").withColumnRenamed(
        "fila", "fila_bloque"
    )
    values_df = sheets.parse_cells(data_cells_df, dot_number, "valor")
    return subdivision_rows_df.join(dates_df, [*SHEET_KEYS, "fila_bloque"]).join(
        values_df, CELL_KEYS, "left"
    )
