"""Load the supermarket workbooks, which contain one labelled block of monthly rows per area."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, collect_list, explode, lit

from cifrario.functions.dates import months_after
from cifrario.functions.numbers import dot_number
from cifrario.operators import sheets
from cifrario.operators.ordering import explode_range, truncate_at_first_gap
from cifrario.operators.sheets import ROW_KEYS, SHEET_KEYS
from cifrario.plans.job import Outcome, run_on_empty_store
from cifrario.runtime import run_concurrently
from cifrario.sinks.policies import reload_grown
from cifrario.sinks.store import Store, Table
from cifrario.sources.catalog import entries
from cifrario.sources.inputs import Inputs
from cifrario.sources.schemas import SUPERMARKET_AMOUNTS, build_columns_ddl

KIND, TURNOVER_SHEET = "supermercado", 5
FIRST_MONTH = datetime.date(2017, 1, 1)
FIRST_MONTH_ROW = 5
MONTH_COLUMN = 2
FIRST_AMOUNT_COLUMN = 3

TURNOVER = Table(
    "supermercado_facturacion",
    "libro_id bigint, id_provincia int, id_region int, fecha date, "
    + build_columns_ddl("double", SUPERMARKET_AMOUNTS),
    key=("libro_id",),
)


def parse_monthly_turnover(grid: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parse turnover into one row per workbook, area and month. Confidential amounts are null.

    Every block has the same length as the first, which ends at the first blank month cell.
    """
    cells = sheets.get_non_blank_cells(grid, KIND, TURNOVER_SHEET)
    month_number = (col("fila") - FIRST_MONTH_ROW + 1).alias("mes")
    labelled_months = (
        cells.filter(col("columna") == MONTH_COLUMN)
        .select(*SHEET_KEYS, month_number)
        .distinct()
    )
    block_lengths = (
        truncate_at_first_gap(labelled_months, SHEET_KEYS, "mes")
        .groupBy(*SHEET_KEYS)
        .agg(F.max("mes").alias("meses"))
    )

    blocks = _find_area_blocks(cells, catalog).join(block_lengths, SHEET_KEYS)
    rows = explode_range(blocks, "mes", lit(1), col("meses")).withColumns(
        {
            "fila": col("fila") + col("mes"),
            "fecha": months_after(FIRST_MONTH, col("mes") - 1),
        }
    )
    fields = sheets.consecutive_fields(
        FIRST_AMOUNT_COLUMN, SUPERMARKET_AMOUNTS, dot_number
    )
    return rows.join(sheets.read_rows(cells, fields), ROW_KEYS, "left")


def find_missing_blocks(grid: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each workbook's missing area labels. The catalog size bounds both collected lists."""
    names_by_domain = catalog.groupBy("dominio").agg(
        collect_list("nombre").alias("nombres")
    )
    expected_labels = entries(names_by_domain, "bloque", "nombres").scalar()
    found_blocks = _find_area_blocks(
        sheets.get_non_blank_cells(grid, KIND, TURNOVER_SHEET), catalog
    )
    return (
        sheets.workbooks(grid, KIND)
        .join(found_blocks, "libro_id", "left")
        .groupBy("libro_id")
        .agg(collect_list("nombre").alias("_found"))
        .select("libro_id", array_except(expected_labels, "_found").alias("_missing"))
        .select("libro_id", explode("_missing").alias("etiqueta"))
    )


def load_supermarket_turnover(inputs: Inputs, store: Store) -> Outcome:
    """Reload workbooks whose row count increased and report missing area labels."""
    grid = sheets.stage_cells(inputs.table("celdas"), KIND)
    load, _ = run_concurrently(
        lambda: reload_grown(
            store, TURNOVER, parse_monthly_turnover(grid, inputs.catalog)
        ),
        lambda: store.report(
            "supermercado_bloques_ausentes", find_missing_blocks(grid, inputs.catalog)
        ),
    )
    return Outcome.of(store, load)


def supermarket_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly supermarket turnover by area and item from the published workbooks."""
    return run_on_empty_store(load_supermarket_turnover, spark, data_dir)


def _find_area_blocks(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    areas = entries(
        catalog, "bloque", "nombre", "id_provincia", "id_region", valor="nombre"
    )
    return sheets.find_labels(cells.filter("columna = 0"), areas)
