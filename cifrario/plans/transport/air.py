"""Load air passengers by airport and month from one of the tables in the aviation workbooks."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, row_number

from cifrario.functions.dates import months_after, sheet_date
from cifrario.functions.numbers import dot_number
from cifrario.functions.text import slug
from cifrario.operators import sheets
from cifrario.operators.keyed import join_summary, latest_per_key
from cifrario.operators.sheets import CELL_KEYS, ROW_KEYS, SHEET_KEYS, Field
from cifrario.plans.job import Outcome, run_on_empty_store
from cifrario.runtime import run_concurrently, stage
from cifrario.sinks.exports import export_series, define_series_export
from cifrario.sinks.store import Store, Table
from cifrario.sources.inputs import Inputs

KIND, TABLE_TITLE = "aeropuertos", "TABLA 11"
FIRST_MONTH = datetime.date(2019, 1, 1)
# Offsets from the title row to the first airport, the last airport and the total row.
FIRST_AIRPORT, LAST_AIRPORT, TOTAL_ROW = 2, 58, 59

PASSENGERS = Table(
    "pasajeros_aereos",
    "libro_id bigint, fila int, aeropuerto string, fecha date, pasajeros double, corregido boolean",
)
AIRPORT_SERIES_EXPORT = define_series_export("pasajeros_aereos")


def parse_passengers(grid: DataFrame) -> DataFrame:
    """Parse passenger counts per airport row and month, applying manual corrections.

    Non-blank columns are consecutive months; blank columns only separate the years.
    """
    cells = sheets.get_non_blank_cells(grid, KIND, 0)
    row_offset = col("fila") - col("titulo")
    cells_with_title_row = join_summary(
        cells.distinct(), _find_title_rows(cells), ["libro_id"]
    )
    table_cells = stage(
        cells_with_title_row.filter(row_offset.between(FIRST_AIRPORT, TOTAL_ROW))
    )
    airports = table_cells.filter(
        (col("columna") == 0) & (row_offset <= LAST_AIRPORT)
    ).select(
        *ROW_KEYS, col("valor").alias("etiqueta"), slug("valor").alias("aeropuerto")
    )
    data_cells = table_cells.filter("columna > 0")
    month_offset = (
        row_number().over(Window.partitionBy(*SHEET_KEYS).orderBy("columna")) - 1
    )
    months = data_cells.select(*SHEET_KEYS, "columna").distinct()
    published_counts = data_cells.select(
        *CELL_KEYS, (dot_number("valor") * 1000).alias("publicado")
    )
    return (
        airports.join(
            months.withColumn("fecha", months_after(FIRST_MONTH, month_offset)),
            SHEET_KEYS,
        )
        .join(published_counts, CELL_KEYS, "left")
        .join(parse_corrections(grid), ["libro_id", "etiqueta", "fecha"], "left")
        .withColumns(
            {
                "pasajeros": coalesce("corregir", "publicado"),
                "corregido": isnotnull("corregir"),
            }
        )
    )


def parse_corrections(grid: DataFrame) -> DataFrame:
    """Return the second sheet's last valid correction (`corregir`) per airport label and month."""
    fields = {
        "etiqueta": Field(0),
        "fecha": Field(1, sheet_date),
        "corregir": Field(2, dot_number),
    }
    rows = sheets.read_rows(sheets.get_non_blank_cells(grid, KIND, 1), fields).dropna()
    return latest_per_key(rows, ["libro_id", "etiqueta", "fecha"], ["fila"]).drop(
        "hoja", "fila"
    )


def find_workbooks_without_table(grid: DataFrame) -> DataFrame:
    """Return the aviation workbooks in which no cell matches the passenger table's title."""
    title_rows = _find_title_rows(sheets.get_non_blank_cells(grid, KIND, 0))
    return sheets.workbooks(grid, KIND).join(title_rows, "libro_id", "left_anti")


def load_air_passengers(inputs: Inputs, store: Store) -> Outcome:
    """Replace the passenger table, export airport series and report workbooks missing the table."""
    grid = sheets.stage_cells(inputs.table("celdas"), KIND)
    load, _ = run_concurrently(
        lambda: store.replace(PASSENGERS, parse_passengers(grid)),
        lambda: store.report(
            "aeropuertos_sin_tabla", find_workbooks_without_table(grid)
        ),
    )
    airport_keys = ["libro_id", "fila", "aeropuerto"]
    export_series(store, AIRPORT_SERIES_EXPORT, PASSENGERS, airport_keys, "pasajeros")
    return Outcome.of(store, load)


def air_passengers_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly passenger counts for each airport."""
    return run_on_empty_store(load_air_passengers, spark, data_dir)


def _find_title_rows(cells: DataFrame) -> DataFrame:
    title_cells = cells.filter(col("valor") == TABLE_TITLE)
    return title_cells.groupBy("libro_id").agg(F.min("fila").alias("titulo"))
