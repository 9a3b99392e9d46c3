"""Workbook loads and bulletin data for the monthly economic activity estimator (EMAE)."""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    lit,
    make_date,
    sequence,
    when,
    year,
)

from cifrario.functions.dates import months_after
from cifrario.functions.numbers import dot_number
from cifrario.operators import sheets
from cifrario.operators.ordering import explode_range
from cifrario.operators.reshape import stack, to_long
from cifrario.operators.series import VARIATIONS, MonthlySeries, rank_by_metric
from cifrario.operators.sheets import CELL_KEYS, SHEET_KEYS
from cifrario.plans.job import Outcome, run_on_empty_store
from cifrario.runtime import run_concurrently
from cifrario.sinks.policies import append_surplus
from cifrario.sinks.store import Store, Table
from cifrario.sources.catalog import entries
from cifrario.sources.inputs import Inputs

FIRST_MONTH_ROW, FIRST_SECTOR_COLUMN = 5, 2
VARIATION_COLUMNS = {"variacion_interanual": 3, "variacion_mensual": 5}
WHOLE_ECONOMY_SECTOR = 0

_MEASURES_SCHEMA = (
    "libro_id bigint, medida string, sector int, fecha date, valor double"
)
SECTOR_INDICES = Table("actividad_indices", _MEASURES_SCHEMA)
OVERALL_VARIATIONS = Table("actividad_variaciones", _MEASURES_SCHEMA)


def parse_sector_indices(grid: DataFrame) -> DataFrame:
    """Parse the first sheet into one index value per sector and month, starting in January 2004."""
    cells = sheets.get_non_blank_cells(grid, "emae", 0)
    sector_columns = sequence(lit(FIRST_SECTOR_COLUMN), "ultima_columna")
    return (
        _extract_month_rows(cells, datetime.date(2004, 1, 1), footer_rows=1)
        .filter(col("ultima_columna") >= FIRST_SECTOR_COLUMN)
        .withColumn("columna", explode(sector_columns))
        .join(sheets.parse_cells(cells, dot_number, "valor"), CELL_KEYS, "left")
        .withColumns({"medida": lit("indice"), "sector": col("columna") - 1})
    )


def parse_overall_variations(grid: DataFrame) -> DataFrame:
    """Parse the second sheet's yearly and monthly variations since February 2004. Blanks become 0."""
    cells = sheets.get_non_blank_cells(grid, "emae", 1)
    months = _extract_month_rows(cells, datetime.date(2004, 2, 1), footer_rows=2)
    measures = {
        name: {"columna": lit(column)} for name, column in VARIATION_COLUMNS.items()
    }
    variation_cells = cells.filter(
        col("columna").isin(*VARIATION_COLUMNS.values())
    ).distinct()
    value = when(isnull("valor"), 0.0).otherwise(dot_number("valor"))
    return (
        to_long(months, [*SHEET_KEYS, "fila", "fecha"], "medida", measures)
        .join(variation_cells, CELL_KEYS, "left")
        .withColumns({"valor": value, "sector": lit(WHOLE_ECONOMY_SECTOR)})
    )


def rank_sectors(indices: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each sector's latest variations and its rank within the area for each variation."""
    keys = ["id_area", "sector"]
    sector_series = MonthlySeries(keys)
    baselines = sector_series.by_rows("valor")._replace(
        last_december=_december_before_latest_year(keys)
    )
    rank_columns = {
        name.replace("var_", "puesto_"): rank_by_metric(name, ["id_area"], "sector")
        for name in VARIATIONS
    }
    return (
        indices.join(entries(catalog, "actividad", "nombre", sector="codigo"), "sector")
        .select(*keys, "nombre", "fecha", "valor")
        .distinct()
        .withColumn(
            "_latest_year", year(F.max("fecha").over(Window.partitionBy("id_area")))
        )
        .withColumns({**baselines.variations(), "_latest": sector_series.is_latest()})
        .filter("_latest")
        .drop("_latest", "_latest_year")
        .withColumns(rank_columns)
    )


def load_activity(inputs: Inputs, store: Store) -> Outcome:
    """Append new indices and variations. The bulletin is due only if both tables get new rows."""
    grid = sheets.stage_cells(inputs.table("celdas"), "emae")
    append_new_rows = partial(
        append_surplus, store, group=["libro_id"], key=["medida", "sector", "fecha"]
    )
    load_results = run_concurrently(
        lambda: append_new_rows(SECTOR_INDICES, parse_sector_indices(grid)),
        lambda: append_new_rows(OVERALL_VARIATIONS, parse_overall_variations(grid)),
    )
    return Outcome(
        stack(store.read(result.table) for result in load_results), load_results
    )


def activity_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity index by sector and the overall variations from the workbooks."""
    return run_on_empty_store(load_activity, spark, data_dir)


def activity_snapshot_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity sectors ranked by their latest variations."""
    inputs = Inputs(spark, data_dir)
    indices = inputs.table("series_mensuales").filter("indicador = 'emae'")
    return rank_sectors(indices, inputs.catalog)


def _extract_month_rows(
    cells: DataFrame, first_month: datetime.date, footer_rows: int
) -> DataFrame:
    """Assign consecutive months to the rows between header and footer, including blank rows."""
    last_row = col("ultima_fila") - footer_rows
    rows = explode_range(
        sheets.get_sheet_extents(cells), "fila", lit(FIRST_MONTH_ROW), last_row
    )
    return rows.withColumn(
        "fecha", months_after(first_month, col("fila") - FIRST_MONTH_ROW)
    )


def _december_before_latest_year(keys: list[str]) -> Column:
    """Return the value in the base month, shared by all sectors even if their data ends earlier."""
    is_base_month = col("fecha") == make_date(col("_latest_year") - 1, lit(12), lit(1))
    return F.max(when(is_base_month, col("valor"))).over(Window.partitionBy(*keys))
