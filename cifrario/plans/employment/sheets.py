"""Load the employment workbooks.

Unadjusted and seasonally adjusted figures are published on separate sheets, with one row per
month and one column per province or record type. Column order may differ between sheets.
"""

from __future__ import annotations

import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, lit, when

from cifrario.functions.codes import look_up
from cifrario.functions.numbers import comma_number
from cifrario.functions.text import loose_label
from cifrario.operators import sheets
from cifrario.operators.ordering import explode_range
from cifrario.operators.sheets import COLUMN_KEYS, SHEET_KEYS
from cifrario.plans.job import Outcome, run_on_empty_store
from cifrario.runtime import stage
from cifrario.sinks.policies import reload_grown
from cifrario.sinks.store import Store, Table
from cifrario.sources.catalog import NATION
from cifrario.sources.inputs import Inputs

# Record type codes: provincial private, national private and national total employment.
PROVINCIAL_PRIVATE = 1
NATIONAL_PRIVATE = 2
NATIONAL_TOTAL = 8

HEADER_ROW, FIRST_MONTH_ROW = 1, 2


class SheetLayout(NamedTuple):
    """Layout of a sheet with one row per month and headers from the catalog's `domain`."""

    domain: str
    first_month: datetime.date
    adjusted: bool
    footer_rows: int


LAYOUTS = {
    3: SheetLayout(
        "registro", datetime.date(2012, 1, 1), adjusted=False, footer_rows=6
    ),
    4: SheetLayout("registro", datetime.date(2012, 1, 1), adjusted=True, footer_rows=8),
    13: SheetLayout(
        "provincia", datetime.date(2009, 1, 1), adjusted=False, footer_rows=5
    ),
    14: SheetLayout(
        "provincia", datetime.date(2009, 1, 1), adjusted=True, footer_rows=6
    ),
}

EMPLOYMENT = Table(
    "empleo_registrado",
    "libro_id bigint, fecha date, id_provincia int, id_tipo_registro int,"
    " cantidad_con_estacionalidad double, cantidad_sin_estacionalidad double",
    key=("libro_id",),
)

_SERIES_KEY = ["libro_id", "dominio", "codigo"]


def parse_registered_employment(grid: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per workbook, month and province or record type.

    Only series and months present in both the unadjusted and adjusted sheets are included.
    """
    cells = sheets.get_non_blank_cells(grid, "sipa", *LAYOUTS)
    series_columns = stage(_find_series_columns(cells, catalog))

    paired_series = (
        series_columns.groupBy(
            *_SERIES_KEY, _get_layout_attribute("first_month").alias("primer_mes")
        )
        .agg(F.min("ultima_fila").alias("ultima_fila"), count("*").alias("hojas"))
        .filter("hojas = 2")
    )
    months = explode_range(
        paired_series, "fila", lit(FIRST_MONTH_ROW), col("ultima_fila")
    )

    value = comma_number("valor")
    is_adjusted = _get_layout_attribute("adjusted")
    monthly_values = (
        cells.filter(col("fila") >= FIRST_MONTH_ROW)
        .join(series_columns, COLUMN_KEYS)
        .groupBy(*_SERIES_KEY, "fila")
        .agg(
            F.max(when(~is_adjusted, value)).alias("cantidad_con_estacionalidad"),
            F.max(when(is_adjusted, value)).alias("cantidad_sin_estacionalidad"),
        )
    )

    is_province = col("dominio") == "provincia"
    code = col("codigo")
    return months.join(monthly_values, [*_SERIES_KEY, "fila"], "left").withColumns(
        {
            "fecha": add_months("primer_mes", col("fila") - FIRST_MONTH_ROW),
            "id_provincia": when(is_province, code).otherwise(NATION),
            "id_tipo_registro": when(is_province, PROVINCIAL_PRIVATE).otherwise(code),
        }
    )


def load_employment(inputs: Inputs, store: Store) -> Outcome:
    """Fully reload workbooks that gained rows, as each release revises the adjusted history."""
    employment = parse_registered_employment(inputs.table("celdas"), inputs.catalog)
    return Outcome.of(store, reload_grown(store, EMPLOYMENT, employment))


def employment_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load unadjusted and adjusted registered employment from the published workbooks."""
    return run_on_empty_store(load_employment, spark, data_dir)


def _find_series_columns(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the leftmost column matching each catalog entry, and the last data row, per sheet."""
    is_national_type = (col("dominio") == "registro") & col("codigo").between(
        NATIONAL_PRIVATE, NATIONAL_TOTAL
    )
    header_lookup = catalog.filter(
        (col("dominio") == "provincia") | is_national_type
    ).select("dominio", "codigo", loose_label("nombre").alias("etiqueta"))
    return (
        cells.filter(col("fila") == HEADER_ROW)
        .withColumns(
            {
                "dominio": _get_layout_attribute("domain"),
                "etiqueta": loose_label("valor"),
            }
        )
        .join(header_lookup, ["dominio", "etiqueta"])
        .groupBy(*SHEET_KEYS, "dominio", "codigo")
        .agg(F.min("columna").alias("columna"))
        .join(sheets.get_sheet_extents(cells).drop("ultima_columna"), SHEET_KEYS)
        .withColumn(
            "ultima_fila", col("ultima_fila") - _get_layout_attribute("footer_rows")
        )
    )


def _get_layout_attribute(attribute: str) -> Column:
    """Look up the given `SheetLayout` attribute for each row's sheet."""
    return look_up(
        "hoja", {sheet: getattr(layout, attribute) for sheet, layout in LAYOUTS.items()}
    )
