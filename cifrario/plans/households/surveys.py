"""Load the manually maintained sheets of the household and labour-force surveys.

Each row has a status, and is published once it is finalised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cifrario.functions.codes import look_up
from cifrario.functions.dates import slash_date
from cifrario.functions.numbers import (
    comma_grouped_amount,
    comma_number,
    fraction,
    parse_unsigned_int,
)
from cifrario.operators import sheets
from cifrario.operators.reshape import to_wide
from cifrario.operators.sheets import (
    CELL_KEYS,
    COLUMN_KEYS,
    ROW_KEYS,
    SHEET_KEYS,
    Field,
)
from cifrario.plans.job import Outcome, run_on_empty_store
from cifrario.sinks.policies import reload_grown, reload_resized
from cifrario.sinks.store import Store, Table
from cifrario.sources.inputs import Inputs
from cifrario.sources.schemas import build_columns_ddl

# The work, health, education and transport sheets that follow the rates sheet.
TOPIC_SHEETS = range(1, 14)
# Headers of the dimension columns. Every other header is a measure.
KEY_HEADERS = {
    "Aglomerado": "aglomerado",
    "Año": "anio",
    "Fecha": "fecha",
    "Trimestre": "periodo",
    "Semestre": "periodo",
    "Quintil": "quintil",
    "Estado del dato": "estado",
}
HOUSEHOLD_RATES = (
    "tasa_empleo",
    "tasa_desocupacion",
    "tasa_actividad",
    "tasa_inactividad",
)
HOUSEHOLD_STATUS_COLUMN = 50
LABOUR_RATES = ("tasa_actividad", "tasa_empleo", "tasa_desocupacion")

TOPIC_MEASURES = Table(
    "ecv_medidas",
    "libro_id bigint, hoja int, fila int, columna int, aglomerado string, anio int, fecha date,"
    " periodo string, quintil int, medida string, valor double",
    key=tuple(SHEET_KEYS),
    partition_by=("hoja",),
)
HOUSEHOLD_RATES_TABLE = Table(
    "ecv_tasas",
    "libro_id bigint, fila int, fecha date, trimestre string, aglomerado string, "
    + build_columns_ddl("double", HOUSEHOLD_RATES),
    key=("libro_id",),
)
LABOUR_RATES_TABLE = Table(
    "eph_tasas",
    "libro_id bigint, fila int, region string, aglomerado string, anio int, fecha date,"
    f" trimestre string, {build_columns_ddl('double', LABOUR_RATES)}",
    key=("libro_id",),
)


def parse_topic_measures(grid: DataFrame) -> DataFrame:
    """Return one row per finalised sheet row and measure, resolving columns by header."""
    cells = sheets.get_non_blank_cells(grid, "ecv", *TOPIC_SHEETS)
    headers = cells.filter("fila = 0").withColumn(
        "clave", look_up("valor", KEY_HEADERS)
    )
    data_cells = cells.filter("fila > 0")

    key_columns = (
        headers.filter("clave IS NOT NULL")
        .groupBy(*SHEET_KEYS, "clave")
        .agg(F.min("columna").alias("columna"))
    )
    pivot_columns = {name: name for name in KEY_HEADERS.values()}
    finalised_rows = (
        to_wide(
            data_cells.join(key_columns, COLUMN_KEYS),
            ROW_KEYS,
            "clave",
            "valor",
            pivot_columns,
        )
        .filter(sheets.is_final(col("estado")))
        .withColumns(
            {
                "anio": _parse_small_int("anio"),
                "fecha": slash_date("fecha"),
                "quintil": _parse_small_int("quintil"),
            }
        )
    )
    measures = headers.filter("clave IS NULL").select(
        *COLUMN_KEYS, col("valor").alias("medida")
    )
    values = sheets.parse_cells(data_cells, _parse_measure, "valor")
    return finalised_rows.join(measures.distinct(), SHEET_KEYS).join(
        values, CELL_KEYS, "left"
    )


def parse_household_rates(grid: DataFrame) -> DataFrame:
    """Parse quarterly labour rates as fractions, accepting rows with any non-blank status."""
    fields = {
        "fecha": Field(0, slash_date),
        "trimestre": Field(1),
        "aglomerado": Field(2),
        **sheets.consecutive_fields(8, HOUSEHOLD_RATES, fraction),
    }
    cells = sheets.get_non_blank_cells(grid, "ecv", 0)
    return sheets.read_rows(
        cells, fields, first_row=1, required=[HOUSEHOLD_STATUS_COLUMN]
    )


def parse_labour_rates(grid: DataFrame) -> DataFrame:
    """Parse the labour-force survey's finalised rates as fractions."""
    fields = {
        "region": Field(0),
        "aglomerado": Field(1),
        "anio": Field(2, _parse_small_int),
        "fecha": Field(3, slash_date),
        "trimestre": Field(4),
        "finalizada": Field(5, sheets.is_final),
        **sheets.consecutive_fields(6, LABOUR_RATES, fraction),
    }
    cells = sheets.get_non_blank_cells(grid, "eph", 0)
    return sheets.read_rows(cells, fields, first_row=1).filter("finalizada")


def load_household_topics(inputs: Inputs, store: Store) -> Outcome:
    """Reload only the topic sheets whose row count changed in each workbook."""
    grid = sheets.stage_cells(inputs.table("celdas"), "ecv")
    source_keys = (
        grid.filter(col("hoja").isin(*TOPIC_SHEETS)).select(*SHEET_KEYS).distinct()
    )
    return Outcome.of(
        store,
        reload_resized(store, TOPIC_MEASURES, parse_topic_measures(grid), source_keys),
    )


def load_household_rates(inputs: Inputs, store: Store) -> Outcome:
    """Reload the rates of each workbook whose row count changed."""
    grid = inputs.table("celdas")
    source_keys = sheets.workbooks(grid.filter("hoja = 0"), "ecv")
    return Outcome.of(
        store,
        reload_resized(
            store, HOUSEHOLD_RATES_TABLE, parse_household_rates(grid), source_keys
        ),
    )


def load_labour_rates(inputs: Inputs, store: Store) -> Outcome:
    """Reload the rates of each workbook that has more finalised rows than are stored."""
    return Outcome.of(
        store,
        reload_grown(
            store, LABOUR_RATES_TABLE, parse_labour_rates(inputs.table("celdas"))
        ),
    )


def household_survey_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the household survey's finalised work, health, education and transport measures."""
    return run_on_empty_store(load_household_topics, spark, data_dir)


def household_rates_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the household survey's quarterly labour rates."""
    return run_on_empty_store(load_household_rates, spark, data_dir)


def labour_survey_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labour-force survey's activity, employment and unemployment rates."""
    return run_on_empty_store(load_labour_rates, spark, data_dir)


def _parse_small_int(text: Column | str) -> Column:
    return parse_unsigned_int(text, max_digits=4).cast("int")


def _parse_measure(text: Column) -> Column:
    """Parse a cell by its format: percentage, currency with thousands commas, or plain number."""
    return (
        when(text.endswith("%"), fraction(text))
        .when(text.startswith("$"), comma_grouped_amount(text))
        .otherwise(comma_number(text))
    )
