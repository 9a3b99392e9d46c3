"""Load the census indicator sheets, whose values include units and dots as thousands separators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array

from cifrario.functions.numbers import (
    comma_number,
    digits_and_commas,
    parse_unsigned_int,
)
from cifrario.operators import sheets
from cifrario.operators.sheets import Field
from cifrario.plans.job import Outcome, run_on_empty_store, rebuild_table
from cifrario.sinks.store import Store, Table
from cifrario.sources.inputs import Inputs
from cifrario.sources.schemas import build_columns_ddl

NAMED_INDICATORS = (
    "poblacion_2010",
    "poblacion_2022",
    "variacion_relativa",
    "densidad",
)
NUM_EXTRA_INDICATORS = 31

INDICATORS = Table(
    "censo_indicadores",
    "libro_id bigint, fila int, id_departamento bigint, departamento string,"
    f" {build_columns_ddl('double', NAMED_INDICATORS)}, indicadores array<double>",
)


def parse_census_indicators(grid: DataFrame) -> DataFrame:
    """Parse the department rows, dropping those with any missing or unparseable field."""
    extra_columns = [f"_indicator_{i}" for i in range(NUM_EXTRA_INDICATORS)]
    fields = {
        "id_departamento": Field(0, _code),
        "departamento": Field(1),
        **sheets.consecutive_fields(
            2, [*NAMED_INDICATORS, *extra_columns], _parse_number
        ),
    }
    rows = sheets.read_rows(
        sheets.get_non_blank_cells(grid, "censo", 0), fields, first_row=1
    )
    return (
        rows.dropna()
        .withColumn("indicadores", array(*extra_columns))
        .drop(*extra_columns)
    )


def load_census_indicators(inputs: Inputs, store: Store) -> Outcome:
    """Overwrite the census indicator table."""
    return rebuild_table(
        store, INDICATORS, parse_census_indicators(inputs.table("celdas"))
    )


def census_indicators_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population, density and 31 additional census indicators per department."""
    return run_on_empty_store(load_census_indicators, spark, data_dir)


def _code(text: Column) -> Column:
    return parse_unsigned_int(digits_and_commas(text))


def _parse_number(text: Column) -> Column:
    return comma_number(digits_and_commas(text))
