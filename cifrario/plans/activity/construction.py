"""Active construction firms and registered construction jobs, at provincial and national level."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from cifrario.functions.dates import sheet_date
from cifrario.functions.numbers import dot_number
from cifrario.operators import sheets
from cifrario.operators.reshape import stack, to_long
from cifrario.operators.series import VARIATIONS
from cifrario.operators.sheets import ROW_KEYS, Field
from cifrario.plans.job import Outcome, run_on_empty_store
from cifrario.runtime import run_concurrently
from cifrario.sinks.store import Store, Table
from cifrario.sources.inputs import Inputs
from cifrario.sources.schemas import build_columns_ddl

# Sheet column index of each metric, by scope (province or country).
FIRM_COLUMNS = {
    "provincia": {"cantidad": 1, "var_interanual": 3},
    "pais": {"cantidad": 2, "var_interanual": 4},
}
JOB_COLUMNS = {
    "provincia": {
        "cantidad": 1,
        "var_mensual": 3,
        "var_interanual": 4,
        "var_acumulada": 5,
    },
    "pais": {"cantidad": 2, "var_mensual": 6, "var_interanual": 7, "var_acumulada": 8},
}

_COUNTS_SCHEMA = "libro_id bigint, fila int, ambito string, fecha date, cantidad double"
FIRMS = Table("construccion_empresas", f"{_COUNTS_SCHEMA}, var_interanual double")
JOBS = Table(
    "construccion_puestos",
    f"{_COUNTS_SCHEMA}, {build_columns_ddl('double', VARIATIONS)}",
)


def parse_construction_firms(grid: DataFrame) -> DataFrame:
    """Parse the rows of the first sheet that have a valid date and no blank metrics."""
    cells = sheets.get_non_blank_cells(grid, "construccion", 0)
    return _unpivot_by_scope(cells, FIRM_COLUMNS, first_row=5, required=range(5))


def parse_construction_jobs(grid: DataFrame) -> DataFrame:
    """Parse the rows of the second sheet that have a valid date, excluding the three footer rows."""
    cells = sheets.get_non_blank_cells(grid, "construccion", 1)
    return sheets.drop_footer(
        _unpivot_by_scope(cells, JOB_COLUMNS, first_row=6), cells, footer_rows=3
    )


def load_construction(inputs: Inputs, store: Store) -> Outcome:
    """Overwrite the firms and jobs tables and return their union, with the source in `tabla`."""
    grid = inputs.table("celdas")
    load_results = run_concurrently(
        lambda: store.replace(FIRMS, parse_construction_firms(grid)),
        lambda: store.replace(JOBS, parse_construction_jobs(grid)),
    )
    combined_df = stack(
        store.read(table).withColumn("tabla", lit(name))
        for name, table in {"empresas": FIRMS, "puestos": JOBS}.items()
    )
    return Outcome(
        combined_df.select("libro_id", "tabla", *JOBS.columns[1:]), load_results
    )


def construction_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return construction firm and job counts with their published variations."""
    return run_on_empty_store(load_construction, spark, data_dir)


def _unpivot_by_scope(
    cells: DataFrame,
    layout: Mapping[str, Mapping[str, int]],
    first_row: int,
    required: Sequence[int] = (),
) -> DataFrame:
    fields = {
        f"{scope}_{name}": Field(
            column, dot_number if name == "cantidad" else _parse_variation
        )
        for scope, columns in layout.items()
        for name, column in columns.items()
    }
    wide_df = sheets.read_rows(
        cells, {"fecha": Field(0, sheet_date), **fields}, first_row, required
    )
    columns_by_scope = {
        scope: {name: f"{scope}_{name}" for name in layout[scope]} for scope in layout
    }
    return to_long(
        wide_df.filter("fecha IS NOT NULL"),
        [*ROW_KEYS, "fecha"],
        "ambito",
        columns_by_scope,
    )


def _parse_variation(text: Column) -> Column:
    """Parse a variation, mapping '...' (the source's marker for no change) to 0."""
    return when(text == "...", 0.0).otherwise(dot_number(text))
