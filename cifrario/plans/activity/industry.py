"""National and provincial industrial production indices."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import add_months, coalesce, col, max_by, struct, when

from cifrario.functions.codes import look_up
from cifrario.functions.dates import MONTHS_WITH_SEPT, abbreviated_month
from cifrario.functions.display import month_label, signed_percent
from cifrario.functions.numbers import change, dot_number, fraction
from cifrario.operators import sheets
from cifrario.operators.keyed import latest_per_key
from cifrario.operators.ordering import last_before, with_prefix_aggregates, rows_before
from cifrario.operators.reshape import stack, to_long
from cifrario.operators.sheets import SHEET_KEYS, Field
from cifrario.plans.job import Outcome, run_on_empty_store
from cifrario.runtime import run_concurrently, stage
from cifrario.sinks.policies import append_newer, append_surplus
from cifrario.sinks.store import LoadResult, Store, Table
from cifrario.sources.inputs import Inputs
from cifrario.sources.schemas import build_columns_ddl

# Sheet indices in the national workbook, and the first data row and month of each sheet.
INDEX_SHEET = 2
YEARLY_SHEET = 3
CUMULATED_SHEET = 4
FIRST_ROWS = {INDEX_SHEET: 6, YEARLY_SHEET: 17, CUMULATED_SHEET: 17}
FIRST_MONTHS = {
    INDEX_SHEET: datetime.date(2016, 1, 1),
    YEARLY_SHEET: datetime.date(2017, 1, 1),
    CUMULATED_SHEET: datetime.date(2017, 1, 1),
}
# Sheet column index of total manufacturing and of each subsector that the office tracks.
SUBSECTOR_COLUMNS = {
    "manufacturero": 3,
    "alimentos": 4,
    "textil": 21,
    "maderas": 30,
    "sustancias": 40,
    "min_no_metalicos": 53,
    "metales": 64,
}
PROVINCIAL_SUBSECTORS = (
    "general",
    "alimentos",
    "textil",
    "maderas",
    "min_no_metalicos",
    "metales",
)

_SUBSECTORS_SCHEMA = (
    f"libro_id bigint, fecha date, {build_columns_ddl('double', SUBSECTOR_COLUMNS)}"
)
_MONTHLY_VARIATION_COLUMNS = {
    subsector: f"var_mensual_{subsector}" for subsector in SUBSECTOR_COLUMNS
}
_PROVINCIAL_VARIATION_COLUMNS = {
    subsector: f"var_{subsector}" for subsector in PROVINCIAL_SUBSECTORS
}

INDICES = Table(
    "industria_indices",
    f"{_SUBSECTORS_SCHEMA}, {build_columns_ddl('double', _MONTHLY_VARIATION_COLUMNS.values())}",
)
YEARLY_VARIATIONS = Table("industria_interanual", _SUBSECTORS_SCHEMA)
CUMULATIVE_VARIATIONS = Table("industria_acumulada", _SUBSECTORS_SCHEMA)
PROVINCIAL_VARIATIONS = Table(
    "industria_provincial",
    f"libro_id bigint, fila int, fecha date, {build_columns_ddl('double', _PROVINCIAL_VARIATION_COLUMNS.values())}",
)


def parse_national_months(grid: DataFrame) -> DataFrame:
    """Parse the three sheets, treating rows with all subsectors populated as consecutive months.

    Each value gets its fractional change from the previous non-null value. Yearly variations are
    also converted to fractions, while cumulative variations remain percentages.
    """
    sheet = col("hoja")
    cells = sheets.get_non_blank_cells(grid, "ipi", *FIRST_ROWS)
    fields = {
        subsector: Field(column, dot_number)
        for subsector, column in SUBSECTOR_COLUMNS.items()
    }
    rows = sheets.read_rows(
        cells, fields, look_up(sheet, FIRST_ROWS), SUBSECTOR_COLUMNS.values()
    )
    previous_values = {
        name: last_before(subsector)
        for subsector, name in _MONTHLY_VARIATION_COLUMNS.items()
    }

    columns = {
        "fecha": add_months(look_up(sheet, FIRST_MONTHS), col("_months").cast("int"))
    }
    for subsector, monthly_column in _MONTHLY_VARIATION_COLUMNS.items():
        columns[monthly_column] = change(
            coalesce(subsector, monthly_column), monthly_column
        )
        columns[subsector] = col(subsector) / when(
            sheet == YEARLY_SHEET, 100
        ).otherwise(1)
    months = with_prefix_aggregates(
        rows, SHEET_KEYS, ["fila"], _months=rows_before(), **previous_values
    )
    return months.withColumns(columns).drop("_months")


def build_national_headline(
    indices: DataFrame, yearly: DataFrame, cumulative: DataFrame
) -> DataFrame:
    """Return each subsector's latest index and percent variations per workbook.

    Only workbooks present in all three tables are included, and the tables may end in different
    months. `fecha` and `periodo` refer to the yearly variation, `fecha_indice` to the index and its
    monthly variation, and `fecha_acumulada` to the cumulative variation.
    """

    def get_latest_record(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("libro_id").agg(max_by(struct("*"), "fecha").alias(alias))

    columns_by_subsector = {
        subsector: {
            "indice": f"_indices.{subsector}",
            "var_mensual": col(f"_indices.{monthly_column}") * 100,
            "var_interanual": col(f"_yearly.{subsector}") * 100,
            "var_acumulada": f"_cumulated.{subsector}",
            "fecha_indice": "_indices.fecha",
            "fecha_acumulada": "_cumulated.fecha",
        }
        for subsector, monthly_column in _MONTHLY_VARIATION_COLUMNS.items()
    }
    latest_df = (
        get_latest_record(indices, "_indices")
        .join(get_latest_record(yearly, "_yearly"), "libro_id")
        .join(get_latest_record(cumulative, "_cumulated"), "libro_id")
        .withColumns(
            {"fecha": col("_yearly.fecha"), "periodo": month_label("_yearly.fecha")}
        )
    )
    return to_long(
        latest_df, ["libro_id", "fecha", "periodo"], "rama", columns_by_subsector
    )


def parse_provincial_variations(grid: DataFrame) -> DataFrame:
    """Parse the finalised, dated rows of the manually maintained provincial sheet as fractions."""
    fields = {
        "fecha": Field(0, _parse_provincial_month),
        **sheets.consecutive_fields(
            1, _PROVINCIAL_VARIATION_COLUMNS.values(), fraction
        ),
        "finalizada": Field(7, sheets.is_final),
    }
    rows = sheets.read_rows(
        sheets.get_non_blank_cells(grid, "ipi_provincial", 0), fields, first_row=2
    )
    return rows.filter("finalizada AND fecha IS NOT NULL")


def build_provincial_headline(variations: DataFrame) -> DataFrame:
    """Return each subsector's yearly variation and display label from each workbook's last row."""
    columns_by_subsector = {
        subsector: {"var_interanual": col(name) * 100}
        for subsector, name in _PROVINCIAL_VARIATION_COLUMNS.items()
    }
    latest_df = latest_per_key(variations, ["libro_id"], ["fila"])
    with_period_df = latest_df.withColumn("periodo", month_label("fecha"))
    long_df = to_long(
        with_period_df, ["libro_id", "fecha", "periodo"], "rama", columns_by_subsector
    )
    return long_df.withColumn("etiqueta", signed_percent("var_interanual"))


def load_national_industry(inputs: Inputs, store: Store) -> Outcome:
    """Append new months to the three tables. The bulletin is due only if all three get new rows.

    The result is the union of all measures, identified by `medida`.
    """
    months = stage(parse_national_months(inputs.table("celdas")))

    def append_sheet(table: Table, sheet: int) -> LoadResult:
        rows = months.filter(col("hoja") == sheet)
        return append_newer(store, table, rows, ["libro_id"], "fecha")

    load_results = run_concurrently(
        lambda: append_sheet(INDICES, INDEX_SHEET),
        lambda: append_sheet(YEARLY_VARIATIONS, YEARLY_SHEET),
        lambda: append_sheet(CUMULATIVE_VARIATIONS, CUMULATED_SHEET),
    )
    indices, yearly, cumulative = (store.read(result.table) for result in load_results)
    value_columns = dict(zip(SUBSECTOR_COLUMNS, SUBSECTOR_COLUMNS))
    keys = ["libro_id", "fecha"]
    measures = stack(
        [
            to_long(
                indices,
                keys,
                "medida",
                {"indice": value_columns, "var_mensual": _MONTHLY_VARIATION_COLUMNS},
            ),
            to_long(yearly, keys, "medida", {"var_interanual": value_columns}),
            to_long(cumulative, keys, "medida", {"var_acumulada": value_columns}),
        ]
    )
    return Outcome(
        measures.select("libro_id", "medida", "fecha", *SUBSECTOR_COLUMNS), load_results
    )


def load_provincial_industry(inputs: Inputs, store: Store) -> Outcome:
    """Append the rows that were finalised since the last load."""
    rows = parse_provincial_variations(inputs.table("celdas"))
    return Outcome.of(
        store,
        append_surplus(store, PROVINCIAL_VARIATIONS, rows, ["libro_id"], ["fila"]),
    )


def industry_index_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national index by subsector, with monthly, yearly and cumulative variations."""
    return run_on_empty_store(load_national_industry, spark, data_dir)


def provincial_industry_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalised yearly variations of the provincial industrial index."""
    return run_on_empty_store(load_provincial_industry, spark, data_dir)


def industry_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the workbooks into a scratch store and return the national industry bulletin metrics."""
    store = Store.scratch(spark)
    load_national_industry(Inputs(spark, data_dir), store)
    return build_national_headline(
        store.read(INDICES),
        store.read(YEARLY_VARIATIONS),
        store.read(CUMULATIVE_VARIATIONS),
    )


def provincial_industry_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provincial industry bulletin metrics."""
    return build_provincial_headline(
        parse_provincial_variations(Inputs(spark, data_dir).table("celdas"))
    )


def _parse_provincial_month(text: Column) -> Column:
    return abbreviated_month(text, MONTHS_WITH_SEPT, year_digits=[4])
