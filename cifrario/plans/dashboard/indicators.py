"""Traffic-light dashboard indicators, loaded from a manual sheet or computed from source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cifrario.functions.dates import MONTHS_WITH_SEP, abbreviated_month
from cifrario.functions.numbers import (
    change,
    deflated,
    fraction_in_thousandths,
    nan_to_null,
)
from cifrario.operators import sheets
from cifrario.operators.reshape import stack
from cifrario.operators.series import MonthlySeries
from cifrario.operators.sheets import SHEET_KEYS, Field
from cifrario.plans.dashboard import DASHBOARD_START
from cifrario.plans.employment.sheets import PROVINCIAL_PRIVATE
from cifrario.plans.fuel.exports import aggregate_province_months
from cifrario.plans.job import Outcome, run_on_empty_store
from cifrario.plans.prices.indices import GENERAL_LEVEL, pivot_regional_indices
from cifrario.runtime import run_concurrently, stage
from cifrario.sinks.store import Store, Table
from cifrario.sources.catalog import NATION
from cifrario.sources.inputs import Inputs
from cifrario.sources.schemas import build_columns_ddl

MONTH_ROW, FIRST_INDICATOR_ROW = 1, 2
# Indicator names in sheet row order.
INDICATORS = (
    "combustible",
    "autos",
    "motos",
    "pasajeros_terminal",
    "pasajeros_aeropuerto",
    "supermercados",
    "exportaciones_dolares",
    "exportaciones_toneladas",
    "empleo_privado",
    "industria",
)

DASHBOARD = Table(
    "semaforo",
    f"libro_id bigint, columna int, fecha date, {build_columns_ddl('double', INDICATORS)}",
)

_PROVINCE_MONTH_KEY = ["id_provincia", "fecha"]


def parse_sheet_months(grid: DataFrame) -> DataFrame:
    """Return one row per sheet column, up to the last column with an indicator value.

    `fecha` is null if `mes` is invalid.
    """
    cells = sheets.get_non_blank_cells(grid, "semaforo", 0)
    indicator_fields = sheets.consecutive_fields(
        FIRST_INDICATOR_ROW, INDICATORS, fraction_in_thousandths
    )
    indicator_cells = cells.filter(
        col("fila").isin([field.position for field in indicator_fields.values()])
    )
    return (
        sheets.read_columns(
            cells, {"mes": Field(MONTH_ROW), **indicator_fields}, first_column=1
        )
        .join(sheets.get_sheet_extents(indicator_cells), SHEET_KEYS)
        .filter("columna <= ultima_columna")
        .withColumn("fecha", abbreviated_month("mes", MONTHS_WITH_SEP, year_digits=[2]))
    )


def compute_dashboard(
    fuel: DataFrame,
    turnover: DataFrame,
    prices: DataFrame,
    employment: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Compute monthly indicators per province, with year-over-year changes.

    The indicators are fuel sales, inflation-adjusted supermarket turnover and private-sector jobs.
    """
    turnover_with_cpi = (
        turnover.select(
            "id_cadena", "id_region", *_PROVINCE_MONTH_KEY, "total_facturacion"
        )
        .distinct()
        .join(
            pivot_regional_indices(prices, {GENERAL_LEVEL: "indice"}),
            ["id_region", "fecha"],
            "left",
        )
    )
    private_jobs = (
        employment.filter(col("id_tipo_registro") == PROVINCIAL_PRIVATE)
        .select("id_rama", *_PROVINCE_MONTH_KEY, "cantidad_con_estacionalidad")
        .distinct()
    )
    indicators = {
        "combustible": aggregate_province_months(fuel, catalog).withColumnRenamed(
            "cantidad", "valor"
        ),
        "supermercados": _sum_by_province_month(
            turnover_with_cpi, deflated("total_facturacion", "indice")
        ),
        "empleo": _sum_by_province_month(
            private_jobs, col("cantidad_con_estacionalidad") * 1000
        ),
    }
    totals = stack(
        df.select(lit(name).alias("indicador"), "*") for name, df in indicators.items()
    )
    prior_year_value = MonthlySeries(["indicador", "id_provincia"]).months_back(
        "valor", 12
    )
    dashboard_df = totals.filter(
        (col("id_provincia") != NATION) & (col("fecha") >= DASHBOARD_START)
    )
    return dashboard_df.withColumn("var_interanual", change("valor", prior_year_value))


def load_dashboard_sheet(inputs: Inputs, store: Store) -> Outcome:
    """Overwrite the dashboard table and report the sheet columns with an invalid month."""
    months = stage(parse_sheet_months(inputs.table("celdas")))
    invalid_df = months.filter("fecha IS NULL").select("libro_id", "columna", "mes")
    load_result, _ = run_concurrently(
        lambda: store.replace(DASHBOARD, months.filter("fecha IS NOT NULL")),
        lambda: store.report("semaforo_meses_invalidos", invalid_df),
    )
    return Outcome.of(store, load_result)


def dashboard_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten manually maintained dashboard indicators, one row per month."""
    return run_on_empty_store(load_dashboard_sheet, spark, data_dir)


def provincial_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard for every province from the source tables."""
    inputs = Inputs(spark, data_dir)
    table_names = [
        "ventas_combustible",
        "supermercado_encuesta",
        "ipc_valores",
        "sipa_valores",
    ]
    return compute_dashboard(*map(inputs.table, table_names), inputs.catalog)


def _sum_by_province_month(df: DataFrame, value: Column) -> DataFrame:
    return df.groupBy(*_PROVINCE_MONTH_KEY).agg(
        F.sum(nan_to_null(value)).alias("valor")
    )
