"""Load and aggregate the declared fuel sale lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    when,
)

from cifrario.functions.dates import month_start
from cifrario.functions.numbers import nan_to_null
from cifrario.operators.series import resample_monthly
from cifrario.plans.job import Outcome, run_on_empty_store
from cifrario.runtime import run_concurrently
from cifrario.sinks.policies import append_file_tail
from cifrario.sinks.store import Store, Table
from cifrario.sources.catalog import entries
from cifrario.sources.inputs import Inputs

# Placeholder values that the source uses for lines with no province.
PROVINCE_PLACEHOLDERS = ("S/D", "no aplica", "Provincia")

# 2^14 registers give a standard error of 0.8 percent, and small counts are nearly exact.
HLL_LG_CONFIG_K = 14

SALES = Table(
    "combustible",
    "fila bigint, fecha date, producto string, id_provincia int, provincia_sin_codigo string,"
    " cantidad double",
)


def has_valid_month() -> Column:
    return month_start("anio", "mes").isNotNull()


def has_plausible_month() -> Column:
    """Range-check year and month, as a mistyped year could make a series span millennia."""
    return col("anio").between(1900, 2100) & col("mes").between(1, 12)


def clean_sale_lines(lines: DataFrame) -> DataFrame:
    """Add the month start as `fecha` (null if invalid) and replace NaN quantities with null."""
    return lines.withColumns(
        {"fecha": month_start("anio", "mes"), "cantidad": nan_to_null("cantidad")}
    )


def add_province_codes(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Apply `clean_sale_lines` and add `id_provincia`, null without an exact official-name match."""
    provinces = entries(catalog, "provincia", provincia="nombre", id_provincia="codigo")
    return clean_sale_lines(lines).join(provinces, "provincia", "left")


def get_valid_sales(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Drop lines with an invalid month or placeholder province, then apply `add_province_codes`.

    Unmatched province names are kept in `provincia_sin_codigo`.
    """
    is_not_placeholder = isnull("provincia") | ~col("provincia").isin(
        *PROVINCE_PLACEHOLDERS
    )
    return add_province_codes(
        lines.filter(has_valid_month() & is_not_placeholder), catalog
    ).withColumn("provincia_sin_codigo", when(isnull("id_provincia"), col("provincia")))


def aggregate_seller_months(lines: DataFrame) -> DataFrame:
    """Aggregate line count and quantity per seller, unit and month, filling gaps with zeros."""
    keys = ["empresa", "unidad"]
    cleaned_lines = clean_sale_lines(
        lines.filter(has_plausible_month()).dropna(subset=keys)
    )
    return resample_monthly(
        cleaned_lines, keys, lineas=count("*"), cantidad=F.sum("cantidad")
    )


def estimate_active_sellers(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count lines and estimate distinct sellers per province and year, using HyperLogLog."""
    # The sketch ignores empty strings, so add a prefix to count an empty name as a seller.
    sketch = hll_sketch_agg(concat(lit("#"), "empresa"), HLL_LG_CONFIG_K)
    return (
        add_province_codes(lines, catalog)
        .filter("id_provincia IS NOT NULL AND anio IS NOT NULL")
        .groupBy("id_provincia", "anio")
        .agg(count("*").alias("lineas"), hll_sketch_estimate(sketch).alias("empresas"))
    )


def load_fuel_sales(inputs: Inputs, store: Store) -> Outcome:
    """Append the file's new lines, and report lines with an invalid month.

    A line with an unknown province is kept, with that name in `provincia_sin_codigo`.
    """
    lines = inputs.table("ventas_combustible")
    sales = get_valid_sales(lines, inputs.catalog)
    load_result, _ = run_concurrently(
        lambda: append_file_tail(store, SALES, sales, "fila"),
        lambda: store.report("combustible_sin_mes", lines.filter(~has_valid_month())),
    )
    return Outcome.of(store, load_result)


def fuel_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fuel sale lines with their dates and province codes."""
    return run_on_empty_store(load_fuel_sales, spark, data_dir)


def monthly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each fuel seller's sales to a gap-free monthly series."""
    return aggregate_seller_months(Inputs(spark, data_dir).table("ventas_combustible"))


def approx_distinct_fuel_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of active fuel sellers per province and year."""
    inputs = Inputs(spark, data_dir)
    return estimate_active_sellers(inputs.table("ventas_combustible"), inputs.catalog)
