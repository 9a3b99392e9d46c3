"""Export fuel sales as monthly arrays for the dashboard and yearly CSV files for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from cifrario.operators.series import collect_series
from cifrario.plans.dashboard import DASHBOARD_START
from cifrario.plans.fuel.sales import SALES, add_province_codes, load_fuel_sales
from cifrario.plans.job import Outcome, run_on_empty_store, rebuild_table
from cifrario.sinks.formats import CSV, JSON_LINES
from cifrario.sinks.store import LoadResult, Store, Table
from cifrario.sources.inputs import Inputs
from cifrario.sources.schemas import SCHEMAS

MONTHLY_SERIES_EXPORT = Table(
    "exportes/combustible_mensual",
    "id_provincia int, meses array<date>, cantidades array<double>",
    format=JSON_LINES,
)
YEARLY_CSV_EXPORT = Table(
    "exportes/combustible_csv",
    f"{SCHEMAS['ventas_combustible']}, carpeta int",
    partition_by=("carpeta",),
    format=CSV,
)


def aggregate_province_months(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sum fuel sales per known province and dashboard month; null if all quantities are null."""
    return _sum_by_province_month(
        add_province_codes(lines.filter(col("anio") >= DASHBOARD_START.year), catalog)
    )


def read_yearly_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the CSV export, including each row's year partition (`carpeta`) and file (`archivo`)."""
    lines = (
        spark.read.options(**CSV.read_options)
        .schema(YEARLY_CSV_EXPORT.schema)
        .csv(export_dir)
    )
    return lines.withColumn("archivo", col("_metadata.file_path"))


def export_fuel_vectors(inputs: Inputs, store: Store) -> Outcome:
    """Export each province's months and quantities as two parallel arrays."""
    monthly_sales = aggregate_province_months(
        inputs.table("ventas_combustible"), inputs.catalog
    )
    return rebuild_table(
        store, MONTHLY_SERIES_EXPORT, _collect_series_arrays(monthly_sales)
    )


def publish_fuel(inputs: Inputs, store: Store) -> Outcome:
    """Append new sale lines and refresh the monthly series export if the sales table changed."""
    [append_result], export_result = load_fuel_sales(inputs, store).loads, LoadResult(
        MONTHLY_SERIES_EXPORT
    )
    if store.has(SALES):
        series_arrays = _collect_series_arrays(
            _sum_by_province_month(store.read(SALES))
        )
        export_result = store.refresh(
            MONTHLY_SERIES_EXPORT, lambda: series_arrays, store.state(SALES)
        )
    return Outcome(
        store.read(MONTHLY_SERIES_EXPORT),
        [append_result, export_result],
        signals=[export_result],
    )


def export_fuel_files(inputs: Inputs, store: Store) -> Outcome:
    """Export all sale lines unchanged, partitioned by year.

    The result is read back from the exported files, and `notice` holds the row count per file.
    """
    lines = inputs.table("ventas_combustible").withColumn("carpeta", col("anio"))
    load_result = store.replace(YEARLY_CSV_EXPORT, lines)
    [export_dir] = store.paths(YEARLY_CSV_EXPORT)
    exported_lines = read_yearly_files(store.spark, export_dir)
    row_counts = exported_lines.groupBy("carpeta", "archivo").agg(
        count("*").alias("lineas")
    )
    return Outcome(exported_lines, [load_result], notice=row_counts)


def fuel_monthly_series_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export monthly fuel sales as one row of arrays per province."""
    return run_on_empty_store(export_fuel_vectors, spark, data_dir)


def csv_folder_export_and_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fuel sale lines to yearly CSV files and read them back."""
    lines = run_on_empty_store(export_fuel_files, spark, data_dir)
    return lines.select(
        "fila", "carpeta", "mes", "empresa", "producto", "provincia", "pais", "cantidad"
    )


def _sum_by_province_month(sales: DataFrame) -> DataFrame:
    dashboard_sales = sales.filter(
        isnotnull("id_provincia") & (col("fecha") >= DASHBOARD_START)
    )
    return dashboard_sales.groupBy("id_provincia", "fecha").agg(
        F.sum("cantidad").alias("cantidad")
    )


def _collect_series_arrays(monthly_sales: DataFrame) -> DataFrame:
    return collect_series(
        monthly_sales.fillna(0), ["id_provincia"], "cantidad", "meses", "cantidades"
    )
