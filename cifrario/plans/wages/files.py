"""Load the minimum wage and the wage indices, each published as a single cumulative CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, first

from cifrario.functions.dates import iso_date, month_index, slash_date
from cifrario.functions.display import month_label, signed_percent
from cifrario.functions.numbers import comma_number, dot_number
from cifrario.operators.keyed import latest_per_key
from cifrario.operators.series import VARIATIONS, MonthlySeries, Series
from cifrario.plans.intake.growing_files import accumulate_lines, load_growing_files
from cifrario.plans.job import Outcome, run_on_empty_store
from cifrario.sinks.store import Store, Table
from cifrario.sources.downloads import LineLayout, filter_by_source
from cifrario.sources.inputs import Inputs
from cifrario.sources.schemas import build_columns_ddl

WAGE_INDEX_COLUMNS = (
    "is_sector_privado_registrado",
    "is_sector_publico",
    "is_total_registrado",
    "is_sector_no_registrado",
    "is_indice_total",
)

MINIMUM_WAGE_LAYOUT = LineLayout(
    ",",
    {
        "fecha": iso_date,
        "mensual": dot_number,
        "diario": dot_number,
        "hora": dot_number,
    },
)
WAGE_INDEX_LAYOUT = LineLayout(
    ";", {"periodo": slash_date, **dict.fromkeys(WAGE_INDEX_COLUMNS, comma_number)}
)

MINIMUM_WAGE = Table(
    "salario_minimo",
    "id_origen bigint, posicion int, fecha date, mensual double, diario double, hora double,"
    " descarga_id bigint",
)
WAGE_INDEX = Table(
    "indice_salarios",
    f"id_origen bigint, posicion int, periodo date, {build_columns_ddl('double', WAGE_INDEX_COLUMNS)},"
    " descarga_id bigint",
)


def compute_minimum_wage_variations(wages: DataFrame) -> DataFrame:
    """Compute the monthly wage's change from the previous row, a year earlier and last December.

    If a month has several rows, the first is used as the baseline. An origin has no more rows
    than its longest file, so it fits in a single window partition.
    """
    month_window = Window.partitionBy("id_origen", month_index("fecha")).orderBy(
        "posicion"
    )
    baselines = MonthlySeries(["id_origen"]).by_calendar("_base")
    baselines = baselines._replace(value=col("mensual"), previous=col("_previous"))
    return (
        wages.withColumn(
            "_previous", Series(["id_origen"], "posicion").rows_back("mensual", 1)
        )
        .withColumn("_base", first("mensual").over(month_window))
        .withColumns(baselines.variations())
        .drop("_previous", "_base")
    )


def build_minimum_wage_headline(wages: DataFrame) -> DataFrame:
    """Return each origin's last row with its month label and numeric and formatted variations."""
    latest_rows = latest_per_key(
        compute_minimum_wage_variations(wages), ["id_origen"], ["posicion"]
    )
    labels = [
        signed_percent(name).alias(name.replace("var_", "etiqueta_"))
        for name in VARIATIONS
    ]
    return latest_rows.select(
        "id_origen",
        "fecha",
        month_label("fecha").alias("periodo"),
        "mensual",
        *VARIATIONS,
        *labels,
    )


def load_minimum_wage(inputs: Inputs, store: Store) -> Outcome:
    """Append new lines from the minimum wage files. The bulletin is due only if any were added."""
    files = filter_by_source(inputs.table("descargas"), "salario_minimo")
    load = load_growing_files(store, MINIMUM_WAGE, files, MINIMUM_WAGE_LAYOUT)
    return Outcome(compute_minimum_wage_variations(store.read(MINIMUM_WAGE)), [load])


def load_wage_index(inputs: Inputs, store: Store) -> Outcome:
    """Append new lines from the wage index files."""
    files = filter_by_source(inputs.table("descargas"), "indice_salarios")
    return Outcome.of(
        store, load_growing_files(store, WAGE_INDEX, files, WAGE_INDEX_LAYOUT)
    )


def minimum_wage_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum wage with its monthly, yearly and year-to-date variations."""
    return run_on_empty_store(load_minimum_wage, spark, data_dir)


def minimum_wage_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline figures for the minimum wage bulletin."""
    files = filter_by_source(
        Inputs(spark, data_dir).table("descargas"), "salario_minimo"
    )
    return build_minimum_wage_headline(accumulate_lines(files, MINIMUM_WAGE_LAYOUT))


def wage_index_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five wage indices, loaded incrementally from the downloaded files."""
    return run_on_empty_store(load_wage_index, spark, data_dir)
