"""The department lookup table and yearly population estimates.

A row whose department code equals its province code is that province's total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    get,
    lit,
    posexplode,
    size,
    sqrt,
    transform,
    try_divide,
    when,
)

from cifrario.functions.dates import month_start
from cifrario.plans.job import Outcome, run_on_empty_store, rebuild_table
from cifrario.sinks.store import Store, Table
from cifrario.sinks.views import publish_view
from cifrario.sources.catalog import entries
from cifrario.sources.inputs import Inputs

DEPARTMENT_LOOKUP = Table(
    "departamentos",
    "id_departamento bigint, nombre_departamento string, id_provincia int,"
    " nombre_provincia string, provincia string",
)
ESTIMATES = Table(
    "censo_estimaciones",
    "id_departamento bigint, id_provincia int, fecha date, poblacion bigint",
)


def explode_yearly_population(localities: DataFrame) -> DataFrame:
    """Explode to one row per locality and year (`anio`), with `fecha` set to 1 January.

    `poblacion` is the array element at the same index as the year, or null if there is none.
    """
    exploded_df = localities.select("*", posexplode("anios").alias("_position", "anio"))
    columns = {
        "poblacion": get("poblacion", "_position"),
        "fecha": month_start("anio", lit(1)),
    }
    return exploded_df.withColumns(columns).drop("anios", "_position")


def join_province_names(localities: DataFrame, catalog: DataFrame) -> DataFrame:
    """Drop province totals and left join each department's official province name (`provincia`)."""
    provinces = entries(catalog, "provincia", id_provincia="codigo", provincia="nombre")
    departments = localities.filter("id_departamento <> id_provincia")
    return departments.join(provinces, "id_provincia", "left")


def label_population(localities: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return yearly population with department and province names, dropping unknown provinces."""
    departments = join_province_names(localities, catalog).filter(
        "provincia IS NOT NULL"
    )
    department_name = col("nombre_departamento").alias("departamento")
    return explode_yearly_population(departments).select(
        "id_departamento", "fecha", "provincia", department_name, "poblacion"
    )


def standardise_population(localities: DataFrame) -> DataFrame:
    """Compute each year's population z-score from its series' mean and sample standard deviation.

    Each series is stored as an array in a single row, so its statistics need no shuffle.
    """
    non_null_values = array_compact(F.slice("poblacion", 1, size("anios")))
    sum_of_squares = _total(
        transform(non_null_values, lambda value: F.pow(value - col("media"), 2))
    )
    stddev = when(
        size(non_null_values) > 1,
        sqrt(try_divide(sum_of_squares, size(non_null_values) - 1)),
    )
    stats_df = (
        localities.filter(size("anios") > 0)
        .withColumn("media", try_divide(_total(non_null_values), size(non_null_values)))
        .withColumn("desvio", stddev)
    )
    z_score = try_divide(col("poblacion") - col("media"), "desvio").alias("z")
    return explode_yearly_population(stats_df).select(
        "id_departamento", "anio", "poblacion", "media", "desvio", z_score
    )


def load_department_dictionary(inputs: Inputs, store: Store) -> Outcome:
    """Overwrite the department lookup table."""
    departments = join_province_names(inputs.table("localidades"), inputs.catalog)
    return rebuild_table(store, DEPARTMENT_LOOKUP, departments)


def load_population_estimates(inputs: Inputs, store: Store) -> Outcome:
    """Overwrite the long-format population estimates table, including province totals."""
    return rebuild_table(
        store, ESTIMATES, explode_yearly_population(inputs.table("localidades"))
    )


def locality_dictionary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every department with its province's official name."""
    return run_on_empty_store(load_department_dictionary, spark, data_dir)


def census_estimates_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population estimates by area and year."""
    return run_on_empty_store(load_population_estimates, spark, data_dir)


def census_labelled_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the `vista_censo` view: yearly population by named department and province."""
    inputs = Inputs(spark, data_dir)
    labelled_df = label_population(inputs.table("localidades"), inputs.catalog)
    return publish_view("vista_censo", labelled_df)


def population_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population z-scores, which make large and small areas comparable."""
    return standardise_population(Inputs(spark, data_dir).table("localidades"))


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
