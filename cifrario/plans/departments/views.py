"""Analyst queries over the department panel: labelled views, a lookup and release profiling."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from cifrario.functions.text import fits
from cifrario.operators.keyed import join_lookup_table
from cifrario.plans.departments.panel import (
    SCOPES,
    SUPPRESSED_VALUE,
    loaded_jobs,
    loaded_wage,
)
from cifrario.sinks.views import publish_view
from cifrario.sources.catalog import HOME_PROVINCE, entries
from cifrario.sources.inputs import Inputs

LOOKUP_YEAR, LOOKUP_ROWS = 2023, 3000
_LABEL_COLUMNS = ["fecha", "provincia", "localidad", "sector"]


def label_panel(
    panel: DataFrame, localities: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Join locality, province and sector names to the panel, dropping unmatched rows."""
    provinces = entries(catalog, "provincia", id_provincia="codigo", provincia="nombre")
    locality_lookup = localities.select(
        "id_departamento", "id_provincia", col("nombre_departamento").alias("localidad")
    )
    sector_code = when(fits("clae2", "[0-9]+"), col("clae2").try_cast("int"))
    return (
        join_lookup_table(
            panel.drop("id_provincia"), locality_lookup, "id_departamento", "fila"
        )
        .join(provinces, "id_provincia")
        .withColumn("codigo", sector_code)
        .join(entries(catalog, "sector", "codigo", sector="nombre"), "codigo")
        .select("fila", "ambito", *_LABEL_COLUMNS, loaded_jobs(), loaded_wage())
    )


def publish_panel_views(labelled: DataFrame) -> None:
    """Register the views `vista_puestos_<ambito>` and `vista_salarios_<ambito>` for both scopes."""
    for scope in SCOPES:
        scope_df = labelled.filter(col("ambito") == scope)
        publish_view(
            f"vista_puestos_{scope}", scope_df.select(*_LABEL_COLUMNS, "puestos")
        )
        publish_view(
            f"vista_salarios_{scope}", scope_df.select(*_LABEL_COLUMNS, "salario")
        )


def get_first_private_wages(
    panel: DataFrame, localities: DataFrame, province_id: int, year: int, limit: int
) -> DataFrame:
    """Return the first `limit` private wage rows for a year and a province's localities."""
    locality_lookup = localities.filter(col("id_provincia") == province_id).select(
        "id_departamento", col("nombre_departamento").alias("localidad")
    )
    in_year = col("fecha").between(
        datetime.date(year, 1, 1), datetime.date(year, 12, 31)
    )
    private_df = panel.filter((col("ambito") == "privado") & in_year)
    return (
        join_lookup_table(private_df, locality_lookup, "id_departamento", "fila")
        .select("fila", "fecha", "localidad", "clae2", loaded_wage())
        .orderBy("fila")
        .limit(limit)
    )


def profile_releases(panel: DataFrame, localities: DataFrame) -> DataFrame:
    """Profile each file and release: row count, date range, distinct codes and quality issues."""
    release_keys = ["ambito", "entrega"]
    known_departments = localities.select("id_departamento", lit(True).alias("_known"))
    has_department = col("id_departamento").isNotNull()
    row_count = col("filas")
    # Pre-aggregate by department before joining the lookup table.
    by_department = (
        panel.groupBy(*release_keys, "id_departamento")
        .agg(
            count("*").alias("filas"),
            F.min("fecha").alias("fecha_min"),
            F.max("fecha").alias("fecha_max"),
            count_if(col("puestos") == SUPPRESSED_VALUE).alias("reservadas"),
        )
        .join(known_departments, "id_departamento", "left")
    )
    profile = by_department.groupBy(*release_keys).agg(
        F.sum(row_count).alias("filas"),
        F.min("fecha_min").alias("fecha_min"),
        F.max("fecha_max").alias("fecha_max"),
        count("id_departamento").alias("departamentos"),
        F.sum(when(has_department, 0).otherwise(row_count)).alias("sin_departamento"),
        F.sum(when(has_department & isnull("_known"), row_count).otherwise(0)).alias(
            "desconocidas"
        ),
        F.sum("reservadas").alias("reservadas"),
    )
    sector_counts = panel.groupBy(*release_keys).agg(
        count_distinct("clae2").alias("sectores")
    )
    running_total = F.sum(row_count).over(
        Window.partitionBy("ambito").orderBy("entrega")
    )
    return profile.join(sector_counts, release_keys).select(
        *release_keys,
        "filas",
        "fecha_min",
        "fecha_max",
        "departamentos",
        "sectores",
        "sin_departamento",
        "desconocidas",
        "reservadas",
        running_total.alias("filas_acumuladas"),
    )


def department_labelled_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs and wages with province, locality and sector names, and register four views."""
    inputs = Inputs(spark, data_dir)
    panel = inputs.table("dp_empleo")
    localities = inputs.table("localidades")
    labelled = label_panel(panel, localities, inputs.catalog)
    publish_panel_views(labelled)
    return labelled


def province_wage_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of the home province's private wages for one year."""
    inputs = Inputs(spark, data_dir)
    panel = inputs.table("dp_empleo")
    localities = inputs.table("localidades")
    return get_first_private_wages(
        panel, localities, HOME_PROVINCE, LOOKUP_YEAR, LOOKUP_ROWS
    )


def delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a data quality profile for every release of the department files."""
    inputs = Inputs(spark, data_dir)
    return profile_releases(inputs.table("dp_empleo"), inputs.table("localidades"))
