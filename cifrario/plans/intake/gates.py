"""Decide what needs loading or rebuilding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    max_by,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from cifrario.operators.ordering import max_before, last_before, with_prefix_aggregates
from cifrario.operators.ranges import balanced_range_id
from cifrario.plans.baskets.indicators import ALL_BASKETS
from cifrario.runtime import stage
from cifrario.sources.downloads import split_data_lines, filter_by_source
from cifrario.sources.inputs import Inputs

DELIMITED_FILES = ("dolar_csv", "indice_salarios", "salario_minimo")


def evaluate_reload_rules(files: DataFrame) -> DataFrame:
    """Evaluate three reload rules per file: row count grew, row count changed, content changed.

    Under the first rule the table's row count is the maximum over all earlier files. Under the
    others it always matches the previous file, in row count or in content. Content is compared
    by the SHA-256 of the sorted lines, which avoids shuffling the file contents.
    """
    file_stats = files.withColumn("_lines", split_data_lines("contenido")).select(
        "descarga_id",
        "id_origen",
        size("_lines").cast("bigint").alias("filas"),
        _digest(col("_lines")).alias("_digest"),
    )
    stats_with_history = with_prefix_aggregates(
        stage(file_stats),
        ["id_origen"],
        ["descarga_id"],
        balanced_range_id(files, "descarga_id"),
        _longest=max_before("filas"),
        _last_length=last_before("filas"),
        _last_digest=last_before("_digest"),
    )
    stored_digest = coalesce("_last_digest", _digest(array().cast("array<string>")))
    return stats_with_history.select(
        "descarga_id",
        "id_origen",
        "filas",
        (col("filas") > zeroifnull("_longest")).alias("recarga_si_crece"),
        (col("filas") != zeroifnull("_last_length")).alias("recarga_si_cambia_cuenta"),
        (col("_digest") != stored_digest).alias("recarga_si_difiere"),
    )


def compute_repair_flags(series: DataFrame) -> DataFrame:
    """Flag series whose latest value is null, and areas that are ready to rebuild.

    An area is ready when all four baskets end in the same month with a non-null value.
    """
    keys = ["id_area", "indicador", "sector"]
    series_stats = (
        series.distinct()
        .groupBy(*keys)
        .agg(
            count("*").alias("meses"),
            F.max("fecha").alias("ultima_fecha"),
            max_by("valor", "fecha").alias("ultimo_valor"),
        )
        .withColumn("reparar", isnull("ultimo_valor"))
    )
    baskets_aligned = (count("*") == len(ALL_BASKETS)) & (
        F.min("ultima_fecha") == F.max("ultima_fecha")
    )
    area_readiness = (
        series_stats.filter(col("indicador").isin(*ALL_BASKETS) & (col("sector") == 0))
        .groupBy("id_area")
        .agg((baskets_aligned & ~bool_or("reparar")).alias("area_lista"))
    )
    return series_stats.join(area_readiness, "id_area", "left").fillna(
        False, ["area_lista"]
    )


def reload_gate_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the downloaded files that each of the three reload rules would load."""
    return evaluate_reload_rules(
        filter_by_source(Inputs(spark, data_dir).table("descargas"), *DELIMITED_FILES)
    )


def series_repair_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the stored series that need repair and the areas whose basket tables can be rebuilt."""
    return compute_repair_flags(Inputs(spark, data_dir).table("series_mensuales"))


def _digest(lines: Column) -> Column:
    return sha2(array_join(sort_array(lines), "\n"), 256)
