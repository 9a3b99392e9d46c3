"""Profile how raw cells parse before writing a job for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, when

from cifrario.functions import dates, numbers
from cifrario.functions.display import month_label
from cifrario.functions.text import fits
from cifrario.operators.reshape import parse_and_filter
from cifrario.operators.sheets import CELL_KEYS, ROW_KEYS, get_non_blank_cells
from cifrario.sources import html
from cifrario.sources.downloads import filter_by_source
from cifrario.sources.inputs import Inputs

PAGES_WITH_TABLES = ("patentamientos", "registros", "parque", "dolar_html")


def parse_number_cells(grid: DataFrame) -> DataFrame:
    """Parse each non-blank cell in every number format; missing-value markers yield null."""
    is_missing_marker = col("valor").isin(*numbers.MISSING_VALUE_MARKERS)
    parsed_by_format = {
        "numero": numbers.comma_number("valor"),
        "importe": numbers.amount("valor"),
        "entero": numbers.dotted_count("valor"),
        "fraccion": when(col("valor").endswith("%"), numbers.fraction("valor")),
    }
    value_columns = [
        when(~is_missing_marker, value).alias(name)
        for name, value in parsed_by_format.items()
    ]
    return (
        get_non_blank_cells(grid)
        .distinct()
        .select(*CELL_KEYS, *value_columns, is_missing_marker.alias("es_marca"))
    )


def parse_date_cells(grid: DataFrame) -> DataFrame:
    """Return the cells that parse as valid dates, with the matched format and month label."""
    parsed_by_format = {
        "iso": dates.parse_iso_date("valor"),
        "barras": dates.slash_date("valor"),
        "serial": dates.parse_serial_date("valor"),
        "abreviada": _parse_abbreviated_month("valor"),
        "nombre": dates.named_month("valor"),
    }
    matched_format = coalesce(
        *[when(date.isNotNull(), name) for name, date in parsed_by_format.items()]
    )
    # Most cells are numbers or labels, so prefilter with one regex before trying every format.
    candidates = get_non_blank_cells(grid).filter(
        fits("valor", "[-A-Za-z0-9/: ]{3,17}[0-9]{2}")
    )
    return (
        parse_and_filter(candidates, "fecha", coalesce(*parsed_by_format.values()))
        .distinct()
        .select(
            *CELL_KEYS,
            matched_format.alias("forma"),
            "fecha",
            month_label("fecha").alias("etiqueta"),
        )
    )


def get_last_filled_cells(grid: DataFrame) -> DataFrame:
    """Return each sheet row's label and rightmost non-blank cell, which holds its latest value."""
    return (
        get_non_blank_cells(grid)
        .groupBy(*ROW_KEYS)
        .agg(
            F.max("columna").alias("columna"),
            F.max(when(col("columna") == 0, col("valor"))).alias("etiqueta"),
            max_by("valor", "columna").alias("texto"),
        )
        .filter("columna > 0")
        .withColumn("valor", numbers.dot_number("texto"))
    )


def locale_number_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every sheet cell as a decimal, an amount, a count and a percentage."""
    return parse_number_cells(Inputs(spark, data_dir).table("celdas"))


def spanish_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every sheet cell that contains a date."""
    return parse_date_cells(Inputs(spark, data_dir).table("celdas"))


def sheet_last_filled_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published value of every sheet row."""
    return get_last_filled_cells(Inputs(spark, data_dir).table("celdas"))


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the HTML tables of all downloaded pages into one row per cell."""
    pages = filter_by_source(
        Inputs(spark, data_dir).table("descargas"), *PAGES_WITH_TABLES
    )
    return html.explode_table_cells(pages, "descarga_id")


def _parse_abbreviated_month(text: str) -> Column:
    spellings = dates.MONTHS_WITH_SEP, dates.MONTHS_WITH_SEPT
    return coalesce(*[dates.abbreviated_month(text, months) for months in spellings])
