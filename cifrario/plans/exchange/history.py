"""Load exchange-rate histories from full snapshots in semicolon-delimited files or HTML tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, get

from cifrario.functions.dates import slash_date
from cifrario.functions.numbers import comma_number
from cifrario.operators.keyed import first_per_key
from cifrario.operators.reshape import parse_and_filter
from cifrario.plans.intake.growing_files import load_growing_files
from cifrario.plans.job import Outcome, run_on_empty_store
from cifrario.runtime import run_concurrently
from cifrario.sinks.policies import append_newer
from cifrario.sinks.store import Store, Table
from cifrario.sources import html
from cifrario.sources.downloads import LineLayout, filter_by_source
from cifrario.sources.inputs import Inputs

# The bank's files have a trailing delimiter on every line, which yields an empty fourth field.
OFFICIAL_FILE_LAYOUT = LineLayout(
    ";",
    {"fecha": slash_date, "compra": comma_number, "venta": comma_number},
    ignored_fields=1,
)

OFFICIAL_HISTORY = Table(
    "dolar_oficial",
    "id_origen bigint, posicion int, fecha date, compra double, venta double, descarga_id bigint",
)
PAGE_HISTORY = Table(
    "dolar_historico", "id_origen bigint, fecha date, valor double, descarga_id bigint"
)


def accumulate_new_quotes(pages: DataFrame) -> DataFrame:
    """Return the quotes that an incremental load of each origin's pages by date would store.

    Each date is taken from the first page that lists it, provided that no earlier page listed a
    later date. This needs only one row per origin and date, regardless of the number of pages.
    """
    rows = html.explode_table_rows(pages, "id_origen", "descarga_id")
    quotes = parse_and_filter(rows, "fecha", slash_date(get("celdas", 0))).select(
        "id_origen",
        "fecha",
        comma_number(get("celdas", 1)).alias("valor"),
        "descarga_id",
        "fila",
    )
    date_desc_window = Window.partitionBy("id_origen").orderBy(desc("fecha"))
    return (
        first_per_key(quotes, ["id_origen", "fecha"], ["descarga_id", "fila"])
        .withColumn("_first_to_reach", F.min("descarga_id").over(date_desc_window))
        .filter("descarga_id = _first_to_reach")
        .drop("fila", "_first_to_reach")
    )


def load_official_history(inputs: Inputs, store: Store) -> Outcome:
    """Append new lines from the official history files."""
    files = filter_by_source(inputs.table("descargas"), "dolar_csv")
    return Outcome.of(
        store, load_growing_files(store, OFFICIAL_HISTORY, files, OFFICIAL_FILE_LAYOUT)
    )


def load_page_history(inputs: Inputs, store: Store) -> Outcome:
    """Append the quotes newer than those stored, and report pages without a table."""
    pages = filter_by_source(inputs.table("descargas"), "dolar_html")
    invalid_pages = pages.filter(~html.has_table("contenido")).select(
        "id_origen", "descarga_id", "ruta"
    )
    load_result, _ = run_concurrently(
        lambda: append_newer(
            store, PAGE_HISTORY, accumulate_new_quotes(pages), ["id_origen"], "fecha"
        ),
        lambda: store.report("dolar_paginas_sin_tabla", invalid_pages),
    )
    return Outcome.of(store, load_result)


def fx_history_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the official exchange-rate history from downloaded files."""
    return run_on_empty_store(load_official_history, spark, data_dir)


def fx_history_html_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exchange-rate histories from downloaded HTML tables."""
    return run_on_empty_store(load_page_history, spark, data_dir)
