"""Load alternative inflation sources and build the table that compares all sources."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    inline,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    struct,
    when,
)

from cifrario.functions.dates import months_after, named_month, sheet_date
from cifrario.functions.numbers import comma_number, dot_number, percent_points
from cifrario.operators import sheets
from cifrario.operators.keyed import first_per_key
from cifrario.operators.reshape import stack, to_wide
from cifrario.operators.series import Series, fill_missing_months
from cifrario.operators.sheets import Field
from cifrario.plans.job import Outcome, run_on_empty_store, rebuild_table
from cifrario.runtime import run_concurrently
from cifrario.sinks.policies import append_new_keys
from cifrario.sinks.store import Store, Table
from cifrario.sources.downloads import filter_by_source
from cifrario.sources.html import extract_first_element_text
from cifrario.sources.inputs import Inputs
from cifrario.sources.schemas import build_columns_ddl

SOURCES = ("ipc_nacion", "ipc_nea", "ipc_caba", "ipc_online", "ipc_rem")
BASELINE_SOURCE = "ipc_online"
_POST_RATE_COLUMNS = (
    "variacion_mensual",
    "variacion_interanual",
    "variacion_acumulada",
)

CITY_INFLATION = Table(
    "ipc_ciudad", "libro_id bigint, fila int, fecha date, var_mensual double"
)
ONLINE_INFLATION = Table(
    "ipc_online",
    f"id_origen bigint, fecha date, {build_columns_ddl('double', _POST_RATE_COLUMNS)}, descarga_id bigint",
)
CUMULATIVE_INFLATION = Table(
    "ipc_acumulados",
    "id_area bigint, fecha date, "
    + build_columns_ddl(
        "double", [*SOURCES, *[f"{source}_acum" for source in SOURCES]]
    ),
)


class EnteredRates(NamedTuple):
    """Manually entered percentage rates for consecutive months, beginning at `start`."""

    start: datetime.date
    rates: Sequence[float]


def parse_city_inflation(grid_df: DataFrame) -> DataFrame:
    """Parse the rows of a city's workbook that have a valid date and a non-blank rate."""
    fields = {"fecha": Field(0, sheet_date), "var_mensual": Field(5, dot_number)}
    cells_df = sheets.get_non_blank_cells(grid_df, "ipc_ciudad", 0)
    return sheets.read_rows(cells_df, fields, first_row=5, required=[5]).filter(
        "fecha IS NOT NULL"
    )


def parse_online_posts(downloads_df: DataFrame) -> DataFrame:
    """Parse the month and rates of each post; `completa` is false if any fails to parse.

    The title contains the month and the subtitle is the monthly rate. The first paragraph
    repeats that rate, followed by the year-over-year and cumulative rates.
    """
    title = extract_first_element_text("contenido", "h1")
    rate_strings = regexp_extract_all(
        extract_first_element_text("contenido", "p"), lit("[0-9]+,[0-9]+"), 0
    )
    raw_fields = struct(
        regexp_extract(title, r"\p{L}+ [0-9]{4}", 0).alias("_month"),
        extract_first_element_text("contenido", "h2").alias("_subtitle"),
        rate_strings.alias("_figures"),
    )
    parsed_cols = {
        "fecha": named_month("_month"),
        "variacion_mensual": percent_points("_subtitle"),
        "variacion_interanual": comma_number(get("_figures", 1)),
        "variacion_acumulada": comma_number(get("_figures", 2)),
    }
    id_cols = ["id_origen", "descarga_id", "ruta"]
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in parsed_cols))
    return (
        filter_by_source(downloads_df, "ipc_online")
        .select(*id_cols, inline(array(raw_fields)))
        .withColumns(parsed_cols)
        .select(*id_cols, *parsed_cols, is_complete.alias("completa"))
    )


def compute_cumulative_inflation(
    series_df: DataFrame, entered: Mapping[str, EnteredRates] | None = None
) -> DataFrame:
    """Pivot the five sources to columns and compound each from the area's first online month.

    Manual rates in `entered` override the stored source of the same name in every area.
    """
    rates_df = series_df.filter(col("indicador").isin(*SOURCES))
    if entered:
        rates_df = _apply_manual_rates(rates_df, entered)
    baseline_start = F.min(when(col("indicador") == BASELINE_SOURCE, col("fecha")))
    column_names = dict(zip(SOURCES, SOURCES))
    pivoted_df = (
        to_wide(
            rates_df,
            ["id_area", "fecha"],
            "indicador",
            "valor",
            column_names,
            _start=baseline_start,
        )
        .withColumn("_start", F.min("_start").over(Window.partitionBy("id_area")))
        .filter("fecha >= _start")
        .drop("_start")
    )
    area_series = Series(["id_area"])
    cumulative_cols = {
        f"{source}_acum": area_series.compounded(source) for source in SOURCES
    }
    return fill_missing_months(pivoted_df, ["id_area"]).withColumns(cumulative_cols)


def load_city_inflation(inputs: Inputs, store: Store) -> Outcome:
    """Overwrite the city inflation table."""
    return rebuild_table(
        store, CITY_INFLATION, parse_city_inflation(inputs.table("celdas"))
    )


def load_online_inflation(inputs: Inputs, store: Store) -> Outcome:
    """Append each new month from its earliest complete post, and report incomplete posts."""
    posts_df = parse_online_posts(inputs.table("descargas"))
    keys = ["id_origen", "fecha"]
    earliest_df = first_per_key(posts_df.filter("completa"), keys, ["descarga_id"])
    load, _ = run_concurrently(
        lambda: append_new_keys(store, ONLINE_INFLATION, earliest_df, keys),
        lambda: store.report("ipc_online_rechazadas", posts_df.filter("NOT completa")),
    )
    return Outcome.of(store, load)


def build_cumulated_inflation(
    inputs: Inputs, store: Store, entered: Mapping[str, EnteredRates] | None = None
) -> Outcome:
    """Overwrite the table that compares the inflation sources."""
    return rebuild_table(
        store,
        CUMULATIVE_INFLATION,
        compute_cumulative_inflation(inputs.table("series_mensuales"), entered),
    )


def city_inflation_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a city's monthly inflation, parsed from its workbooks."""
    return run_on_empty_store(load_city_inflation, spark, data_dir)


def online_inflation_page_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly, year-over-year and cumulative inflation, parsed from web posts."""
    return run_on_empty_store(load_online_inflation, spark, data_dir)


def cumulated_inflation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and cumulative inflation for each of the five sources."""
    return run_on_empty_store(build_cumulated_inflation, spark, data_dir)


def _apply_manual_rates(
    rates_df: DataFrame, entered: Mapping[str, EnteredRates]
) -> DataFrame:
    if unknown_sources := set(entered) - set(SOURCES):
        raise ValueError(f"Unknown inflation sources: {sorted(unknown_sources)}.")
    areas_df = rates_df.select("id_area").distinct()
    manual_dfs = [
        areas_df.select(
            "id_area", posexplode(lit(list(values)).cast("array<double>"))
        ).select(
            "id_area",
            lit(source).alias("indicador"),
            months_after(start, col("pos")).alias("fecha"),
            col("col").alias("valor"),
        )
        for source, (start, values) in entered.items()
    ]
    return stack([rates_df.filter(~col("indicador").isin(*entered)), *manual_dfs])
