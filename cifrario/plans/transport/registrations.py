"""Load monthly registrations by province from one yearly page per vehicle class (`id_origen`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    flatten,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from cifrario.functions.dates import month_start
from cifrario.operators.keyed import latest_per_key
from cifrario.operators.ordering import last_before, with_prefix_aggregates
from cifrario.operators.ranges import balanced_range_id
from cifrario.operators.reshape import evaluate_once
from cifrario.plans.dashboard import DASHBOARD_START
from cifrario.plans.job import Outcome, run_on_empty_store
from cifrario.plans.transport.pages import (
    CLASS_YEAR_KEY,
    HEADER_ROWS,
    has_valid_year,
    parse_monthly_counts,
)
from cifrario.runtime import run_concurrently, stage
from cifrario.sinks.exports import export_series, define_series_export
from cifrario.sinks.policies import overwrite_groups, replace_if_different
from cifrario.sinks.store import Store, Table
from cifrario.sources import html
from cifrario.sources.catalog import HOME_PROVINCE
from cifrario.sources.downloads import filter_by_source
from cifrario.sources.inputs import Inputs

# Order of the province rows after a page's headers. Buenos Aires comes before the capital.
PROVINCE_ORDER = (6, 2, *range(10, 95, 4))

PANEL = Table(
    "patentamientos", "id_origen bigint, id_provincia int, fecha date, cantidad bigint"
)
# A refresh overwrites the affected year partitions, so reads do not need a join.
PANEL_BY_YEAR = Table(
    "patentamientos_por_anio",
    f"{PANEL.schema}, descarga_id bigint, anio int",
    key=("anio",),
    partition_by=("anio",),
)
HOME_PROVINCE_EXPORT = define_series_export("patentamientos")

_PAGE_KEY = [*CLASS_YEAR_KEY, "descarga_id"]


def parse_page_counts(pages: DataFrame) -> DataFrame:
    """Parse each page into an array of 288 counts in province order, or null if it is invalid."""
    province_rows = F.slice("_rows", HEADER_ROWS + 1, len(PROVINCE_ORDER))
    is_valid = has_valid_year() & (size(province_rows) == len(PROVINCE_ORDER))
    counts = flatten(
        transform(
            province_rows, lambda row: parse_monthly_counts(html.extract_row_cells(row))
        )
    )
    return pages.withColumn(
        "_rows", evaluate_once(html.extract_table_rows("contenido"))
    ).select(*_PAGE_KEY, "ruta", when(is_valid, counts).alias("cantidades"))


def build_latest_panel(valid_pages: DataFrame) -> DataFrame:
    """Build the panel from the latest page per class and year, filling missing counts with 0."""
    return _explode_counts(
        latest_per_key(valid_pages, CLASS_YEAR_KEY, ["descarga_id"])
    ).fillna(0, ["cantidad"])


def get_last_count_change(record_counts: DataFrame) -> DataFrame:
    """Return the latest page per class and year whose `registros` differs from the prior page's."""
    range_id = balanced_range_id(record_counts, "descarga_id")
    return (
        with_prefix_aggregates(
            record_counts,
            CLASS_YEAR_KEY,
            ["descarga_id"],
            range_id,
            _before=last_before("registros"),
        )
        .filter("NOT registros <=> _before")
        .groupBy(*CLASS_YEAR_KEY)
        .agg(F.max("descarga_id").alias("descarga_id"))
    )


def load_registrations(inputs: Inputs, store: Store) -> Outcome:
    """Reload the panel if it changed, export the home province and report invalid pages."""
    pages = stage(_read_page_counts(inputs))
    invalid_pages = pages.filter("cantidades IS NULL").drop("cantidades")
    panel = build_latest_panel(pages.filter("cantidades IS NOT NULL"))
    load, _ = run_concurrently(
        lambda: replace_if_different(store, PANEL, panel),
        lambda: store.report("patentamientos_paginas_inutiles", invalid_pages),
    )
    in_dashboard_scope = (col("id_provincia") == HOME_PROVINCE) & (
        col("fecha") >= DASHBOARD_START
    )
    export_filter = in_dashboard_scope & (col("cantidad") != 0)
    export_series(
        store, HOME_PROVINCE_EXPORT, PANEL, ["id_origen"], "cantidad", export_filter
    )
    return Outcome.of(store, load)


def refresh_registration_years(inputs: Inputs, store: Store) -> Outcome:
    """Overwrite a class and year whenever a page has a different number of positive counts.

    Stored data is compared under its source page's download ID, so only newer pages can replace it.
    """
    num_positive = size(F.filter("cantidades", lambda count: count > 0))
    pages = stage(
        _read_page_counts(inputs).withColumn("registros", num_positive)
    ).filter("registros > 0")
    record_counts = pages.select(*_PAGE_KEY, "registros")
    if store.has(PANEL_BY_YEAR):
        stored_counts = (
            store.read(PANEL_BY_YEAR)
            .groupBy(*_PAGE_KEY)
            .agg(F.count("*").alias("registros"))
        )
        stored_download_ids = stored_counts.select(
            *CLASS_YEAR_KEY, col("descarga_id").alias("_stored")
        )
        pages = pages.join(stored_download_ids, CLASS_YEAR_KEY, "left").filter(
            "_stored IS NULL OR descarga_id > _stored"
        )
        record_counts = pages.select(*_PAGE_KEY, "registros").unionByName(stored_counts)
    changed_pages = pages.join(
        get_last_count_change(record_counts), "descarga_id", "left_semi"
    )
    load = overwrite_groups(
        store,
        PANEL_BY_YEAR,
        _explode_counts(changed_pages).filter("cantidad > 0"),
        CLASS_YEAR_KEY,
    )
    return Outcome(store.read(PANEL_BY_YEAR).drop("anio"), [load])


def vehicle_registrations_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full monthly panel of new vehicle registrations by class and province."""
    return run_on_empty_store(load_registrations, spark, data_dir)


def vehicle_registrations_year_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registration panel refreshed by year, with the source page of each count."""
    return run_on_empty_store(refresh_registration_years, spark, data_dir)


def vehicle_registration_year_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each year partition after loading the latest year, flagging those rewritten."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    pages = filter_by_source(inputs.table("descargas"), "patentamientos").filter(
        has_valid_year()
    )
    [latest_year] = pages.agg(F.max("anio")).first()
    prior_year_pages = pages.filter(col("anio") < lit(latest_year))
    refresh_registration_years(inputs.replacing(descargas=prior_year_pages), store)
    [load] = refresh_registration_years(inputs, store).loads
    rewritten_years = [
        year for (year,) in store.read_load(load).select("anio").distinct().collect()
    ]
    grouped_by_year = store.read(PANEL_BY_YEAR).groupBy(
        "anio", col("anio").isin(rewritten_years).alias("reescrito")
    )
    return grouped_by_year.agg(
        count_distinct("id_origen").alias("clases"),
        F.count("*").alias("filas"),
        F.sum(col("cantidad").cast("double")).alias("cantidad"),
    )


def _read_page_counts(inputs: Inputs) -> DataFrame:
    return parse_page_counts(
        filter_by_source(inputs.table("descargas"), "patentamientos")
    )


def _explode_counts(pages: DataFrame) -> DataFrame:
    cell_index = col("_cell")
    return pages.select(
        *_PAGE_KEY, posexplode("cantidades").alias("_cell", "cantidad")
    ).select(
        *_PAGE_KEY,
        get(lit(list(PROVINCE_ORDER)), (cell_index / 12).cast("int")).alias(
            "id_provincia"
        ),
        month_start("anio", cell_index % 12 + 1).alias("fecha"),
        "cantidad",
    )
