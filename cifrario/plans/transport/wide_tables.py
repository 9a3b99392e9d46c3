"""Load the vehicle fleet and registrations as wide tables: a row per month, a column per province.

Unlike the long registration panel, these match provinces by label rather than by row position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, upper, when

from cifrario.operators.keyed import latest_per_key
from cifrario.operators.reshape import to_wide
from cifrario.plans.job import Outcome, run_on_empty_store
from cifrario.plans.transport.pages import (
    CLASS_YEAR_KEY,
    HEADER_ROWS,
    has_valid_year,
    parse_monthly_counts,
    explode_months,
)
from cifrario.sinks.exports import export_csv
from cifrario.sinks.policies import upsert_changed, upsert_newer
from cifrario.sinks.store import Store, Table
from cifrario.sources import html
from cifrario.sources.catalog import NATION, PROVINCES, entries
from cifrario.sources.downloads import filter_by_source
from cifrario.sources.inputs import Inputs
from cifrario.sources.schemas import build_columns_ddl

PROVINCE_COLUMNS = {**{code: f"p{code}" for code in PROVINCES}, NATION: "total"}

_MONTH = ("id_origen", "fecha")
_PROVINCE_YEAR = (*CLASS_YEAR_KEY, "id_provincia")
_WIDE_SCHEMA = f"id_origen bigint, fecha date, {build_columns_ddl('bigint', PROVINCE_COLUMNS.values())}"
_LONG_SCHEMA = "id_origen bigint, anio int, id_provincia int, cantidades array<bigint>, descarga_id bigint"

FLEET = Table("parque", _WIDE_SCHEMA, key=_MONTH)
REGISTRATIONS = Table("inscripciones", _WIDE_SCHEMA, key=_MONTH)


def get_latest_province_counts(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return twelve counts per class, year and province from the latest matching page and row.

    The 'TOTAL' row is mapped to `NATION`.
    """
    provinces = entries(
        catalog, "provincia", etiqueta=upper("nombre"), id_provincia="codigo"
    )
    province_id = when(col("etiqueta") == "TOTAL", NATION).otherwise(
        col("id_provincia")
    )
    rows = (
        html.explode_table_rows(
            pages.filter(has_valid_year()), *CLASS_YEAR_KEY, "descarga_id"
        )
        .filter(col("fila") >= HEADER_ROWS)
        .withColumn("etiqueta", get("celdas", 0))
        .join(
            provinces.filter(col("id_provincia").isin(*PROVINCES)), "etiqueta", "left"
        )
        .withColumns(
            {"id_provincia": province_id, "cantidades": parse_monthly_counts("celdas")}
        )
        .filter("id_provincia IS NOT NULL")
        .drop("etiqueta", "celdas")
    )
    return latest_per_key(rows, _PROVINCE_YEAR, ["descarga_id", "fila"]).drop("fila")


def pivot_provinces(yearly_counts: DataFrame) -> DataFrame:
    """Pivot `get_latest_province_counts` output into monthly rows with a column per province."""
    return to_wide(
        explode_months(yearly_counts),
        _MONTH,
        "id_provincia",
        "cantidad",
        PROVINCE_COLUMNS,
    )


def load_fleet(inputs: Inputs, store: Store) -> Outcome:
    """Upsert fleet counts for the provinces and months in the pages, and export the table."""
    return _upsert_pages(inputs, store, "parque", FLEET)


def load_wide_registrations(inputs: Inputs, store: Store) -> Outcome:
    """Upsert registrations for the provinces and months in the pages, and export the table."""
    return _upsert_pages(inputs, store, "patentamientos", REGISTRATIONS)


def vehicle_fleet_wide_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly vehicle fleet with one column per province."""
    return run_on_empty_store(load_fleet, spark, data_dir)


def vehicle_registrations_wide_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly registrations with one column per province, plus the published total."""
    return run_on_empty_store(load_wide_registrations, spark, data_dir)


def _upsert_pages(
    inputs: Inputs, store: Store, source: str, wide_table: Table
) -> Outcome:
    """Upsert the wide table via a long table that tracks the source page per province and year.

    A page thus updates only the provinces it lists, and a late, older page overwrites nothing.
    """
    pages = filter_by_source(inputs.table("descargas"), source)
    long_table = Table(
        f"{wide_table.name}_por_provincia", _LONG_SCHEMA, key=_PROVINCE_YEAR
    )
    upsert_newer(
        store,
        long_table,
        get_latest_province_counts(pages, inputs.catalog),
        ["descarga_id"],
    )
    # Take the keys from the pages, not the upsert result, so a rerun recovers from a failure here.
    affected_keys = pages.select(*CLASS_YEAR_KEY).distinct()
    yearly_counts = store.read(long_table).join(
        affected_keys, CLASS_YEAR_KEY, "left_semi"
    )
    load = upsert_changed(store, wide_table, pivot_provinces(yearly_counts))
    export_csv(store, wide_table)
    return Outcome.of(store, load)
