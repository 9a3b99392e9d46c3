"""Load new vehicle registrations by registry office and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, get, isnull, regexp_extract, struct

from cifrario.operators.keyed import latest_per_key
from cifrario.plans.job import Outcome, run_on_empty_store
from cifrario.plans.transport.pages import (
    CLASS_YEAR_KEY,
    has_valid_year,
    parse_monthly_counts,
    explode_months,
)
from cifrario.sinks.exports import export_csv
from cifrario.sinks.policies import upsert_newer
from cifrario.sinks.store import Store, Table
from cifrario.sources import html
from cifrario.sources.downloads import filter_by_source
from cifrario.sources.inputs import Inputs

# Matches labels such as '7001 - CAPITAL'. Header and total rows have no code and do not match.
OFFICE_LABEL_PATTERN = r"(?s)^([0-9]{1,9}) - (.+)"

OFFICE_REGISTRATIONS = Table(
    "patentamientos_por_registro",
    "id_origen bigint, codigo int, fecha date, registro string, cantidad bigint,"
    " descarga_id bigint",
    key=("id_origen", "codigo", "fecha"),
)


def parse_office_counts(pages: DataFrame) -> DataFrame:
    """Parse monthly counts, keeping the latest page's last row per class, year and office."""
    label = get("celdas", 0)
    order_by = ["descarga_id", "fila"]
    offices = (
        html.explode_table_rows(
            pages.filter(has_valid_year()), *CLASS_YEAR_KEY, "descarga_id"
        )
        .filter(label.rlike(OFFICE_LABEL_PATTERN))
        .select(
            *CLASS_YEAR_KEY,
            *order_by,
            regexp_extract(label, OFFICE_LABEL_PATTERN, 1)
            .try_cast("int")
            .alias("codigo"),
            regexp_extract(label, OFFICE_LABEL_PATTERN, 2).alias("registro"),
            parse_monthly_counts("celdas").alias("cantidades"),
        )
    )
    return explode_months(
        latest_per_key(offices, [*CLASS_YEAR_KEY, "codigo"], order_by).drop("fila")
    )


def load_office_registrations(inputs: Inputs, store: Store) -> Outcome:
    """Upsert rows from newer pages, count inserted and changed rows, and export the table."""
    existing = (
        store.read(OFFICE_REGISTRATIONS) if store.has(OFFICE_REGISTRATIONS) else None
    )
    offices = parse_office_counts(
        filter_by_source(inputs.table("descargas"), "registros")
    )
    load = upsert_newer(store, OFFICE_REGISTRATIONS, offices, ["descarga_id"])
    export_csv(store, OFFICE_REGISTRATIONS)
    if existing is None:
        return Outcome.of(store, load, counts={"inserted": load.rows, "changed": 0})
    return Outcome.of(
        store, load, counts=_count_changes(existing, store.read_load(load))
    )


def vehicle_office_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly registrations for each registry office."""
    return run_on_empty_store(load_office_registrations, spark, data_dir)


def _count_changes(existing: DataFrame, upserted: DataFrame) -> dict[str, int]:
    join_keys = list(OFFICE_REGISTRATIONS.key)
    values = struct("registro", "cantidad")
    joined = upserted.join(
        existing.select(*join_keys, values.alias("_before")), join_keys, "left"
    )
    counts = joined.agg(
        count_if(isnull("_before")).alias("inserted"),
        count_if(col("_before") != values).alias("changed"),
    )
    return counts.first().asDict()
