"""Maintain provincial job totals incrementally as releases revise previously counted values.

The panel has too many keys for streaming state, so they are kept in a ledger table. Each batch
appends one entry per new or revised key, along with the value it replaces, and the entries' net
deltas are applied to the totals. Totals are never recomputed from scratch, and only the ledger
partitions for the months in the batch are read.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from cifrario.operators.keyed import join_latest_versions
from cifrario.operators.reshape import to_long
from cifrario.plans.departments.panel import (
    PANEL_KEY,
    has_complete_key,
    in_incoming_months,
)
from cifrario.sinks.store import Store, Table
from cifrario.streaming import arrivals

_GROUP_KEY = ["ambito", "id_provincia", "fecha"]
_METRIC_COLUMNS = ["claves", "puestos", "sin_dato"]

LEDGER = Table(
    "puestos_movimientos",
    "ambito string, fecha date, id_departamento bigint, clae2 string, fila bigint,"
    " id_provincia int, puestos int, id_provincia_anterior int, puestos_anterior int, lote bigint",
    partition_by=("fecha",),
)
TOTALS = Table(
    "puestos_provinciales",
    "ambito string, id_provincia int, fecha date, claves bigint, puestos bigint, sin_dato bigint,"
    " lote bigint",
    key=tuple(_GROUP_KEY),
)


def start_job_totals_stream(
    releases: DataFrame, store: Store, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Apply each batch of department rows to the ledger and the totals."""
    return [
        arrivals.start(
            releases,
            store,
            TOTALS.name,
            partial(apply_release, store),
            trigger_interval,
        )
    ]


def read_job_totals(store: Store) -> DataFrame:
    """Return the key count, job total and missing-value count per scope, province and month."""
    return store.read(TOTALS).filter("claves > 0").drop("lote")


def apply_release(store: Store, rows: DataFrame, batch: int) -> None:
    """Apply the micro-batch with id `batch` to the ledger and the totals.

    This is idempotent: a replay finds no rows newer than the ledger and skips totals that are
    already tagged with this batch id.
    """
    rows = rows.filter(has_complete_key())
    partition_filter = in_incoming_months(rows)
    entries = _get_new_ledger_entries(rows, store.read(LEDGER).filter(partition_filter))
    arrivals.add_batch(store, LEDGER, entries.withColumn("lote", lit(batch)))

    deltas = _compute_net_deltas(
        store.read(LEDGER).filter(partition_filter & (col("lote") == batch))
    )
    stored_totals = store.read(TOTALS).select(
        *_GROUP_KEY, struct(*_METRIC_COLUMNS, "lote").alias("_stored")
    )
    updated_metrics = {
        name: col(name) + zeroifnull(f"_stored.{name}") for name in _METRIC_COLUMNS
    }
    totals = (
        deltas.join(stored_totals, _GROUP_KEY, "left")
        .filter(~col("_stored.lote").eqNullSafe(batch))
        .withColumns({**updated_metrics, "lote": lit(batch)})
    )
    arrivals.add_batch(store, TOTALS, totals)


def _get_new_ledger_entries(incoming: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return incoming rows newer than their key's latest ledger entry, with that entry's values."""
    joined = join_latest_versions(
        ledger, incoming, PANEL_KEY, "fila", ["id_provincia", "puestos"]
    )
    return joined.filter("fila_anterior IS NULL OR fila > fila_anterior")


def _compute_net_deltas(entries: DataFrame) -> DataFrame:
    columns_by_sign = {
        1: {"id_provincia": "id_provincia", "puestos": "puestos"},
        -1: {"id_provincia": "id_provincia_anterior", "puestos": "puestos_anterior"},
    }
    sign = col("_sign")
    has_value = col("puestos") >= 0
    return (
        to_long(entries, ["ambito", "fecha"], "_sign", columns_by_sign)
        .filter("id_provincia IS NOT NULL")
        .groupBy(*_GROUP_KEY)
        .agg(
            F.sum(sign).alias("claves"),
            F.sum(when(has_value, sign * col("puestos")).otherwise(0)).alias("puestos"),
            F.sum(when(has_value, 0).otherwise(sign)).alias("sin_dato"),
        )
    )
