"""Upsert, insert-only and snapshot loads for releases that may repeat or revise stored keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, when

from cifrario.operators.keyed import (
    first_per_key,
    join_latest_versions,
    anti_join_null_safe,
)
from cifrario.operators.ranges import composite_sort_key
from cifrario.operators.reshape import stack, to_long
from cifrario.plans.departments.panel import (
    FIRST_NEW_RELEASE,
    PANEL_KEY,
    get_latest_records,
    has_complete_key,
    in_incoming_months,
)
from cifrario.plans.job import Outcome
from cifrario.runtime import avoid_broadcast_if_large, run_concurrently
from cifrario.sinks.store import LoadResult, Store, Table
from cifrario.sources.inputs import Inputs

INSERTED = "insertada"
KEPT = "conservada"
UNCHANGED = "igual"
UPDATED = "actualizada"
MEASURES = ["puestos", "w_mean"]
_PANEL_SCHEMA = "ambito string, fecha date, id_departamento bigint, clae2 string, puestos int, w_mean int"
RELEASED_PANEL_SCHEMA = f"fila bigint, entrega date, {_PANEL_SCHEMA}"

# A release affects few months, so partitioning by month lets a load read only those partitions.
# `accion` records the merge action applied when the row was written.
REVISED_PANEL = Table(
    "panel_revisado",
    f"{RELEASED_PANEL_SCHEMA}, accion string",
    tuple(PANEL_KEY),
    partition_by=("fecha",),
)
FIRST_PUBLISHED = Table(
    "panel_primera_entrega", f"fila bigint, {_PANEL_SCHEMA}", partition_by=("fecha",)
)
SNAPSHOT = Table("panel_instantanea", f"fila bigint, {_PANEL_SCHEMA}")
SNAPSHOT_CHANGES = Table("informes/panel_diferencias", f"lado string, {_PANEL_SCHEMA}")


def compute_merge_actions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each key's latest incoming row and its `accion`, if newer than the stored row."""
    joined = join_latest_versions(
        stored, incoming, PANEL_KEY, "fila", ["entrega", *MEASURES]
    )
    # A key missing from one side has nulls on that side, and nulls sort first.
    is_newer = composite_sort_key("entrega", "fila") > composite_sort_key(
        "entrega_anterior", "fila_anterior"
    )
    action = when(isnull("fila_anterior"), INSERTED).when(
        _measures_unchanged(), UNCHANGED
    )
    return joined.filter(is_newer).withColumn("accion", action.otherwise(UPDATED))


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the latest records found only in the old (`anterior`) or new (`nueva`) snapshot.

    Measures must be non-null, since a null here means the key is missing from that side.
    """
    columns_by_side = {
        "anterior": {name: f"{name}_anterior" for name in MEASURES},
        "nueva": {name: name for name in MEASURES},
    }
    changed = join_latest_versions(old, new, PANEL_KEY, "fila", MEASURES).filter(
        ~_measures_unchanged()
    )
    return to_long(changed, PANEL_KEY, "lado", columns_by_side).dropna(subset=MEASURES)


def merge_revisions(inputs: Inputs, store: Store) -> Outcome:
    """Upsert the latest incoming record per key, and report rows with an incomplete key.

    A row only replaces one with an earlier release or row number, so a stale batch is a no-op.
    """
    batch = inputs.table("dp_empleo")
    stored = store.read(REVISED_PANEL)
    month_filter = in_incoming_months(batch)
    load, _ = run_concurrently(
        lambda: store.add(
            REVISED_PANEL,
            compute_merge_actions(
                stored.filter(month_filter), batch.filter(has_complete_key())
            ),
        ),
        lambda: store.report("panel_sin_clave", batch.filter(~has_complete_key())),
    )
    upserted = store.read_load(load)
    existing = stored.withColumn("accion", lit(KEPT))
    unmatched = existing.filter(month_filter).join(
        avoid_broadcast_if_large(upserted), PANEL_KEY, "left_anti"
    )
    merged = stack([upserted, unmatched, existing.filter(~month_filter)])
    return Outcome(merged.select(*PANEL_KEY, *MEASURES, "accion"), [load])


def append_first_publications(inputs: Inputs, store: Store) -> Outcome:
    """Append the first row of each key not yet stored, and return the appended rows."""
    batch = inputs.table("dp_empleo")
    stored = store.read(FIRST_PUBLISHED).filter(in_incoming_months(batch))
    new_rows = anti_join_null_safe(
        first_per_key(batch, PANEL_KEY, ["fila"], many_keys=True), stored, PANEL_KEY
    )
    load = store.add(FIRST_PUBLISHED, new_rows)
    return Outcome(store.read_load(load), [load])


def refresh_snapshot(inputs: Inputs, store: Store) -> Outcome:
    """Overwrite the stored snapshot if any row differs, treating null measures as 0.

    The result contains the changed rows, or every row on the initial load.
    """
    incoming = inputs.table("dp_empleo").filter(has_complete_key()).fillna(0, MEASURES)
    if not store.has(SNAPSHOT):
        load = store.replace(SNAPSHOT, get_latest_records(incoming))
        new_rows = store.read(SNAPSHOT).withColumn("lado", lit("nueva"))
        return Outcome(SNAPSHOT_CHANGES.conform(new_rows), [load])
    changes = store.replace(
        SNAPSHOT_CHANGES, diff_snapshots(store.read(SNAPSHOT), incoming)
    )
    load = (
        store.replace(SNAPSHOT, get_latest_records(incoming))
        if changes.rows
        else LoadResult(SNAPSHOT)
    )
    return Outcome(store.read(SNAPSHOT_CHANGES), [load])


def revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel after merging the new releases into the historical ones."""
    store, (historical, incoming) = Store.scratch(spark), _split_releases(
        spark, data_dir
    )
    initial_rows = get_latest_records(historical.table("dp_empleo")).withColumn(
        "accion", lit(INSERTED)
    )
    store.replace(REVISED_PANEL, initial_rows)
    return merge_revisions(incoming, store).result


def new_key_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row of each key in the new releases that the historical ones lack."""
    store, (historical, incoming) = Store.scratch(spark), _split_releases(
        spark, data_dir
    )
    store.replace(FIRST_PUBLISHED, historical.table("dp_empleo"))
    return append_first_publications(incoming, store).result


def snapshot_content_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between the panel snapshots before and after the new releases."""
    store, (historical, _) = Store.scratch(spark), _split_releases(spark, data_dir)
    refresh_snapshot(historical, store)
    return refresh_snapshot(Inputs(spark, data_dir), store).result


def _measures_unchanged() -> Column:
    return expr(" AND ".join(f"{name} <=> {name}_anterior" for name in MEASURES))


def _split_releases(spark: SparkSession, data_dir: str) -> tuple[Inputs, Inputs]:
    panel = Inputs(spark, data_dir).table("dp_empleo")
    is_new = col("entrega") >= FIRST_NEW_RELEASE
    historical = panel.filter(~is_new)
    incoming = panel.filter(is_new)
    return Inputs(spark, dp_empleo=historical), Inputs(spark, dp_empleo=incoming)
