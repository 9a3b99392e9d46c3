"""Bucketed department panel, which allows merging a release without shuffling stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cifrario.plans.departments.panel import (
    FIRST_NEW_RELEASE,
    PANEL_KEY,
    get_latest_records,
)
from cifrario.plans.departments.revisions import RELEASED_PANEL_SCHEMA
from cifrario.plans.job import Outcome
from cifrario.runtime import get_shuffle_partitions
from cifrario.sinks.policies import upsert_newer
from cifrario.sinks.store import Store, Table
from cifrario.sinks.warehouse import Warehouse
from cifrario.sources.inputs import Inputs

DEFAULT_BUCKETS = 64


def get_bucketed_panel_table(num_buckets: int = DEFAULT_BUCKETS) -> Table:
    """Return the table of latest records. The bucket count is immutable, so it is in the name."""
    return Table(
        f"panel_vigente_{num_buckets}",
        RELEASED_PANEL_SCHEMA,
        tuple(PANEL_KEY),
        buckets=num_buckets,
    )


def upsert_bucketed_panel(
    inputs: Inputs, store: Store, num_buckets: int = DEFAULT_BUCKETS
) -> Outcome:
    """Upsert the latest incoming record per key, unless a later release or row number is stored.

    With a `Warehouse`, only incoming rows are shuffled, and reading the result needs no shuffle.
    """
    incoming = get_latest_records(inputs.table("dp_empleo"))
    load = upsert_newer(
        store, get_bucketed_panel_table(num_buckets), incoming, ["entrega", "fila"]
    )
    return Outcome.of(store, load)


def bucketed_panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current records and their release dates after upserting the bucketed panel."""
    panel = Inputs(spark, data_dir).table("dp_empleo")
    warehouse = Warehouse.scratch(spark)
    is_new = col("entrega") >= FIRST_NEW_RELEASE
    for batch in panel.filter(~is_new), panel.filter(is_new):
        inputs = Inputs(spark, dp_empleo=batch)
        job_result = upsert_bucketed_panel(
            inputs, warehouse, get_shuffle_partitions(spark)
        )
    return job_result.result
