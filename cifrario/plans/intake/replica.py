"""Replicate a table or view owned by an external system."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cifrario.plans.job import Outcome, run_on_empty_store, rebuild_table
from cifrario.sinks.store import Store, Table
from cifrario.sources.inputs import Inputs


def copy_table(
    store: Store,
    source_df: DataFrame,
    name: str,
    renames: Mapping[str, str] | None = None,
) -> Outcome:
    """Overwrite the table `name` with `source_df`, without enforcing a schema."""
    return rebuild_table(
        store, Table(name), source_df.withColumnsRenamed(dict(renames or {}))
    )


def replicate_view(inputs: Inputs, store: Store, view: str = "events") -> Outcome:
    """Overwrite the local replica of an external view."""
    return copy_table(store, inputs.table(view), f"replicas/{view}")


def external_view_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate an external view and return the local replica."""
    return run_on_empty_store(replicate_view, spark, data_dir)
