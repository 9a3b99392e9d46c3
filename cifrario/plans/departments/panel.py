"""Shared constants and helpers for the department panel jobs."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from cifrario.functions.numbers import at_least_zero
from cifrario.operators.keyed import latest_per_key

# The two files that are always published: private employers, and all employers.
SCOPES = ("privado", "total")
PANEL_KEY = ["ambito", "fecha", "id_departamento", "clae2"]
SUPPRESSED_VALUE = -99

# Queries that demonstrate an incremental load treat releases before this date as already stored.
FIRST_NEW_RELEASE = datetime.date(2024, 1, 1)


def has_complete_key() -> Column:
    """Check that department and sector are non-null; the other key columns are never null."""
    return col("id_departamento").isNotNull() & col("clae2").isNotNull()


def get_latest_records(panel: DataFrame) -> DataFrame:
    """Return the latest record for each complete key, by arrival order."""
    return latest_per_key(
        panel.filter(has_complete_key()), PANEL_KEY, ["fila"], many_keys=True
    )


def in_incoming_months(incoming: DataFrame) -> Column:
    """Build a filter for stored rows in the incoming months; no other row can match on key.

    The number of distinct months is small enough to collect. As literals they are pushed down to
    the scan, which prunes the files of other months.
    """
    months = incoming.select("fecha").distinct().collect()
    return col("fecha").isin([month.fecha for month in months])


def loaded_jobs() -> Column:
    """Normalize jobs for storage: suppressed values become 0 in the private scope only."""
    is_suppressed = (col("ambito") == "privado") & (col("puestos") == SUPPRESSED_VALUE)
    return when(is_suppressed, 0).otherwise(col("puestos")).alias("puestos")


def loaded_wage() -> Column:
    """Normalize the mean wage for storage: negative values are clamped to 0."""
    return at_least_zero("w_mean").alias("salario")
