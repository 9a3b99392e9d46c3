"""Load and export the published department files, which are append-only."""

from __future__ import annotations

import dataclasses
import datetime
import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json

from cifrario.functions.display import format_row
from cifrario.operators.ordering import nth_smallest
from cifrario.operators.reshape import stack
from cifrario.plans.departments.panel import (
    FIRST_NEW_RELEASE,
    SCOPES,
    loaded_jobs,
    loaded_wage,
)
from cifrario.plans.job import Outcome, run_on_empty_store
from cifrario.runtime import run_concurrently
from cifrario.sinks.formats import TEXT_LINES
from cifrario.sinks.policies import append_file_tail
from cifrario.sinks.store import LoadResult, Store, Table
from cifrario.sources.inputs import Inputs

_BASE_SCHEMA = "fila bigint, ambito string, fecha date, id_departamento bigint, id_provincia int, clae2 string"
JOBS = Table("puestos", f"{_BASE_SCHEMA}, puestos int")
WAGES = Table("salarios", f"{_BASE_SCHEMA}, salario int")
JSON_EXPORT = Table("exportes/puestos_json", "registro string", format=TEXT_LINES)

RECORD_FIELDS = (
    "ambito",
    "clae2",
    "fecha",
    "id_departamento",
    "id_provincia",
    "puestos",
)


def get_scopes(panel: DataFrame, max_others: int = 100) -> list[str]:
    """Return the standard scopes plus any others in the panel; each maps to a published file.

    Raises `ValueError` above `max_others` extra scopes, which means `ambito` holds the wrong data.
    """
    extra_scopes = (
        panel.filter(~col("ambito").isin(*SCOPES)).select("ambito").distinct()
    )
    scope_rows = extra_scopes.take(max_others + 1)
    if len(scope_rows) > max_others:
        raise ValueError(
            f"The panel has more than {max_others} scopes besides {SCOPES}."
        )
    return [*SCOPES, *sorted(scope for (scope,) in scope_rows)]


def get_scope_table(base_table: Table, scope: str) -> Table:
    """Return the `JOBS` or `WAGES` table for one scope, hex-escaping path-unsafe characters."""
    suffix = re.sub("[^a-z0-9]", lambda match: f"_{ord(match[0]):x}_", scope)
    return dataclasses.replace(base_table, name=f"{base_table.name}_{suffix}")


def decode_scope_suffix(suffix: str) -> str:
    """Decode a table or file name suffix back into its scope; see `get_scope_table`."""
    return re.sub("_([0-9a-f]+)_", lambda match: chr(int(match[1], 16)), suffix)


def to_json_records(panel: DataFrame) -> DataFrame:
    """Serialize each row as a JSON object, including null fields, alongside its row number."""
    record = to_json(struct(*RECORD_FIELDS), {"ignoreNullFields": "false"})
    return panel.select("fila", record.alias("registro"))


def truncate_files_before_release(
    panel: DataFrame, release_date: datetime.date
) -> DataFrame:
    """Keep each file's first N rows, where N is its count of rows released before the date."""

    def truncate_file(scope: str) -> DataFrame:
        scope_df = panel.filter(col("ambito") == scope)
        row_count, last_row = (
            scope_df.filter(col("entrega") < release_date)
            .agg(count("*"), F.max("fila"))
            .first()
        )
        return scope_df.filter(
            col("fila")
            <= lit(nth_smallest(scope_df, "fila", row_count, guess=last_row))
        )

    return stack(
        run_concurrently(
            *[partial(truncate_file, scope) for scope in get_scopes(panel)]
        )
    )


def load_department_jobs(inputs: Inputs, store: Store) -> Outcome:
    """Append new source file rows to the private and total job tables."""
    jobs = inputs.table("dp_empleo").withColumn("puestos", loaded_jobs())
    loads = _append_files(store, JOBS, jobs)
    return Outcome(stack(store.read(load.table) for load in loads), loads)


def load_department_wages(inputs: Inputs, store: Store) -> Outcome:
    """Append new source file rows to the wage tables and list them in the notification."""
    wages = inputs.table("dp_empleo").withColumn("salario", loaded_wage())
    loads = _append_files(store, WAGES, wages)
    appended = stack(map(store.read_load, loads))
    notice = appended.select("fila", format_row(appended.columns).alias("linea"))
    return Outcome(
        stack(store.read(load.table) for load in loads), loads, notice=notice
    )


def export_json_records(inputs: Inputs, store: Store) -> Outcome:
    """Export the panel as newline-delimited JSON."""
    records = to_json_records(inputs.table("dp_empleo"))
    return Outcome(records, [store.replace(JSON_EXPORT, records)])


def department_jobs_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job rows from an initial and an incremental load; `nueva` flags the latter."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    truncated_files = truncate_files_before_release(
        inputs.table("dp_empleo"), FIRST_NEW_RELEASE
    )
    initial_run = load_department_jobs(Inputs(spark, dp_empleo=truncated_files), store)
    incremental_run = load_department_jobs(inputs, store)
    return stack(
        store.read_load(load).withColumn("nueva", lit(run is incremental_run))
        for run in (initial_run, incremental_run)
        for load in run.loads
    )


def department_wages_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return private and total mean wages by department, sector and month."""
    return run_on_empty_store(load_department_wages, spark, data_dir)


def json_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported JSON record for every row of the department panel."""
    return run_on_empty_store(export_json_records, spark, data_dir)


def _append_files(store: Store, base_table: Table, df: DataFrame) -> list[LoadResult]:
    def append_scope(scope: str) -> LoadResult:
        scope_df = df.filter(col("ambito") == scope)
        return append_file_tail(
            store, get_scope_table(base_table, scope), scope_df, "fila"
        )

    return run_concurrently(*[partial(append_scope, scope) for scope in get_scopes(df)])
