"""Incrementally load a large CSV file that is republished in full with new lines appended."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cifrario.operators.reconcile import find_changed_rows
from cifrario.runtime import stage, staging_scope, tight_staging
from cifrario.sinks.store import LoadResult, Store, Table
from cifrario.sources.csv_files import scan_csv
from cifrario.sources.delimited import REJECTED_SCHEMA

# Transforms a file's parsed rows into rows of the target table.
PrepareFn = Callable[[DataFrame], DataFrame]


def get_rejected_table(table: Table) -> Table:
    """Return the quarantine table for malformed lines from all versions of `table`'s source file."""
    return Table(
        f"informes/{table.name}_lineas_rechazadas", REJECTED_SCHEMA, key=("linea",)
    )


@staging_scope()
@tight_staging()
def append_csv_tail(
    store: Store,
    table: Table,
    path: str,
    schema: str,
    prepare: PrepareFn,
    **options: str,
) -> LoadResult:
    """Apply `prepare` to the lines past the table's highest `linea` and append the result.

    A file of equal or shorter length appends nothing, even if earlier lines changed. A line that
    does not match `schema` is quarantined but keeps its number, so later line numbers stay stable.
    `options` are passed to `scan_csv`.
    """
    scan = scan_csv(
        store.spark, path, schema, after=_get_last_line_number(store, table), **options
    )
    # Write rejected lines first: once the new rows are stored, later runs skip this line range.
    store.add(get_rejected_table(table), scan.rejected)
    return store.add(table, prepare(scan.rows))


@tight_staging()
def revised_lines(
    store: Store,
    table: Table,
    path: str,
    schema: str,
    prepare: PrepareFn,
    columns: Sequence[str],
    **options: str,
) -> DataFrame:
    """Find previously loaded lines whose `columns` have since changed in the file.

    Returns `linea`, the stored values (`anterior`) and the values a load would store now (`nueva`).
    Either is null where the line produces no row. Lines that are not loaded yet are ignored.
    """
    rows = scan_csv(store.spark, path, schema, **options).rows
    loaded_rows = rows.filter(col("linea") <= _get_last_line_number(store, table))
    # Stage the rows because parsing is expensive and the comparison scans each side twice.
    source_rows = stage(table.conform(prepare(loaded_rows)).select("linea", *columns))
    return find_changed_rows(store.read(table), source_rows, "linea", columns)


def _get_last_line_number(store: Store, table: Table) -> int:
    [last_line] = (
        store.read(table).agg(F.max("linea")).first() if store.has(table) else [0]
    )
    return last_line or 0
