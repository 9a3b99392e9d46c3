"""Exports for users and downstream systems, written under `exportes/` in the store.

A new export replaces the previous one like any overwritten table; `Store.paths` returns the
directory of the current one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from cifrario.operators.series import collect_series
from cifrario.sinks.formats import CSV, JSON_LINES
from cifrario.sinks.store import LoadResult, Store, Table


def export_csv(store: Store, table: Table) -> LoadResult:
    """Export a stored table as CSV files with headers, if it has changed since its last export."""
    export_table = Table(f"exportes/{table.name}", table.schema, format=CSV)
    return store.refresh(export_table, lambda: store.read(table), store.state(table))


def define_series_export(name: str) -> Table:
    """Define a JSON Lines target table for `export_series`."""
    return Table(f"exportes/{name}", format=JSON_LINES)


def export_series(
    store: Store,
    export_table: Table,
    source_table: Table,
    key_cols: Sequence[str],
    value_col: str,
    row_filter: Column | str = "true",
) -> LoadResult:
    """Export one JSON line per series in `source_table`, if it has changed since its last export.

    Each line holds the `fechas` of the rows matching `row_filter`, ascending, and their `valores`.
    """

    def build_series() -> DataFrame:
        return collect_series(
            store.read(source_table).filter(row_filter),
            key_cols,
            value_col,
            "fechas",
            "valores",
        )

    return store.refresh(export_table, build_series, store.state(source_table))
