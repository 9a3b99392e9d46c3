"""Incrementally load a delimited file that is downloaded repeatedly as new lines are appended."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cifrario.operators.keyed import first_per_key
from cifrario.runtime import run_concurrently
from cifrario.sinks.policies import append_newer
from cifrario.sinks.store import LoadResult, Store, Table
from cifrario.sources.downloads import LineLayout


def accumulate_lines(files: DataFrame, layout: LineLayout) -> DataFrame:
    """Return the lines that an append-only load of each origin's files would store.

    Position k holds the k-th valid line of the first file that has one, so taking the earliest
    download per position avoids replaying the files in order.
    """
    lines = layout.parse(layout.valid_lines(files))
    return first_per_key(lines, ["id_origen", "posicion"], ["descarga_id"])


def load_growing_files(
    store: Store, table: Table, files: DataFrame, layout: LineLayout
) -> LoadResult:
    """Append lines past the last stored position, and report malformed lines with their file."""
    lines = accumulate_lines(files, layout)
    load_result, _ = run_concurrently(
        lambda: append_newer(store, table, lines, ["id_origen"], "posicion"),
        lambda: store.report(
            f"{table.name}_lineas_invalidas", layout.malformed_lines(files)
        ),
    )
    return load_result
