"""Incrementally sync a folder of workbooks into a table of cells."""

from __future__ import annotations

from cifrario.plans.job import Outcome
from cifrario.sinks.mirror import Mirror, sync_folder
from cifrario.sinks.store import Store
from cifrario.sources.workbooks import (
    CELL_SCHEMA,
    WORKBOOK_GLOB,
    to_cell_table,
    workbook_cells,
)

WORKBOOK_CELLS = Mirror("libros_celdas", WORKBOOK_GLOB, workbook_cells, CELL_SCHEMA)


def load_workbook_folder(folder: str, store: Store) -> Outcome:
    """Parse the new and modified workbooks in a folder and return the cells of all workbooks."""
    sync_result = sync_folder(store, WORKBOOK_CELLS, folder)
    store.report("libros_danados", sync_result.damaged)
    return Outcome(to_cell_table(sync_result.rows), sync_result.loads)
