"""Load folders of semicolon-delimited files with decimal commas, recording all rejected lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from cifrario import filesystem
from cifrario.operators.reshape import stack
from cifrario.plans.exchange.history import OFFICIAL_FILE_LAYOUT
from cifrario.plans.job import Outcome
from cifrario.plans.wages.files import WAGE_INDEX_LAYOUT
from cifrario.runtime import run_concurrently, staging_scope
from cifrario.sinks.store import LoadResult, Store, Table
from cifrario.sources.binary_files import file_id
from cifrario.sources.delimited import REJECTED_SCHEMA, scan_delimited
from cifrario.sources.schemas import build_columns_ddl

# File layout for each source folder: a date column followed by numeric columns.
LAYOUTS = {"indice_salarios": WAGE_INDEX_LAYOUT, "dolar_csv": OFFICIAL_FILE_LAYOUT}


def get_accepted_table(source: str) -> Table:
    date_col, *value_cols = LAYOUTS[source].fields
    schema = f"descarga_id bigint, linea bigint, {date_col} date, {build_columns_ddl('double', value_cols)}"
    return Table(f"publicados/{source}", schema)


def rejected_table(source: str) -> Table:
    schema = f"descarga_id bigint, {REJECTED_SCHEMA}"
    return Table(f"informes/publicados/{source}_lineas_rechazadas", schema)


def load_semicolon_files(folder: str, store: Store, encoding: str = "UTF-8") -> Outcome:
    """Overwrite each source's table with the lines of all files in `<folder>/<source>`.

    If a source has no folder, its table is left unchanged. The result contains every stored line:
    accepted lines have `fecha` and `valores`, rejected lines have `texto` and a reason (`motivo`).
    """
    sources = [
        name for name in LAYOUTS if filesystem.exists(store.spark, f"{folder}/{name}")
    ]
    if not sources:
        raise LookupError(f"{folder} has none of the folders {list(LAYOUTS)}.")
    loads = run_concurrently(
        *[partial(_load, store, folder, source, encoding) for source in sources]
    )
    rejected_counts = {
        f"{source}_rechazadas": store.count(rejected_table(source))
        for source in sources
    }
    return Outcome(
        stack(_union_accepted_and_rejected(store, source) for source in sources),
        loads,
        rejected_counts,
    )


@staging_scope()
def _load(store: Store, folder: str, source: str, encoding: str) -> LoadResult:
    scan = scan_delimited(
        store.spark, f"{folder}/{source}", LAYOUTS[source], encoding=encoding
    )
    store.replace(
        rejected_table(source), scan.rejected.withColumn("descarga_id", file_id())
    )
    return store.replace(
        get_accepted_table(source), scan.rows.withColumn("descarga_id", file_id())
    )


def _union_accepted_and_rejected(store: Store, source: str) -> DataFrame:
    date_col, *value_cols = LAYOUTS[source].fields
    id_cols = ["descarga_id", "linea", lit(source).alias("fuente")]
    data_cols = [col(date_col).alias("fecha"), array(*value_cols).alias("valores")]
    accepted_df = store.read(get_accepted_table(source)).select(*id_cols, *data_cols)
    return stack(
        [
            accepted_df,
            store.read(rejected_table(source)).select(*id_cols, "motivo", "texto"),
        ]
    )
