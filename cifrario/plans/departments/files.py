"""Ingest department releases directly from the published CSV files.

There is one file per measure and scope, such as `puestos_privado.csv`. Each file is republished
in full every month, is append-only, and has no line number column.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull
from pyspark.sql.types import StructType

from cifrario import filesystem
from cifrario.operators.reshape import stack
from cifrario.plans.departments.loads import decode_scope_suffix, get_scope_table
from cifrario.plans.departments.panel import loaded_jobs, loaded_wage
from cifrario.plans.intake.growing_csv import append_csv_tail, revised_lines
from cifrario.plans.job import Outcome
from cifrario.runtime import run_concurrently, staging_scope
from cifrario.sinks.store import LoadResult, Store, Table

DIMENSIONS_SCHEMA = "fecha date, id_departamento bigint, id_provincia int, clae2 string"
# Maps each measure to its source column and the function that normalizes it for storage.
MEASURES = {"puestos": ("puestos", loaded_jobs), "salario": ("w_mean", loaded_wage)}

# Change types for a loaded line, in order: its value changed; its month, department or sector
# changed; it is missing or unparseable; it was previously rejected and now parses.
REVISED = "revisada"
DISPLACED = "desplazada"
ABSENT = "ausente"
MENDED = "corregida"

_LINE_SCHEMA = "ambito string, medida string, linea bigint"
_STORED_SCHEMA = f"{_LINE_SCHEMA}, publicacion int, {DIMENSIONS_SCHEMA}, valor int"
_REVISION_SCHEMA = (
    f"{_LINE_SCHEMA}, cambio string, {DIMENSIONS_SCHEMA}, valor_anterior int, valor int"
)


class _SourceFile(NamedTuple):
    path: str
    measure: str
    scope: str

    @property
    def table(self) -> Table:
        return get_file_table(self.measure, self.scope)

    @property
    def schema(self) -> str:
        return f"{DIMENSIONS_SCHEMA}, {MEASURES[self.measure][0]} int"

    def as_stored(self, lines: DataFrame, publication: int | None = None) -> DataFrame:
        metadata = {
            "ambito": self.scope,
            "medida": self.measure,
            "publicacion": publication,
        }
        with_metadata = lines.withColumns(
            {name: lit(value) for name, value in metadata.items()}
        )
        return with_metadata.withColumn("valor", MEASURES[self.measure][1]())


def get_file_table(measure: str, scope: str) -> Table:
    """Return the table that stores the lines of one source file."""
    return get_scope_table(Table(f"publicados/{measure}", _STORED_SCHEMA), scope)


def load_department_files(
    directory: str, store: Store, publication: int | None = None
) -> Outcome:
    """Append the new lines of each job and wage file to its table.

    Lines are tagged with the `publication` number, which defaults to the table's maximum plus one.
    """
    files = _list_source_files(directory, store)
    loads = run_concurrently(
        *[partial(_append_new_lines, store, file, publication) for file in files]
    )
    return Outcome(stack(store.read(load.table) for load in loads), loads)


def audit_department_files(directory: str, store: Store) -> Outcome:
    """Report previously loaded lines that changed in the source files, without loading new data.

    Loading by line offset assumes that files are append-only; `cambio` classifies each violation.
    Many displaced lines mean that a line was inserted or deleted above them, so the next
    incremental load would start at the wrong offset. Dimension values come from the current file,
    falling back to the stored line.
    """
    reports = run_concurrently(
        *[
            partial(_audit_file, store, file)
            for file in _list_source_files(directory, store)
        ]
    )
    counts = {"lineas_cambiadas": sum(report.rows for report in reports)}
    return Outcome(stack(map(store.read_load, reports)), [], counts)


def _list_source_files(directory: str, store: Store) -> list[_SourceFile]:
    def parse_path(path: str) -> _SourceFile:
        measure, suffix = path.rsplit("/", 1)[1].removesuffix(".csv").split("_", 1)
        return _SourceFile(path, measure, decode_scope_suffix(suffix))

    paths = filesystem.glob(store.spark, f"{directory}/{{{','.join(MEASURES)}}}_*.csv")
    if not paths:
        raise LookupError(f"{directory} has no department files.")
    return list(map(parse_path, paths))


def _append_new_lines(
    store: Store, file: _SourceFile, publication: int | None
) -> LoadResult:
    if publication is None:
        [publication] = (
            store.read(file.table).agg(zeroifnull(F.max("publicacion")) + 1).first()
        )
    transform = partial(file.as_stored, publication=publication)
    return append_csv_tail(store, file.table, file.path, file.schema, transform)


@staging_scope()
def _audit_file(store: Store, file: _SourceFile) -> LoadResult:
    dimension_cols = StructType.fromDDL(DIMENSIONS_SCHEMA).names
    compare_cols = [*dimension_cols, "valor"]
    changed_lines = revised_lines(
        store, file.table, file.path, file.schema, file.as_stored, compare_cols
    )
    stored = col("anterior")
    published = col("nueva")
    change_type = (
        when(published.isNull(), ABSENT)
        .when(stored.isNull(), MENDED)
        .when(
            stored.dropFields("valor").eqNullSafe(published.dropFields("valor")),
            REVISED,
        )
        .otherwise(DISPLACED)
    )
    report = changed_lines.select(
        lit(file.scope).alias("ambito"),
        lit(file.measure).alias("medida"),
        "linea",
        change_type.alias("cambio"),
        *[coalesce(published, stored)[name].alias(name) for name in dimension_cols],
        stored["valor"].alias("valor_anterior"),
        "nueva.valor",
    )
    return store.replace(
        Table(f"informes/{file.table.name}_lineas_cambiadas", _REVISION_SCHEMA), report
    )
