"""Load the panels with foreign key validation against the dimension tables.

Otherwise, a row with an unknown code would be stored silently and dropped by every view's joins.
"""

from __future__ import annotations

import datetime
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cifrario.operators.reshape import stack
from cifrario.plans.job import Outcome
from cifrario.runtime import run_concurrently
from cifrario.sinks.constraints import Constraints, ForeignKey, ConstraintViolationError
from cifrario.sinks.policies import replace_if_different
from cifrario.sinks.store import LoadResult, Store, Table
from cifrario.sources.inputs import Inputs
from cifrario.sources.schemas import SCHEMAS

logger = logging.getLogger(__name__)

CATALOG = Table(
    "catalogo",
    SCHEMAS["catalogo"],
    constraints=Constraints(primary_key=("dominio", "codigo")),
)
LOCALITIES = Table(
    "localidades",
    "id_departamento bigint, nombre_departamento string, id_provincia int",
    constraints=Constraints(primary_key=("id_departamento",)),
)
# The sector column is a string, and only digit-only values are valid codes.
SECTOR_CODE_SQL = r"CASE WHEN clae2 RLIKE r'\A[0-9]+\z' THEN try_cast(clae2 AS INT) END"


def _listed(column: str, domain: str, code_expr: str | None = None) -> ForeignKey:
    return ForeignKey(column, CATALOG, "codigo", f"dominio = '{domain}'", code_expr)


_FOREIGN_KEYS = {
    "ipc_valores": (
        _listed("id_region", "region"),
        _listed("id_categoria", "categoria"),
    ),
    "sipa_valores": (
        _listed("id_provincia", "provincia"),
        _listed("id_tipo_registro", "registro"),
    ),
    "dp_empleo": (
        _listed("clae2", "sector", SECTOR_CODE_SQL),
        ForeignKey("id_departamento", LOCALITIES, "id_departamento"),
    ),
}
VALIDATED_TABLES = {
    name: Table(
        f"verificados/{name}",
        SCHEMAS[name],
        constraints=Constraints(references=foreign_keys),
    )
    for name, foreign_keys in _FOREIGN_KEYS.items()
}
KEY_REPORT = Table(
    "informes/claves",
    "tabla string, columna string, nulos bigint, desconocidos bigint, filas bigint,"
    " infractoras bigint, aceptada boolean, guardadas bigint",
)
# The first load in `key_constraint_load` covers only the months before this date.
SECOND_LOAD_START = datetime.date(2024, 1, 1)


def load_dictionaries(inputs: Inputs, store: Store) -> Outcome:
    """Overwrite the dimension tables that differ from their stored versions.

    A table with a null or duplicate key is rejected and its stored version is kept. If there is no
    stored version, `ConstraintViolationError` is raised.
    """

    def load_dimension(table: Table) -> LoadResult:
        try:
            return replace_if_different(store, table, inputs.table(table.name))
        except ConstraintViolationError as error:
            if not store.has(table):
                raise
            return _violation_to_load(error)

    loads = run_concurrently(
        partial(load_dimension, CATALOG), partial(load_dimension, LOCALITIES)
    )
    return Outcome(
        store.read(CATALOG), loads, {"rechazadas": _count_rejected_loads(loads)}
    )


def load_validated_panels(
    inputs: Inputs, store: Store, set_aside: bool = False
) -> Outcome:
    """Overwrite the price, employment and department panels, validating their foreign keys.

    A panel with unknown codes is rejected entirely, unless `set_aside` quarantines those rows; other
    panels still load. The result, also saved as a report, has the counts per foreign key column.
    """

    def load_panel(name: str) -> tuple[LoadResult, list[tuple]]:
        try:
            load_result = store.replace(
                VALIDATED_TABLES[name], inputs.table(name), set_aside
            )
        except ConstraintViolationError as error:
            load_result = _violation_to_load(error)
        findings = load_result.findings
        totals = (
            findings.rows,
            findings.breaching,
            load_result.changed,
            store.count(load_result.table),
        )
        counts = [
            (column, findings.nulls[column], n)
            for column, n in findings.unknown.items()
        ]
        return load_result, [
            (name, *column_counts, *totals) for column_counts in counts
        ]

    dimension_loads = load_dictionaries(inputs, store).loads
    loads, report_rows = zip(
        *run_concurrently(*[partial(load_panel, name) for name in VALIDATED_TABLES])
    )
    report_df = store.spark.createDataFrame(
        sum(report_rows, []), KEY_REPORT.schema
    ).coalesce(1)
    metrics = {"rechazadas": _count_rejected_loads([*dimension_loads, *loads])}
    return Outcome(store.replace(KEY_REPORT, report_df).written, loads, metrics)


def key_constraint_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and unknown codes in a load that quarantines invalid rows, then in a strict load."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    is_before_cutoff = col("fecha") < SECOND_LOAD_START
    initial_inputs = inputs.replacing(
        **{
            name: inputs.table(name).filter(is_before_cutoff)
            for name in VALIDATED_TABLES
        }
    )
    first_run = load_validated_panels(initial_inputs, store, set_aside=True)
    second_run = load_validated_panels(inputs, store)
    return stack(
        run.result.select(
            "tabla", lit(load_number).alias("carga"), *KEY_REPORT.columns[1:]
        )
        for load_number, run in enumerate([first_run, second_run], start=1)
    )


def _violation_to_load(error: ConstraintViolationError) -> LoadResult:
    logger.warning("%s", error)
    return LoadResult(error.table, findings=error.findings)


def _count_rejected_loads(loads: list[LoadResult]) -> int:
    return sum(load.findings is not None and not load.changed for load in loads)
