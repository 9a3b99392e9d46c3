"""Load fuel sales directly from the published CSV file, which has no line number column."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cifrario.plans.fuel.sales import SALES, has_valid_month, get_valid_sales
from cifrario.plans.intake.growing_csv import append_csv_tail
from cifrario.plans.job import Outcome
from cifrario.plans.warehouse.keys import CATALOG
from cifrario.sinks.store import Store, Table
from cifrario.sources.schemas import SCHEMAS

FILE_NAME = "ventas_combustible.csv"
FILE_SCHEMA = SCHEMAS["ventas_combustible"].removeprefix("fila bigint, ")

PUBLISHED_SALES = Table(
    "publicados/combustible", SALES.schema.replace("fila ", "linea ", 1)
)
UNDATED_LINES = Table(
    "informes/publicados/combustible_sin_mes",
    f"linea bigint, {FILE_SCHEMA}",
    key=("linea",),
)


def load_fuel_file(input_dir: str, store: Store, encoding: str = "UTF-8") -> Outcome:
    """Append valid sales from the new lines of the fuel file in `input_dir`.

    Province codes come from the stored catalog. Lines with an invalid month are reported and, like
    those with a placeholder province, leave a gap in `linea`. Quoted names may contain newlines.
    """
    if not store.has(CATALOG):
        raise LookupError(
            "The store has no dictionaries yet; run load_dictionaries first."
        )

    def prepare_sales(lines: DataFrame) -> DataFrame:
        store.add(UNDATED_LINES, lines.filter(~has_valid_month()))
        return get_valid_sales(lines, store.read(CATALOG))

    path = f"{input_dir}/{FILE_NAME}"
    csv_options = {"multiLine": "true", "encoding": encoding}
    load_result = append_csv_tail(
        store, PUBLISHED_SALES, path, FILE_SCHEMA, prepare_sales, **csv_options
    )
    return Outcome.of(store, load_result)
