"""Table constraints, declared once per table and enforced on every load.

Nulls and unknown codes are counted during the write, so a valid load scans its input only
once. The store checks those counts before committing the load.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    when,
    xxhash64,
)

from cifrario.operators.keyed import join_lookup_table

if TYPE_CHECKING:
    from cifrario.sinks.store import Table

# Array column listing the columns in which a quarantined row violates a constraint.
VIOLATED_COLUMNS = "columnas_infringidas"


@dataclass(frozen=True)
class ForeignKey:
    """Requires `column` to be null or match the `code` column of the dimension table `dictionary`.

    `where` filters the dimension table, and `code` must be unique in the filtered rows. `reading`
    is an optional SQL expression that converts the column's value to a code.
    """

    column: str
    dictionary: Table
    code: str
    where: str = "true"
    reading: str | None = None


@dataclass(frozen=True)
class Constraints:
    """A table's unique, non-null `primary_key`, non-null `required` columns and foreign keys."""

    primary_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    references: tuple[ForeignKey, ...] = ()


@dataclass(frozen=True)
class ValidationReport:
    """Counts for one load: input rows, invalid (`breaching`) rows, nulls and unknown codes by column.

    `repeated_keys` counts the primary keys that would be duplicated in the resulting table.
    """

    rows: int
    breaching: int
    nulls: Mapping[str, int]
    unknown: Mapping[str, int]
    repeated_keys: int


class ConstraintViolationError(Exception):
    """Raised when a load violates its table's constraints. The table is left unchanged."""

    def __init__(self, table: Table, findings: ValidationReport):
        super().__init__(f"The load into {table.name} was refused: {findings}")
        self.table, self.findings = table, findings


class ConstraintValidator:
    """Validates the rows of a single load as they are written."""

    def __init__(
        self, constraints: Constraints, read_table: Callable[[Table], DataFrame]
    ):
        self._constraints = constraints
        self._read = read_table
        self._coded = [foreign_key.column for foreign_key in constraints.references]
        self._required = [*constraints.primary_key, *constraints.required]
        self._checked = list(dict.fromkeys(self._required + self._coded))
        self._observation = Observation()

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the `VIOLATED_COLUMNS` array column, which is empty for valid rows."""
        flagged_df = df.withColumn("_row", xxhash64(*df.columns))
        for foreign_key in self._constraints.references:
            flagged_df = self._look_up(flagged_df, foreign_key)
        violations = {name: isnull(name) for name in self._required}
        for name in self._coded:
            violations[name] = violations.get(name, lit(False)) | col(
                f"_unknown_{name}"
            )
        violated_names = array(
            *[when(is_violated, name) for name, is_violated in violations.items()]
        )
        return flagged_df.withColumn(VIOLATED_COLUMNS, array_compact(violated_names))

    def sound_rows(self, flagged_df: DataFrame) -> DataFrame:
        """Return the valid rows. Writing them collects metrics on all rows, once, in the last stage."""
        metrics = [
            count("*").alias("rows"),
            count_if(size(VIOLATED_COLUMNS) > 0).alias("breaching"),
            *[count_if(isnull(name)).alias(f"null {name}") for name in self._checked],
            *[
                count_if(f"_unknown_{name}").alias(f"unknown {name}")
                for name in self._coded
            ],
        ]
        return flagged_df.observe(self._observation, *metrics).filter(
            size(VIOLATED_COLUMNS) == 0
        )

    def findings(self, result_df: DataFrame) -> ValidationReport:
        """Build the report after writing `sound_rows`; `result_df` is the table including them."""
        metrics = self._observation.get
        key_cols = list(self._constraints.primary_key)
        return ValidationReport(
            rows=metrics["rows"],
            breaching=metrics["breaching"],
            nulls={name: metrics[f"null {name}"] for name in self._checked},
            unknown={name: metrics[f"unknown {name}"] for name in self._coded},
            repeated_keys=(
                result_df.groupBy(key_cols).count().filter("count > 1").count()
                if key_cols
                else 0
            ),
        )

    def _look_up(self, df: DataFrame, foreign_key: ForeignKey) -> DataFrame:
        dimension_df = self._read(foreign_key.dictionary).filter(foreign_key.where)
        lookup_df = dimension_df.select(
            col(foreign_key.code).alias("_code"), lit(True).alias("_listed")
        )
        keyed_df = df.withColumn(
            "_code", expr(foreign_key.reading or f"`{foreign_key.column}`")
        )
        is_unknown = isnotnull(foreign_key.column) & isnull("_listed")
        joined_df = join_lookup_table(keyed_df, lookup_df, "_code", "_row", "left")
        flagged_df = joined_df.withColumn(f"_unknown_{foreign_key.column}", is_unknown)
        return flagged_df.drop("_code", "_listed")
