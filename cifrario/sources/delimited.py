"""Parse delimited files into typed rows, recording a rejection reason for each malformed line."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import NumericType

from cifrario.functions.text import trimmed
from cifrario.operators.reshape import evaluate_once
from cifrario.sources.downloads import LineLayout
from cifrario.sources.lines import read_lines

# Rejection reasons: wrong field count, unparseable date, unparseable number.
WRONG_FIELDS = "campos"
BAD_DATE = "fecha"
BAD_NUMBER = "numero"
REJECTED_SCHEMA = "ruta string, linea bigint, motivo string, campo string, texto string"

_ERROR_COLUMNS = ["motivo", "campo", "texto"]


class Field(NamedTuple):
    """A column name, its `position` in a line, and a parser `read` that returns null on failure.

    The strings in `missing` are accepted as null; if there are none, the field is required.
    """

    name: str
    position: int
    read: Callable[[Column], Column]
    missing: Sequence[str] = ()


@dataclass(frozen=True)
class LineScan:
    """All scanned `lines`, with `ruta`, `linea`, `texto` and the fields (null if unparseable).

    A malformed line has its first error in `motivo` and the failing field's name in `campo`.
    """

    lines: DataFrame

    @property
    def rows(self) -> DataFrame:
        return self.lines.filter("motivo IS NULL").drop(*_ERROR_COLUMNS)

    @property
    def rejected(self) -> DataFrame:
        return self.lines.filter("motivo IS NOT NULL").select(
            "ruta", "linea", *_ERROR_COLUMNS
        )


def scan_delimited(
    spark: SparkSession,
    path: str,
    layout: LineLayout,
    null_values: Sequence[str] = ("", "NA"),
    encoding: str = "UTF-8",
) -> LineScan:
    """Read an unquoted delimited file, or a directory of them, in one scan that splits large files.

    Each file's first line is its header. `linea` counts the header and blank lines, so it matches
    the line number in an editor. The first field is required; the others may be any of
    `null_values`. An empty or header-only file yields no rows.
    """
    lines = read_lines(spark, path, encoding=encoding).withColumn(
        "texto", trimmed("texto")
    )
    fields = [
        Field(name, position, parser, null_values if position else ())
        for position, (name, parser) in enumerate(layout.fields.items())
    ]
    raw_values = transform(layout.split(col("texto")), lambda value: trimmed(value))
    num_fields = len(fields) + layout.ignored_fields
    return parse_fields(
        lines.filter("linea > 1 AND texto <> ''"), raw_values, num_fields, fields
    )


def parse_fields(
    lines: DataFrame, raw_values: Column, num_fields: int, fields: Sequence[Field]
) -> LineScan:
    """Parse `fields` from each line's `raw_values` array, which should have `num_fields` elements.

    An existing rejection reason in `motivo` is preserved.
    """
    parsed_df = lines.withColumn("_texts", evaluate_once(raw_values)).withColumns(
        {field.name: field.read(get("_texts", field.position)) for field in fields}
    )

    def build_error(reason: Column | str, field_name: str | None) -> Column:
        return struct(
            lit(reason).alias("motivo"), lit(field_name).cast("string").alias("campo")
        )

    first_error = when(isnotnull("motivo"), build_error(col("motivo"), None))
    first_error = first_error.when(
        ~array_size("_texts").eqNullSafe(num_fields), build_error(WRONG_FIELDS, None)
    )
    for name, position, _, null_values in fields:
        raw_value = trimmed(coalesce(get("_texts", position), lit("")))
        reason = (
            BAD_NUMBER
            if isinstance(parsed_df.schema[name].dataType, NumericType)
            else BAD_DATE
        )
        first_error = first_error.when(
            isnull(name) & ~raw_value.isin(*null_values), build_error(reason, name)
        )
    names = [field.name for field in fields]
    return LineScan(
        parsed_df.withColumn("_fault", first_error).select(
            "ruta", "linea", *names, "_fault.*", "texto"
        )
    )
