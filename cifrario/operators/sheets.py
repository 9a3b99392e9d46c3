"""Operators for parsing human-formatted spreadsheets from the cell grid.

The grid has one row per cell: workbook (`libro_id`), sheet (`hoja`), zero-based row (`fila`) and
column (`columna`), and text value (`valor`). All workbooks are processed at once, and no
aggregation collects more than a single row or column of a sheet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from cifrario.functions.text import as_column, trimmed
from cifrario.operators.keyed import join_summary
from cifrario.operators.reshape import parse_and_filter
from cifrario.runtime import stage

EDITION_KEYS = ["libro_id", "edicion"]
SHEET_KEYS = ["libro_id", "hoja"]
ROW_KEYS = [*SHEET_KEYS, "fila"]
COLUMN_KEYS = [*SHEET_KEYS, "columna"]
CELL_KEYS = [*ROW_KEYS, "columna"]

Parser = Callable[[Column], Column]


class Field(NamedTuple):
    """A value's position within a sheet row or column, and the parser for its text."""

    position: int
    parse: Parser = as_column


def consecutive_fields(
    start: int, names: Iterable[str], parser: Parser = as_column
) -> dict[str, Field]:
    """Build fields at consecutive positions that share the same parser."""
    return {name: Field(position, parser) for position, name in enumerate(names, start)}


def is_final(status: Column) -> Column:
    """Check whether a row of a manually maintained sheet is marked as ready for publication."""
    return status == "FINALIZADO"


def stage_cells(grid: DataFrame, source: str, *sheet_indices: int) -> DataFrame:
    """Materialize one source's cells, optionally filtered by sheet, for multi-pass jobs."""
    if sheet_indices:
        grid = grid.filter(col("hoja").isin(*sheet_indices))
    return stage(grid.filter(col("fuente") == source))


def encode_edition_in_id(df: DataFrame) -> DataFrame:
    """Pack `edicion` into `libro_id` so that sheet readers process each edition separately."""
    return df.withColumn("libro_id", struct(*EDITION_KEYS)).drop("edicion")


def decode_edition_from_id(df: DataFrame) -> DataFrame:
    """Reverse `encode_edition_in_id` on the output of a sheet reader."""
    return df.withColumns({name: col("libro_id")[name] for name in EDITION_KEYS})


def get_non_blank_cells(
    grid: DataFrame, source: str | None = None, *sheet_indices: int
) -> DataFrame:
    """Return the trimmed, non-blank cells, optionally filtered by source and sheet.

    Duplicate cells are not removed here; the other operators in this module count them once.
    """
    if source:
        grid = grid.filter(col("fuente") == source)
    if sheet_indices:
        grid = grid.filter(col("hoja").isin(*sheet_indices))
    return grid.select(*CELL_KEYS, trimmed("valor").alias("valor")).filter(
        "valor <> ''"
    )


def workbooks(grid: DataFrame, source: str) -> DataFrame:
    """Return the distinct workbook IDs for a source, including blank workbooks."""
    return grid.filter(col("fuente") == source).select("libro_id").distinct()


def read_rows(
    cells: DataFrame,
    fields: Mapping[str, Field],
    first_row: int | Column = 0,
    required: Iterable[int] = (),
) -> DataFrame:
    """Return one record per sheet row with any of `fields` and all `required` columns populated."""
    return _pivot_to_records(
        cells.filter(col("fila") >= first_row), ROW_KEYS, "columna", fields, required
    )


def read_columns(
    cells: DataFrame, fields: Mapping[str, Field], first_column: int = 0
) -> DataFrame:
    """Transpose the sheet into one record per column with any of `fields` populated."""
    return _pivot_to_records(
        cells.filter(col("columna") >= first_column), COLUMN_KEYS, "fila", fields, ()
    )


def get_sheet_extents(cells: DataFrame) -> DataFrame:
    """Return each sheet's last populated row (`ultima_fila`) and column (`ultima_columna`)."""
    return cells.groupBy(*SHEET_KEYS).agg(
        F.max("fila").alias("ultima_fila"), F.max("columna").alias("ultima_columna")
    )


def drop_footer(df: DataFrame, cells: DataFrame, footer_rows: int) -> DataFrame:
    """Drop the records that come from the last `footer_rows` rows of their sheet."""
    extents = get_sheet_extents(cells).drop("ultima_columna")
    is_above_footer = col("fila") <= col("ultima_fila") - footer_rows
    return (
        join_summary(df, extents, SHEET_KEYS)
        .filter(is_above_footer)
        .drop("ultima_fila")
    )


def find_labels(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Find the first row (`fila`) in which each label appears in each sheet.

    `labels` holds the text to match in `valor`; its other columns are passed through.
    """
    label_columns = [name for name in labels.columns if name != "valor"]
    return (
        cells.join(labels, "valor")
        .groupBy(*SHEET_KEYS, *label_columns)
        .agg(F.min("fila").alias("fila"))
    )


def parse_cells(cells: DataFrame, parser: Parser, output_column: str) -> DataFrame:
    """Parse cell values into `output_column`, dropping unparseable cells and duplicates."""
    return (
        parse_and_filter(cells, output_column, parser(col("valor")))
        .select(*CELL_KEYS, output_column)
        .distinct()
    )


def _pivot_to_records(
    cells: DataFrame,
    group_keys: list[str],
    pivot_column: str,
    fields: Mapping[str, Field],
    required: Iterable[int],
) -> DataFrame:
    position = col(pivot_column)
    text = col("valor")
    positions_by_parser: dict[Parser, list[int]] = {}
    for field in fields.values():
        positions_by_parser.setdefault(field.parse, []).append(field.position)

    # Parse before aggregating so that the shuffle moves numbers rather than strings.
    parser_aliases = {
        parser: f"_parsed_{i}" for i, parser in enumerate(positions_by_parser)
    }
    parsed_columns = {
        name: when(position.isin(positions_by_parser[parser]), parser(text))
        for parser, name in parser_aliases.items()
    }
    agg_exprs = [
        expr(
            f"max(if({pivot_column} = {field.position}, {parser_aliases[field.parse]}, null)) AS {name}"
        )
        for name, field in fields.items()
    ]
    required = list(required)
    is_complete_sql = (
        " AND ".join(f"bool_or({pivot_column} = {index})" for index in required)
        or "true"
    )
    return (
        cells.filter(
            position.isin(*required, *[field.position for field in fields.values()])
        )
        .withColumns(parsed_columns)
        .groupBy(*group_keys)
        .agg(*agg_exprs, expr(f"{is_complete_sql} AS _complete"))
        .filter("_complete")
        .drop("_complete")
    )
