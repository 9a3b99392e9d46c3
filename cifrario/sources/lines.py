"""Assign row numbers in file order to files that are read in parallel splits.

Published files have no row id, so row order is their only key. Each task knows the row order within
its split and the split's byte offset in the file. Per-split row counts then give the number of
preceding rows, so the rows themselves are numbered without a sort or shuffle.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    decode,
    desc,
    is_valid_utf8,
    left,
    length,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    translate,
    when,
    zeroifnull,
)

from cifrario.functions.text import trimmed
from cifrario.runtime import broadcast_if_small, stage

LINE_COLUMNS = ["ruta", "linea", "texto", "motivo"]
# Rejection reason: the line contains bytes that are invalid in the file's encoding.
ENCODING_ERROR = "codificacion"

_SINGLE_BYTE_ENCODINGS = ("iso8859-1", "iso8859-15", "cp1252")
_SPLIT_KEY = ["ruta", "_start"]


def read_lines(
    spark: SparkSession,
    path: str,
    after: int = 0,
    skip_blank: bool = False,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read the lines of a file or folder into `texto`, numbered by `add_line_numbers`.

    Lines end at LF or CRLF. With `skip_blank`, blank lines are neither returned nor counted.
    `encoding` must be UTF-8, Latin-1, Latin-9 or Windows-1252. Invalid bytes become U+FFFD and set
    the line's `motivo` to `ENCODING_ERROR`; otherwise `motivo` is null.
    """
    lines = read_raw_lines(spark, path, after, skip_blank, encoding)
    return lines.withColumn("texto", strip_carriage_return("texto"))


def read_raw_lines(
    spark: SparkSession,
    path: str,
    after: int = 0,
    skip_blank: bool = False,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read lines like `read_lines`, but keep the carriage return of CRLF line endings."""
    text, is_decodable = _decode_line(col("value"), encoding)
    lines = spark.read.text(path, lineSep="\n")
    if skip_blank:
        lines = lines.filter(trimmed(text) != "")
    decoded_columns = {"texto": text, "motivo": when(~is_decodable, ENCODING_ERROR)}
    return (
        add_line_numbers(lines, after)
        .withColumns(decoded_columns)
        .select(*LINE_COLUMNS)
    )


def strip_carriage_return(column: str) -> Column:
    """Remove the trailing carriage return from `column`, if present."""
    stripped = left(column, length(column) - 1)
    return when(col(column).endswith("\r"), stripped).otherwise(col(column))


def is_utf8(encoding: str) -> bool:
    return codecs.lookup(encoding).name in ("utf-8", "utf-8-sig")


def add_line_numbers(scan: DataFrame, after: int = 0) -> DataFrame:
    """Add each row's file path (`ruta`) and 1-based line number (`linea`) to a file scan.

    The numbers match a sequential read. The first `after` rows of each file are skipped; splits that
    contain only skipped rows are read for counting but are not staged.
    """
    rows = scan.select(
        col("_metadata.file_path").alias("ruta"),
        col("_metadata.file_block_start").alias("_start"),
        col("_metadata.file_block_length").alias("_length"),
        struct("*").alias("_row"),
    )
    indexed = rows.withColumn("_serial", monotonically_increasing_id())
    if after:
        indexed = indexed.join(_find_file_tails(rows, after), "ruta").filter(
            "_start + _length > _from"
        )

    # Split boundaries can differ between scans as executors are added or removed. Stage the rows
    # with their split metadata and compute offsets from the end of the file, which is stable.
    indexed = stage(indexed)
    file_window = Window.partitionBy("ruta")
    total_rows = col("_total") if after else F.sum("_rows").over(file_window)
    remaining_rows = F.sum("_rows").over(file_window.orderBy(desc("_start")))
    offsets = (
        indexed.groupBy(indexed.drop("_row", "_serial").columns)
        .agg(count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            *_SPLIT_KEY,
            (total_rows - remaining_rows + 1 - col("_first")).alias("_shift"),
        )
    )
    line_number = col("_serial") + col("_shift")
    numbered = indexed.join(broadcast_if_small(stage(offsets)), _SPLIT_KEY).filter(
        line_number > after
    )
    return numbered.select("ruta", line_number.alias("linea"), "_row.*")


def add_global_line_numbers(rows: DataFrame, name: str) -> DataFrame:
    """Add a column `name` that continues the `linea` numbering across files, in path order."""
    # This unpartitioned window has one row per file, so it is no larger than Spark's file listing.
    preceding_files = Window.orderBy("ruta").rowsBetween(Window.unboundedPreceding, -1)
    file_counts = rows.groupBy("ruta").agg(F.max("linea").alias("_rows"))
    offsets = file_counts.select(
        "ruta", zeroifnull(F.sum("_rows").over(preceding_files)).alias("_shift")
    )
    with_offsets = rows.join(broadcast_if_small(stage(offsets)), "ruta")
    return with_offsets.withColumn(name, col("linea") + col("_shift")).drop("_shift")


def _decode_line(line: Column, encoding: str) -> tuple[Column, Column]:
    """Decode a scanned line's raw bytes; return the text and whether every byte was valid."""
    if is_utf8(encoding):
        return make_valid_utf8(line), is_valid_utf8(line)
    if codecs.lookup(encoding).name not in _SINGLE_BYTE_ENCODINGS:
        raise ValueError(f"Files in {encoding} cannot be read in splits.")
    high_bytes = bytes(range(128, 256))
    latin1_text = decode(line.cast("binary"), "ISO-8859-1")
    text = translate(
        latin1_text,
        high_bytes.decode("latin-1"),
        high_bytes.decode(encoding, "replace"),
    )
    return text, ~text.contains("\ufffd")


def _find_file_tails(rows: DataFrame, after: int) -> DataFrame:
    """Return the row count and first split offset to keep for each file with over `after` rows."""
    running_count = F.sum("count").over(Window.partitionBy("ruta").orderBy("_start"))
    splits = rows.groupBy(_SPLIT_KEY).count().withColumn("_so_far", running_count)
    tail_splits = splits.filter(col("_so_far") > after).groupBy("ruta")
    tails = tail_splits.agg(
        F.min("_start").alias("_from"), F.max("_so_far").alias("_total")
    )
    return broadcast_if_small(stage(tails))
