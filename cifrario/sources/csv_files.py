"""Readers for CSV files with a header and a declared schema.

Header names are trimmed and lowercased and may appear in any order. Undeclared columns are dropped.
CSV has no array type, so declared array columns are null. Any other missing column is an error, as
is a directory whose files have different headers.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import methodcaller

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_csv, lit, transform, when
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from cifrario.sinks.formats import CSV
from cifrario.sources.delimited import REJECTED_SCHEMA, Field, LineScan, parse_fields
from cifrario.sources.lines import (
    add_line_numbers,
    is_utf8,
    add_global_line_numbers,
    read_lines,
)
from cifrario.sources.records import (
    UNCLOSED_QUOTE_ERROR,
    has_multiline_records,
    read_records,
)
from cifrario.sources.schemas import build_columns_ddl

# Use the dialect of our own exports, but accept any line ending and validate every file's header.
_DEFAULT_READ_OPTIONS = {
    name: value for name, value in CSV.read_options.items() if name != "lineSep"
}
_DEFAULT_READ_OPTIONS |= {"multiLine": "false", "enforceSchema": "false"}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    row_id: str | None = None,
    **options: str,
) -> DataFrame:
    """Read a UTF-8 file, or a directory of files with the same header, using `schema`.

    Values that cannot be cast become null; use `scan_csv` to find them. If the files lack the
    `row_id` column, it is generated by numbering rows from 1 across files in path order. Large
    files are split across tasks unless `multiLine="true"` is passed; `read_standard_csv` also
    splits multiline files.
    """
    target_schema = StructType.fromDDL(schema)
    header = _read_header(spark, path, options)
    names = _normalize_header(header)
    read_schema = StructType()
    column_types = _resolve_column_types(path, target_schema, names, optional=row_id)
    for raw_name, name in zip(header, names):
        read_schema.add(raw_name, column_types.get(name, StringType()))
    df = (
        spark.read.options(**_DEFAULT_READ_OPTIONS | options)
        .schema(read_schema)
        .csv(path)
        .toDF(*names)
    )
    if row_id and row_id not in names:
        df = add_global_line_numbers(add_line_numbers(df.select(*column_types)), row_id)
    return _conform_to_schema(df, target_schema)


def read_standard_csv(
    spark: SparkSession, path: str, schema: str, row_id: str | None = None
) -> DataFrame:
    """Like `read_csv`, but allow line breaks in quoted values while still splitting large files.

    Lines with an unclosed quote are dropped; use `scan_csv` to list them.
    """
    if not has_multiline_records(spark, path):
        return read_csv(spark, path, schema, row_id)
    df = scan_csv(spark, path, schema, optional=row_id, multiLine="true").lines
    if row_id and row_id not in df.columns:
        df = add_global_line_numbers(df, row_id)
    complete_df = df.filter(~col("motivo").eqNullSafe(UNCLOSED_QUOTE_ERROR))
    return _conform_to_schema(
        complete_df, StructType.fromDDL(schema), _escape_reserved_name
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    after: int = 0,
    optional: str | None = None,
    **options: str,
) -> LineScan:
    """Read CSV in parallel splits, separating rows that match `schema` from rejected lines.

    `linea` numbers each file's data lines from 1, valid or not, excluding the header and blank
    lines. The first `after` data lines are skipped. The declared column `optional` is omitted if
    the files lack it. A column whose name collides with a scan metadata column, such as `ruta`,
    gets the suffix `_leido`. An empty file yields no rows.

    With `multiLine="true"`, quoted values may contain line breaks and `linea` counts records.
    Without it, an unmatched quote only affects its own line. For `encoding`, see `read_lines`.
    """
    target_schema = StructType.fromDDL(schema)
    encoding = options.get("encoding", "UTF-8")
    # Spark itself only decodes the header, and Latin-1 is the only single-byte encoding it supports.
    options |= {"encoding": "UTF-8" if is_utf8(encoding) else "ISO-8859-1"}
    names = _normalize_header(_read_header(spark, path, options)) or target_schema.names
    fields = [
        Field(
            _escape_reserved_name(name),
            names.index(name),
            methodcaller("try_cast", data_type),
            missing=[""],
        )
        for name, data_type in _resolve_column_types(
            path, target_schema, names, optional
        ).items()
    ]
    separator = options.get("sep", options.get("delimiter", ","))
    if _allows_line_breaks(options) and has_multiline_records(spark, path, separator):
        lines = read_records(spark, path, separator, encoding)
    else:
        lines = read_lines(
            spark, path, after and after + 1, skip_blank=True, encoding=encoding
        )
    if not after and lines.filter("linea = 1").select("texto").distinct().count() > 1:
        raise ValueError(f"The files of {path} have different headers.")
    data_lines = lines.withColumn("linea", col("linea") - 1).filter(
        col("linea") > after
    )
    return parse_fields(
        data_lines, _split_fields(len(names), options), len(names), fields
    )


def _allows_line_breaks(options: dict[str, str]) -> bool:
    if options.get("multiLine", "false") == "false":
        return False
    if {options.get("quote", '"'), options.get("escape", '"')} != {'"'}:
        raise ValueError(
            "Values over several lines must be quoted in the standard way."
        )
    return True


def _escape_reserved_name(name: str) -> str:
    return (
        f"{name}_leido" if name in StructType.fromDDL(REJECTED_SCHEMA).names else name
    )


def _conform_to_schema(
    df: DataFrame,
    target_schema: StructType,
    get_source_name: Callable[[str], str] = str,
) -> DataFrame:
    def cast_field(field: StructField) -> Column:
        value = (
            lit(None)
            if _is_array_type(field.dataType)
            else col(get_source_name(field.name))
        )
        return value.cast(field.dataType).alias(field.name)

    return df.select(*map(cast_field, target_schema))


def _split_fields(num_fields: int, options: dict[str, str]) -> Column:
    """Split a line into an array of unquoted values, or null if the count is not `num_fields`."""
    names = [f"c{index}" for index in range(num_fields)]
    dialect = _DEFAULT_READ_OPTIONS | options | {"columnNameOfCorruptRecord": "corrupt"}
    parsed = from_csv(
        "texto", build_columns_ddl("string", [*names, "corrupt"]), dialect
    )

    def to_array(record: Column) -> Column:
        return when(
            record["corrupt"].isNull(), array(*(record[name] for name in names))
        )

    return transform(array(parsed), to_array)[0]


def _read_header(spark: SparkSession, path: str, options: dict[str, str]) -> list[str]:
    return (
        spark.read.options(
            **_DEFAULT_READ_OPTIONS | options | {"enforceSchema": "true"}
        )
        .csv(path)
        .columns
    )


def _normalize_header(header: list[str]) -> list[str]:
    return [raw_name.strip().lower() for raw_name in header]


def _resolve_column_types(
    path: str, target_schema: StructType, names: list[str], optional: str | None
) -> dict[str, DataType]:
    column_types = {
        field.name: field.dataType
        for field in target_schema
        if not _is_array_type(field.dataType)
    }
    if missing := [name for name in column_types if name not in (*names, optional)]:
        raise ValueError(f"{path} lacks the columns {missing}.")
    return {
        name: data_type for name, data_type in column_types.items() if name in names
    }


def _is_array_type(data_type: DataType) -> bool:
    return isinstance(data_type, ArrayType)
