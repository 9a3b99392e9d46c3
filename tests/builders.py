"""Builders for small test inputs. All names and figures in the tests are synthetic."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cifrario.sources.inputs import Inputs
from cifrario.sources.schemas import SCHEMAS


def parse_date(text: str) -> datetime.date:
    """Parse 'YYYY-MM-DD', or 'YYYY-MM' as the first day of that month."""
    return datetime.date.fromisoformat(text if len(text) == 10 else f"{text}-01")


def parse_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def table(
    spark: SparkSession, name: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return make_df(spark, SCHEMAS[name], rows)


def make_inputs(spark: SparkSession, **tables: Iterable[Sequence | Mapping]) -> Inputs:
    return Inputs(
        spark, **{name: table(spark, name, rows) for name, rows in tables.items()}
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def sheet(
    kind: str,
    rows: Mapping[int, Sequence | Mapping],
    number: int = 0,
    workbook: int = 1,
) -> list[tuple]:
    """Build cell records from `{row: texts}`.

    `texts` is either a list starting at column 0 or a `{column: text}` mapping.
    """
    return [
        (workbook, kind, number, row, column, text)
        for row, texts in rows.items()
        for column, text in (
            texts.items() if isinstance(texts, Mapping) else enumerate(texts)
        )
    ]


def make_download(
    number: int,
    kind: str,
    content: str | None,
    year: int | None = None,
    origin: int = 1,
):
    return (
        number,
        kind,
        origin,
        year,
        parse_timestamp("2025-01-01 00:00"),
        f"{kind}/{number}",
        content,
    )


def make_html_page(rows: Iterable[Sequence]) -> str:
    body = "".join(
        f"<tr>{''.join(f'<td>{cell}</td>' for cell in row)}</tr>\n" for row in rows
    )
    return f"<html><body><table>{body}</table></body></html>"


def reading(
    number: int, market: str, timestamp: str, text: str | None, area: int = 1
) -> tuple:
    """Build a reading row with `text` as its buy price, sell price and value."""
    return (number, area, market, parse_timestamp(timestamp), text, text, text)
