"""Parsing helpers for vehicle registry pages: one year per page, a label and 12 months per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    lit,
    posexplode_outer,
    transform,
)

from cifrario.functions.dates import month_start
from cifrario.functions.numbers import dotted_count

CLASS_YEAR_KEY = ["id_origen", "anio"]
HEADER_ROWS = 2


def has_valid_year() -> Column:
    return col("anio").between(1, 9999)


def parse_monthly_counts(cells: Column | str) -> Column:
    """Parse the twelve counts after a row's label. Missing or malformed cells become null."""
    padded = concat(cells, array_repeat(lit(""), 13))
    return transform(F.slice(padded, 2, 12), lambda cell: dotted_count(cell))


def explode_months(yearly_counts: DataFrame) -> DataFrame:
    """Explode `anio` and its twelve `cantidades` into monthly rows of `fecha` and `cantidad`."""
    passthrough_columns = [
        name for name in yearly_counts.columns if name not in ("anio", "cantidades")
    ]
    exploded = yearly_counts.select(
        "*", posexplode_outer("cantidades").alias("_month", "cantidad")
    )
    return exploded.select(
        *passthrough_columns,
        month_start("anio", col("_month") + 1).alias("fecha"),
        "cantidad",
    )
