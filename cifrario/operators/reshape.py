"""Reshape DataFrames between long and wide formats."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when

from cifrario.functions.text import as_column


def to_wide(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value: Column | str,
    column_names: Mapping[object, str],
    **extra_aggs: Column,
) -> DataFrame:
    """Pivot to one row per key, with a column per entry in `column_names` and any extra aggregates.

    Rows whose `pivot_col` value is not in `column_names` are dropped. Rows that share a key and
    pivot value must be exact duplicates, which count once. This uses one aggregation, whereas
    `pivot` uses two.
    """
    pivot_expr, value = col(pivot_col), as_column(value)
    pivot_aggs = {
        name: F.max(when(pivot_expr == label, value))
        for label, name in column_names.items()
    }
    return (
        df.filter(pivot_expr.isin(*column_names))
        .groupBy(*keys)
        .agg(*[expr.alias(name) for name, expr in {**pivot_aggs, **extra_aggs}.items()])
    )


def to_long(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    values_by_label: Mapping[object, Mapping[str, Column | str]],
) -> DataFrame:
    """Unpivot several value columns at once, producing one row per input row and label.

    `values_by_label` maps each label, which is written to `label_col`, to its value columns.
    """
    structs = [
        struct(
            lit(label).alias(label_col),
            *[as_column(value).alias(name) for name, value in values.items()],
        )
        for label, values in values_by_label.items()
    ]
    return df.select(*keys, array(*structs).alias("_items")).select(
        *keys, inline("_items")
    )


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression for `withColumn` so it is evaluated only once per row.

    Catalyst inlines an expression into every filter that references it. Those filters cannot be
    pushed below a generator, so the value is exploded from a single-element array.
    """
    return explode(array(expr))


def parse_and_filter(df: DataFrame, name: str, parse_expr: Column) -> DataFrame:
    """Evaluate `parse_expr` into column `name` and drop rows where the result is null."""
    return df.withColumn(name, evaluate_once(parse_expr)).filter(col(name).isNotNull())
