"""Order-dependent columns for groups that may be too large for one task.

A window function processes a whole group in one task. These operators instead split each group
into consecutive chunks of its sort column. Each chunk is aggregated to one row, a small window runs
over those summaries, and each row combines the running aggregate within its own chunk with the
carry-over from preceding chunks.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cifrario.functions.text import as_column
from cifrario.operators.ranges import large_group_range_id
from cifrario.runtime import stage

CHUNK_BITS = 14
CHUNK_SIZE = 1 << CHUNK_BITS
_HISTOGRAM_BITS = 12


@dataclass(frozen=True)
class PrefixAggregate:
    """An aggregate over the preceding rows of a group, excluding the current row."""

    value: Column
    summarise: Callable[[Column, Column], Column]
    accumulate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def rows_before() -> PrefixAggregate:
    """Count the preceding rows; 0 for the first row."""
    return PrefixAggregate(
        lit(1),
        summarise=lambda value, sort_key: F.sum(value),
        accumulate=F.sum,
        combine=lambda in_chunk, carry: zeroifnull(in_chunk) + zeroifnull(carry),
    )


def max_before(value: Column | str) -> PrefixAggregate:
    """Take the maximum value over the preceding rows; null for the first row."""
    return PrefixAggregate(
        as_column(value),
        summarise=lambda value, sort_key: F.max(value),
        accumulate=F.max,
        combine=greatest,
    )


def last_before(value: Column | str) -> PrefixAggregate:
    """Take the last non-null value from the preceding rows."""
    return PrefixAggregate(
        as_column(value),
        summarise=lambda value, sort_key: max_by(
            value, when(value.isNotNull(), sort_key)
        ),
        accumulate=lambda value: F.last(value, ignorenulls=True),
        combine=coalesce,
    )


def chunk_id(number: Column | str) -> Column:
    """Return the chunk ID of an integer; each chunk spans `CHUNK_SIZE` consecutive values."""
    return shiftright(number, CHUNK_BITS)


def with_prefix_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk: Column | None = None,
    **columns: PrefixAggregate,
) -> DataFrame:
    """Add columns that aggregate over all preceding rows in each row's group.

    `keys` must be non-null, and `order_by` must be unique within a group. `chunk` is any expression
    that is non-decreasing in that order. By default it buckets the first `order_by` column, which
    should be an integer without large gaps; for sparse IDs, use `ranges.balanced_range_id`.
    `rows` is read twice, so stage it first if it is expensive to compute.
    """
    chunked_df = rows.withColumn(
        "_chunk", chunk_id(order_by[0]) if chunk is None else chunk
    )
    chunk_keys = [*keys, "_chunk"]
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    preceding_chunks = _preceding_frame(Window.partitionBy(*keys).orderBy("_chunk"))
    preceding_rows = _preceding_frame(
        Window.partitionBy(*chunk_keys).orderBy(*order_by)
    )

    summary_exprs = []
    carry_exprs = {}
    in_chunk_exprs = {}
    combined_exprs = {}
    for name, aggregate in columns.items():
        carry_col = f"_carried_{name}"
        summary_exprs.append(
            aggregate.summarise(aggregate.value, sort_key).alias(carry_col)
        )
        carry_exprs[carry_col] = aggregate.accumulate(col(carry_col)).over(
            preceding_chunks
        )
        in_chunk_exprs[name] = aggregate.accumulate(aggregate.value).over(
            preceding_rows
        )
        combined_exprs[name] = aggregate.combine(col(name), col(carry_col))

    # Skip each group's first chunk: it has no carry-over, and most groups have only one chunk.
    carry_df = (
        chunked_df.groupBy(*chunk_keys)
        .agg(*summary_exprs)
        .withColumns(
            {**carry_exprs, "_chunks_before": F.count("*").over(preceding_chunks)}
        )
        .filter("_chunks_before > 0")
    )
    return (
        chunked_df.withColumns(in_chunk_exprs)
        .join(carry_df, chunk_keys, "left")
        .withColumns(combined_exprs)
        .select(*rows.columns, *columns)
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    chunk: Column | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number per group; see `with_prefix_aggregates` for the arguments."""
    indexed_df = with_prefix_aggregates(
        rows, keys, order_by, chunk, **{name: rows_before()}
    )
    return indexed_df.withColumn(name, col(name) + 1)


def with_global_index(
    rows: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add each row's 0-based index in a global sort, with nulls first.

    Each sorted partition is numbered independently, and only per-partition statistics are collected
    to the driver. Tied rows stay in one partition, so `order_by` should be mostly unique. `rows` is
    read twice.
    """
    id_exprs = {"_task": spark_partition_id(), name: monotonically_increasing_id()}
    sorted_df = stage(rows.orderBy(*order_by).withColumns(id_exprs))
    partition_stats = sorted(
        sorted_df.groupBy("_task").agg(F.min(name), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    start_indices = itertools.accumulate(
        (count for *_, count in partition_stats), initial=0
    )
    for (partition_id, min_id, _), start_index in zip(partition_stats, start_indices):
        offsets[partition_id] = start_index - min_id
    offset_expr = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_task]"
    )
    return sorted_df.withColumn(name, col(name) + offset_expr).drop("_task")


def rank_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
    totals: Mapping[str, str],
    proxy_df: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number per group by ascending `order_by`, along with group totals.

    `totals` maps output column names to the columns to sum. Those columns, `keys` and `order_by`
    must be non-null. The number of chunks scales with group size, so most groups fit in one chunk
    and need no data from other tasks. Group sizes are sampled from `rows`, or from `proxy_df`, a
    similarly distributed table that is cheaper to read.
    """
    # With a hash as the leading sort key, most comparisons resolve on the 8-byte sort prefix.
    key_hash = xxhash64(*keys)
    chunk = large_group_range_id(
        rows if proxy_df is None else proxy_df, key_hash, order_by
    )
    chunked_df = rows.withColumns({"_hash": key_hash, "_chunk": chunk})
    chunk_keys = ["_hash", *keys, "_chunk"]
    group_window = Window.partitionBy("_hash", *keys).orderBy("_chunk")

    sum_exprs = {
        f"_{dst}": F.sum(F.sum(src)).over(_unbounded_frame(group_window))
        for dst, src in totals.items()
    }
    sum_exprs["_before"] = F.sum(F.count("*")).over(_preceding_frame(group_window))
    large_group_chunks = chunked_df.filter(isnotnull("_chunk")).groupBy(*chunk_keys)
    # Safe to broadcast: the number of ranges is bounded, with at most two chunks per range.
    summary_df = broadcast(
        large_group_chunks.agg(
            *[expr.alias(alias) for alias, expr in sum_exprs.items()]
        )
    )

    chunk_window = Window.partitionBy(*chunk_keys).orderBy(*order_by)
    return chunked_df.join(summary_df, chunk_keys, "left").select(
        *rows.columns,
        (zeroifnull("_before") + F.row_number().over(chunk_window)).alias(name),
        *[
            coalesce(f"_{dst}", F.sum(src).over(_unbounded_frame(chunk_window))).alias(
                dst
            )
            for dst, src in totals.items()
        ],
    )


def truncate_at_first_gap(
    rows: DataFrame, keys: Sequence[str], position: str
) -> DataFrame:
    """Keep each group's rows with consecutive `position` values from 1 up to the first gap."""
    numbered_df = with_row_number(
        rows.filter(col(position) >= 1), keys, [position], "_number"
    )
    return numbered_df.filter(col("_number") == col(position)).drop("_number")


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    name: str,
) -> DataFrame:
    """Return the first `count` rows of each group, with a 1-based row number in column `name`.

    Spark pushes a small row number limit down below the shuffle, so each map task
    emits at most `count` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(name, row_number).filter(col(name) <= count)


def explode_range(df: DataFrame, name: str, first: Column, last: Column) -> DataFrame:
    """Explode each row into one row per integer from `first` to `last`, inclusive.

    Rows with `last < first` are dropped. Long ranges are split into chunks and repartitioned
    before they are exploded.
    """
    chunk_end = least(col("_last"), col("_start") + (CHUNK_SIZE - 1))
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.withColumns({"_first": first.cast("bigint"), "_last": last.cast("bigint")})
        .filter("_first <= _last")
        .withColumn("_start", explode(sequence("_first", "_last", lit(CHUNK_SIZE))))
        .repartition(num_partitions, *df.columns, "_start")
        .withColumn(name, explode(sequence("_start", chunk_end)))
        .withColumn(name, col(name).cast("int"))
        .drop("_first", "_last", "_start")
    )


def nth_smallest(
    rows: DataFrame, column: str, n: int, guess: int | None = None
) -> int | None:
    """Return the n-th smallest value (1-based) of an integer column, or None if out of range.

    Only a histogram of at most 4096 bins is shuffled and sorted. Each pass narrows the search to
    one bin, so even 64-bit values need at most six passes, and later passes skip most of a Parquet
    table using its column statistics. A correct `guess` avoids the histogram passes entirely.
    """
    value = col(column)
    low, high, total_count, count_lt_guess, count_le_guess = rows.agg(
        F.min(value),
        F.max(value),
        F.count(value),
        count_if(value < lit(guess)),
        count_if(value <= lit(guess)),
    ).first()
    if not 1 <= n <= total_count:
        return None
    if count_lt_guess < n <= count_le_guess:
        return guess
    while low < high:
        shift = max((high - low).bit_length() + 1 - _HISTOGRAM_BITS, 0)
        histogram = (
            rows.filter(value.between(low, high))
            .groupBy(shiftright(value, shift))
            .count()
        )
        for bin_id, bin_count in sorted(histogram.collect()):
            if n <= bin_count:
                low = bin_id << shift
                high = ((bin_id + 1) << shift) - 1
                break
            n -= bin_count
    return low


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
