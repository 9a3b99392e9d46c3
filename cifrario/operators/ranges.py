"""Balanced range partitioning for running order-dependent operations in parallel."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    isnotnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from cifrario.functions.text import as_column
from cifrario.runtime import get_shuffle_partitions

# Parts are hash-partitioned, so several are needed per partition to balance the load.
PARTS_PER_PARTITION = 4
MAX_RANGES = 16_384
SAMPLES_PER_RANGE = 8
# This many narrow rows use about 100 MB in a hash table or sort buffer.
ROWS_PER_TASK = 500_000


def get_num_parts(rows: DataFrame) -> int:
    """Return the number of parts needed to spread data evenly across all shuffle partitions."""
    return PARTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)


def get_num_tasks(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses all cores, with at most `ROWS_PER_TASK` rows per task."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(1, math.ceil(rows / (num_cores * ROWS_PER_TASK)))


def balanced_range_id(
    rows: DataFrame, key: Column | str, num_ranges: int | None = None
) -> Column:
    """Return a range ID, non-decreasing in `key`, that splits `rows` into roughly equal ranges."""
    return lookup_range_id(key, sample_range_boundaries(rows, key, num_ranges))


def large_group_range_id(
    rows: DataFrame, group: Column, order_by: Sequence[Column | str]
) -> Column:
    """Return a range ID, non-decreasing in `order_by`, for large groups and null for all others.

    `rows` is split into balanced ranges by `group` and `order_by`, and a group is large if it spans
    a full range. Rows with a null in `order_by` are ignored when sampling the boundaries.
    """
    sort_key = composite_sort_key(group, *order_by)
    has_no_nulls = least(lit(True), *map(isnotnull, order_by))
    boundaries = sample_range_boundaries(rows, when(has_no_nulls, sort_key))
    boundary_counts = Counter(bound[0] for bound in boundaries)
    large_groups = [
        group_id for group_id, count in boundary_counts.items() if count > 1
    ]
    range_id = lookup_range_id(
        sort_key, [bound for bound in boundaries if boundary_counts[bound[0]] > 1]
    )
    return when(group.isin(large_groups), range_id)


def sample_range_boundaries(
    rows: DataFrame, key: Column | str, num_ranges: int | None = None
) -> list:
    """Return sorted values of a mostly unique `key` that split `rows` into roughly equal ranges.

    The boundaries come from a hash-based sample whose size depends only on the number of ranges.
    """
    num_ranges = min(num_ranges or get_num_parts(rows), MAX_RANGES)
    sample_size = SAMPLES_PER_RANGE * num_ranges
    is_sampled = xxhash64(key) % max(1, rows.count() // sample_size) == 0
    sample_df = (
        rows.filter(is_sampled).select(key).dropna().distinct().limit(4 * sample_size)
    )
    sample = sorted(value for (value,) in sample_df.collect())
    num_ranges = min(num_ranges, 2 * len(sample) // SAMPLES_PER_RANGE)
    return [sample[i * len(sample) // num_ranges] for i in range(1, num_ranges)]


def lookup_range_id(key: Column | str, boundaries: Sequence) -> Column:
    """Count the sorted `boundaries` that are less than or equal to `key`, using binary search."""
    if not boundaries:
        return lit(0)
    boundary_array = array(*map(_to_literal, boundaries))
    steps = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance_index(index: Column, step: Column) -> Column:
        can_advance = get(boundary_array, index + step - 1) <= as_column(key)
        return when(can_advance, index + step).otherwise(index)

    return aggregate(steps, lit(0), advance_index)


def composite_sort_key(*columns: Column | str) -> Column:
    """Build a struct that sorts by each column in turn. Range partitioning requires no nulls."""
    return struct(
        *[as_column(column).alias(f"key{i}") for i, column in enumerate(columns)]
    )


def _to_literal(value) -> Column:
    return (
        composite_sort_key(*map(lit, value)) if isinstance(value, tuple) else lit(value)
    )
