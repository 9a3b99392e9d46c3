"""Skew-aware deduplication, joins and comparisons by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from cifrario.operators import ranges
from cifrario.operators.ranges import get_num_parts, get_num_tasks
from cifrario.operators.reshape import stack
from cifrario.runtime import (
    fits_broadcast,
    avoid_broadcast_if_large,
    get_shuffle_partitions,
)

# Minimum fraction of rows that makes a key hot, which limits the number of hot keys to 100.
HOT_KEY_SHARE = 0.01
# Rows sampled per `ROWS_PER_TASK` input rows to detect keys that would fill a task on their own.
_SAMPLES_PER_TASK = 50


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    many_keys: bool = False,
) -> DataFrame:
    """Return the last row per key by `order_by`. Tied rows must be exact duplicates.

    Set `many_keys` for a scan with nearly as many keys as rows; see `aggregate_many_keys`.
    """
    return _deduplicate_by_key(rows, keys, order_by, max_by, many_keys)


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    many_keys: bool = False,
) -> DataFrame:
    """Return the first row per key by `order_by`; otherwise the same as `latest_per_key`."""
    return _deduplicate_by_key(rows, keys, order_by, min_by, many_keys)


def aggregate_many_keys(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by high-cardinality `keys` with bounded memory per task.

    Map-side partial aggregation would hold a whole input split in a hash table and barely reduce
    the shuffle, so a large table is first repartitioned by key, with the partition count based on
    its row count. Only hot keys that would fill a task on their own are still aggregated map-side.
    `rows` is counted and sampled eagerly, so it should be cheap to scan.
    """
    row_count = rows.count()
    if row_count <= ranges.ROWS_PER_TASK:
        return _aggregate(rows, keys, *aggregates)
    key_hash = xxhash64(*keys)
    sample_counts = (
        rows.sample(_SAMPLES_PER_TASK / ranges.ROWS_PER_TASK, seed=0)
        .groupBy(key_hash)
        .count()
    )
    hot_hashes = [
        value
        for value, _ in sample_counts.filter(
            col("count") >= _SAMPLES_PER_TASK
        ).collect()
    ]
    is_hot = key_hash.isin(hot_hashes)
    repartitioned_df = rows.filter(~is_hot).repartition(
        get_num_tasks(rows.sparkSession, row_count), *keys
    )
    subsets = (
        [repartitioned_df, rows.filter(is_hot)] if hot_hashes else [repartitioned_df]
    )
    return stack(_aggregate(subset, keys, *aggregates) for subset in subsets)


def join_summary(
    rows: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed `rows` with a DataFrame aggregated by the same `keys`.

    Adaptive query execution (AQE) broadcasts the summary if it is small, and otherwise splits
    skewed partitions across tasks. Skew handling only applies when both sides come directly from a
    shuffle, whereas an aggregate would be joined using its existing partitioning. `coalesce` makes
    Spark discard that partitioning, at no cost of its own.
    """
    return rows.join(
        summary_df.coalesce(get_shuffle_partitions(rows.sparkSession)), list(keys), how
    )


def join_lookup_table(
    rows: DataFrame, lookup_df: DataFrame, key: str, row_id: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join with a stored lookup table that has one row per `key`.

    The lookup table is broadcast if it fits. Otherwise, rows with hot or null keys are salted by
    `row_id` to spread them across all partitions, and only those keys' lookup rows are replicated.
    """
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), key, how)
    [hot_keys] = rows.filter(isnotnull(key)).freqItems([key], HOT_KEY_SHARE).first()
    num_salts = when(
        isnull(key) | col(key).isin(hot_keys), get_num_parts(rows)
    ).otherwise(1)
    salted_df = rows.withColumn("_salt", pmod(F.hash(row_id), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def join_latest_versions(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    values: Sequence[str],
) -> DataFrame:
    """Join the latest row per key from each side, suffixing `old_df` columns with `_anterior`.

    A side's `order_by` column is null if the key is missing from that side. This is equivalent to a
    full outer join of two `latest_per_key` results, but uses `aggregate_many_keys` to do it in one
    shuffle with no sort.
    """
    columns = [order_by, *values]
    renamed_df = old_df.select(
        *keys, *[col(name).alias(f"{name}_anterior") for name in columns]
    )
    latest_exprs = [
        max_by(name + suffix, order_by + suffix).alias(name + suffix)
        for suffix in ("", "_anterior")
        for name in columns
    ]
    return aggregate_many_keys(
        stack([new_df.select(*keys, *columns), renamed_df]), keys, *latest_exprs
    )


def anti_join_null_safe(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `existing_df`, using null-safe equality."""
    # Struct equality is null-safe but slow, so the hash short-circuits most comparisons.
    join_keys = {"_hash": xxhash64(*keys), "_key": struct(*keys)}
    existing_keys = (
        avoid_broadcast_if_large(existing_df)
        .withColumns(join_keys)
        .select(*join_keys)
        .distinct()
    )
    return (
        rows.withColumns(join_keys)
        .join(existing_keys, list(join_keys), "left_anti")
        .drop(*join_keys)
    )


def differences(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between two DataFrames, ignoring row order.

    `surplus` is the count in `new_df` minus the count in `old_df`.
    Columns are matched by name, and comparisons are null-safe.
    """
    signed_df = old_df.withColumn("surplus", lit(-1)).unionByName(
        new_df.withColumn("surplus", lit(1))
    )
    net_counts = signed_df.groupBy(*old_df.columns).agg(
        F.sum("surplus").alias("surplus")
    )
    return net_counts.filter("surplus <> 0")


def content_digest(rows: DataFrame) -> str:
    """Return a short checksum of a table's contents, independent of row order and file layout."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38)")
    row_count, checksum = rows.agg(count("*"), F.sum(row_hash)).first()
    return f"{row_count} rows, {checksum}"


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    select_by: Callable[[Column | str, Column | str], Column],
    many_keys: bool,
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    aggregate = aggregate_many_keys if many_keys else _aggregate
    if len(order_by) == 1:
        # Aggregating per column keeps numeric types in a hash aggregate and allows column pruning.
        return aggregate(
            rows,
            keys,
            *[select_by(name, order_by[0]).alias(name) for name in value_cols],
        )
    selected_row = select_by(struct(*value_cols), struct(*order_by)).alias("_row")
    return aggregate(rows, keys, selected_row).select(*keys, "_row.*")


def _aggregate(rows: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    return rows.groupBy(*keys).agg(*aggregates)
