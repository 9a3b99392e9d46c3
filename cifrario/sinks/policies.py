"""Load policies that decide what to write when a source is republished.

Sources republish their full history. Each policy compares it with the stored table and
makes at most one write, so reruns and retries after a failure neither lose nor duplicate rows.
A table that does not exist yet is written directly.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    array_min,
    arrays_overlap,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    map_keys,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from cifrario.operators.keyed import differences, join_summary, anti_join_null_safe
from cifrario.operators.ordering import nth_smallest, with_row_number
from cifrario.runtime import stage, staging_scope
from cifrario.sinks.store import LoadResult, Store, Table


def append_new_keys(
    store: Store, table: Table, rows: DataFrame, keys: Sequence[str]
) -> LoadResult:
    """Append the rows whose key is not in the table, using null-safe equality."""
    return store.add(table, filter_new_keys(store, table, rows, keys))


def filter_new_keys(
    store: Store, table: Table, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows with new keys. Only `rows` is shuffled if the table is bucketed by `keys`."""
    if not store.has(table):
        return rows
    if _is_bucketed_by(table, keys):
        return table.conform(rows).join(store.read(table), list(table.key), "left_anti")
    return anti_join_null_safe(table.conform(rows), store.read(table), keys)


def append_newer(
    store: Store, table: Table, rows: DataFrame, series_keys: Sequence[str], order: str
) -> LoadResult:
    """Append the rows whose `order` exceeds the stored high-water mark of their series."""
    return store.add(table, filter_newer_rows(store, table, rows, series_keys, [order]))


def upsert_newer(
    store: Store, table: Table, rows: DataFrame, version_cols: Sequence[str]
) -> LoadResult:
    """Upsert the rows whose key is new or whose `version_cols` exceed the stored values."""
    return store.add(
        table, filter_newer_rows(store, table, rows, table.key, version_cols)
    )


def upsert_changed(store: Store, table: Table, rows: DataFrame) -> LoadResult:
    """Upsert new and changed rows. Expects one row per key."""
    return append_new_keys(store, table, rows, table.columns)


@staging_scope()
def append_surplus(
    store: Store,
    table: Table,
    rows: DataFrame,
    group: Sequence[str],
    key: Sequence[str],
    order: Sequence[str] = (),
) -> LoadResult:
    """Append the rows with a new `key` in each group whose row count exceeds the stored count.

    New rows may appear at any position, and groups that have not grown are skipped. Keys must not
    be null. If keys can repeat, pass `order`: with n rows stored for a key, those after the n-th
    are new.
    """
    if not store.has(table):
        return store.add(table, rows)
    stored_df = store.read(table)
    join_keys = [*group, *key]
    grown_df = stage(
        _filter_groups_by_row_count(stage(rows), stored_df, list(group), operator.gt)
    )
    if grown_df.isEmpty():
        return LoadResult(table)
    if not order:
        return store.add(table, grown_df.join(stored_df, join_keys, "left_anti"))
    numbered_df = with_row_number(grown_df, join_keys, order, "_number")
    stored_counts = _count_by_group(stored_df, join_keys, "_stored")
    new_df = join_summary(numbered_df, stored_counts, join_keys, "left").filter(
        "_number > zeroifnull(_stored)"
    )
    return store.add(table, new_df)


@staging_scope()
def append_editions(
    store: Store,
    table: Table,
    rows: DataFrame,
    group: str,
    edition: str,
    key: Sequence[str],
) -> LoadResult:
    """Append the missing keys of each edition that has more rows than its group has stored so far.

    Editions are evaluated in order, all in one query plan. Keys with the same row counts in the
    same editions are aggregated first, so the sequential fold only processes a few counts. Keys
    must not be null.
    """
    stored_df = store.read(table)
    join_keys = [group, *key]
    key_counts = stage(_count_by_group(rows, [*join_keys, edition], "_rows"))
    occurrences = sort_array(collect_list(struct(edition, "_rows"))).alias(
        "_occurrences"
    )
    missing_keys = (
        key_counts.join(stored_df, join_keys, "left_anti")
        .groupBy(*join_keys)
        .agg(occurrences)
    )
    pattern = struct(map_from_entries("_occurrences").alias("rows"), "_keys")
    patterns = _count_by_group(missing_keys, [group, "_occurrences"], "_keys").groupBy(
        group
    )
    edition_totals = (
        key_counts.groupBy(group, edition)
        .agg(F.sum("_rows").alias("_rows"))
        .groupBy(group)
    )

    def apply_edition(state: Column, candidate: Column) -> Column:
        def add_new_row_count(total: Column, key_pattern: Column) -> Column:
            is_stored = arrays_overlap(map_keys(key_pattern["rows"]), state["accepted"])
            incoming_count = key_pattern["_keys"] * zeroifnull(
                try_element_at(key_pattern["rows"], candidate[edition])
            )
            return total + when(is_stored, 0).otherwise(incoming_count)

        accepted = array_append(state["accepted"], candidate[edition]).alias("accepted")
        next_state = struct(
            accepted,
            aggregate("_patterns", state["rows"], add_new_row_count).alias("rows"),
        )
        return when(candidate["_rows"] > state["rows"], next_state).otherwise(state)

    empty_accepted = array().cast("array<bigint>").alias("accepted")
    initial_state = struct(empty_accepted, zeroifnull("_stored").alias("rows"))
    accepted_editions = (
        edition_totals.agg(occurrences)
        .join(patterns.agg(collect_list(pattern).alias("_patterns")), group)
        .join(_count_by_group(stored_df, [group], "_stored"), group, "left")
        .select(
            group,
            aggregate("_occurrences", initial_state, apply_edition)["accepted"].alias(
                "_accepted"
            ),
        )
    )
    first_edition = array_min(
        array_intersect(f"_occurrences.{edition}", "_accepted")
    ).alias(edition)
    keys_to_append = join_summary(missing_keys, accepted_editions, [group]).select(
        *join_keys, first_edition
    )
    return store.add(
        table, join_summary(rows, keys_to_append, [*join_keys, edition], "left_semi")
    )


def append_file_tail(
    store: Store, table: Table, rows: DataFrame, line_col: str
) -> LoadResult:
    """Append the rows after the n-th by unique `line_col`, where n is the stored row count.

    Intended for append-only files of any size. It finds the n-th line number and filters on it,
    which avoids numbering or shuffling the rows.
    """
    if not store.has(table):
        return store.add(table, rows)
    stored_count, last_line = store.read(table).agg(count("*"), F.max(line_col)).first()
    if stored_count:
        nth_line = nth_smallest(rows, line_col, stored_count, guess=last_line)
        if nth_line is None:
            return LoadResult(table)
        rows = rows.filter(col(line_col) > nth_line)
    return store.add(table, rows)


@staging_scope()
def reload_grown(
    store: Store, table: Table, rows: DataFrame, suspect: DataFrame | None = None
) -> LoadResult:
    """Fully reload each group (by table key) whose row count exceeds the stored count.

    Groups whose keys are listed in `suspect` are also reloaded if any of their rows differ.
    """
    if suspect is None or not store.has(table):
        return _reload_by_row_count(store, table, rows, operator.gt)
    key, stored_df, rows = (
        list(table.key),
        store.read(table),
        stage(table.conform(rows)),
    )
    diff_df = differences(
        *(join_summary(df, suspect, key, "semi") for df in (stored_df, rows))
    )
    grown_df = _filter_groups_by_row_count(rows, stored_df, key, operator.gt)
    keys_to_reload = grown_df.select(key).union(diff_df.select(key)).distinct()
    return store.add(table, join_summary(rows, keys_to_reload, key, "left_semi"))


@staging_scope()
def reload_resized(
    store: Store, table: Table, rows: DataFrame, published: DataFrame | None = None
) -> LoadResult:
    """Fully reload each group whose row count differs from the stored count.

    `published` lists the keys of all groups in the source. If it is given, a stored group that is
    republished with no rows is deleted, which rewrites the table.
    """
    if published is None or not store.has(table):
        return _reload_by_row_count(store, table, rows, operator.ne)
    key = list(table.key)
    stored_df = store.read(table)
    rows = stage(table.conform(rows))
    resized_df = _filter_groups_by_row_count(rows, stored_df, key, operator.ne)
    emptied_groups = anti_join_null_safe(
        _count_by_group(stored_df, key, "_stored").join(published, key), rows, key
    )
    if emptied_groups.isEmpty():
        return store.add(table, resized_df)
    stale_keys = emptied_groups.select(*key).unionByName(
        resized_df.select(*key).distinct()
    )
    unchanged_df = join_summary(stored_df, stale_keys, key, "left_anti")
    return store.replace(table, unchanged_df.unionByName(resized_df))


@staging_scope()
def overwrite_groups(
    store: Store, table: Table, rows: DataFrame, group: Sequence[str]
) -> LoadResult:
    """Replace the stored rows of each `group` in `rows` by overwriting the affected partitions.

    Other groups in those partitions are preserved, and no other partition is read or written.
    Spark's dynamic partition overwrite deletes a partition before its replacement is in place;
    here a single commit swaps them all atomically. Partition by time period to keep the number
    of partitions bounded.
    """
    if not table.overwrites_partitions:
        raise ValueError(f"The key of {table.name} must be its partition columns.")
    if not store.has(table):
        return store.add(table, rows)
    rows = stage(table.conform(rows))
    partition_filters = [
        reduce(operator.and_, map(operator.eq, map(col, table.partition_by), values))
        for values in rows.select(*table.partition_by).distinct().collect()
    ]
    stored_df = store.read(table).filter(
        reduce(operator.or_, partition_filters, lit(False))
    )
    unchanged_df = join_summary(
        stored_df, rows.select(*group).distinct(), group, "left_anti"
    )
    return (
        store.add(table, rows.unionByName(unchanged_df))
        if partition_filters
        else LoadResult(table)
    )


@staging_scope()
def replace_if_different(store: Store, table: Table, rows: DataFrame) -> LoadResult:
    """Replace the table unless it already has the same rows, treating numeric nulls as 0."""
    if store.has(table):
        rows = stage(table.conform(rows))
        if differences(store.read(table).fillna(0), rows.fillna(0)).isEmpty():
            return LoadResult(table)
    return store.replace(table, rows)


def filter_newer_rows(
    store: Store,
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return the rows whose key is new or whose `order` exceeds the key's stored high-water mark.

    The stored table is not shuffled if it is bucketed by `keys`.
    """
    if not store.has(table):
        return rows
    sort_key = col(order[0]) if len(order) == 1 else struct(*order)
    high_water_marks = (
        store.read(table).groupBy(*keys).agg(F.max(sort_key).alias("_reached"))
    )
    is_newer = col("_reached").isNull() | (sort_key > col("_reached"))
    if _is_bucketed_by(table, keys):
        return (
            table.conform(rows)
            .join(high_water_marks, list(table.key), "left")
            .filter(is_newer)
        )
    return join_summary(table.conform(rows), high_water_marks, keys, "left").filter(
        is_newer
    )


def _is_bucketed_by(table: Table, keys: Sequence[str]) -> bool:
    return bool(table.buckets) and set(keys) == set(table.key)


def _reload_by_row_count(
    store: Store, table: Table, rows: DataFrame, compare: Callable
) -> LoadResult:
    if store.has(table):
        rows = _filter_groups_by_row_count(
            stage(rows), store.read(table), list(table.key), compare
        )
    return store.add(table, rows)


def _filter_groups_by_row_count(
    rows: DataFrame, stored_df: DataFrame, key: list[str], compare: Callable
) -> DataFrame:
    row_counts = _count_by_group(rows, key, "_offered").join(
        _count_by_group(stored_df, key, "_stored"), key, "left"
    )
    matching_groups = row_counts.filter(compare(col("_offered"), zeroifnull("_stored")))
    return join_summary(rows, matching_groups, key, "left_semi")


def _count_by_group(rows: DataFrame, group: Sequence[str], count_col: str) -> DataFrame:
    return rows.groupBy(*group).agg(count("*").alias(count_col))
