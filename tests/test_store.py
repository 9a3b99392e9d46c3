"""Tests for the table store and load policies."""

import pytest
from pyspark.sql.functions import col

from cifrario import filesystem
from cifrario.sinks import policies
from cifrario.sinks.exports import export_csv
from cifrario.sinks.formats import CSV
from cifrario.sinks.store import MAX_HEAVY_LOADS, Table
from tests.builders import make_df, collect_sorted
from tests.comparison import assert_same_rows

SCHEMA = "k int, n int, v int"
PLAIN_TABLE = Table("plain", SCHEMA)
KEYED_TABLE = Table("grouped", SCHEMA, key=("k",))


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


def test_missing_table_reads_as_empty(store):
    assert not store.has(PLAIN_TABLE)
    assert store.read(PLAIN_TABLE).columns == ["k", "n", "v"]
    assert collect_sorted(store.read(PLAIN_TABLE)) == []


def test_write_conforms_rows_to_table_schema(spark, store):
    store.replace(
        PLAIN_TABLE,
        make_df(spark, "v string, extra int, n bigint, k int", [("3", 0, 2, 1)]),
    )
    assert store.read(PLAIN_TABLE).dtypes == [("k", "int"), ("n", "int"), ("v", "int")]
    assert collect_sorted(store.read(PLAIN_TABLE)) == [(1, 2, 3)]


@pytest.mark.parametrize("partition_by", [(), ("k",)])
def test_load_overwrites_only_matching_keys(store, rows, partition_by):
    table = Table("grouped", SCHEMA, key=("k",), partition_by=partition_by)
    store.add(table, rows((1, 1, 1), (1, 2, 1), (2, 1, 1)))
    store.add(table, rows((1, 9, 2), (3, 1, 2)))
    store.add(table, rows((3, 5, 3)))
    expected = [(1, 9, 2), (2, 1, 1), (3, 5, 3)]
    assert collect_sorted(store.read(table)) == expected
    store.compact(table)
    assert len(store.paths(table)) == 1
    assert collect_sorted(store.read(table)) == expected


def test_reader_keeps_snapshot_when_table_is_replaced(store, rows):
    store.replace(PLAIN_TABLE, rows((1, 1, 1)))
    snapshot_df = store.read(PLAIN_TABLE)
    store.replace(PLAIN_TABLE, snapshot_df.withColumn("v", col("v") + 1))
    assert (collect_sorted(snapshot_df), collect_sorted(store.read(PLAIN_TABLE))) == (
        [(1, 1, 1)],
        [(1, 1, 2)],
    )


@pytest.mark.parametrize("write", ["replace", "add"])
def test_interrupted_write_leaves_table_unchanged(store, rows, monkeypatch, write):
    store.replace(KEYED_TABLE, rows((1, 1, 1)))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(filesystem, "touch", raise_interrupt)
        getattr(store, write)(KEYED_TABLE, rows((1, 2, 2), (7, 7, 7)))
    assert collect_sorted(store.read(KEYED_TABLE)) == [(1, 1, 1)]

    getattr(store, write)(KEYED_TABLE, rows((1, 3, 3)))
    assert collect_sorted(store.read(KEYED_TABLE)) == [(1, 3, 3)]


def test_empty_add_is_noop_and_empty_replace_truncates(store, rows):
    store.add(PLAIN_TABLE, rows((1, 1, 1)))
    assert not store.add(PLAIN_TABLE, rows()).changed
    assert len(store.paths(PLAIN_TABLE)) == 1
    assert store.replace(PLAIN_TABLE, rows()).changed
    assert collect_sorted(store.read(PLAIN_TABLE)) == []


def test_csv_round_trip_is_lossless(spark, store):
    # Synthetic edge-case strings that CSV writers and readers often corrupt.
    strings = [
        None,
        "",
        " ",
        " a, b ",
        'say "x"',
        '"',
        '""',
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        "\\N",
    ]
    strings += ["null", "#note", "Ñandú", "\ttab", "﻿mark", '\\"']
    doubles = [
        None,
        float("nan"),
        0.1 + 0.2,
        -1e-300,
        1.2345678901234567e22,
        float("inf"),
    ]
    values = [(text, doubles[n % len(doubles)], text) for n, text in enumerate(strings)]
    table = Table("export", "first string, figure double, last string", format=CSV)
    store.replace(table, make_df(spark, table.schema, values))
    assert_same_rows(store.read(table).collect(), values)


def test_append_surplus_adds_new_keys_only_for_grown_groups(store, rows):
    def load(*values):
        return policies.append_surplus(
            store, PLAIN_TABLE, rows(*values), ["k"], ["n"]
        ).rows

    assert load((1, 10, 0), (2, 10, 0), (2, 20, 0)) == 3
    assert load((1, 7, 1), (1, 10, 1), (2, 30, 1), (3, 1, 1)) == 2
    assert collect_sorted(store.read(PLAIN_TABLE)) == [
        (1, 7, 1),
        (1, 10, 0),
        (2, 10, 0),
        (2, 20, 0),
        (3, 1, 1),
    ]


def test_keyed_table_is_compacted_when_incremental_loads_exceed_base_size(store, rows):
    loads = [
        store.add(KEYED_TABLE, rows((n % 2, n, 0))) for n in range(MAX_HEAVY_LOADS + 1)
    ]
    assert len(store.paths(KEYED_TABLE)) == 1
    assert collect_sorted(store.read(KEYED_TABLE)) == collect_sorted(
        loads[-1].written.union(loads[-2].written)
    )


def test_export_is_rewritten_only_when_table_changes(store, rows):
    store.add(PLAIN_TABLE, rows((1, 1, 1)))
    assert [
        export_csv(store, PLAIN_TABLE).rows,
        export_csv(store, PLAIN_TABLE).rows,
    ] == [1, 0]
    store.add(PLAIN_TABLE, rows((2, 2, 2)))
    assert export_csv(store, PLAIN_TABLE).rows == 2


def test_append_file_tail_adds_rows_beyond_stored_count(store, rows):
    def load(*line_numbers):
        file_df = rows(
            *[(1, line_number, len(line_numbers)) for line_number in line_numbers]
        )
        return policies.append_file_tail(store, PLAIN_TABLE, file_df, "n").rows

    assert [load(50, 60), load(9), load(1, 2), load(4, 1, 3, 2)] == [2, 0, 0, 2]
    assert collect_sorted(store.read(PLAIN_TABLE), "n") == [(3,), (4,), (50,), (60,)]


def test_appends_only_new_keys_and_newer_rows(store, rows):
    store.add(PLAIN_TABLE, rows((1, 5, 0), (None, 5, 0)))
    assert (
        policies.append_new_keys(
            store, PLAIN_TABLE, rows((None, 6, 1), (2, 6, 1)), ["k"]
        ).rows
        == 1
    )
    load = policies.append_newer(
        store, PLAIN_TABLE, rows((1, 4, 2), (1, 6, 2), (2, 6, 2)), ["k"], "n"
    )
    assert collect_sorted(store.read_load(load)) == [(1, 6, 2)]


def test_upsert_skips_stale_and_unchanged_rows(store, rows):
    policies.upsert_newer(store, KEYED_TABLE, rows((1, 5, 0), (2, 5, 0)), ["n"])
    policies.upsert_newer(
        store, KEYED_TABLE, rows((1, 4, 1), (2, 6, None), (3, 1, 1)), ["n"]
    )
    assert collect_sorted(store.read(KEYED_TABLE)) == [
        (1, 5, 0),
        (2, 6, None),
        (3, 1, 1),
    ]
    assert (
        policies.upsert_changed(store, KEYED_TABLE, rows((2, 6, None), (3, 1, 2))).rows
        == 1
    )


@pytest.mark.parametrize(
    "policy, reloaded",
    [(policies.reload_grown, [1, 4]), (policies.reload_resized, [1, 3, 4])],
)
def test_reloads_groups_based_on_row_count(store, rows, policy, reloaded):
    def make_groups(version, sizes):
        return rows(
            *[(k, n, version) for k, size in sizes.items() for n in range(size)]
        )

    old_sizes = {1: 1, 2: 2, 3: 3, 5: 1}
    new_sizes = {1: 2, 2: 2, 3: 1, 4: 1}
    policy(store, KEYED_TABLE, make_groups(0, old_sizes))
    policy(store, KEYED_TABLE, make_groups(1, new_sizes))
    expected = [
        (k, 1, new_sizes[k]) if k in reloaded else (k, 0, old_sizes[k])
        for k in range(1, 6)
    ]
    assert collect_sorted(store.read(KEYED_TABLE).groupBy("k", "v").count()) == expected


def test_reload_deletes_group_published_without_rows(spark, store, rows):
    store.add(KEYED_TABLE, rows((1, 1, 0), (2, 1, 0), (3, 1, 0)))
    published_keys_df = make_df(spark, "k int", [(1,), (2,)])
    policies.reload_resized(
        store, KEYED_TABLE, rows((2, 1, 1), (2, 2, 1)), published_keys_df
    )
    assert collect_sorted(store.read(KEYED_TABLE)) == [(2, 1, 1), (2, 2, 1), (3, 1, 0)]


def test_replaces_table_only_when_content_differs(store, rows):
    def try_replace(*values):
        return policies.replace_if_different(store, PLAIN_TABLE, rows(*values)).changed

    assert try_replace((1, 1, None), (2, 2, 2))
    assert not try_replace((2, 2, 2), (1, 1, 0))
    assert try_replace((2, 2, 2), (2, 2, 2), (1, 1, 0))
