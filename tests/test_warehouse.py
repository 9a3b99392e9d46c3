"""Tests for catalog-registered tables: views, bucketing and partition overwrites."""

import re
import uuid

import pytest
from pyspark.sql.functions import count_distinct

from cifrario import cli, filesystem
from cifrario.plans.census.population import DEPARTMENT_LOOKUP
from cifrario.plans.transport.registrations import (
    PANEL_BY_YEAR,
    refresh_registration_years,
)
from cifrario.plans.warehouse.views import (
    PANELS,
    define_views,
    load_warehouse,
    summarize_views,
)
from cifrario.sinks import policies
from cifrario.sinks.formats import CSV, JSON_LINES, PARQUET
from cifrario.sinks.store import Store, Table
from cifrario.sinks.warehouse import Warehouse
from cifrario.sources.inputs import Inputs
from cifrario.sources.schemas import SCHEMAS
from cifrario.specification import build_expected_sql
from tests.builders import (
    make_download,
    make_df,
    make_inputs,
    make_html_page,
    collect_sorted,
)
from tests.comparison import assert_matches_sql, assert_same_rows

SCHEMA = "k int, n int, v string"
PLAIN_TABLE = Table("some/plain", SCHEMA)
BUCKETED_TABLE = Table("bucketed", SCHEMA, key=("k", "n"), buckets=5)
PARTITIONED_TABLE = Table("periods", SCHEMA, key=("k",), partition_by=("k",))


def make_unique_name() -> str:
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def warehouse(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Warehouse(session, str(tmp_path / "it's here"), make_unique_name())


@pytest.fixture
def rows(warehouse):
    return lambda *values: make_df(warehouse.spark, SCHEMA, values)


@pytest.fixture
def by_name(spark, warehouse):
    """Return a function that queries a table by name from a separate, long-lived session."""
    reader_session = spark.newSession()
    return lambda table: collect_sorted(
        reader_session.sql(f"SELECT * FROM {warehouse.sql_name(table.name)}")
    )


def stop(*_):
    raise InterruptedError


def count_shuffled_scans(df) -> int:
    """Count the FileScan nodes that have an Exchange ancestor in the executed plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "FileScan" in plan
    ancestors, count = [], 0
    for line in filter(str.strip, plan.splitlines()):
        depth = re.match(r"[\s:+-]*", line).end()
        ancestors = [(level, node) for level, node in ancestors if level < depth]
        count += "FileScan" in line and any("Exchange" in node for _, node in ancestors)
        ancestors.append((depth, line))
    return count


@pytest.mark.parametrize(
    "table",
    [
        Table("keyed", SCHEMA, key=("k",)),
        Table("keyed", SCHEMA, key=("k",), partition_by=("v",)),
        Table("keyed", SCHEMA, key=("k",), buckets=3),
        PARTITIONED_TABLE,
    ],
    ids=["plain", "partitioned", "bucketed", "overwritten"],
)
def test_sql_queries_reflect_add_compact_and_replace(warehouse, rows, by_name, table):
    warehouse.register(table)
    assert by_name(table) == []
    warehouse.add(table, rows((1, 1, "a/b"), (2, 1, None)))
    assert by_name(table) == [(1, 1, "a/b"), (2, 1, None)]
    warehouse.add(table, rows((1, 2, "it's"), (3, 1, "c")))
    expected = [(1, 2, "it's"), (2, 1, None), (3, 1, "c")]
    assert by_name(table) == collect_sorted(warehouse.read(table)) == expected
    warehouse.compact(table)
    assert by_name(table) == expected
    warehouse.replace(table, rows())
    assert by_name(table) == []


@pytest.mark.parametrize(
    "kind", [PARQUET, CSV, JSON_LINES], ids=lambda file_format: file_format.name
)
def test_registers_exports_and_schemaless_tables(warehouse, rows, by_name, kind):
    table = Table("exportes/x", None if kind is PARQUET else SCHEMA, format=kind)
    for text in "", 'a,"b"':
        warehouse.replace(table, rows((1, None, text)))
        assert by_name(table) == [(1, None, text)]


def test_sql_ignores_interrupted_load_and_retry_syncs_stale_catalog(
    warehouse, rows, by_name, monkeypatch
):
    warehouse.add(PLAIN_TABLE, rows((1, 1, "a")))
    for target, attr_name in (filesystem, "touch"), (warehouse, "register"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(target, attr_name, stop)
            policies.append_new_keys(warehouse, PLAIN_TABLE, rows((2, 2, "b")), ["k"])
        assert by_name(PLAIN_TABLE) == [(1, 1, "a")]
    assert not policies.append_new_keys(
        warehouse, PLAIN_TABLE, rows((2, 2, "b")), ["k"]
    ).changed
    assert by_name(PLAIN_TABLE) == [(1, 1, "a"), (2, 2, "b")]


def test_rejects_database_owned_by_another_store(spark, warehouse, tmp_path):
    Warehouse(spark, warehouse.root, warehouse.database)
    with pytest.raises(ValueError, match="does not belong"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.database)


def test_job_reads_inputs_from_catalog(spark, warehouse, store):
    inputs = make_inputs(
        warehouse.spark,
        catalogo=[{"nombre": "Río", "dominio": "provincia", "codigo": 18}],
        localidades=[{"id_departamento": 7, "id_provincia": 18}],
    )
    for name in "catalogo", "localidades":
        warehouse.replace(Table(name, SCHEMAS[name]), inputs.table(name))
    source_args = ["--from-database", warehouse.database]
    cli.main(["run", "load_department_dictionary", *source_args, "--store", store.root])
    assert collect_sorted(
        store.read(DEPARTMENT_LOOKUP), "id_departamento", "provincia"
    ) == [(7, "Río")]


def test_views_are_defined_once_and_reflect_later_loads(spark, small_tables, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), make_unique_name())
    inputs = Inputs(spark, small_tables)
    load_warehouse(inputs, warehouse, "fecha < '2024-03-01'")
    reader_session = spark.newSession()
    initial_count = reader_session.table(warehouse.sql_name("vista_sipa")).count()

    warehouse_args = ["--store", str(tmp_path), "--database", warehouse.database]
    cli.main(["run", "load_warehouse", "--data", small_tables, *warehouse_args])
    assert define_views(warehouse) == []
    assert (
        reader_session.table(warehouse.sql_name("vista_sipa")).count()
        > initial_count
        > 0
    )
    for view, query in [
        ("censo", "census"),
        ("sipa", "employment"),
        ("ipc_valores", "price"),
    ]:
        view_df = reader_session.table(warehouse.sql_name(f"vista_{view}"))
        assert_matches_sql(
            view_df, build_expected_sql(f"{query}_labelled_view"), small_tables
        )

    # An empty catalog is rebuilt entirely from the table directories.
    new_warehouse = Warehouse(spark, str(tmp_path), make_unique_name())
    assert len(define_views(new_warehouse)) == len(PANELS) == 7
    assert_same_rows(
        summarize_views(new_warehouse).collect(), summarize_views(warehouse).collect()
    )


def test_bucketed_upsert_does_not_shuffle_stored_rows(warehouse, store):
    def make_batch(start: int, end: int, version: str):
        ids_df = warehouse.spark.range(start, end)
        return ids_df.selectExpr(
            "int(id % 3) AS k", "int(id) AS n", f"'{version}' AS v"
        )

    unbucketed_table = Table("plain", SCHEMA, key=("k", "n"))
    store.spark = warehouse.spark
    for batch_df in (
        make_batch(0, 900, "b"),
        make_batch(800, 1000, "c"),
        make_batch(850, 1100, "a"),
    ):
        policies.upsert_newer(warehouse, BUCKETED_TABLE, batch_df, ["v"])
        policies.upsert_newer(store, unbucketed_table, batch_df, ["v"])
    stored_df = warehouse.read(BUCKETED_TABLE)
    batch_df = make_batch(1050, 1200, "d")
    assert collect_sorted(stored_df) == collect_sorted(store.read(unbucketed_table))
    assert collect_sorted(stored_df) == collect_sorted(
        Store(warehouse.spark, warehouse.root).read(BUCKETED_TABLE)
    )

    upserts_df = policies.filter_newer_rows(
        warehouse, BUCKETED_TABLE, batch_df, BUCKETED_TABLE.key, ["v"]
    )
    inserts_df = policies.filter_new_keys(
        warehouse, BUCKETED_TABLE, batch_df, ["n", "k"]
    )
    assert [count_shuffled_scans(df) for df in (stored_df, upserts_df, inserts_df)] == [
        0,
        0,
        0,
    ]
    assert (
        count_shuffled_scans(
            policies.filter_newer_rows(
                store, unbucketed_table, batch_df, unbucketed_table.key, ["v"]
            )
        )
        > 0
    )
    assert (upserts_df.count(), inserts_df.count()) == (150, 100)

    policies.upsert_newer(warehouse, BUCKETED_TABLE, batch_df, ["v"])
    assert (stored_df.count(), warehouse.count(BUCKETED_TABLE)) == (1100, 1200)


def test_partition_overwrite_is_atomic_and_reads_without_join(
    warehouse, rows, monkeypatch
):
    initial_rows = [(1, 1, "a"), (2, 1, "a"), (2, 1, "b"), (2, 2, "a"), (3, 1, "a")]
    policies.overwrite_groups(
        warehouse, PARTITIONED_TABLE, rows(*initial_rows), ["k", "n"]
    )
    updates_df = rows((2, 1, "c"), (3, 1, "c"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "touch", stop)
        policies.overwrite_groups(warehouse, PARTITIONED_TABLE, updates_df, ["k", "n"])
    assert collect_sorted(warehouse.read(PARTITIONED_TABLE)) == initial_rows

    policies.overwrite_groups(warehouse, PARTITIONED_TABLE, updates_df, ["k", "n"])
    assert not policies.overwrite_groups(
        warehouse, PARTITIONED_TABLE, rows(), ["k", "n"]
    ).changed
    stored_df = warehouse.read(PARTITIONED_TABLE)
    assert collect_sorted(stored_df) == [
        (1, 1, "a"),
        (2, 1, "c"),
        (2, 2, "a"),
        (3, 1, "c"),
    ]
    assert "Join" not in stored_df._jdf.queryExecution().executedPlan().toString()


def test_registration_refresh_overwrites_only_affected_year_partition(spark, store):
    def refresh(*pages: tuple[int, int, int, int]):
        downloads = [
            make_download(
                download_id,
                "patentamientos",
                make_html_page([["x", *"7" * month_count]] * 26),
                year,
                origin,
            )
            for download_id, origin, year, month_count in pages
        ]
        refresh_registration_years(make_inputs(spark, descargas=downloads), store)
        return [
            path.split("/load=")[1].lstrip("0")
            for path in store.data_folders(PANEL_BY_YEAR)
        ]

    initial_partitions = refresh((1, 1, 2023, 12), (2, 1, 2024, 5), (3, 2, 2024, 4))
    assert initial_partitions == ["1/anio=2023", "1/anio=2024"]
    assert refresh((4, 1, 2024, 3)) == ["1/anio=2023", "2/anio=2024"]
    month_counts_df = (
        store.read(PANEL_BY_YEAR)
        .groupBy("id_origen", "anio")
        .agg(count_distinct("fecha"))
    )
    assert collect_sorted(month_counts_df) == [
        (1, 2023, 12),
        (1, 2024, 3),
        (2, 2024, 4),
    ]
