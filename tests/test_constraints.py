"""Tests for primary key and foreign key constraints enforced on write."""

import dataclasses

import pytest
from pyspark.sql.functions import lit

from cifrario import filesystem, runtime
from cifrario.plans.warehouse.keys import (
    CATALOG,
    VALIDATED_TABLES,
    load_validated_panels,
)
from cifrario.sinks import policies
from cifrario.sinks.constraints import (
    Constraints,
    ValidationReport,
    ForeignKey,
    ConstraintViolationError,
)
from cifrario.sinks.store import Table
from tests.builders import make_df, make_inputs, collect_sorted

CODES = Table(
    "codes", "kind string, code int", constraints=Constraints(("kind", "code"))
)
FACTS = Table(
    "facts",
    "id int, area int, sector string",
    constraints=Constraints(
        required=("id",),
        references=(
            ForeignKey("area", CODES, "code", "kind = 'area'"),
            ForeignKey(
                "sector", CODES, "code", "kind = 'sector'", "try_cast(sector AS INT)"
            ),
        ),
    ),
)
VALID_ROWS = [(1, 1, "07"), (2, None, None), (2, None, None)]
INVALID_ROWS = [(None, 1, "7"), (3, 7, "x"), (4, 1, "1"), (4, 1, "1")]


@pytest.fixture
def facts(spark, store):
    store.replace(CODES, make_df(spark, CODES.schema, [("area", 1), ("sector", 7)]))
    return lambda rows: make_df(spark, FACTS.schema, rows)


@pytest.mark.parametrize("broadcast_bytes", [runtime.MAX_BROADCAST_BYTES, 0])
def test_invalid_rows_are_counted_and_quarantined(
    store, facts, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", broadcast_bytes)
    result = store.replace(FACTS, facts(VALID_ROWS + INVALID_ROWS), set_aside=True)
    null_counts = {"id": 1, "area": 2, "sector": 2}
    unmatched_counts = {"area": 1, "sector": 3}
    assert result.findings == ValidationReport(7, 4, null_counts, unmatched_counts, 0)
    assert collect_sorted(store.read(FACTS)) == VALID_ROWS
    failed_columns = [["id"], ["area", "sector"], ["sector"], ["sector"]]
    assert collect_sorted(store.read_set_aside(FACTS)) == [
        (*r, c) for r, c in zip(INVALID_ROWS, failed_columns)
    ]


def test_valid_load_is_validated_and_written_in_single_pass(spark, store, facts):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    result = store.replace(
        FACTS, facts(VALID_ROWS).mapInArrow(count_rows, FACTS.schema)
    )
    assert result.findings.rows == rows_read.value == len(VALID_ROWS)


@pytest.mark.parametrize("partition_by", [(), ("area",)])
def test_reports_counts_for_empty_and_all_invalid_loads(
    spark, store, facts, partition_by
):
    table = dataclasses.replace(FACTS, partition_by=partition_by)
    empty_after_shuffle_df = (
        runtime.stage(facts(VALID_ROWS)).filter("id > 9").distinct()
    )
    for empty_df in facts([]), facts(VALID_ROWS).limit(0), empty_after_shuffle_df:
        assert store.replace(table, empty_df).findings.rows == 0
    assert (
        store.replace(table, facts(INVALID_ROWS), set_aside=True).findings.breaching
        == 4
    )
    assert store.count(table) == 0


def test_rejected_or_interrupted_load_leaves_table_unchanged(store, facts, monkeypatch):
    store.replace(FACTS, facts(VALID_ROWS))
    incoming_df = facts([(9, 1, "7"), *INVALID_ROWS])
    for write in (
        store.replace,
        store.add,
        lambda *args: policies.upsert_changed(store, *args),
    ):
        with pytest.raises(ConstraintViolationError) as exc_info:
            write(FACTS, incoming_df)
        assert (exc_info.value.findings.rows, exc_info.value.findings.breaching) == (
            5,
            4,
        )

    monkeypatch.setattr(filesystem, "touch", None)
    with pytest.raises(TypeError):
        store.add(FACTS, incoming_df, set_aside=True)
    assert (
        collect_sorted(store.read(FACTS)),
        collect_sorted(store.read_set_aside(FACTS)),
    ) == (VALID_ROWS, [])


def test_quarantined_rows_are_not_duplicated_by_reruns_or_compaction(store, facts):
    store.add(FACTS, facts(VALID_ROWS + INVALID_ROWS[:3]), set_aside=True)
    assert not store.add(FACTS, facts(INVALID_ROWS), set_aside=True).changed
    store.compact(FACTS)
    assert len(store.paths(FACTS)) == 1
    assert collect_sorted(store.read_set_aside(FACTS), *FACTS.columns) == INVALID_ROWS


def test_primary_key_rejects_nulls_and_duplicates(spark, store, facts):
    def make_codes_df(*rows):
        return make_df(spark, CODES.schema, rows)

    for rows in [("area", None)], [("area", 2), ("area", 2)], [("area", 1)]:
        with pytest.raises(ConstraintViolationError):
            store.add(CODES, make_codes_df(*rows))
    with pytest.raises(ConstraintViolationError):
        store.replace(CODES, make_codes_df(("area", 2), ("area", 2)), set_aside=True)
    assert store.add(CODES, make_codes_df(("sector", 1))).rows == 1

    upsert_table = dataclasses.replace(CODES, key=("kind",))
    assert (
        store.add(
            upsert_table, make_codes_df(("area", 1), ("area", 2))
        ).findings.repeated_keys
        == 0
    )


def test_rejected_panel_or_lookup_table_does_not_block_other_loads(spark, store):
    def make_catalog_entry(domain, code):
        return {"nombre": f"{domain} {code}", "dominio": domain, "codigo": code}

    inputs = make_inputs(
        spark,
        catalogo=[make_catalog_entry("region", 1), make_catalog_entry("sector", 47)],
        localidades=[{"id_departamento": 5}],
        ipc_valores=[{"id_region": 1}],
        sipa_valores=[{"id_provincia": 1}],
        dp_empleo=[{"id_departamento": 5, "clae2": "047"}],
    )
    null_domain_inputs = inputs.replacing(
        catalogo=inputs.table("catalogo").withColumn("dominio", lit(None))
    )
    with pytest.raises(ConstraintViolationError):
        load_validated_panels(null_domain_inputs, store)

    outcomes = [
        load_validated_panels(job_inputs, store)
        for job_inputs in (inputs, null_domain_inputs)
    ]
    assert [outcome.counts["rechazadas"] for outcome in outcomes] == [1, 2]
    assert set(
        collect_sorted(outcomes[1].result, "tabla", "aceptada", "guardadas")
    ) == {
        ("ipc_valores", True, 1),
        ("sipa_valores", False, 0),
        ("dp_empleo", True, 1),
    }
    assert store.count(CATALOG) == 2 and not store.has(VALIDATED_TABLES["sipa_valores"])
