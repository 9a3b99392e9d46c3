"""Tests for job idempotency, incremental loads and recovery from interrupted runs."""

import itertools

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cifrario import filesystem
from cifrario.plans import registry
from cifrario.sinks.store import Store
from cifrario.sources.inputs import Inputs
from tests.comparison import assert_same_rows

JOBS = registry.jobs()


def collect_tables(store, outcome) -> dict:
    return {load.table.name: store.read(load.table).collect() for load in outcome.loads}


def assert_same_contents(actual: dict, expected: dict) -> None:
    assert actual.keys() == expected.keys()
    for name in expected:
        assert_same_rows(actual[name], expected[name])


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_is_idempotent(spark, small_tables, overlapped, name):
    def check_job(name: str) -> None:
        inputs = Inputs(spark, small_tables)
        store = Store.scratch(spark)
        first_run = JOBS[name](inputs, store)
        expected = collect_tables(store, first_run)
        second_run = JOBS[name](inputs, store)
        assert first_run.loaded
        assert_same_contents(collect_tables(store, second_run), expected)
        assert not [
            load for load in second_run.loads if load.rows and not load.replaced
        ]

    overlapped(check_job)


@pytest.mark.parametrize(
    "name",
    [
        "load_budget_reports",
        "load_fleet",
        "load_minimum_wage",
        "load_office_registrations",
        "load_official_history",
        "load_online_inflation",
        "load_page_history",
        "load_wage_index",
        "refresh_registration_years",
    ],
)
def test_incremental_loads_match_full_load(spark, tables, overlapped, name):
    def check_job(name: str) -> None:
        inputs = Inputs(spark, tables)
        store = Store.scratch(spark)
        downloads_df = inputs.table("descargas")
        max_id = downloads_df.agg(F.max("descarga_id")).first()[0]
        for lower, upper in itertools.pairwise(
            [0, max_id // 3, 2 * max_id // 3, max_id]
        ):
            batch_df = downloads_df.filter(col("descarga_id").between(lower + 1, upper))
            outcome = JOBS[name](inputs.replacing(descargas=batch_df), store)
        full_load = JOBS[name](inputs, Store.scratch(spark))
        assert_same_rows(outcome.result.collect(), full_load.result.collect())

    overlapped(check_job)


@pytest.mark.parametrize(
    "name",
    [
        "load_fleet",
        "load_national_industry",
        "load_pensionable_pay",
        "publish_employment",
    ],
)
def test_rerun_completes_job_interrupted_after_first_commit(
    spark, small_tables, store, monkeypatch, name
):
    inputs = Inputs(spark, small_tables)
    original_touch = filesystem.touch
    commit_counter = itertools.count()

    def fail_after_first_commit(*args):
        if next(commit_counter):
            raise InterruptedError
        original_touch(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "touch", fail_after_first_commit)
        JOBS[name](inputs, store)

    baseline_store = Store.scratch(spark)
    expected = collect_tables(baseline_store, JOBS[name](inputs, baseline_store))
    assert_same_contents(collect_tables(store, JOBS[name](inputs, store)), expected)
