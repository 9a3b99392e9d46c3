"""Tests for batch runs: failure handling, resuming, and the CLI."""

import json

import pytest

from cifrario import cli
from cifrario.plans import batch
from cifrario.plans.job import rebuild_table
from cifrario.plans.prices.inflation import CUMULATIVE_INFLATION
from cifrario.sinks.store import Table
from cifrario.sources.inputs import Inputs
from tests.builders import collect_sorted


@pytest.fixture
def run(spark, store):
    """Run stub jobs that each write N rows or raise; return the run log and the jobs called."""

    def run_jobs(run_id: str, **behaviours):
        called = []

        def make_job(name: str):
            def job(_, store):
                called.append(name)
                if isinstance(behaviours[name], BaseException):
                    raise behaviours[name]
                return rebuild_table(store, Table(name), spark.range(behaviours[name]))

            return job

        jobs = {name: make_job(name) for name in behaviours}
        return (
            collect_sorted(batch.run_batch(Inputs(spark), store, run_id, jobs)),
            called,
        )

    return run_jobs


def test_logs_failure_and_retries_only_failed_job(run):
    log, _ = run("lunes", a=2, b=ValueError("made up for the test"), c=0)
    assert log == [
        (1, "a", "cargado", 2),
        (2, "b", "error", None),
        (3, "c", "sin_datos", 0),
    ]
    log, called = run("lunes", a=2, b=5, c=0)
    assert (log[1], len(log), called) == ((2, "b", "cargado", 5), 3, ["b"])


def test_interrupted_run_resumes_and_new_run_starts_over(run):
    with pytest.raises(KeyboardInterrupt):
        run("lunes", a=1, b=KeyboardInterrupt(), c=3)
    resumed_log, called = run("lunes", a=1, b=2, c=3)
    assert called == ["b", "c"]
    assert run("martes", a=1, b=2, c=3) == (resumed_log, ["a", "b", "c"])


def test_cli_runs_job(spark, small_tables, store, capsys):
    command = [
        "run",
        "load_labour_rates",
        "--data",
        small_tables,
        "--store",
        store.root,
    ]
    assert [cli.main(command), cli.main(command)] == [0, 0]
    first, second = map(json.loads, capsys.readouterr().out.splitlines())
    assert first["loaded"] and first["rows_written"]["eph_tasas"] > 0
    assert not second["loaded"]


def test_cli_accepts_manual_rates_and_persists_notices(spark, small_tables, store):
    jobs = ["build_cumulated_inflation", "load_pensionable_pay"]
    rates = ["--rates", "ipc_rem:2024-01:10,20"]
    assert (
        cli.main(["run", *jobs, *rates, "--data", small_tables, "--store", store.root])
        == 0
    )
    manual_rates_df = store.read(CUMULATIVE_INFLATION).filter("ipc_rem IS NOT NULL")
    compounded_df = manual_rates_df.selectExpr("month(fecha)", "round(ipc_rem_acum)")
    assert set(collect_sorted(compounded_df)) == {(1, 10), (2, 32)}
    assert store.read_report("aviso_load_pensionable_pay").count() > 0


def test_cli_repair_flag_forces_reload(spark, small_tables, store, capsys):
    command = ["run", "load_baskets", "--data", small_tables, "--store", store.root]
    assert [cli.main(command), cli.main([*command, "--repair"])] == [0, 0]
    first, second = map(json.loads, capsys.readouterr().out.splitlines())
    assert first == second and second["loaded"]


def test_batch_with_failures_exits_with_status_one(spark, store, tmp_path):
    assert cli.main(["batch", "--data", str(tmp_path), "--store", store.root]) == 1


def test_cli_lists_jobs_and_queries_with_descriptions(capsys):
    cli.main(["list"])
    output = capsys.readouterr().out
    assert "load_fuel_sales" in output and "Supermarket turnover by chain" in output
