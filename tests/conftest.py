from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from cifrario.session import build_session
from cifrario.sinks.store import Store


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Results must not depend on the time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def splitting(spark):
    """Return a session that splits input files into partitions of a few hundred bytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 331)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    return session


@pytest.fixture(scope="module")
def background():
    """Yield a thread pool and a dict for tracking the futures submitted to it."""
    pool = ThreadPoolExecutor(max_workers=5)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def overlapped(request, background):
    """Return a runner that calls `check` concurrently for all selected cases of this test.

    The runner passes each case its own parameters and returns the current case's result. Query
    planning dominates Spark jobs this small, so running several takes barely longer than one.
    """
    pool, futures = background

    def run(check):
        if request.node not in futures:
            for case in request.session.items:
                if case.function is request.function:
                    futures[case] = pool.submit(check, **case.callspec.params)
        return futures[request.node].result()

    return run
