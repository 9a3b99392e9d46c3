"""Cluster utilities: shared scratch storage, broadcasts, task serialization, concurrent actions."""

from __future__ import annotations

import itertools
import sys
import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from urllib.parse import unquote

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast

from cifrario import filesystem

T = TypeVar("T")

MAX_BROADCAST_BYTES = 4 * 1024 * 1024
MAX_BROADCAST_ROWS = 50_000
MAX_PARALLEL_ACTIONS = 8

# Maps each staged DataFrame to its scratch directory.
_STAGED_PATHS: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
# The DataFrames staged within the innermost `staging_scope`.
_STAGING_SCOPE: ContextVar[list[DataFrame]] = ContextVar("scope")
# Parquet write options used by `stage`.
_FILE_PACKING_CONF: ContextVar[dict[str, str]] = ContextVar("packing")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every machine can reach.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="cifrario-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    folder = f"{get_shared_dir(spark)}/cifrario-{uuid.uuid4().hex}"
    fs, hadoop_path = filesystem.get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in shared storage, for expensive results that are reused."""
    spark = rows.sparkSession
    folder = create_scratch_dir(spark)
    rows.write.options(**_FILE_PACKING_CONF.get({})).parquet(f"{folder}/rows")
    return _track_staged(
        spark.read.schema(rows.schema).parquet(f"{folder}/rows"), folder
    )


def stage_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `compute` and release any intermediate DataFrames it staged."""
    with staging_scope():
        result_df = stage(compute())
        folder = _STAGED_PATHS.pop(result_df)
    return _track_staged(result_df, folder)


@contextmanager
def staging_scope() -> Iterator[None]:
    """Release all DataFrames staged in this context on exit. They must not be read afterwards."""
    tables: list[DataFrame] = []
    token = _STAGING_SCOPE.set(tables)
    try:
        yield
    finally:
        _STAGING_SCOPE.reset(token)
        release(*tables)


@contextmanager
def tight_staging() -> Iterator[None]:
    """Make `stage` write with Parquet v2 delta encoding and zstd compression.

    This suits numbered lines in file order, which otherwise take over half the source file's size.
    """
    token = _FILE_PACKING_CONF.set(
        {"parquet.writer.version": "v2", "compression": "zstd"}
    )
    try:
        yield
    finally:
        _FILE_PACKING_CONF.reset(token)


def stage_bucketed(rows: DataFrame, key: str | list[str], buckets: int) -> DataFrame:
    """Stage `rows` bucketed and sorted by `key`, so two such tables can join without a shuffle.

    `rows` should be partitioned to match the buckets, or every task writes one file per bucket.
    """
    folder = create_scratch_dir(rows.sparkSession)
    writer = rows.write.format("parquet").bucketBy(buckets, key).sortBy(key)
    return _track_staged(
        write_bucketed(rows.sparkSession, writer, f"{folder}/rows"), folder
    )


def write_bucketed(
    spark: SparkSession, writer: DataFrameWriter, path: str
) -> DataFrame:
    """Run a bucketed write to a new directory and return a DataFrame with the bucketing metadata.

    Spark supports bucketing only for catalog tables, so this creates a temporary external table.
    Dropping it leaves the files in place.
    """
    table_name = f"cifrario_{uuid.uuid4().hex}"
    try:
        writer.saveAsTable(table_name, path=path)
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def read_bucketed(spark: SparkSession, path: str, key: str, buckets: int) -> DataFrame:
    """Read the output of `write_bucketed` from any application, restoring its bucketing metadata."""
    table_name = f"cifrario_{uuid.uuid4().hex}"
    schema_ddl = spark.read.parquet(path).schema.toDDL()
    bucket_ddl = (
        f"USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS"
    )
    try:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) {bucket_ddl} LOCATION {{path}}",
            path=path,
        )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def release(*tables: DataFrame) -> None:
    """Delete the files of staged DataFrames that are no longer needed; ignore unstaged ones."""
    for df in tables:
        if folder := _STAGED_PATHS.pop(df, None):
            fs, hadoop_path = filesystem.get_filesystem_and_path(
                df.sparkSession, folder
            )
            fs.delete(hadoop_path, True)


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to reliable storage, preserving each partition's contents and order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def fits_broadcast(df: DataFrame) -> bool:
    """Check if the input files fit the broadcast limit; `df` must only scan, filter and project."""
    files = df.inputFiles()
    sizes = (filesystem.size_in_bytes(df.sparkSession, unquote(file)) for file in files)
    return bool(files) and all(
        size <= MAX_BROADCAST_BYTES for size in itertools.accumulate(sizes)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough. `df` must be no larger than its input.

    If the input files exceed the limit, `df` is staged and the staged files are checked instead.
    """
    if not fits_broadcast(df):
        df = stage(df)
    return broadcast(df) if fits_broadcast(df) else df


def avoid_broadcast_if_large(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join if `df` has too many rows to broadcast.

    Spark estimates size from compressed files. A key takes a byte or two on disk, but over a hundred
    in the broadcast hash table that the driver would build.
    """
    return df.hint("merge") if df.count() > MAX_BROADCAST_ROWS else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(*actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    inherit_job_group = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _track_staged(staged_df: DataFrame, folder: str) -> DataFrame:
    _STAGED_PATHS[staged_df] = folder
    _STAGING_SCOPE.get([]).append(staged_df)
    return staged_df
