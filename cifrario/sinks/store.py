"""Tables stored as plain directories, with atomic commits so a failed job cannot corrupt them.

Every write is a regular Spark write to its own directory:

    <root>/<table>/version=00000002/load=00000001/part-....parquet

A directory becomes visible when an empty `_COMMITTED` marker is added after the write. Replacing a
table starts a new version; other writes add a load to the current one. Nothing is overwritten or
deleted, so readers see a consistent snapshot, and the cost of a load depends on its own size rather
than the table's. Each table supports only one writer at a time.

A derived table has empty `_FROM_...` lineage markers next to its commit marker, identifying the
source states it was built from. Unlike file modification times, they survive copying the store.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size
from pyspark.sql.types import StructType

from cifrario import filesystem
from cifrario.operators.keyed import join_summary
from cifrario.runtime import write_bucketed, create_scratch_dir
from cifrario.sinks.constraints import (
    VIOLATED_COLUMNS,
    Constraints,
    ValidationReport,
    ConstraintValidator,
    ConstraintViolationError,
)
from cifrario.sinks.formats import PARQUET, FileFormat

_COMMIT_MARKER = "_COMMITTED"
# A table is compacted into a single load once it has more than this many loads.
MAX_LOADS = 200
# Reading a keyed table requires a join against its later loads, so it is compacted sooner, once
# their total size exceeds the first load's. Compaction then costs no more than those loads did.
MAX_HEAVY_LOADS = 4


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Rows are cast to `schema` (DDL) on write; without one, the table uses the input's columns.
    A load into a table with a `key` supersedes all stored rows with matching key values. The key
    may identify a single row or a group, such as a workbook, and must not be null.

    If the key equals `partition_by`, a load overwrites whole partitions and reads need no join.
    A row-level key can be hashed into `buckets`, which lets a `Warehouse` join on it without
    shuffling the table. Every load is validated against `constraints`.
    """

    name: str
    schema: str | None = None
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    format: FileFormat = PARQUET
    buckets: int = 0
    constraints: Constraints | None = None

    @property
    def overwrites_partitions(self) -> bool:
        return bool(self.key) and self.key == self.partition_by

    @property
    def columns(self) -> list[str]:
        return _parse_schema(self.schema).fieldNames()

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in schema order and cast them to their declared types."""
        if self.schema is None:
            return df
        return df.selectExpr(
            *[
                f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in _parse_schema(self.schema)
            ]
        )


@dataclass(frozen=True)
class LoadResult:
    """The result of one write. `written` is None if the table was left unchanged."""

    table: Table
    written: DataFrame | None = None
    replaced: bool = False
    findings: ValidationReport | None = None

    @property
    def changed(self) -> bool:
        return self.written is not None

    @cached_property
    def rows(self) -> int:
        return self.written.count() if self.changed else 0


class Store:
    """Reads and writes the tables under one root directory of a shared file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty temporary store that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_dir(spark))

    def has(self, table: Table) -> bool:
        return bool(self.paths(table))

    def paths(self, table: Table) -> list[str]:
        """Return the current version's committed load paths, oldest first. Others are obsolete."""
        for version in reversed(
            filesystem.glob(self.spark, f"{self._versions_prefix(table)}*")
        ):
            if markers := filesystem.glob(
                self.spark, f"{version}/load=*/{_COMMIT_MARKER}"
            ):
                return [marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers]
        return []

    def data_folders(self, table: Table) -> list[str]:
        """Return the leaf directories of `paths`, excluding partitions that were overwritten."""
        paths = self.paths(table)
        if not paths or not table.partition_by:
            return paths
        glob_parts = [
            paths[0].rsplit("/", 1)[0],
            "load=*",
            *(f"{n}=*" for n in table.partition_by),
        ]
        active_folders = {}
        for folder in filesystem.glob(self.spark, "/".join(glob_parts)):
            load_path, *partition = folder.rsplit("/", len(table.partition_by))
            if load_path in paths:
                active_folders[
                    tuple(partition) if table.overwrites_partitions else folder
                ] = folder
        return sorted(active_folders.values())

    def state(self, table: Table) -> str:
        """Return a snapshot ID (table name, version and last load) that changes on every commit."""
        return "/".join([table.name, *"".join(self.paths(table)[-1:]).split("/")[-2:]])

    def is_built_from(self, derived_table: Table, state: str) -> bool:
        """Return whether the latest load of `derived_table` has a lineage marker for `state`."""
        latest_paths = self.paths(derived_table)[-1:]
        return any(
            filesystem.exists(self.spark, _get_source_marker_path(path, state))
            for path in latest_paths
        )

    def record_sources(self, derived_table: Table, *states: str) -> None:
        """Write lineage markers for the source states that a table was just built from."""
        for path in self.paths(derived_table)[-1:]:
            for marker_path in {
                _get_source_marker_path(path, state) for state in states
            }:
                if not filesystem.exists(self.spark, marker_path):
                    filesystem.touch(self.spark, marker_path)

    def refresh(
        self, derived_table: Table, build_df: Callable[[], DataFrame], *states: str
    ) -> LoadResult:
        """Replace `derived_table` with `build_df()` unless it is up to date with all `states`."""
        if all(self.is_built_from(derived_table, state) for state in states):
            return LoadResult(derived_table)
        result = self.replace(derived_table, build_df())
        self.record_sources(derived_table, *states)
        return result

    def read(self, table: Table) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        paths = self.paths(table)
        if len(paths) <= 1:
            return table.conform(self._reader(table).load(paths))
        version_path, first_load = paths[0].rsplit("/load=", 1)
        folders = self.data_folders(table) if table.overwrites_partitions else paths
        df = self._reader(table).option("basePath", version_path).load(folders)
        if table.key and not table.overwrites_partitions:
            updates_df = df.filter(col("load") > int(first_load))
            latest_loads = updates_df.groupBy(*table.key).agg(
                F.max("load").alias("_newest")
            )
            df = join_summary(df, latest_loads, table.key, "left")
            df = df.filter("_newest IS NULL OR load = _newest")
        return table.conform(df.drop("load", "_newest"))

    def count(self, table: Table) -> int:
        return self.read(table).count() if self.has(table) else 0

    def read_load(self, result: LoadResult) -> DataFrame:
        """Return the rows written by one load, or an empty DataFrame if there were none."""
        return result.written if result.changed else self._reader(result.table).load([])

    def read_set_aside(self, table: Table) -> DataFrame:
        """Read the quarantined rows of the active loads, each with the columns that failed."""
        folders = map(_get_quarantine_path, self.paths(table))
        reader = self.spark.read.schema(
            f"{table.schema}, {VIOLATED_COLUMNS} array<string>"
        )
        return reader.parquet(
            *(path for path in folders if filesystem.exists(self.spark, path))
        )

    def replace(
        self, table: Table, df: DataFrame, set_aside: bool = False
    ) -> LoadResult:
        """Replace the table's contents with `df`.

        Rows that violate a constraint raise `ConstraintViolationError`, or are quarantined if
        `set_aside` is true. Duplicate primary keys always raise, since there is no way to tell
        which row is wrong.
        """
        return self._load(
            table, df, self._next_load(table, replaces=True), True, set_aside
        )

    def add(self, table: Table, df: DataFrame, set_aside: bool = False) -> LoadResult:
        """Append `df`, or upsert it if the table has a key. Empty input is a no-op."""
        result = self._load(
            table, df, self._next_load(table, replaces=False), False, set_aside
        )
        if result.changed and self._is_fragmented(table):
            self.compact(table)
        return result

    def report(self, name: str, df: DataFrame) -> LoadResult:
        """Replace the table `informes/<name>`, which lists input that needs manual review."""
        return self.replace(Table(f"informes/{name}"), df)

    def read_report(self, name: str) -> DataFrame:
        return self.read(Table(f"informes/{name}"))

    def compact(self, table: Table, max_loads: int = 1) -> None:
        """Rewrite a table as one load if more than `max_loads` were started, even empty ones."""
        if (
            len(filesystem.glob(self.spark, f"{self._current_version(table)}/load=*"))
            > max_loads
        ):
            path = self._next_load(table, replaces=True)
            self._write(table, _repartition_for_write(table, self.read(table)), path)
            if table.constraints:
                self.read_set_aside(table).write.parquet(_get_quarantine_path(path))
            self._commit(table, path)

    def _is_fragmented(self, table: Table) -> bool:
        paths = self.paths(table)
        needs_join = table.key and not table.overwrites_partitions
        if not needs_join or not MAX_HEAVY_LOADS < len(paths) <= MAX_LOADS:
            return len(paths) > MAX_LOADS
        base_size, *delta_sizes = (
            filesystem.size_in_bytes(self.spark, path) for path in paths
        )
        return sum(delta_sizes) > base_size

    def _load(
        self, table: Table, df: DataFrame, path: str, replaces: bool, set_aside: bool
    ) -> LoadResult:
        df, report = table.conform(df), None
        if table.constraints:
            written_df, report = self._write_checked(
                table, df, path, replaces, set_aside
            )
        else:
            written_df = self._write(table, _repartition_for_write(table, df), path)
        has_changes = replaces or not written_df.isEmpty()
        if has_changes or (report and report.breaching):
            self._commit(table, path)
        return LoadResult(table, written_df if has_changes else None, replaces, report)

    def _write_checked(
        self, table: Table, df: DataFrame, path: str, replaces: bool, set_aside: bool
    ) -> tuple[DataFrame, ValidationReport]:
        validator = ConstraintValidator(table.constraints, self.read)
        flagged_df = validator.mark(df)
        written_df = self._write(
            table, validator.sound_rows(_repartition_for_write(table, flagged_df)), path
        )
        retained_df = written_df.limit(0) if replaces else self.read(table)
        if table.key:
            retained_df = retained_df.join(
                written_df.select(*table.key).distinct(), list(table.key), "left_anti"
            )
        report = validator.findings(written_df.unionByName(retained_df))
        if report.repeated_keys or (report.breaching and not set_aside):
            raise ConstraintViolationError(table, report)
        if report.breaching:
            invalid_df = flagged_df.filter(size(VIOLATED_COLUMNS) > 0).select(
                *table.columns, VIOLATED_COLUMNS
            )
            if not replaces:
                # Quarantined rows are not in the table, so a rerun submits them again.
                invalid_df = invalid_df.exceptAll(self.read_set_aside(table))
            invalid_df.write.parquet(_get_quarantine_path(path))
        return written_df, report

    def _write(self, table: Table, df: DataFrame, path: str) -> DataFrame:
        """Write a load's files without committing them, and return a DataFrame that reads them."""
        df = table.conform(df)
        writer = df.write.format(table.format.name).options(
            **table.format.write_options
        )
        writer = writer.partitionBy(*table.partition_by)
        if table.buckets:
            bucketed_writer = writer.bucketBy(table.buckets, *table.key).sortBy(
                *table.key
            )
            write_bucketed(self.spark, bucketed_writer, path)
        else:
            writer.save(path)
        written_df = self._reader(table).schema(df.schema).load(path)
        return table.conform(written_df) if table.partition_by else written_df

    def _commit(self, table: Table, path: str) -> None:
        filesystem.touch(self.spark, f"{path}/{_COMMIT_MARKER}")

    def _reader(self, table: Table) -> DataFrameReader:
        reader = self.spark.read.format(table.format.name).options(
            **table.format.read_options
        )
        return reader.schema(table.schema) if table.schema else reader

    def _next_load(self, table: Table, replaces: bool) -> str:
        if replaces:
            return f"{self._next_folder(self._versions_prefix(table))}/load={1:08}"
        return self._next_folder(f"{self._current_version(table)}/load=")

    def _current_version(self, table: Table) -> str:
        """Return the path of the current version, or of the first if none is committed yet."""
        paths = self.paths(table)
        return (
            paths[0].rsplit("/", 1)[0]
            if paths
            else f"{self._versions_prefix(table)}{1:08}"
        )

    def _versions_prefix(self, table: Table) -> str:
        return f"{self.root}/{table.name}/version="

    def _next_folder(self, prefix: str) -> str:
        """Return `prefix` with the next sequence number, counting uncommitted directories too."""
        existing_paths = filesystem.glob(self.spark, f"{prefix}*")
        next_number = (
            int(existing_paths[-1].rsplit("=", 1)[1]) + 1 if existing_paths else 1
        )
        return f"{prefix}{next_number:08}"


def _repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Repartition `df` by bucket or partition columns to avoid writing many small files."""
    if table.buckets:
        return df.repartition(table.buckets, *table.key)
    if table.partition_by and table.format == PARQUET:
        return df.hint("rebalance", *table.partition_by)
    return df


def _get_quarantine_path(load_path: str) -> str:
    """Return a load's sibling quarantine path, which is only read once the load is committed."""
    return "/apartadas=".join(load_path.rsplit("/load=", 1))


def _get_source_marker_path(load_path: str, state: str) -> str:
    return f"{load_path}/_FROM_{hashlib.sha256(state.encode()).hexdigest()[:32]}"


@cache
def _parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)
