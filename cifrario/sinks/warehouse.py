"""A store whose tables can be queried by name in SQL, from any session that shares the catalog.

Each table has an external catalog table `<name>_cargas`, with a partition per committed load, and a
view `<name>` of its current rows. An append adds a partition and a replacement repoints the view,
each in a single catalog operation, so queries never see a partial load. The directories remain the
source of truth: a catalog that is new, or stale after a failure, is synced the next time a table is
read.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from cifrario import filesystem
from cifrario.runtime import create_scratch_dir
from cifrario.sinks.store import Store, Table

# The directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Warehouse(Store):
    """A table store that is kept in sync with one catalog `database`.

    The catalog also records bucketing metadata, so joins on a bucketed table's key do not shuffle it.
    """

    def __init__(self, spark: SparkSession, root: str, database: str):
        super().__init__(spark, filesystem.qualify_path(spark, root))
        self.database = database
        self._shown: dict[str, str] = {}
        # Give the database its own empty directory so that dropping it deletes no data.
        location = _to_sql_literal(f"{self.root}/_database")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {location}")
        actual_location = spark.catalog.getDatabase(database).locationUri
        if f"{self.root}/_database" not in (actual_location, unquote(actual_location)):
            raise ValueError(
                f"The database {database} exists and does not belong to {root}."
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in a new database. Its files last until the application ends."""
        return cls(spark, create_scratch_dir(spark), f"cifrario_{uuid.uuid4().hex}")

    def sql_name(self, name: str) -> str:
        """Return the qualified, quoted SQL identifier for the table or view `name`."""
        return f"`{self.database}`.`{re.sub('[^0-9A-Za-z_]', '__', name)}`"

    def read(self, table: Table) -> DataFrame:
        is_stored = self.has(table)
        if is_stored and self._shown.get(table.name) != self.state(table):
            self.register(table)
        if not (is_stored and table.buckets):
            return super().read(table)
        *_, (_, last_load) = self._committed(table)
        return self.spark.sql(self._rows_in_force(table, f"load <= {last_load}"))

    def register(self, table: Table) -> None:
        """Sync the catalog with the committed state of `table`, even if it is empty.

        A table without a declared schema may change its columns, so it is recreated each time.
        """
        loads_table = self._loads_name(table)
        if table.schema is None:
            self.spark.sql(f"DROP TABLE IF EXISTS {loads_table}")
        if not self.spark.catalog.tableExists(loads_table):
            self._create(table)
        if partitions := " ".join(
            map(_build_partition_clause, self.data_folders(table))
        ):
            self.spark.sql(f"ALTER TABLE {loads_table} ADD IF NOT EXISTS {partitions}")
        self.define_view(table.name, self._rows_in_force(table))
        self._shown[table.name] = self.state(table)

    def define_view(self, name: str, query: str) -> bool:
        """Create or update the view `name`. Return False if it is already defined as `query`."""
        view = self.sql_name(name)
        if not self.spark.catalog.tableExists(view):
            self.spark.sql(f"CREATE VIEW {view} AS {query}")
            return True
        view_metadata = self.spark.sql(f"DESCRIBE EXTENDED {view}").collect()
        if ("View Text", query.strip()) in [tuple(row[:2]) for row in view_metadata]:
            return False
        self.spark.sql(f"ALTER VIEW {view} AS {query}")
        return True

    def _commit(self, table: Table, path: str) -> None:
        super()._commit(table, path)
        self.register(table)

    def _create(self, table: Table) -> None:
        columns_ddl = table.schema or super().read(table).schema.toDDL()
        options = [
            f"{name} {_to_sql_literal(value)}"
            for name, value in table.format.read_options.items()
        ]
        key_cols = _listed(table.key)
        bucket_clause = f"CLUSTERED BY ({key_cols}) SORTED BY ({key_cols}) INTO {table.buckets} BUCKETS"
        clauses = [
            f"CREATE TABLE {self._loads_name(table)} ({columns_ddl}, version int, load int)",
            f"USING {table.format.name}",
            f"OPTIONS ({', '.join(options)})" if options else "",
            f"PARTITIONED BY ({_listed(('version', 'load', *table.partition_by))})",
            bucket_clause if table.buckets else "",
            f"LOCATION {_to_sql_literal(f'{self.root}/{table.name}')}",
        ]
        self.spark.sql(" ".join(clauses))

    def _rows_in_force(self, table: Table, predicate: str = "true") -> str:
        """Build the query for the current version, excluding rows superseded by a later load."""
        [(version, first_load), *_] = self._committed(table)
        loads_query = f"SELECT * FROM {self._loads_name(table)} WHERE version = {version} AND {predicate}"
        columns = table.columns if table.schema else super().read(table).columns
        base_query = f"SELECT {_listed(columns)} FROM ({loads_query}) AS stored"
        if not table.key:
            return base_query
        key_cols = _listed(table.key)
        updates_query = f"{loads_query} AND load > {first_load}"
        latest_loads_query = f"SELECT {key_cols}, max(load) AS load FROM ({updates_query}) GROUP BY {key_cols}"
        join_condition = " AND ".join(
            f"stored.`{name}` = later.`{name}`" for name in table.key
        )
        return f"{base_query} ANTI JOIN ({latest_loads_query}) AS later ON {join_condition} AND stored.load < later.load"

    def _committed(self, table: Table) -> list[tuple[int, int]]:
        """Return (version, load) for each active load, or [(1, 1)] if none is committed yet."""
        matches = (
            re.search(r"version=(\d+)/load=(\d+)$", path) for path in self.paths(table)
        )
        return [(int(match[1]), int(match[2])) for match in matches] or [(1, 1)]

    def _loads_name(self, table: Table) -> str:
        return self.sql_name(f"{table.name}_cargas")


def _build_partition_clause(folder: str) -> str:
    """Build the PARTITION clause that registers `folder` using the partition values in its path."""

    def format_partition_spec(part: str) -> str:
        name, value = part.split("=", 1)
        if name in ("version", "load"):
            return f"{name} = {int(value)}"
        return f"`{name}` = {'NULL' if value == _NULL_PARTITION else _to_sql_literal(unquote(value))}"

    parts = folder[folder.rindex("/version=") + 1 :].split("/")
    return f"PARTITION ({', '.join(map(format_partition_spec, parts))}) LOCATION {_to_sql_literal(folder)}"


def _listed(names: tuple[str, ...] | list[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)


def _to_sql_literal(value: str) -> str:
    """Quote and escape `value` as a SQL string literal."""
    return "'" + re.sub(r"['\\]", r"\\\g<0>", value) + "'"
