"""Locate and load the input tables of a run."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from cifrario import filesystem
from cifrario.runtime import fits_broadcast
from cifrario.sources.csv_files import read_standard_csv, scan_csv
from cifrario.sources.schemas import ROW_ID_COLUMNS, SCHEMAS


class Inputs:
    """Loads each table from `<folder>/<name>.parquet` or `<folder>/<name>.csv` (file or folder).

    A DataFrame passed under a table's name overrides that table. CSV files can be supplied as
    published, without the row id column.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        self.spark = spark
        self._folder = folder
        self._given = tables
        self._csv_paths: dict[str, str] = {}

    @classmethod
    def of_database(
        cls, spark: SparkSession, database: str, folder: str | None = None
    ) -> Inputs:
        """Load inputs from matching tables and views in `database`, falling back to `folder`."""
        table_names = {
            table.name
            for table in spark.catalog.listTables(database)
            if not table.isTemporary
        }
        tables = {
            name: spark.table(f"`{database}`.{name}").to(
                StructType.fromDDL(SCHEMAS[name])
            )
            for name in table_names & SCHEMAS.keys()
        }
        return cls(spark, folder, **tables)

    def table(self, name: str) -> DataFrame:
        """Return the table, read with its declared schema if it has one."""
        if name in self._given:
            return self._given[name]
        path, schema = self._path(name), SCHEMAS.get(name)
        if path.endswith(".csv"):
            self._csv_paths[name] = path
            return read_standard_csv(self.spark, path, schema, ROW_ID_COLUMNS.get(name))
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(path)

    def optional(self, name: str) -> DataFrame | None:
        """Return the table, or None if it does not exist."""
        try:
            return self.table(name)
        except LookupError:
            return None

    def replacing(self, **tables: DataFrame) -> Inputs:
        """Return a copy of these inputs with the given tables overridden."""
        new_inputs = Inputs(self.spark, self._folder, **{**self._given, **tables})
        new_inputs._csv_paths = self._csv_paths
        return new_inputs

    def faulty_lines(self) -> dict[str, DataFrame]:
        """Return the lines with values nulled by parse errors, for each CSV table read so far."""
        scan = partial(scan_csv, self.spark, multiLine="true")
        return {
            name: scan(path, SCHEMAS[name], optional=ROW_ID_COLUMNS.get(name)).rejected
            for name, path in self._csv_paths.items()
        }

    @cached_property
    def catalog(self) -> DataFrame:
        """The lookup table, with a broadcast hint if its files are small; else Spark decides."""
        catalog = self.table("catalogo")
        return broadcast(catalog) if fits_broadcast(catalog) else catalog

    def _path(self, name: str) -> str:
        if self._folder is None:
            raise LookupError(
                f"Table {name!r} was not given, and there is no input folder."
            )
        parquet_path = f"{self._folder}/{name}.parquet"
        csv_path = f"{self._folder}/{name}.csv"
        if filesystem.exists(self.spark, parquet_path):
            return parquet_path
        if name in SCHEMAS and filesystem.exists(self.spark, csv_path):
            return csv_path
        raise LookupError(f"Table {name!r} is not in {self._folder}.")
