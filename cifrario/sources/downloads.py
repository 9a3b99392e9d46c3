"""Helpers to read downloaded text files, filter them by source and parse delimited lines."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    explode,
    get,
    lit,
    localtimestamp,
    posexplode,
    regexp_extract,
    size,
    substring_index,
    transform,
    xxhash64,
)

from cifrario.functions.text import lines, trimmed


def filter_by_source(downloads: DataFrame, *sources: str) -> DataFrame:
    return downloads.filter(col("fuente").isin(*sources))


def split_data_lines(content: Column | str) -> Column:
    """Return the trimmed, non-blank lines after the header, or an empty array for null content."""
    after_header = F.filter(
        lines(coalesce(content, lit(""))), lambda line, index: index > 0
    )
    return array_remove(transform(after_header, lambda line: trimmed(line)), "")


@dataclass(frozen=True)
class LineLayout:
    """Layout of an unquoted, delimited file, with a parser for each declared field.

    A line is valid if it has the declared fields followed by `ignored_fields` extra ones, and its
    first field parses. Any other field that fails to parse becomes null.
    """

    separator: str
    fields: Mapping[str, Callable[[Column], Column]]
    ignored_fields: int = 0

    def valid_lines(self, files: DataFrame) -> DataFrame:
        """Return one row per valid line (`linea`), numbered from 1 within its file (`posicion`)."""
        valid = F.filter(
            split_data_lines("contenido"), lambda line: self._is_valid(line)
        )
        return files.select(
            "id_origen", "descarga_id", posexplode(valid).alias("posicion", "linea")
        ).withColumn("posicion", col("posicion") + 1)

    def malformed_lines(self, files: DataFrame) -> DataFrame:
        """Return one row per malformed line, with its source file."""
        malformed = F.filter(
            split_data_lines("contenido"), lambda line: ~self._is_valid(line)
        )
        return files.select(
            "id_origen", "descarga_id", "ruta", explode(malformed).alias("linea")
        )

    def parse(self, valid_lines: DataFrame) -> DataFrame:
        """Replace `linea` with the declared fields."""
        parsed_columns = {
            name: parser(trimmed(get("_fields", index)))
            for index, (name, parser) in enumerate(self.fields.items())
        }
        split_df = valid_lines.withColumn("_fields", self.split(col("linea")))
        return split_df.withColumns(parsed_columns).drop("linea", "_fields")

    def split(self, line: Column) -> Column:
        return F.split(line, re.escape(self.separator))

    def _is_valid(self, line: Column) -> Column:
        first_parser = next(iter(self.fields.values()))
        first_field = first_parser(trimmed(substring_index(line, self.separator, 1)))
        expected_count = len(self.fields) + self.ignored_fields
        return (size(self.split(line)) == expected_count) & first_field.isNotNull()


def read_text_reports(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Read every UTF-8 `.txt` file under `folder` as a download from `source`."""
    reader = spark.read.options(pathGlobFilter="*.txt", recursiveFileLookup=True)
    files = reader.text(folder, wholetext=True)
    return to_downloads(
        files.selectExpr("_metadata.file_path AS ruta", "value AS contenido"), source
    )


def to_downloads(files: DataFrame, source: str) -> DataFrame:
    """Convert standalone files (`ruta`, `contenido`) to the schema of the `descargas` table.

    Each file is its own origin. Its id is a hash of its path, so it is stable across runs. `anio`
    comes from the nearest parent folder that is named after a year.
    """
    year = regexp_extract("ruta", r".*/([0-9]{4})/", 1).try_cast("int")
    return files.select(
        xxhash64("ruta").alias("descarga_id"),
        lit(source).alias("fuente"),
        xxhash64("ruta").alias("id_origen"),
        year.alias("anio"),
        localtimestamp().alias("recibido"),
        "ruta",
        "contenido",
    )
