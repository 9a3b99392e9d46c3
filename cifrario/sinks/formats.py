"""File formats for stored tables and exports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format, with the write and read options needed to round-trip data."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")
TEXT_LINES = FileFormat("text")
JSON_LINES = FileFormat("json", {"ignoreNullFields": "false"})

_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Lossless standard CSV: null is written as an empty field, and an empty string as "".
CSV = FileFormat(
    "csv",
    # Multiline CSV files are not splittable, so cap the number of records per file.
    write_options={**_CSV_DIALECT, "maxRecordsPerFile": "1000000"},
    # Spark distinguishes "" from an empty field only when `nullValue` is a non-empty string.
    read_options={**_CSV_DIALECT, "multiLine": "true", "nullValue": "\x00null\x00"},
)
