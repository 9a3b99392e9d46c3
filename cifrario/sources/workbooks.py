"""Read a folder of XLSX workbooks into the cell table that all spreadsheet jobs use as input."""

from __future__ import annotations

import io
import posixpath
import re
import string
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, split_part

from cifrario.runtime import register_pickle_by_value
from cifrario.sources.binary_files import FolderScan, decode_files, file_id, read_files

register_pickle_by_value(__name__)

WORKBOOK_GLOB = "*.{xlsx,XLSX,xls,XLS}"
CELL_SCHEMA = "hoja int, fila int, columna int, valor string"

# XML namespaces of Office Open XML (ECMA-376).
_SPREADSHEET_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_RELATIONSHIP_ID_ATTR = (
    "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
)
_CELL, _TEXT, _RUN, _VALUE, _INLINE = (
    _SPREADSHEET_NS + tag for tag in ("c", "t", "r", "v", "is")
)
# Magic bytes of an OLE2 compound file.
_OLE2_MAGIC = b"\xd0\xcf\x11\xe0"
# OOXML escape sequence for characters that are not allowed in XML.
_ESCAPE_PATTERN = re.compile("_x([0-9A-Fa-f]{4})_")


def read_workbooks(spark: SparkSession, folder: str) -> FolderScan:
    """Read the non-empty cells of all `.xlsx` files under `folder` into the `celdas` schema.

    A workbook's `fuente` is the name of its parent folder, and `libro_id` is derived from its
    file name. Cells keep their raw stored text, so dates appear as serial numbers. Workbooks in
    the legacy binary `.xls` format are reported as corrupt files.
    """
    files = read_files(spark, folder, WORKBOOK_GLOB)
    cells, corrupt_files = decode_files(files, workbook_cells, CELL_SCHEMA)
    return FolderScan(to_cell_table(cells), corrupt_files)


def to_cell_table(cells: DataFrame) -> DataFrame:
    """Replace the `ruta` of decoded cells with their `libro_id` and `fuente`."""
    source = split_part("ruta", lit("/"), lit(-2))
    return cells.select(file_id().alias("libro_id"), source.alias("fuente"), "*").drop(
        "ruta"
    )


def workbook_cells(content: bytes) -> Iterator[tuple[int, int, int, str]]:
    """Yield (sheet, row, column, text) for each non-empty workbook cell, with 0-based indices."""
    if content.startswith(_OLE2_MAGIC):
        raise ValueError(
            "the old binary format and encrypted workbooks are not supported"
        )
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        part_paths, shared_strings = {}, []
        for relationship in ElementTree.fromstring(
            archive.read("xl/_rels/workbook.xml.rels")
        ):
            part_path = posixpath.normpath(
                posixpath.join("/xl", relationship.get("Target"))
            ).lstrip("/")
            part_paths[relationship.get("Id")] = part_path
            if relationship.get("Type").endswith("/sharedStrings"):
                shared_strings = [
                    _parse_rich_text(item)
                    for item in _iter_elements(archive, part_path, "si")
                ]
        sheets = ElementTree.fromstring(archive.read("xl/workbook.xml")).iter(
            _SPREADSHEET_NS + "sheet"
        )
        for sheet_index, sheet in enumerate(sheets):
            rows = _iter_elements(
                archive, part_paths[sheet.get(_RELATIONSHIP_ID_ATTR)], "row"
            )
            yield from _iter_sheet_cells(sheet_index, rows, shared_strings)


def _iter_sheet_cells(
    sheet_index: int, rows: Iterator[ElementTree.Element], shared_strings: list[str]
) -> Iterator[tuple[int, int, int, str]]:
    """Yield a sheet's non-empty cells. A row or cell with no reference takes the next index."""
    row_index = -1
    for row in rows:
        row_index = int(row.get("r", row_index + 2)) - 1
        column_index = -1
        for cell in row.iter(_CELL):
            letters = cell.get("r", "").rstrip(string.digits)
            column_index = (
                _column_letters_to_index(letters) if letters else column_index + 1
            )
            if text := _get_cell_text(cell, shared_strings):
                yield sheet_index, row_index, column_index, text


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the `tag` elements of an XML part without holding the whole document in memory."""
    qualified_tag = _SPREADSHEET_NS + tag
    with archive.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag == qualified_tag:
                yield element
                element.clear()


def _get_cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    if (inline := cell.find(_INLINE)) is not None:
        return _parse_rich_text(inline)
    value = cell.findtext(_VALUE)
    return shared_strings[int(value)] if value and cell.get("t") == "s" else value


def _parse_rich_text(item: ElementTree.Element) -> str:
    text = item.findtext(_TEXT) or "".join(
        run.findtext(_TEXT, "") for run in item.iter(_RUN)
    )
    return (
        _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_letters_to_index(letters: str) -> int:
    """Convert column letters to a 0-based index, e.g. 'AB' to 27."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1
