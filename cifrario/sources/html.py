"""Extract text and tables from downloaded HTML pages.

Assumes each page has at most one table, with no nesting and with closing tags on rows and cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring,
    transform,
    when,
)

from cifrario.functions.text import as_column, replaced, normalize_whitespace

_INNER_HTML_GROUP = 1


def _build_element_pattern(tag: str) -> str:
    return rf"(?is)<(?:{tag})(?:\s[^>]*)?>(.*?)</(?:{tag})\s*>"


def extract_text(html: Column | str) -> Column:
    """Strip HTML tags, decode `&nbsp;` and `&amp;`, and normalize whitespace."""
    html = as_column(html)
    without_tags = regexp_replace(html, "<[^>]*>", "")
    cleaned = normalize_whitespace(
        replaced(replaced(without_tags, "&nbsp;", " "), "&amp;", "&")
    )
    # Fast path: most cells hold a plain number, so a single regex check skips the cleanup.
    return when(html.rlike(r"[<& \t\r\n]"), cleaned).otherwise(html)


def extract_first_element_text(page: Column | str, tag: str) -> Column:
    """Return the text of the page's first `tag` element, or an empty string if there is none."""
    return extract_text(
        regexp_extract(page, _build_element_pattern(tag), _INNER_HTML_GROUP)
    )


def has_table(page: Column | str) -> Column:
    """Return whether the page has a table row; false for null content."""
    return coalesce(as_column(page).rlike(_build_element_pattern("tr")), lit(False))


def extract_table_rows(page: Column | str) -> Column:
    """Return the inner HTML of each row of the page's table."""
    return regexp_extract_all(
        page, lit(_build_element_pattern("tr")), _INNER_HTML_GROUP
    )


def extract_row_cells(row: Column | str) -> Column:
    """Return the text of each cell in a table row."""
    cells = regexp_extract_all(
        row, lit(_build_element_pattern("t[hd]")), _INNER_HTML_GROUP
    )
    return transform(cells, lambda cell: extract_text(cell))


def explode_table_rows(pages: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per table row: `keep_columns`, 0-based `fila` and cell texts in `celdas`."""
    rows = transform(
        extract_table_rows("contenido"), lambda row: extract_row_cells(row)
    )
    return pages.select(*keep_columns, posexplode(rows).alias("fila", "celdas"))


def explode_table_cells(pages: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per table cell: `keep_columns`, `fila`, `columna`, a header flag and text."""
    cell_pattern = lit(_build_element_pattern("t[hd]"))
    rows = pages.select(
        *keep_columns, posexplode(extract_table_rows("contenido")).alias("fila", "_row")
    )
    cells = rows.select(
        *keep_columns,
        "fila",
        posexplode(regexp_extract_all("_row", cell_pattern, 0)).alias(
            "columna", "_cell"
        ),
    )
    return cells.select(
        *keep_columns,
        "fila",
        "columna",
        substring("_cell", 3, 1).isin("h", "H").alias("encabezado"),
        extract_text("_cell").alias("valor"),
    )
