"""Build the reference DuckDB SQL that defines a query's expected result.

Each `.sql` file is named after the result it computes and can reference other files by name.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def find_sql_files(*extra_folders: Path) -> dict[str, Path]:
    """Return the paths of all SQL files in the package and `extra_folders`, keyed by name."""
    return {
        path.stem: path
        for folder in (_PACKAGE_DIR, *extra_folders)
        for path in folder.rglob("*.sql")
    }


def build_expected_sql(name: str, *extra_folders: Path) -> str:
    """Build the SQL for `name` over the input tables, with its dependencies prepended as CTEs."""
    sql_files = find_sql_files(*extra_folders)
    statements = {}

    def add_with_dependencies(query_name: str) -> None:
        sql = sql_files[query_name].read_text(encoding="utf-8")
        for dependency in _TABLE_NAME_PATTERN.findall(sql):
            if dependency in sql_files and dependency not in statements:
                add_with_dependencies(dependency)
        statements[query_name] = sql

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
