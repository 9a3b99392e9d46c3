"""Small static lookup tables as column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at


def look_up(code: Column | str, values: Mapping) -> Column:
    """Return the value mapped to `code`, or null if the code is not in `values`."""
    lookup_map = create_map(*[lit(part) for entry in values.items() for part in entry])
    return try_element_at(lookup_map, code)
