"""Manually maintained lookup tables, and the official codes that jobs reference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cifrario.functions.text import as_column

# The whole country has code 1 in both the province and the region code lists.
NATION = 1

# Official province codes: all 24 provinces, the office's home province, and those in its region.
PROVINCES = tuple(range(2, 95, 4))
HOME_PROVINCE = 18
NORTH_EAST_PROVINCES = (18, 22, 34, 54)

# Price region codes that jobs reference directly.
GREATER_BUENOS_AIRES = 2
NORTH_EAST = 5


def entries(
    catalog: DataFrame, domain: str, *column_names: str, **aliases: Column | str
) -> DataFrame:
    """Return the lookup table for `domain`, with columns selected and aliased for a join.

    `entries(catalog, "provincia", "id_region", id_provincia="codigo")` returns each province's
    region and code.
    """
    aliased_cols = [as_column(column).alias(name) for name, column in aliases.items()]
    return catalog.filter(col("dominio") == domain).select(*column_names, *aliased_cols)
