"""Number and date formatting for bulletins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    element_at,
    format_number,
    format_string,
    lit,
    month,
    when,
    year,
)

from cifrario.functions.dates import MONTH_NAMES
from cifrario.functions.numbers import cut_decimals
from cifrario.functions.text import as_column


def month_label(date: Column | str) -> Column:
    """'Enero del 2024'."""
    month_names = lit([name.capitalize() for name in MONTH_NAMES])
    return concat(
        element_at(month_names, month(date)), lit(" del "), year(date).cast("string")
    )


def round_float_noise(value: Column | str) -> Column:
    """Round to six decimals, so a computed 2.9999999999 is later truncated or rounded as 3."""
    return F.round(value, 6)


def signed_percent(points: Column | str) -> Column:
    """Format a signed percentage, such as '+1.25%' or '-0.40%', or '0.00%' if it rounds to zero."""
    rounded = F.round(round_float_noise(points), 2)
    return when(rounded == 0, "0.00%").when(
        rounded != 0, format_string("%+.2f%%", rounded)
    )


def direction_word(variation: Column | str) -> Column:
    """Return the Spanish verb for "decreased" if `variation` is negative, else "increased"."""
    variation = as_column(variation)
    return when(variation < 0, "disminuyó").when(variation >= 0, "aumentó")


def whole_with_commas(value: Column | str) -> Column:
    """Truncate to an integer and add thousands separators: 1234567.89 -> '1,234,567'."""
    return format_number(cut_decimals(value, 0), 0)


def format_row(columns: Sequence[str]) -> Column:
    """Format a row as one line of a notification: 'fecha: 2024-01-01, salario: null'."""
    template = ", ".join(f"{name}: %s" for name in columns)
    return format_string(template, *[col(name).cast("string") for name in columns])
