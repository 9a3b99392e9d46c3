"""Parsing of Argentine number formats, and arithmetic for published statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat,
    floor,
    lit,
    nanvl,
    regexp_extract,
    regexp_replace,
    try_divide,
    when,
)

from cifrario.functions.text import as_column, fits, replaced, remove_chars

# Placeholders the sources use for missing, confidential or suppressed values.
MISSING_VALUE_MARKERS = ("///", "...", "s", "S/D", "s/d", "NA", "-99")

_DECIMAL_COMMA_PATTERN = r"-?[0-9]+(?:[.,][0-9]+)?"


def dot_number(text: Column | str) -> Column:
    """Parse a number with a dot as the decimal separator: '-12.5' -> -12.5."""
    return when(
        fits(text, r"-?[0-9]+(?:\.[0-9]+)?"), as_column(text).try_cast("double")
    )


def comma_number(text: Column | str) -> Column:
    """Parse a number with a comma or a dot as the decimal separator: '-12,5' -> -12.5."""
    return when(fits(text, _DECIMAL_COMMA_PATTERN), _to_double(text))


def percent_points(text: Column | str) -> Column:
    """Parse a percentage as percentage points: '12,5%' or '12,5' -> 12.5."""
    return when(
        fits(text, _DECIMAL_COMMA_PATTERN + "%?"), _to_double(remove_chars(text, "%"))
    )


def fraction(text: Column | str) -> Column:
    """Parse a percentage as a fraction: '12,5%' or '12,5' -> 0.125."""
    return percent_points(text) / 100


def fraction_in_thousandths(text: Column | str) -> Column:
    """Parse a percentage as a fraction truncated to three decimals: '-12,39%' -> -0.123.

    The string is truncated before casting, so floating-point error cannot turn '2,9%' into 0.028.
    """
    truncated = regexp_extract(text, r"^-?[0-9]+(?:[.,][0-9])?", 0)
    scaled = _to_double(concat(truncated, lit("e-2")))
    return when(
        fits(text, _DECIMAL_COMMA_PATTERN + "%?"), _normalize_negative_zero(scaled)
    )


def amount(text: Column | str) -> Column:
    """Parse a currency amount with dots as thousands separators: '$ 1.234,50' -> 1234.5."""
    return comma_number(remove_chars(text, "$ ."))


def comma_grouped_amount(text: Column | str) -> Column:
    """Parse a currency amount with commas as thousands separators: '$ 123,456' -> 123456."""
    return dot_number(remove_chars(text, "$ ,"))


def parse_unsigned_int(text: Column | str, max_digits: int = 18) -> Column:
    """Parse a digits-only string as a bigint."""
    return when(
        fits(text, f"[0-9]{{1,{max_digits}}}"), as_column(text).try_cast("bigint")
    )


def dotted_count(text: Column | str) -> Column:
    """Parse an unsigned integer with dots as thousands separators: '1.234' -> 1234."""
    return parse_unsigned_int(remove_chars(text, "."))


def digits_and_commas(text: Column | str) -> Column:
    """Remove everything except digits and commas, including signs: '1.272,2 hab.' -> '1272,2'."""
    return regexp_replace(text, "[^0-9,]+", "")


def nan_to_null(value: Column | str) -> Column:
    return nanvl(value, lit(None).cast("double"))


def at_least_zero(value: Column | str) -> Column:
    """Clamp negative values to 0, preserving nulls."""
    value = as_column(value)
    return when(value < 0, 0).otherwise(value)


def change(value: Column | str, base: Column | str) -> Column:
    """Return the relative change as a fraction, or null if the base is null or 0."""
    return try_divide(value, base) - 1


def percent_change(value: Column | str, base: Column | str) -> Column:
    return change(value, base) * 100


def percent_share(part: Column | str, total: Column | str) -> Column:
    return try_divide(as_column(part) * 100.0, total)


def deflated(value: Column | str, index: Column | str) -> Column:
    """Convert a nominal value to constant prices of the index's base month (index = 100)."""
    return try_divide(value, as_column(index) / 100)


def cut_decimals(value: Column | str, places: int) -> Column:
    """Truncate a double toward zero in decimal arithmetic: 1.001 stays 1.001 at three places."""
    value = as_column(value)
    decimal_value = _to_decimal(value)
    truncated = when(value < 0, ceil(decimal_value, places)).otherwise(
        floor(decimal_value, places)
    )
    return coalesce(truncated.cast("double"), value)


def floor_decimals(value: Column | str, places: int) -> Column:
    """Floor a double in decimal arithmetic: -2.31 -> -2.4 at one place."""
    value = as_column(value)
    return coalesce(floor(_to_decimal(value), places).cast("double"), value)


def _to_double(text: Column | str) -> Column:
    return replaced(text, ",", ".").try_cast("double")


def _to_decimal(value: Column) -> Column:
    # Overflows to null at 1e17 and above, where a double has no fractional part to truncate.
    return value.try_cast("decimal(38,21)")


def _normalize_negative_zero(value: Column) -> Column:
    return value + 0.0
