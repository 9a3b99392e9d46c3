"""Date parsing for spreadsheets and web pages, and month arithmetic."""

from __future__ import annotations

import datetime
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_add,
    find_in_set,
    lit,
    lpad,
    make_date,
    regexp_replace,
    substring_index,
    translate,
    when,
)

from cifrario.functions.text import as_column, fits

# Spanish month names, and the two sets of abbreviations used in spreadsheets.
MONTH_NAMES = tuple(
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre"
    " diciembre".split()
)
MONTHS_WITH_SEP = tuple("ene feb mar abr may jun jul ago sep oct nov dic".split())
MONTHS_WITH_SEPT = tuple("ene feb mar abr may jun jul ago sept oct nov dic".split())

# Day 0 of spreadsheet serial dates.
SERIAL_EPOCH = datetime.date(1899, 12, 30)

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"


def iso_date(text: Column | str) -> Column:
    """Parse a valid yyyy-MM-dd date."""
    return when(fits(text, _ISO_DATE), as_column(text).try_cast("date"))


def parse_iso_date(text: Column | str) -> Column:
    """Parse a valid yyyy-MM-dd date, optionally followed by ' 00:00:00'."""
    return when(
        fits(text, _ISO_DATE + "(?: 00:00:00)?"), as_column(text).try_cast("date")
    )


def parse_serial_date(text: Column | str) -> Column:
    """Parse a five-digit spreadsheet serial date: '44927' -> 2023-01-01."""
    days = when(fits(text, "[0-9]{5}"), as_column(text).try_cast("int"))
    return date_add(lit(SERIAL_EPOCH), days)


def sheet_date(text: Column | str) -> Column:
    """Parse a spreadsheet date cell that holds either an ISO date or a serial number."""
    return coalesce(parse_iso_date(text), parse_serial_date(text))


def slash_date(text: Column | str) -> Column:
    """Parse a valid d/M/yyyy date."""
    pattern = f"([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR})"
    return when(
        fits(text, pattern), regexp_replace(text, pattern, "$3-$2-$1").try_cast("date")
    )


def abbreviated_month(
    text: Column | str,
    abbreviations: Sequence[str],
    year_digits: Sequence[int] = (2, 4),
) -> Column:
    """Parse 'ENE-23' or 'ene-2023' as 2023-01-01. Two-digit years are read as 20xx."""
    year_pattern = "|".join(f"[0-9]{{{digits}}}" for digits in year_digits)
    year = lpad(substring_index(text, "-", -1), 4, "20").try_cast("int")
    month = month_number(substring_index(text, "-", 1), abbreviations)
    return when(
        fits(text, f"[A-Za-z]{{3,4}}-(?:{year_pattern})"), month_start(year, month)
    )


def named_month(text: Column | str) -> Column:
    """Parse a full month name and year, ignoring case: 'Enero 2024' -> 2024-01-01."""
    year = substring_index(text, " ", -1).try_cast("int")
    month = month_number(substring_index(text, " ", 1))
    return when(fits(text, "[A-Za-z]+ [0-9]{4}"), month_start(year, month))


def month_number(name: Column, names: Sequence[str] = MONTH_NAMES) -> Column:
    """Return the position (1 to 12) of `name` in `names`, ignoring case, or 0 if not found."""
    lowercase_name = translate(name, string.ascii_uppercase, string.ascii_lowercase)
    return find_in_set(lowercase_name, lit(",".join(names)))


def month_start(year: Column | str, month: Column | str) -> Column:
    """Return the first day of the month, or null unless year is 1 to 9999 and month is 1 to 12."""
    year, month = as_column(year), as_column(month)
    valid_year = when(year.between(1, 9999), year)
    valid_month = when(month.between(1, 12), month)
    return make_date(valid_year, valid_month, lit(1))


def months_after(start: datetime.date, months: Column) -> Column:
    """Add `months` to `start`, for rows that only have an offset from a series' first month."""
    return add_months(lit(start), months.cast("int"))


def month_index(date: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(date) * 12 + F.month(date)
