"""Lags, period-over-period changes and gap filling for time series panels.

A series has one row per date, so it is small enough for a single window partition. All expressions
from one `Series` share a single shuffle and sort.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    explode,
    lag,
    last,
    last_day,
    lead,
    lit,
    month,
    product,
    row_number,
    sequence,
    sort_array,
    struct,
    trunc,
    when,
    zeroifnull,
)

from cifrario.functions.dates import month_index
from cifrario.functions.numbers import change, percent_change
from cifrario.functions.text import as_column

VARIATIONS = ("var_mensual", "var_interanual", "var_acumulada")
DIFFERENCES = ("dif_mensual", "dif_interanual", "dif_acumulada")


class ComparisonBases(NamedTuple):
    """A value and the three baselines that a bulletin compares it against."""

    value: Column
    previous: Column
    year_earlier: Column
    last_december: Column

    def variations(
        self,
        names: Sequence[str] = VARIATIONS,
        compare: Callable[[Column, Column], Column] = percent_change,
    ) -> dict[str, Column]:
        """Return month-over-month, year-over-year and year-to-date changes, one per name given."""
        return {name: compare(self.value, base) for name, base in zip(names, self[1:])}

    def differences(self, names: Sequence[str] = DIFFERENCES) -> dict[str, Column]:
        return self.variations(names, lambda value, base: value - base)


class Series:
    """Window expressions partitioned by `keys` and ordered by `order_by`."""

    def __init__(self, keys: Sequence[str], order_by: Column | str = "fecha"):
        self._window = Window.partitionBy(*keys).orderBy(order_by)
        self._so_far = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        self._before = self._window.rowsBetween(Window.unboundedPreceding, -1)

    def rows_back(self, value: Column | str, offset: int) -> Column:
        return lag(value, offset).over(self._window)

    def is_latest(self) -> Column:
        return lead(lit(True)).over(self._window).isNull()

    def recency(self) -> Column:
        """Return the reverse row number: 1 for the latest row, 2 for the previous one, and so on."""
        full_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (count("*").over(full_window) - count("*").over(self._before)).cast(
            "int"
        )

    def padded_change(self, value: Column | str) -> Column:
        """Return the fractional change from the previous row, forward-filling nulls."""
        last_non_null = last(value, ignorenulls=True).over(self._before)
        return change(coalesce(value, last_non_null), last_non_null)

    def compounded(self, rate_pct: Column | str) -> Column:
        """Return cumulative compound growth in percent. A null rate yields null and is skipped."""
        rate_pct = as_column(rate_pct)
        growth_factor = product(1 + rate_pct / 100).over(self._so_far)
        return when(rate_pct.isNotNull(), (growth_factor - 1) * 100)


class MonthlySeries(Series):
    """A series that also supports calendar-based lags, which differ from row lags after a gap."""

    def __init__(self, keys: Sequence[str], date_col: str = "fecha"):
        super().__init__(keys, month_index(date_col))
        self._date = date_col

    def months_back(self, value: Column | str, months: int) -> Column:
        """Return the value exactly `months` calendar months earlier, or null if it is missing."""
        return F.max(value).over(self._window.rangeBetween(-months, -months))

    def last_december(self, value: Column | str) -> Column:
        """Return the value for December of the previous year, or null if it is missing."""
        value, year = as_column(value), F.year(self._date)
        preceding_months = self._window.rangeBetween(Window.unboundedPreceding, -1)
        is_base = (month(self._date) == 12) & value.isNotNull()
        base_value = last(when(is_base, value), ignorenulls=True).over(preceding_months)
        base_year = F.max(when(is_base, year)).over(preceding_months)
        return when(base_year == year - 1, base_value)

    def by_calendar(self, value: Column | str) -> ComparisonBases:
        """Return comparison bases using lags of 1 and 12 calendar months."""
        lags = self.months_back(value, 1), self.months_back(value, 12)
        return ComparisonBases(as_column(value), *lags, self.last_december(value))

    def by_rows(self, value: Column | str) -> ComparisonBases:
        """Return comparison bases using lags of 1 and 12 rows, regardless of calendar gaps."""
        lags = self.rows_back(value, 1), self.rows_back(value, 12)
        return ComparisonBases(as_column(value), *lags, self.last_december(value))


def fill_missing_months(
    panel_df: DataFrame, keys: Sequence[str], date_col: str = "fecha"
) -> DataFrame:
    """Insert a row of nulls for each missing month between a series' first and last dates.

    `panel_df` must have one row per key and month, dated the first of the month. Each row is
    exploded into the months before the next row, which avoids a calendar table join and preserves
    the partitioning by `keys`.
    """
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    months = sequence(date_col, "_until", F.expr("interval 1 month"))
    is_original = col("_month") == col(date_col)
    value_cols = [name for name in panel_df.columns if name not in (*keys, date_col)]
    return (
        panel_df.withColumn("_until", coalesce(add_months(next_date, -1), date_col))
        .withColumn("_month", explode(months))
        .select(
            *keys,
            col("_month").alias(date_col),
            *[when(is_original, col(name)).alias(name) for name in value_cols],
        )
    )


def resample_monthly(
    df: DataFrame, keys: Sequence[str], date_col: str = "fecha", **aggregates: Column
) -> DataFrame:
    """Resample to a monthly series with month-end dates, filling missing months with 0."""
    monthly_df = df.groupBy(*keys, trunc(date_col, "month").alias(date_col)).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    zero_filled = {name: zeroifnull(name) for name in aggregates}
    return fill_missing_months(monthly_df, keys, date_col).withColumns(
        {date_col: last_day(date_col), **zero_filled}
    )


def collect_series(
    panel_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    dates_alias: str,
    values_alias: str,
) -> DataFrame:
    """Collect each series into one row with parallel arrays of dates and values, sorted by date."""
    points = sort_array(collect_list(struct("fecha", value_col))).alias("_points")
    return (
        panel_df.groupBy(*keys)
        .agg(points)
        .select(
            *keys,
            col("_points.fecha").alias(dates_alias),
            col(f"_points.{value_col}").alias(values_alias),
        )
    )


def rank_by_metric(metric: str, keys: Sequence[str], tiebreaker: str) -> Column:
    """Return a 1-based rank within each group by descending `metric`, with nulls last."""
    window = Window.partitionBy(*keys).orderBy(desc_nulls_last(metric), tiebreaker)
    return row_number().over(window)
