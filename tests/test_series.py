"""Tests for lags, percent changes and reshaping, using hand-computed expected values."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count

from cifrario.operators.keyed import (
    differences,
    first_per_key,
    latest_per_key,
    anti_join_null_safe,
)
from cifrario.operators.reshape import to_long, to_wide
from cifrario.operators.series import (
    MonthlySeries,
    Series,
    resample_monthly,
    collect_series,
)
from tests.builders import parse_date, make_df, collect_sorted


def make_series(spark, values: dict):
    return make_df(
        spark,
        "k int, fecha date, v double",
        [(1, parse_date(d), v) for d, v in values.items()],
    )


def collect_values_by_date(df, column) -> list:
    return [value for _, value in collect_sorted(df.select("fecha", column))]


def test_calendar_and_row_lags_differ_after_gap(spark):
    months = {f"2023-{month:02}": float(month) for month in range(1, 13) if month != 6}
    df = make_series(spark, {"2022-12": 100.0, **months, "2024-02": 50.0})
    series = MonthlySeries(["k"])
    assert collect_values_by_date(df, array(*series.by_calendar("v")))[-1] == [
        50,
        None,
        2,
        12,
    ]
    assert collect_values_by_date(df, array(*series.by_rows("v")))[-1] == [
        50,
        12,
        100,
        12,
    ]


def test_last_december_does_not_fall_back_to_earlier_years(spark):
    values = {
        "2020-12": 5.0,
        "2021-03": 1.0,
        "2021-12": None,
        "2022-01": 1.0,
        "2024-12": 1.0,
    }
    base_values = collect_values_by_date(
        make_series(spark, values), MonthlySeries(["k"]).last_december("v")
    )
    assert base_values == [None, 5.0, 5.0, None, None]


def test_padded_change_forward_fills_nulls(spark):
    values = [None, 10.0, None, 15.0, 0.0, 3.0]
    df = make_series(
        spark, {f"2024-0{month}": value for month, value in enumerate(values, 1)}
    )
    assert collect_values_by_date(df, Series(["k"]).padded_change("v")) == [
        None,
        None,
        0,
        0.5,
        -1,
        None,
    ]


def test_compounding_skips_nulls_and_handles_extreme_negative_rates(spark):
    rates = [10.0, None, 10.0, -200.0, -100.0]
    df = make_series(
        spark, {f"2024-0{month}": rate for month, rate in enumerate(rates, 1)}
    )
    compounded_rates = collect_values_by_date(df, Series(["k"]).compounded("v"))
    assert compounded_rates == pytest.approx([10, None, 21, -221, -100])


def test_resampling_fills_gaps_and_uses_month_end_dates(spark):
    df = make_series(spark, {"2023-12-05": 1.0, "2023-12-31": 2.0, "2024-02-10": None})
    monthly_df = resample_monthly(df, ["k"], n=count("*"), v=F.sum("v"))
    assert collect_sorted(monthly_df, "fecha", "n", "v") == [
        (parse_date("2023-12-31"), 2, 3.0),
        (parse_date("2024-01-31"), 0, 0.0),
        (parse_date("2024-02-29"), 1, 0.0),
    ]


def test_collect_series_sorts_by_date_and_preserves_nulls(spark):
    df = make_series(spark, {"2024-03": 1.0, "2024-01": 9.0, "2024-02": None})
    [(_, dates, values)] = collect_series(df, ["k"], "v", "dates", "values").collect()
    assert (dates, values) == (
        [parse_date("2024-01"), parse_date("2024-02"), parse_date("2024-03")],
        [9.0, None, 1.0],
    )


def test_pivot_and_unpivot_round_trip(spark):
    rows = [
        (1, "a", 1.0),
        (1, "a", 1.0),
        (1, "b", 2.0),
        (2, "b", None),
        (3, "other", 9.0),
    ]
    column_names = {"a": "first", "b": "second"}
    wide_df = to_wide(
        make_df(spark, "k int, item string, v double", rows),
        ["k"],
        "item",
        "v",
        column_names,
    )
    long_df = to_long(
        wide_df,
        ["k"],
        "item",
        {item: {"v": name} for item, name in column_names.items()},
    )
    assert collect_sorted(long_df) == [
        (1, "a", 1.0),
        (1, "b", 2.0),
        (2, "a", None),
        (2, "b", None),
    ]


@pytest.mark.parametrize("order", [["a"], ["a", "b"]])
def test_deduplication_preserves_nulls_in_selected_row(spark, order):
    values = [(1, 1, 9, None), (1, 2, 5, 7), (1, 3, 0, None)]
    df = make_df(spark, "k int, a int, b int, v int", values)
    assert collect_sorted(latest_per_key(df, ["k"], order)) == [(1, 3, 0, None)]
    assert collect_sorted(first_per_key(df, ["k"], order)) == [(1, 1, 9, None)]


def test_comparisons_are_null_safe_and_count_duplicates(spark):
    old_df = make_df(spark, "a int, b int", [(1, None), (2, 2), (2, 2)])
    new_df = make_df(spark, "b int, a int", [(None, 1), (2, 2), (None, 3)])
    assert collect_sorted(differences(old_df, new_df)) == [(2, 2, -1), (3, None, 1)]
    assert collect_sorted(
        anti_join_null_safe(new_df, old_df, ["a", "b"]), "a", "b"
    ) == [(3, None)]
