"""Tests for parsing and formatting functions on synthetic inputs, including malformed ones."""

from functools import partial

import pytest

from cifrario.functions import dates, display, numbers, text
from cifrario.functions.codes import look_up
from tests.builders import parse_date, make_df

UNPARSEABLE_CASES = dict.fromkeys(
    [None, "", "///", "NaN", "Infinity", "1e3", "+1", "1.5d", "١٢", "1\n"]
)


def evaluate(spark, function, cases: dict, sql_type: str = "string") -> dict:
    input_df = make_df(spark, f"given {sql_type}", [(value,) for value in cases])
    return dict(input_df.select("given", function("given")).collect())


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            numbers.dot_number,
            {"-12.5": -12.5, "7": 7.0, "1,5": None, ".5": None, "5.": None},
        ),
        (
            numbers.comma_number,
            {"-12,5": -12.5, "3.25": 3.25, "1.234,5": None, "1,2,3": None},
        ),
        (
            numbers.percent_points,
            {"-4,25%": -4.25, "4.5": 4.5, "4 %": None, "4%%": None},
        ),
        (numbers.fraction, {"12,5%": 0.125, "50": 0.5, "%": None}),
        (
            numbers.fraction_in_thousandths,
            {
                "-12.39%": -0.123,
                "2,9%": 0.029,
                "57%": 0.57,
                "0,09999999999999999999%": 0.0,
            },
        ),
        (
            numbers.amount,
            {"$ 1.234,50": 1234.5, "12.5": 125.0, "0,00": 0.0, "s/c": None, "-": None},
        ),
        (
            numbers.comma_grouped_amount,
            {"$ 123,456": 123456.0, "$1,234.5": 1234.5, "$": None},
        ),
        (
            numbers.dotted_count,
            {"1.234": 1234, "9" * 18: 10**18 - 1, "9" * 19: None, "-1": None},
        ),
        (
            dates.iso_date,
            {
                "2024-02-29": parse_date("2024-02-29"),
                "2023-02-29": None,
                "2024-2-1": None,
            },
        ),
        (
            dates.sheet_date,
            {
                "2024-03-01 00:00:00": parse_date("2024-03"),
                "44927": parse_date("2023-01"),
                "2024-03-01*": None,
                "2024-03-01 10:00:00": None,
                "0000-01-01": None,
                "4492": None,
            },
        ),
        (
            dates.slash_date,
            {
                "1/10/2021": parse_date("2021-10"),
                "31/02/2024": None,
                "1/13/2024": None,
                "1/1/24": None,
            },
        ),
        (
            dates.named_month,
            {
                "SEPTIEMBRE 2023": parse_date("2023-09"),
                "Setiembre 2023": None,
                "Enero  2024": None,
            },
        ),
        (
            partial(dates.abbreviated_month, abbreviations=dates.MONTHS_WITH_SEPT),
            {
                "Sept-2022": parse_date("2022-09"),
                "ene-05": parse_date("2005-01"),
                "sep-22": None,
                "ene-202": None,
            },
        ),
    ],
)
def test_number_and_date_parsing(spark, function, cases):
    cases = {**UNPARSEABLE_CASES, **cases}
    assert evaluate(spark, function, cases) == cases


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            partial(numbers.cut_decimals, places=3),
            {1.0019: 1.001, 1.001: 1.001, -2.3999: -2.399},
        ),
        (partial(numbers.cut_decimals, places=1), {2.39: 2.3, -2.39: -2.3, 1e30: 1e30}),
        (
            partial(numbers.floor_decimals, places=1),
            {2.39: 2.3, -2.31: -2.4, -2.3: -2.3},
        ),
        (numbers.at_least_zero, {-99.0: 0.0, 5.0: 5.0}),
        (
            display.signed_percent,
            {1.245: "+1.25%", -0.4: "-0.40%", -0.004: "0.00%", 0.0049999999: "+0.01%"},
        ),
        (
            display.whole_with_commas,
            {1234567.89: "1,234,567", -0.5: "0", -1000.9: "-1,000"},
        ),
        (display.direction_word, {-0.1: "disminuyó", 0.0: "aumentó"}),
    ],
)
def test_number_rounding_and_formatting(spark, function, cases):
    cases = {None: None, **cases}
    assert evaluate(spark, function, cases, "double") == cases


@pytest.mark.parametrize(
    "function, cases",
    [
        (text.trimmed, {" \t a b\r\n": "a b", "\xa0a": "\xa0a"}),
        (text.loose_label, {" LOMA \nDEL Ñandú ": "loma del ñandú"}),
        (text.slug, {"Pto. Güemes (Ñu)": "pto_guemes_nu_", "Río 2": "rio_2"}),
        (text.lines, {"a\r\nb\n\nc\rd": ["a", "b", "", "c\rd"]}),
        (numbers.digits_and_commas, {"1.272,2 hab.": "1272,2", "-2,6%": "2,6"}),
        (partial(look_up, values={"a": 1}), {"a": 1, "A": None}),
    ],
)
def test_text_normalisation(spark, function, cases):
    cases = {None: None, **cases}
    assert evaluate(spark, function, cases) == cases


def test_month_label(spark):
    cases = {
        parse_date("2024-01-31"): "Enero del 2024",
        parse_date("2023-09"): "Septiembre del 2023",
        None: None,
    }
    assert evaluate(spark, display.month_label, cases, "date") == cases


def test_month_start_returns_null_for_invalid_year_or_month(spark):
    df = make_df(
        spark, "y int, m int", [(2024, 2), (2024, 0), (2024, 13), (0, 1), (None, 1)]
    )
    months = [row[0] for row in df.select(dates.month_start("y", "m")).collect()]
    assert months == [parse_date("2024-02"), None, None, None, None]


def test_division_by_zero_returns_null(spark):
    df = make_df(spark, "a double, b double", [(3.0, 0.0), (3.0, None), (300.0, 200.0)])
    ratio_fns = [numbers.percent_change, numbers.percent_share, numbers.deflated]
    result = df.select(*[ratio_fn("a", "b") for ratio_fn in ratio_fns]).collect()
    assert list(map(tuple, result)) == [(None,) * 3, (None,) * 3, (50.0, 150.0, 150.0)]
