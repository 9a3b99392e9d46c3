"""Test approximate aggregates and fitted models against exact results and holdout months."""

import bisect
import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cifrario.operators.statistics import compute_column_correlations, fit_least_squares
from cifrario.plans.fuel.sales import (
    estimate_active_sellers,
    approx_distinct_fuel_sellers,
)
from cifrario.plans.supermarkets import forecast
from cifrario.plans.supermarkets.analysis import supermarket_item_regression
from cifrario.plans.supermarkets.deflation import SERIES_KEY
from cifrario.plans.wages.spread import (
    QUANTILES,
    approx_wage_percentiles,
    compute_wage_percentiles,
)
from cifrario.sources.inputs import Inputs
from cifrario.sources.schemas import SUPERMARKET_ITEMS
from cifrario.specification import build_expected_sql
from tests.builders import parse_date, make_df, collect_sorted, table
from tests.comparison import connect


def assert_near_quantiles(row, wages: list[int]) -> None:
    assert row.filas == len(wages)
    for name, quantile in QUANTILES.items():
        min_rank = bisect.bisect_left(wages, row[name]) + 1
        max_rank = bisect.bisect_right(wages, row[name])
        tolerance = 0.01 * len(wages) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(wages) <= max_rank + tolerance
        )


def test_wage_percentiles_within_tolerance_on_sample_tables(spark, tables):
    groups = connect(tables).sql(
        "SELECT (ambito, clae2, year(fecha)), list(w_mean ORDER BY w_mean) FROM dp_empleo"
        " WHERE clae2 IS NOT NULL AND w_mean > 0 GROUP BY ALL"
    )
    wages = dict(groups.fetchall())
    result = approx_wage_percentiles(spark, tables).collect()
    assert {row[:3] for row in result} == set(wages)
    for row in result:
        assert_near_quantiles(row, wages[row[:3]])


def test_wage_percentiles_within_tolerance_when_group_exceeds_sketch_size(spark):
    wages = [n * n % 99_991 - 99 for n in range(120_000)]
    rows = [("total", "47", parse_date("2024-01"), wage) for wage in [*wages, None]]
    panel = make_df(spark, "ambito string, clae2 string, fecha date, w_mean int", rows)
    [row] = compute_wage_percentiles(panel.repartition(7)).collect()
    assert_near_quantiles(row, sorted(wage for wage in wages if wage > 0))


def test_seller_counts_within_tolerance_on_sample_tables(spark, tables):
    exact_counts = connect(tables).sql(
        "SELECT codigo, anio, count(*), count(DISTINCT empresa) FROM ventas_combustible"
        " JOIN catalogo ON dominio = 'provincia' AND nombre = provincia"
        " WHERE anio IS NOT NULL GROUP BY ALL ORDER BY ALL"
    )
    assert collect_sorted(approx_distinct_fuel_sellers(spark, tables)) == [
        (*group, pytest.approx(sellers, rel=0.05, abs=2))
        for *group, sellers in exact_counts.fetchall()
    ]


def test_seller_counts_handle_high_cardinality_nulls_and_similar_names(spark):
    many_sellers = [f"S{n % 60_000}" for n in range(90_000)]
    sellers_by_year = {2022: many_sellers, 2023: [None], 2024: ["a", "A", "a ", ""]}
    rows = [
        {"anio": year, "empresa": name, "provincia": "Alto Río"}
        for year, names in sellers_by_year.items()
        for name in names
    ]
    catalog = table(spark, "catalogo", [("Alto Río", "provincia", 18)])
    result = estimate_active_sellers(
        table(spark, "ventas_combustible", rows).repartition(5), catalog
    )
    assert collect_sorted(result, "anio", "lineas", "empresas") == [
        (2022, 90_000, pytest.approx(60_000, rel=0.05)),
        (2023, 1, 0),
        (2024, 4, 4),
    ]


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [
        (1, 1.0, 6.0, 0.1),
        (1, 2.0, 4.0, 0.1),
        (1, 3.0, 2.0, 0.1),
        (1, None, 0.0, None),
    ]
    panel = make_df(
        spark, "k int, x double, y double, c double", [*rows, (2, 1.0, None, 1.0)]
    )
    assert collect_sorted(
        compute_column_correlations(panel, ["k"], ["x", "y", "c"])
    ) == [
        (1, "c", "x", 3, None),
        (1, "c", "y", 3, None),
        (1, "x", "y", 3, pytest.approx(-1)),
        (2, "c", "x", 1, None),
        (2, "c", "y", 0, None),
        (2, "x", "y", 0, None),
    ]


def test_least_squares_splits_weight_between_collinear_predictors(spark):
    exact_fit = [
        (1, 2.0 * a - b, float(a), float(b)) for a, b in [(1, 0), (0, 1), (5, 3)]
    ]
    collinear = [(2, 4.0 * a, float(a), float(a)) for a in (1, 2, 3)]
    below_min_rows = [(3, 1.0, 1.0, 1.0), (3, 2.0, 2.0, 1.0), (3, 1.0, None, 1.0)]
    panel = make_df(
        spark,
        "k int, y double, a double, b double",
        exact_fit + collinear + below_min_rows,
    )
    weights = {(1, "a"): 2, (1, "b"): -1, (2, "a"): 2, (2, "b"): 2}
    assert collect_sorted(
        fit_least_squares(panel, ["k"], "y", ["a", "b"], min_rows=3)
    ) == [
        (*key, 3, pytest.approx(weight), pytest.approx(0))
        for key, weight in weights.items()
    ]


def test_item_regression_matches_pseudoinverse_solution(spark, tables):
    deflated = (
        connect(tables).sql(build_expected_sql("supermarket_deflation")).df().dropna()
    )
    expected = []
    for key, rows in deflated.groupby(SERIES_KEY):
        items = rows[list(SUPERMARKET_ITEMS)].to_numpy()
        total = rows["total_facturacion"].to_numpy()
        weights = np.linalg.pinv(items) @ total
        rmse = pytest.approx(
            np.linalg.norm(total - items @ weights) / math.sqrt(len(rows))
        )
        if len(rows) >= 12:
            for item, weight in sorted(zip(SUPERMARKET_ITEMS, weights)):
                expected.append((*key, item, len(rows), pytest.approx(weight), rmse))
    assert (
        expected
        and collect_sorted(supermarket_item_regression(spark, tables)) == expected
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_naive_baseline_on_holdout_months(spark, data_root, size):
    rows = forecast.supermarket_turnover_forecast(
        spark, str(data_root / size)
    ).collect()

    def median_error(column: str) -> float:
        observed = [row for row in rows if row.observado]
        return statistics.median(
            abs(row[column] / row.observado - 1) for row in observed
        )

    assert all(0 < row.prediccion < math.inf for row in rows)
    assert median_error("prediccion") < median_error("ingenuo")


def test_forecast_is_independent_of_holdout_values_and_row_order(spark, tables):
    turnover = Inputs(spark, tables).table("supermercado_encuesta")
    original = forecast.backtest(turnover)
    is_holdout = col("fecha") >= original.agg(F.min("fecha")).first()[0]
    masked_total = when(is_holdout, 1.0).otherwise(col("total_facturacion"))
    altered = forecast.backtest(
        turnover.withColumn("total_facturacion", masked_total).repartition(5)
    )
    columns = [*SERIES_KEY, "fecha", "ingenuo", "prediccion"]
    assert collect_sorted(altered, *columns) == collect_sorted(original, *columns)


def test_forecast_extrapolates_constant_growth_despite_gaps_and_zeros(spark):
    def month_start(n: int):
        return parse_date(f"{2021 + n // 12}-{n % 12 + 1:02}")

    def series(chain: int, months, province: int = 18) -> list[tuple]:
        return [
            (chain, province, 5, month_start(n), 0.0 if n == 9 else 100 * 1.05**n)
            for n in months
        ]

    with_gaps = series(1, set(range(30)) - {4, 28})
    truncated = series(2, range(22))
    rows = (
        with_gaps * 2
        + truncated
        + series(3, range(8, 30))
        + series(4, range(40), province=1)
    )
    result = forecast.backtest(table(spark, "supermercado_encuesta", rows))
    assert collect_sorted(
        result, "id_cadena", "fecha", "observado", "ingenuo", "prediccion"
    ) == [
        (
            chain,
            month_start(n),
            100 * 1.05**n if chain == 1 and n != 28 else None,
            100 * 1.05**last_train_month,
            pytest.approx(100 * 1.05**n),
        )
        for chain, last_train_month in [(1, 25), (2, 21)]
        for n in range(26, 30)
    ]
