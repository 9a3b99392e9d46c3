"""Tests that compare the distributed regression with a dense NumPy solver."""

import math

import numpy as np
import pytest

from cifrario.operators import regression
from cifrario.operators.regression import (
    merge_factors,
    fit_regression,
    student_bound,
    student_tails,
    compute_triangular_factors,
)
from cifrario.plans.supermarkets.analysis import (
    supermarket_regression_summary,
    supermarket_residual_checks,
)
from cifrario.plans.supermarkets.deflation import SERIES_KEY
from cifrario.sources.schemas import SUPERMARKET_AMOUNTS, SUPERMARKET_ITEMS
from cifrario.specification import build_expected_sql
from tests.builders import make_df, collect_sorted
from tests.comparison import connect

COLUMNS = ["y", "a", "b", "c"]
SCHEMA = "k int, y double, a double, b double, c double"


def reference_summary(rows: np.ndarray) -> np.ndarray:
    """Return n, rank, coefficient, standard error, t, p, R2, adjusted R2 and F per predictor."""
    target, predictors = rows[:, 0], rows[:, 1:]
    pseudoinverse = np.linalg.pinv(predictors, rtol=1e-10)
    rank = np.linalg.matrix_rank(predictors, rtol=1e-10)
    coefficients = pseudoinverse @ target
    dof = len(rows) - rank
    rss = np.sum((target - predictors @ coefficients) ** 2)
    tss = target @ target
    std_errors = np.sqrt(rss / dof * np.sum(pseudoinverse**2, axis=1))
    fit_stats = [
        1 - rss / tss,
        1 - rss / tss * len(rows) / dof,
        (tss - rss) / rank / (rss / dof),
    ]
    coef_stats = zip(coefficients, std_errors, coefficients / std_errors)
    return np.array(
        [
            [len(rows), rank, *stats, student_tails(stats[2], dof), *fit_stats]
            for stats in coef_stats
        ]
    )


def compute_spark_summary(spark, groups: dict, num_partitions: int = 7) -> dict:
    rows = [
        (key, *row)
        for key, group in groups.items()
        for row in np.asarray(group).tolist()
    ]
    factors_df = compute_triangular_factors(
        make_df(spark, SCHEMA, rows).repartition(num_partitions), ["k"], COLUMNS
    )
    stats_by_key: dict = {}
    for key, _, *stats, _, _ in collect_sorted(fit_regression(factors_df, ["k"], "y")):
        stats_by_key.setdefault(key, []).append(stats)
    return stats_by_key


@pytest.mark.parametrize(
    "t, freedom, expected",
    [
        (0, 5, 1),
        (1, 1, 0.5),
        (300, 1, 2 * math.atan(1 / 300) / math.pi),
        (-3, 2, 1 - 3 / math.sqrt(11)),
        (2.228138852, 10, 0.05),
        (2.625890521, 100, 0.01),
        (1.959963985, 10**12, 0.05),
        (1e9, 50, 0),
    ],
)
def test_student_t_p_values_match_closed_forms_and_tables(t, freedom, expected):
    assert student_tails(t, freedom) == pytest.approx(expected, abs=1e-9)


def test_margin_of_error_of_mean_matches_standard_formula(spark):
    assert student_bound(0.05, 10**12) == pytest.approx(1.959963985)
    values = np.arange(11.0) ** 2
    df = make_df(spark, SCHEMA, [(0, value, 1, 0, 0) for value in values])
    fit = fit_regression(
        compute_triangular_factors(df, ["k"], ["y", "a"]), ["k"], "y"
    ).first()
    assert fit.margin == pytest.approx(2.228138852 * values.std(ddof=1) / math.sqrt(11))


def test_distributed_fit_matches_dense_solver_including_collinear_columns(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    full_rank = rng.normal(size=(30_000, 4)) * [1, 1e3, 1, 1e-3]
    collinear, near_collinear = rng.integers(1, 99, size=(2, 500, 4)).astype(float)
    collinear[:, 3] = collinear[:, 1] + 2 * collinear[:, 2]
    # Ill-conditioned case: solving the normal equations would lose all precision.
    near_collinear[:, 3] = near_collinear[:, 1] + 1e-6 * rng.normal(size=500)
    groups = {None: full_rank, 1: collinear, 2: near_collinear}

    monkeypatch.setattr(regression, "_FACTORS_PER_MERGE", 2)
    monkeypatch.setattr(regression, "_OPEN_GROUPS", 2)
    actual = compute_spark_summary(spark, groups)
    assert [actual[key][0][1] for key in groups] == [3, 2, 3]
    for key, rows in groups.items():
        assert np.array(actual[key]) == pytest.approx(reference_summary(rows), rel=1e-5)


def test_handles_missing_values_small_groups_and_division_by_zero(spark):
    groups = {
        1: [[1, 1, 0, 0], [2, 0, 1, 0], [3, None, 1, 1], [math.nan, 1, 1, 1]],
        2: [[2, 1, 0, 0], [4, 2, 0, 0], [6, 3, 0, 0]],
        3: [[1, 0, 0, 0], [2, 0, 0, 0]],
        4: [[0, 1, 2, 3]] * 2,
        5: [[1, 1, 0, 3], [5, 2, 0, 1], [2, 4, 0, 1]],
    }
    actual = compute_spark_summary(spark, groups)
    assert 1 not in actual
    assert actual[2][0] == [3, 1, pytest.approx(2), 0, None, None, 1, 1, None]
    assert actual[3][0] == [2, 0, 0, 0, None, None, 0, 0, None]
    assert actual[4][0] == [2, 1, 0, 0, None, None, None, None, None]
    assert actual[5][1][:6] == [3, 2, 0, 0, None, None] and None not in actual[5][0]
    assert compute_spark_summary(spark, {}) == {}


def test_factors_have_bounded_size_and_merge_across_batches(spark):
    df = spark.range(50_000, numPartitions=9).selectExpr(
        "0 AS k", "id % 11 AS y", "id % 7 AS a", "id % 5 AS b", "1 AS c"
    )
    batches = [
        compute_triangular_factors(df.filter(predicate), ["k"], COLUMNS)
        for predicate in ("a < 3", "a >= 3")
    ]
    merged = np.array(
        collect_sorted(
            merge_factors(batches[0].union(batches[1]), ["k"]), "n", *COLUMNS
        )
    )
    full_matrix = np.array(collect_sorted(df, *COLUMNS))
    assert len(merged) == 4 and merged[:, 0].sum() == 50_000
    assert merged[:, 1:].T @ merged[:, 1:] == pytest.approx(full_matrix.T @ full_matrix)


@pytest.fixture(scope="module")
def pooled_rows(tables):
    """Return the null-free deflated rows in date order, pooled (key 0) and per province."""
    with connect(tables) as connection:
        deflated_pdf = (
            connection.sql(build_expected_sql("supermarket_deflation")).df().dropna()
        )
    deflated_pdf = deflated_pdf.sort_values("fecha")
    return [(0, deflated_pdf), *deflated_pdf.groupby("id_provincia")]


def test_supermarket_summary_matches_dense_solver(spark, tables, pooled_rows):
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted(supermarket_regression_summary(spark, tables))
    }
    expected = {}
    for province, group in pooled_rows:
        matrix = group[list(SUPERMARKET_AMOUNTS)].to_numpy()
        if len(matrix) > np.linalg.matrix_rank(matrix[:, 1:], rtol=1e-10):
            for item, stats in zip(SUPERMARKET_ITEMS, reference_summary(matrix)):
                stats[5] = round(stats[5], 3)
                expected[province, item] = pytest.approx(tuple(stats), rel=1e-7)
    assert actual == expected and len(actual) > 100


def test_residual_diagnostics_match_dense_solver(spark, tables, pooled_rows):
    actual = {
        row[0]: row[1:]
        for row in collect_sorted(supermarket_residual_checks(spark, tables))
    }
    for province, group in pooled_rows:
        matrix, n = group[list(SUPERMARKET_ITEMS)].to_numpy(), len(group)
        coefficients, _, rank, singular_values = np.linalg.lstsq(
            matrix, group["total_facturacion"], rcond=1e-10
        )
        if n == rank:
            continue
        residuals = group["total_facturacion"] - matrix @ coefficients
        rss = residuals @ residuals
        z_scores = (residuals - residuals.mean()) / np.std(residuals)
        log_likelihood = -n / 2 * (math.log(2 * math.pi * rss / n) + 1)
        skew = np.mean(z_scores**3)
        kurtosis = np.mean(z_scores**4)
        jarque_bera = n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)
        residual_diffs = residuals.groupby([group[key] for key in SERIES_KEY]).diff()
        aic_bic = [penalty * rank - 2 * log_likelihood for penalty in (2, math.log(n))]
        diagnostics = [
            skew,
            kurtosis,
            jarque_bera,
            math.exp(-jarque_bera / 2),
            np.sum(residual_diffs**2) / rss,
        ]
        expected = (
            n,
            singular_values[0] / singular_values[rank - 1],
            log_likelihood,
            *aic_bic,
            *diagnostics,
        )
        assert actual.pop(province) == pytest.approx(expected, rel=1e-6)
    assert not actual
