"""Least squares over groups of any size, with standard errors, tests and goodness of fit.

The triangular factor R of a QR decomposition has the same least-squares solutions as the original
rows, and no more rows than columns. Stacked factors can be factorized again, so each task
factorizes its own partition, the factors are merged by tree reduction (tall-skinny QR), and each
fit is solved from about a dozen rows. Unlike summing the normal equations, this does not square the
condition number of nearly collinear columns.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    exp,
    kurtosis,
    lag,
    lit,
    ln,
    map_from_entries,
    skewness,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
)

from cifrario.runtime import (
    broadcast_if_small,
    register_pickle_by_value,
    get_shuffle_partitions,
    stage,
)

register_pickle_by_value(__name__)

# Singular values up to this fraction of the largest are treated as zero.
RANK_TOLERANCE = 1e-10
# A residual norm up to this fraction of the target's norm is rounding error, so the fit is exact.
EXACT_FIT_TOLERANCE = 1e-13

_FACTORS_PER_MERGE = 256
_OPEN_GROUPS = 10_000
_SOLUTION_SCHEMA = (
    "predictor string, n long, rank int, coefficient double, inverse_diagonal double,"
    " rss double, tss double, condition double"
)
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(96)


def compute_triangular_factors(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute each group's QR factor R over `columns`, dropping rows with missing values.

    The factor can replace the original rows in any fit, and its `n` column sums to the number of
    observations. At least one key is required; for a single fit, use a constant.
    """
    numeric_cols = [col(name).cast("double") for name in columns]
    complete_df = rows.select(
        *keys, lit(1).cast("long").alias("n"), *numeric_cols
    ).dropna(subset=columns)
    return merge_factors(complete_df, keys)


def merge_factors(factors_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge `compute_triangular_factors` results across batches or roll them up to coarser keys."""
    if not keys:
        raise ValueError("Factors need a key.")
    num_buckets = get_shuffle_partitions(factors_df.sparkSession)
    while True:
        num_buckets = -(-num_buckets // _FACTORS_PER_MERGE)
        partial_df = _factorize_partitions(factors_df, keys)
        bucketed_df = partial_df.withColumn("_lane", spark_partition_id() % num_buckets)
        factors_df = bucketed_df.repartition(*keys, "_lane").drop("_lane")
        if num_buckets == 1:
            return _factorize_partitions(factors_df, keys)


def fit_regression(
    factors_df: DataFrame, keys: Sequence[str], target: str, confidence: float = 0.95
) -> DataFrame:
    """Regress `target` on the other columns from `compute_triangular_factors`, with no intercept.

    Returns one row per group and `predictor`, with n, rank, coefficient, standard_error, t, its
    two-sided p_value, the fit's uncentred r2, adjusted_r2 and f, the coefficient's `margin` of error
    at the given `confidence`, and the `condition` number over the non-zero singular values.

    Collinear predictors get the minimum-norm solution, with standard errors from the pseudo-inverse.
    Groups with no residual degrees of freedom are dropped, and division by zero yields null.
    """
    predictors = [
        name for name in factors_df.columns if name not in (*keys, "n", target)
    ]

    def solve_group(factor: pa.Table) -> pa.Table:
        key_arrays = {key: pa.repeat(factor[key][0], len(predictors)) for key in keys}
        return pa.table(key_arrays | _solve_least_squares(factor, predictors, target))

    output_schema = f"{factors_df.select(*keys).schema.toDDL()}, {_SOLUTION_SCHEMA}"
    solution_df = factors_df.groupBy(*keys).applyInArrow(solve_group, output_schema)
    dof = col("n") - col("rank")
    rss = col("rss")
    tss = col("tss")
    std_error = sqrt(rss / dof * col("inverse_diagonal"))
    t_stat = try_divide("coefficient", std_error)
    unexplained_ratio = try_divide(rss, tss)
    return solution_df.filter(dof > 0).select(
        *keys,
        "predictor",
        "n",
        "rank",
        "coefficient",
        std_error.alias("standard_error"),
        t_stat.alias("t"),
        _apply_with_degrees_of_freedom(student_tails, t_stat, dof).alias("p_value"),
        (1 - unexplained_ratio).alias("r2"),
        (1 - unexplained_ratio * col("n") / dof).alias("adjusted_r2"),
        try_divide(try_divide(tss - rss, "rank"), rss / dof).alias("f"),
        (
            std_error
            * _apply_with_degrees_of_freedom(student_bound, lit(1 - confidence), dof)
        ).alias("margin"),
        "condition",
    )


def compute_residual_diagnostics(
    rows: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    series_keys: Sequence[str],
    order_by: str,
) -> DataFrame:
    """Compute residual diagnostics to check the assumptions of each `fit_regression` fit.

    `columns` lists the target followed by the predictors. Returns per fit: n, log_likelihood, aic,
    bic, the residuals' skew and kurtosis (3 if normal), jarque_bera with its p_value, durbin_watson
    and the `condition` number. Durbin-Watson compares consecutive residuals by `order_by` within
    each pooled series, identified by `series_keys`. Each series must be short, e.g. monthly data.
    """
    coefficients = map_from_entries(collect_list(struct("predictor", "coefficient")))
    fit_cols = [*keys, "n", "rank", "condition"]
    fits_df = stage(summary_df.groupBy(*fit_cols).agg(coefficients.alias("_weights")))
    target, *predictors = columns
    residual = col(target) - sum(
        col(name) * col("_weights")[name] for name in predictors
    )
    lagged_residual = lag("_residual").over(
        Window.partitionBy(*keys, *series_keys).orderBy(order_by)
    )

    n = col("n")
    rss = F.sum(col("_residual") ** 2)
    log_likelihood = -n / 2 * (ln(2 * math.pi * rss / n) + 1)
    skew = skewness("_residual")
    excess_kurtosis = kurtosis("_residual")
    jarque_bera = n / 6 * (skew**2 + excess_kurtosis**2 / 4)
    return (
        rows.dropna(subset=columns)
        .join(broadcast_if_small(fits_df), list(keys))
        .withColumn("_residual", residual)
        .withColumn("_step", col("_residual") - lagged_residual)
        .groupBy(*fit_cols)
        .agg(
            log_likelihood.alias("log_likelihood"),
            (2 * col("rank") - 2 * log_likelihood).alias("aic"),
            (ln(n) * col("rank") - 2 * log_likelihood).alias("bic"),
            skew.alias("skew"),
            (excess_kurtosis + 3).alias("kurtosis"),
            jarque_bera.alias("jarque_bera"),
            exp(-jarque_bera / 2).alias("p_value"),
            try_divide(F.sum(col("_step") ** 2), rss).alias("durbin_watson"),
        )
        .drop("rank")
    )


def student_tails(t: float, freedom: int) -> float:
    """Return the two-sided p-value of Student's `t` with `freedom` degrees of freedom.

    The angle atan(t / sqrt(freedom)) has a density proportional to cos ** (freedom - 1). This is
    smooth and negligible beyond 12 standard deviations, so a single Gauss-Legendre quadrature rule
    works for any `freedom`.
    """
    max_angle = min(math.pi / 2, 12 / math.sqrt(freedom))

    def integrate_tail(angle: float) -> float:
        angles = angle + (max_angle - angle) * (_NODES + 1) / 2
        density = np.exp((1 - freedom) / 2 * np.log1p(np.tan(angles) ** 2))
        return (max_angle - angle) * float(_WEIGHTS @ density)

    return integrate_tail(
        min(max_angle, math.atan(abs(t) / math.sqrt(freedom)))
    ) / integrate_tail(0)


def student_bound(tails: float, freedom: int) -> float:
    """Return the critical t for the two-sided p-value `tails`, by bisection on its angle."""
    low, high = 0.0, math.pi / 2
    for _ in range(64):
        mid = (low + high) / 2
        t = math.sqrt(freedom) * math.tan(mid)
        low, high = (mid, high) if student_tails(t, freedom) > tails else (low, mid)
    return t


def _apply_with_degrees_of_freedom(
    func: Callable[[float, int], float], value: Column, freedom: Column
) -> Column:
    @arrow_udf("double")
    def apply(values: pa.Array, dofs: pa.Array) -> pa.Array:
        pairs = list(zip(values.to_pylist(), dofs.to_pylist()))
        results = {pair: func(*pair) for pair in set(pairs) if pair[0] is not None}
        return pa.array(map(results.get, pairs), pa.float64())

    return apply(value, freedom)


def _factorize_partitions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    columns = [name for name in rows.columns if name not in (*keys, "n")]

    def factorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, tuple[int, np.ndarray]] = {}
        for batch in batches:
            counts = batch["n"].to_numpy()
            matrix = _to_matrix(batch, columns)
            for key, row_indices in _group_rows_by_key(batch, keys):
                count, factor = groups.get(key, (0, matrix[:0]))
                stacked = np.vstack([factor, matrix[row_indices]])
                groups[key] = count + counts[row_indices].sum(), np.linalg.qr(
                    stacked, mode="r"
                )
            if len(groups) >= _OPEN_GROUPS:
                yield _factors_to_batch(groups, batch.schema)
                groups = {}
        if groups:
            yield _factors_to_batch(groups, batch.schema)

    input_df = rows.select(*keys, "n", *columns)
    return input_df.mapInArrow(factorize_batches, input_df.schema)


def _group_rows_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    indexed = pa.table(
        {**{key: batch[key] for key in keys}, "_row": np.arange(len(batch))}
    )
    grouped = indexed.group_by(keys, use_threads=False).aggregate([("_row", "list")])
    row_indices = (indices.values.to_numpy() for indices in grouped["_row_list"])
    return zip(zip(*(grouped[key].to_pylist() for key in keys)), row_indices)


def _factors_to_batch(
    groups: dict[tuple, tuple[int, np.ndarray]], schema: pa.Schema
) -> pa.RecordBatch:
    rows = [
        (*key, 0 if row_index else count, *values)
        for key, (count, factor) in groups.items()
        for row_index, values in enumerate(factor.tolist())
    ]
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)


def _solve_least_squares(
    factor: pa.Table, predictors: Sequence[str], target: str
) -> dict[str, np.ndarray]:
    design_matrix = _to_matrix(factor, predictors)
    y = factor[target].to_numpy()
    u, singular_values, vt = np.linalg.svd(design_matrix, full_matrices=False)
    rank = np.count_nonzero(singular_values > RANK_TOLERANCE * singular_values[0])
    # Force exact zeros for all-zero predictors, whose t would otherwise be a ratio of rounding errors.
    scaled_v = np.where(
        design_matrix.any(axis=0)[:, None], vt[:rank].T / singular_values[:rank], 0
    )
    projected_y = u[:, :rank].T @ y
    rss = np.sum((y - u[:, :rank] @ projected_y) ** 2)
    tss = y @ y
    fit_stats = {
        "n": factor["n"].to_numpy().sum(),
        "rank": np.int32(rank),
        "rss": rss if rss > EXACT_FIT_TOLERANCE**2 * tss else 0.0,
        "tss": tss,
        "condition": (
            singular_values[0] / singular_values[rank - 1] if rank else math.inf
        ),
    }
    return {
        "predictor": np.array(predictors),
        "coefficient": scaled_v @ projected_y + 0.0,
        "inverse_diagonal": np.sum(scaled_v**2, axis=1),
        **{name: np.full(len(predictors), value) for name, value in fit_stats.items()},
    }


def _to_matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in columns])
