"""Correlation and regression between the columns of many short series."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    covar_pop,
    expr,
    flatten,
    inline,
    lit,
    pandas_udf,
    posexplode_outer,
    sort_array,
    stddev_pop,
    try_divide,
    when,
)

from cifrario.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def compute_column_correlations(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute Pearson's `r` per series and pair of `columns`, over the `n` rows with both non-null.

    `a` and `b` hold the column names in alphabetical order. `r` is null unless both columns vary.
    """
    sorted_columns = sorted(columns)
    pairs_sql = ", ".join(
        f"struct({i}, {j})"
        for i, j in itertools.combinations(range(len(sorted_columns)), 2)
    )
    x = col("_values")[col("_i")]
    y = col("_values")[col("_j")]
    both_not_null = x.isNotNull() & y.isNotNull()
    # Floating-point error can give a constant column a tiny variance; comparing min and max is exact.
    both_vary = (F.min("_x") < F.max("_x")) & (F.min("_y") < F.max("_y"))
    r = try_divide(covar_pop("_x", "_y"), stddev_pop("_x") * stddev_pop("_y"))
    return (
        df.select(*keys, array(*sorted_columns).alias("_values"))
        # Repartition by series before exploding so that rows are shuffled once, not once per pair.
        .repartition(*keys)
        .select("*", inline(expr(f"array({pairs_sql})")).alias("_i", "_j"))
        .withColumns({"_x": when(both_not_null, x), "_y": when(both_not_null, y)})
        .groupBy(*keys, "_i", "_j")
        .agg(count("_x").alias("n"), when(both_vary, r).alias("r"))
        .select(
            *keys,
            lit(sorted_columns)[col("_i")].alias("a"),
            lit(sorted_columns)[col("_j")].alias("b"),
            "n",
            "r",
        )
    )


def fit_least_squares(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    predictors: Sequence[str],
    min_rows: int,
) -> DataFrame:
    """Regress `target` on `predictors` per series, without an intercept, skipping rows with nulls.

    Returns one row per series and `predictor`, with `n`, `coefficient` and `rmse`. Series with
    fewer than `min_rows` complete rows are dropped. Collinear predictors get the minimum-norm
    solution. The solver works directly on the design matrix, since the normal equations would
    square an already poor condition number.
    """
    columns = [target, *predictors]
    solve_udf = pandas_udf(
        lambda batch: _solve_least_squares(batch, len(columns)),
        "coefficients array<double>, rmse double",
    )
    # Sort the rows so that floating-point results are deterministic across runs.
    flattened_rows = flatten(sort_array(collect_list(array(*columns))))
    return (
        df.dropna(subset=columns)
        .groupBy(*keys)
        .agg(count("*").alias("n"), flattened_rows.alias("_rows"))
        .where(col("n") >= min_rows)
        .select(*keys, "n", solve_udf("_rows").alias("_fit"))
        .select("*", posexplode_outer("_fit.coefficients").alias("_i", "coefficient"))
        .select(
            *keys,
            lit(list(predictors))[col("_i")].alias("predictor"),
            "n",
            "coefficient",
            "_fit.rmse",
        )
    )


def _solve_least_squares(batch: pd.Series, num_columns: int) -> pd.DataFrame:
    fits = []
    for flattened_rows in batch:
        matrix = flattened_rows.reshape(-1, num_columns)
        target, predictors = matrix[:, 0], matrix[:, 1:]
        coefficients = np.linalg.lstsq(predictors, target)[0]
        fits.append(
            (coefficients, np.sqrt(np.mean((target - predictors @ coefficients) ** 2)))
        )
    return pd.DataFrame(fits, columns=["coefficients", "rmse"])
