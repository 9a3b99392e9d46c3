"""Supermarket turnover analysis: growth rates, item correlations, regressions and cost of living."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    explode,
    lit,
    ln,
    stddev_pop,
    struct,
    when,
)

from cifrario.functions.numbers import change
from cifrario.operators import regression
from cifrario.operators.reshape import stack, to_long
from cifrario.operators.series import MonthlySeries, Series
from cifrario.operators.statistics import compute_column_correlations, fit_least_squares
from cifrario.plans.baskets.indicators import REGIONAL_BASKETS, monthly_baskets
from cifrario.plans.prices.indices import GENERAL_LEVEL, get_subdivision_indices
from cifrario.plans.supermarkets.deflation import SERIES_KEY, deflate_turnover
from cifrario.sources.catalog import NORTH_EAST
from cifrario.sources.inputs import Inputs
from cifrario.sources.schemas import SUPERMARKET_AMOUNTS, SUPERMARKET_ITEMS

MIN_FIT_MONTHS = 12
# Sentinel province code for the regression fitted on all rows.
ALL_PROVINCES = 0
# A standard deviation below this fraction of the growth factor is treated as rounding error.
MIN_STDDEV = 1e-9


def compute_growth_rates(turnover: DataFrame) -> DataFrame:
    """Compute each amount's growth rate from the previous row, and its logarithm if positive.

    Confidential months are forward-filled, so the following month shows the cumulative change.
    """
    series = Series(SERIES_KEY)
    amount_columns = {
        name: {"valor": name, "variacion": series.padded_change(name)}
        for name in SUPERMARKET_AMOUNTS
    }
    rates = to_long(
        turnover.distinct(), [*SERIES_KEY, "fecha"], "rubro", amount_columns
    )
    log_rate = when(col("variacion") > 0, ln("variacion")).alias("log_variacion")
    return rates.select(*SERIES_KEY, "rubro", "fecha", "valor", "variacion", log_rate)


def compute_item_correlations(deflated: DataFrame) -> DataFrame:
    """Compute pairwise item correlations over the months in which both items are non-null."""
    correlations = compute_column_correlations(deflated, SERIES_KEY, SUPERMARKET_ITEMS)
    return correlations.toDF(*SERIES_KEY, "rubro_a", "rubro_b", "meses", "correlacion")


def fit_item_regression(deflated: DataFrame) -> DataFrame:
    """Regress total turnover on the items for each series with at least 12 complete months."""
    fits = fit_least_squares(
        deflated, SERIES_KEY, "total_facturacion", SUPERMARKET_ITEMS, MIN_FIT_MONTHS
    )
    return fits.toDF(*SERIES_KEY, "rubro", "meses", "coeficiente", "rmse")


def fit_pooled_regression(deflated: DataFrame) -> DataFrame:
    """Regress total turnover on the items, pooling chains and months, per province and overall."""
    return _compute_pooled_fits(deflated).selectExpr(
        "id_provincia",
        "predictor AS rubro",
        "n AS observaciones",
        "rank AS rango",
        "coefficient AS coeficiente",
        "standard_error AS error_estandar",
        "t",
        "round(p_value, 3) AS p_valor",
        "r2",
        "adjusted_r2 AS r2_ajustado",
        "f",
    )


def pooled_residual_checks(deflated: DataFrame) -> DataFrame:
    """Test the residuals of each `fit_pooled_regression` model for normality and independence."""
    observations = deflated.withColumn("serie", struct(*SERIES_KEY)).withColumn(
        "id_provincia", _explode_fit_groups()
    )
    diagnostics = regression.compute_residual_diagnostics(
        observations,
        _compute_pooled_fits(deflated),
        ["id_provincia"],
        SUPERMARKET_AMOUNTS,
        ["serie"],
        "fecha",
    )
    return diagnostics.withColumnsRenamed(
        {
            "n": "observaciones",
            "condition": "condicion",
            "log_likelihood": "log_verosimilitud",
            "skew": "asimetria",
            "kurtosis": "curtosis",
            "p_value": "p_valor",
        }
    )


def compute_cost_of_living_correlations(
    turnover: DataFrame, series: DataFrame, prices: DataFrame
) -> DataFrame:
    """Correlate monthly turnover growth in the north-east with basket costs and inflation.

    Returns one row per chain, province and benchmark (`referente`), with the correlation and the
    regression slope of turnover growth on benchmark growth. Basket growth is averaged over the
    reporting areas. Both statistics are null if benchmark growth is constant, and the correlation
    is also null if turnover growth is constant.
    """
    area_series = MonthlySeries(["id_area"])
    region_series = MonthlySeries(["id_region"])
    basket_rates = to_long(
        monthly_baskets(series, REGIONAL_BASKETS),
        ["fecha"],
        "referente",
        {
            name: {"suba": change(name, area_series.months_back(name, 1))}
            for name in REGIONAL_BASKETS
        },
    )
    in_region = col("id_region") == NORTH_EAST
    general_index = get_subdivision_indices(
        prices.filter(in_region & (col("id_subdivision") == GENERAL_LEVEL))
    )
    index_growth = change("valor", region_series.months_back("valor", 1))
    inflation_rates = to_long(
        general_index, ["fecha"], "referente", {"ipc_nea": {"suba": index_growth}}
    )
    # Only three rows per month, so this is small enough to broadcast.
    benchmark_rates = (
        stack([basket_rates, inflation_rates])
        .groupBy("referente", "fecha")
        .agg(avg("suba").alias("x"))
    )

    keys = ["id_cadena", "id_provincia"]
    turnover_growth = change(
        "total_facturacion", MonthlySeries(keys).months_back("total_facturacion", 1)
    )
    covariance = covar_pop("x", "y")
    return (
        turnover.filter(in_region)
        .select(*keys, "fecha", "total_facturacion")
        .distinct()
        .withColumn("y", turnover_growth)
        .join(broadcast(benchmark_rates), "fecha")
        .dropna(subset=["x", "y"])
        .groupBy(*keys, "referente")
        .agg(
            count("*").alias("meses"),
            (covariance / (_stddev_or_null("x") * _stddev_or_null("y"))).alias(
                "correlacion"
            ),
            (covariance / _stddev_or_null("x") ** 2).alias("pendiente"),
        )
    )


def supermarket_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-on-month growth of every supermarket item at current prices."""
    return compute_growth_rates(Inputs(spark, data_dir).table("supermercado_encuesta"))


def supermarket_item_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlations between the deflated items for each chain and area."""
    return compute_item_correlations(_read_deflated_turnover(Inputs(spark, data_dir)))


def supermarket_item_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress deflated total turnover on the deflated items for each chain and area."""
    return fit_item_regression(_read_deflated_turnover(Inputs(spark, data_dir)))


def supermarket_regression_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled regressions' coefficients, standard errors, tests and goodness of fit."""
    return fit_pooled_regression(_read_deflated_turnover(Inputs(spark, data_dir)))


def supermarket_residual_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likelihood, normality and autocorrelation diagnostics for the pooled regressions."""
    return pooled_residual_checks(_read_deflated_turnover(Inputs(spark, data_dir)))


def supermarket_cost_of_living_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlations of north-eastern turnover growth with basket costs and inflation."""
    table_names = ["supermercado_encuesta", "series_mensuales", "ipc_valores"]
    return compute_cost_of_living_correlations(
        *map(Inputs(spark, data_dir).table, table_names)
    )


def _compute_pooled_fits(deflated: DataFrame) -> DataFrame:
    """Fit per-province and overall models in one scan by merging the provinces' factors."""
    group_keys = ["id_provincia"]
    factors = regression.compute_triangular_factors(
        deflated, group_keys, SUPERMARKET_AMOUNTS
    )
    merged_factors = regression.merge_factors(
        factors.withColumn("id_provincia", _explode_fit_groups()), group_keys
    )
    return regression.fit_regression(merged_factors, group_keys, "total_facturacion")


def _explode_fit_groups() -> Column:
    return explode(array_distinct(array("id_provincia", lit(ALL_PROVINCES))))


def _stddev_or_null(rate_column: str) -> Column:
    """Return the standard deviation of a rate, or null if it is negligible."""
    stddev = stddev_pop(rate_column)
    return when(stddev > MIN_STDDEV * (1 + F.abs(avg(rate_column))), stddev)


def _read_deflated_turnover(inputs: Inputs) -> DataFrame:
    return deflate_turnover(
        inputs.table("supermercado_encuesta"), inputs.table("ipc_valores")
    )
