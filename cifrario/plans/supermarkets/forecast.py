"""Forecast supermarket turnover a few months ahead.

Inflation and seasonality affect all series equally, and individual series are noisy. The model
therefore fits one market level on all series, plus a constant offset for each series:

    log turnover(series, month) = series_level(series) + market_level(month)

The market level is the cumulative sum of the market's monthly log growth. After the training
cutoff, growth is extrapolated as the mean of the last twelve months plus a seasonal component.
"""

from __future__ import annotations

import datetime
import itertools
from collections.abc import Mapping
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    exp,
    explode,
    get,
    least,
    lit,
    ln,
    max_by,
    median,
    sequence,
    signum,
    when,
)

from cifrario.functions.dates import month_index, months_after
from cifrario.operators.series import MonthlySeries
from cifrario.plans.supermarkets.deflation import SERIES_KEY
from cifrario.sources.catalog import NATION
from cifrario.sources.inputs import Inputs

HORIZON = 4
MIN_TRAINING_MONTHS = 18
# A series' level is the median over this many recent months, which makes it robust to outliers.
LEVEL_MONTHS = 7
# Log growth is clipped to this magnitude so that no single series skews the market mean.
MAX_LOG_GROWTH = 0.5


def forecast_turnover(
    turnover: DataFrame, cutoff: datetime.date, horizon: int = HORIZON
) -> DataFrame:
    """Forecast the `horizon` months after `cutoff`, training only on rows up to `cutoff`.

    `ingenuo` is the naive forecast (the last training value) and `observado` the actual, if known.
    """
    totals = _select_area_totals(turnover)
    training = totals.filter((col("fecha") <= cutoff) & (col("total") > 0)).distinct()
    market_level = _fit_market_log_level(training, cutoff, horizon)

    series_level = when(
        MonthlySeries(SERIES_KEY).recency() <= LEVEL_MONTHS, ln("total") - market_level
    )
    actuals = totals.filter(col("fecha") > cutoff).withColumnRenamed(
        "total", "observado"
    )
    prediction = exp(col("_level") + market_level).alias("prediccion")
    return (
        training.withColumn("_level", series_level)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("_months"),
            max_by("total", "fecha").alias("ingenuo"),
            median("_level").alias("_level"),
        )
        .filter(col("_months") >= MIN_TRAINING_MONTHS)
        .withColumn("_ahead", explode(sequence(lit(1), lit(horizon))))
        .withColumn("fecha", months_after(cutoff, col("_ahead")))
        .join(actuals.distinct(), [*SERIES_KEY, "fecha"], "left")
        .select(*SERIES_KEY, "fecha", "observado", "ingenuo", prediction)
    )


def backtest(turnover: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Hold out the latest `horizon` months and forecast them from earlier data."""
    cutoff = (
        _select_area_totals(turnover)
        .agg(add_months(F.max("fecha"), -horizon))
        .first()[0]
    )
    # An empty table has no latest month. It yields no forecasts, so any fallback cutoff works.
    return forecast_turnover(turnover, cutoff or datetime.date(2000, 1, 1), horizon)


def supermarket_turnover_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four-month forecasts per chain and area, with the naive baseline and actuals."""
    return backtest(Inputs(spark, data_dir).table("supermercado_encuesta"))


def _select_area_totals(turnover: DataFrame) -> DataFrame:
    area_turnover = turnover.filter(col("id_provincia") != NATION)
    return area_turnover.select(
        *SERIES_KEY, "fecha", col("total_facturacion").alias("total")
    )


def _fit_market_log_level(
    training: DataFrame, cutoff: datetime.date, horizon: int
) -> Column:
    """Fit one market log level per month and return a column that looks it up for each row."""
    log_growth = ln(col("total") / MonthlySeries(SERIES_KEY).months_back("total", 1))
    clipped_growth = signum("_growth") * least(F.abs("_growth"), lit(MAX_LOG_GROWTH))
    # Decimal sums do not depend on row order, which keeps forecasts deterministic.
    mean_growth = avg(clipped_growth.cast("decimal(18,12)")).cast("double")
    monthly_growth = (
        training.withColumn("_growth", log_growth)
        .groupBy(month_index("fecha"))
        .agg(mean_growth)
    )
    growth_by_month = dict(monthly_growth.collect())

    last_month = cutoff.year * 12 + cutoff.month + horizon
    first_month = min(growth_by_month, default=last_month)
    growth_rates = _impute_missing_growth(
        growth_by_month, range(first_month, last_month + 1)
    )
    return get(
        lit(list(itertools.accumulate(growth_rates))),
        month_index("fecha") - first_month,
    )


def _impute_missing_growth(
    growth_by_month: Mapping[int, float | None], months: range
) -> list[float]:
    """Return each month's observed growth, imputing missing values as trend plus seasonality."""
    observed = {
        month: rate
        for month, rate in sorted(growth_by_month.items())
        if rate is not None
    }
    seasonal_means = [
        fmean(
            [rate for month, rate in observed.items() if month % 12 == month_of_year]
            or [0.0]
        )
        for month_of_year in range(12)
    ]
    deseasonalized = [
        rate - seasonal_means[month % 12] for month, rate in observed.items()
    ]
    trend = fmean(deseasonalized[-12:] or [0.0])
    return [observed.get(month, trend + seasonal_means[month % 12]) for month in months]
