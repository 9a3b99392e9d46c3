"""Time series and error metrics derived from the monthly forecast surveys.

A survey lists several horizons per variable, the nearest first. Corrections appear as duplicate
horizons later in the file.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    last_day,
    lit,
    trunc,
    when,
)

from cifrario.functions.dates import iso_date, month_index, month_start
from cifrario.functions.numbers import percent_change
from cifrario.functions.text import fits
from cifrario.operators.keyed import first_per_key, join_summary
from cifrario.operators.ordering import with_row_number, top_n_per_group
from cifrario.operators.reshape import stack, parse_and_filter
from cifrario.operators.series import MonthlySeries
from cifrario.plans.job import Outcome, run_on_empty_store
from cifrario.plans.prices.indices import GENERAL_LEVEL, pivot_regional_indices
from cifrario.runtime import run_concurrently
from cifrario.sinks.policies import reload_grown
from cifrario.sinks.store import Store, Table
from cifrario.sources.catalog import NATION
from cifrario.sources.inputs import Inputs

# The variable and unit of each tracked series.
SERIES = {
    "ipc": ("Precios minoristas", "% mensual"),
    "cambio": ("Tipo de cambio", "$/USD"),
}

NOWCASTS = {
    name: Table(
        f"expectativas_{name}",
        "id_panel bigint, serie string, fecha date, valor double, adelanto boolean",
        key=("id_panel",),
    )
    for name in SERIES
}
LATEST_SURVEYS = {
    name: Table(
        f"expectativas_{name}_ultima",
        "id_panel bigint, variable string, id int, fecha date, fecha_resguardo string,"
        " mediana double",
    )
    for name in SERIES
}

_SURVEY_KEY = ["id_panel", "fecha_pronostico"]


def compute_nowcast(forecasts: DataFrame, series: str) -> DataFrame:
    """Return each survey's nearest horizon, plus the latest survey's next month (`adelanto`)."""
    is_month_ahead = col("_place") == 2
    next_month = add_months(trunc("fecha_pronostico", "month"), 1)
    return (
        top_n_per_group(
            _filter_series(forecasts, series), _SURVEY_KEY, ["fila"], 2, "_place"
        )
        .withColumn(
            "_latest", F.max("fecha_pronostico").over(Window.partitionBy("id_panel"))
        )
        .filter(~is_month_ahead | (col("fecha_pronostico") == col("_latest")))
        .select(
            "id_panel",
            lit(series).alias("serie"),
            when(is_month_ahead, next_month)
            .otherwise(col("fecha_pronostico"))
            .alias("fecha"),
            col("mediana").alias("valor"),
            is_month_ahead.alias("adelanto"),
        )
    )


def get_latest_survey(forecasts: DataFrame, variable: str) -> DataFrame:
    """Return each panel's latest survey of `variable`, with rows dated and numbered in file order."""
    variable_rows = forecasts.filter(col("variable") == variable)
    latest_dates = variable_rows.groupBy("id_panel").agg(
        F.max("fecha_pronostico").alias("fecha_pronostico")
    )
    latest_rows = join_summary(variable_rows, latest_dates, _SURVEY_KEY, "left_semi")
    return with_row_number(latest_rows, ["id_panel"], ["fila"], "id").select(
        "id_panel",
        "variable",
        "id",
        _parse_period_date().alias("fecha"),
        col("periodo").alias("fecha_resguardo"),
        "mediana",
    )


def compute_forecast_errors(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute bias and mean absolute error of monthly inflation forecasts by panel and horizon.

    Forecasts are evaluated as first published; later corrections are ignored.
    """
    national_prices = prices.filter(col("id_region") == NATION)
    previous_index = MonthlySeries(["id_region"]).months_back("indice", 1)
    actuals = pivot_regional_indices(national_prices, {GENERAL_LEVEL: "indice"}).select(
        "fecha", percent_change("indice", previous_index).alias("real")
    )
    target_month = trunc(iso_date("periodo"), "month")
    monthly_forecasts = parse_and_filter(
        _filter_series(forecasts, "ipc"), "fecha", target_month
    )
    horizon = month_index("fecha") - month_index("fecha_pronostico")
    error = col("mediana") - col("real")
    return (
        first_per_key(monthly_forecasts, [*_SURVEY_KEY, "fecha"], ["fila"])
        .join(actuals, "fecha")
        .filter(error.isNotNull())
        .groupBy("id_panel", horizon.alias("horizonte"))
        .agg(
            count("*").alias("pronosticos"),
            avg(error).alias("sesgo"),
            avg(F.abs(error)).alias("error_absoluto"),
        )
    )


def load_nowcasts(inputs: Inputs, store: Store) -> Outcome:
    """Reload each panel's series that gained rows; a new survey replaces the month-ahead row."""
    forecasts = inputs.table("expectativas")
    load_results = run_concurrently(
        *[
            partial(reload_grown, store, table, compute_nowcast(forecasts, series))
            for series, table in NOWCASTS.items()
        ]
    )
    return Outcome(stack(map(store.read, NOWCASTS.values())), load_results)


def load_latest_surveys(inputs: Inputs, store: Store) -> Outcome:
    """Overwrite each variable's table of latest forecasts."""
    forecasts = inputs.table("expectativas")
    load_results = run_concurrently(
        *[
            partial(
                store.replace,
                LATEST_SURVEYS[series],
                get_latest_survey(forecasts, variable),
            )
            for series, (variable, _) in SERIES.items()
        ]
    )
    return Outcome(stack(map(store.read, LATEST_SURVEYS.values())), load_results)


def expectations_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load inflation and exchange-rate nowcasts per survey, plus a month-ahead forecast."""
    return run_on_empty_store(load_nowcasts, spark, data_dir)


def expectations_latest_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each panel's latest inflation and exchange-rate forecasts for all horizons."""
    return run_on_empty_store(load_latest_surveys, spark, data_dir)


def expectation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel's forecast errors for national inflation."""
    inputs = Inputs(spark, data_dir)
    return compute_forecast_errors(
        inputs.table("expectativas"), inputs.table("ipc_valores")
    )


def _filter_series(forecasts: DataFrame, series: str) -> DataFrame:
    variable, unit = SERIES[series]
    return forecasts.filter((col("variable") == variable) & (col("referencia") == unit))


def _parse_period_date() -> Column:
    """Parse `periodo` as a date: a year maps to 30 January, and "12 meses" to its last day."""
    period = col("periodo")
    return (
        when(fits(period, "[0-9]{4}"), month_start(period.try_cast("int"), lit(1)) + 29)
        .when(period == "12 meses", last_day(add_months("fecha_pronostico", 12)))
        .otherwise(iso_date(period))
    )
