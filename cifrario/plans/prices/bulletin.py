"""Compute the metrics for the monthly price bulletin."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, nullifzero, when

from cifrario.functions.display import round_float_noise, month_label
from cifrario.functions.numbers import cut_decimals, floor_decimals
from cifrario.operators.reshape import to_long
from cifrario.operators.series import (
    VARIATIONS,
    MonthlySeries,
    rank_by_metric,
    resample_monthly,
)
from cifrario.plans.prices.indices import get_subdivision_indices
from cifrario.sources.catalog import entries
from cifrario.sources.inputs import Inputs


def compute_variation_history(prices_df: DataFrame) -> DataFrame:
    """Compute monthly sums per region and category, with variations floored to one decimal.

    A month with no values sums to 0, has null variations and is not used as a base period.
    """
    keys = ["id_region", "id_categoria"]
    monthly_df = resample_monthly(prices_df.distinct(), keys, valor=F.sum("valor"))
    variations = MonthlySeries(keys).by_calendar(nullifzero("valor")).variations()
    floored_variations = {
        name: floor_decimals(round_float_noise(name), 1) for name in variations
    }
    return monthly_df.withColumns(variations).withColumns(floored_variations)


def build_headlines(prices_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest month and value per series, with variations truncated to one decimal.

    `by` lists extra partition columns, for inputs that combine several price tables.
    """
    keys = [*by, "id_region", "id_subdivision", "id_producto"]
    series = MonthlySeries(keys)
    return (
        prices_df.select(*keys, "fecha", "valor")
        .distinct()
        .withColumns(
            {**series.by_calendar("valor").variations(), "_latest": series.is_latest()}
        )
        .filter("_latest")
        .select(
            *keys,
            "fecha",
            month_label("fecha").alias("periodo"),
            "valor",
            *[
                cut_decimals(round_float_noise(name), 1).alias(name)
                for name in VARIATIONS
            ],
        )
    )


def rank_categories(
    prices_df: DataFrame, catalog: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Rank categories by each variation for each region's latest month, with one row per rank.

    A category is represented by its lowest subdivision ID that has a row in that month. `by`
    lists extra partition columns, for inputs that combine several price tables.
    """
    series = MonthlySeries([*by, "id_region", "id_subdivision"])
    region_window = Window.partitionBy(*by, "id_region")
    category_window = Window.partitionBy(*by, "id_region", "id_categoria")
    categories_df = (
        get_subdivision_indices(prices_df)
        .withColumn("_latest", F.max("fecha").over(region_window))
        .withColumns(series.by_calendar("valor").variations())
        .filter("fecha = _latest")
        .withColumn("_lowest", F.min("id_subdivision").over(category_window))
        .filter("id_subdivision = _lowest")
        .join(
            entries(catalog, "categoria", "nombre", id_categoria="codigo"),
            "id_categoria",
        )
    )
    rankings = {
        name.removeprefix("var_"): {
            "puesto": rank_by_metric(name, [*by, "id_region"], "id_categoria"),
            "nombre": "nombre",
            "var": name,
        }
        for name in VARIATIONS
    }
    pivot_exprs = [
        F.max(when(col("ranking") == ranking, col(field))).alias(f"{field}_{ranking}")
        for ranking in rankings
        for field in ("nombre", "var")
    ]
    ranks_df = to_long(categories_df, [*by, "id_region", "fecha"], "ranking", rankings)
    return ranks_df.groupBy(*by, "id_region", "puesto", "fecha").agg(*pivot_exprs)


def price_variation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price variations for every month, per region and category."""
    return compute_variation_history(Inputs(spark, data_dir).table("ipc_valores"))


def price_bulletin_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month and its three variations for every price series."""
    return build_headlines(Inputs(spark, data_dir).table("ipc_valores"))


def price_category_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each region's price categories by monthly, yearly and year-to-date variation."""
    inputs = Inputs(spark, data_dir)
    return rank_categories(inputs.table("ipc_valores"), inputs.catalog)
