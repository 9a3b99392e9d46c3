"""Derive indices, the national composite, a labelled view and a legacy copy from stored prices."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from cifrario.functions.codes import look_up
from cifrario.operators.reshape import to_wide
from cifrario.plans.intake.replica import copy_table
from cifrario.plans.job import Outcome, run_on_empty_store
from cifrario.runtime import broadcast_if_small
from cifrario.sinks.store import Store
from cifrario.sinks.views import publish_view
from cifrario.sources.catalog import NATION, entries
from cifrario.sources.inputs import Inputs

# Subdivision IDs for the general level and for food in the price classification.
GENERAL_LEVEL, FOOD = 1, 3

# (category, division, subdivision) of the row that holds each category-level index.
CATEGORY_ROWS = (
    (1, 1, 1),
    (2, 2, 2),
    (3, 5, 14),
    (4, 8, 17),
    (5, 11, 20),
    (6, 15, 25),
    (7, 17, 27),
    (8, 20, 30),
    (9, 24, 35),
    (10, 26, 37),
    (11, 30, 41),
    (12, 31, 42),
    (13, 33, 44),
)

# Each region's weight in the national index. The weights sum to 1.001 and are not normalized.
REGION_WEIGHTS = {2: 0.447, 3: 0.342, 4: 0.045, 5: 0.069, 6: 0.052, 7: 0.046}

# Column names in the legacy store.
LEGACY_COLUMN_NAMES = {
    "fecha": "Fecha",
    "id_region": "ID_Region",
    "id_categoria": "ID_Categoria",
    "id_division": "ID_Division",
    "id_subdivision": "ID_Subdivision",
    "id_producto": "ID_Producto",
    "valor": "Valor",
}

_CODE_COLUMNS = ["id_categoria", "id_division", "id_subdivision"]


def get_subdivision_indices(prices_df: DataFrame) -> DataFrame:
    """Return deduplicated subdivision-level indices, excluding product-level rows."""
    return prices_df.filter("id_producto = 0").drop("id_producto").distinct()


def pivot_regional_indices(
    prices_df: DataFrame, column_names: Mapping[int, str]
) -> DataFrame:
    """Pivot to one row per region and month, with a column per subdivision in `column_names`.

    The output size does not depend on the number of products, so it is broadcast when small.
    """
    indices_df = prices_df.filter("id_producto = 0")
    keys = ["id_region", "fecha"]
    return broadcast_if_small(
        to_wide(indices_df, keys, "id_subdivision", "valor", column_names)
    )


def compute_national_composite(
    prices_df: DataFrame, weights: Mapping[int, float] = REGION_WEIGHTS
) -> DataFrame:
    """Compute each category's weighted sum of regional indices and count contributing regions."""
    weighted_value = col("valor") * look_up("id_region", weights)
    is_category = f"({', '.join(_CODE_COLUMNS)}) IN {CATEGORY_ROWS}"
    return (
        get_subdivision_indices(prices_df.filter(is_category))
        .groupBy("fecha", *_CODE_COLUMNS)
        .agg(
            zeroifnull(F.sum(weighted_value)).alias("valor"),
            count(weighted_value).alias("regiones"),
        )
        .select(
            "fecha", lit(NATION).alias("id_region"), *_CODE_COLUMNS, "valor", "regiones"
        )
    )


def label_prices(prices_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace the four code columns with catalog names, dropping rows with an unknown code."""
    levels = ["region", "categoria", "division", "subdivision"]
    for level in levels:
        lookup_df = entries(
            catalog, level, **{f"id_{level}": "codigo", level: "nombre"}
        )
        prices_df = prices_df.join(lookup_df, f"id_{level}")
    return prices_df.select("fecha", *levels, "id_producto", "valor")


def copy_prices_to_legacy(inputs: Inputs, store: Store) -> Outcome:
    """Overwrite the legacy store's price table with the current one."""
    return copy_table(
        store, inputs.table("ipc_valores"), "legado/ipc_region", LEGACY_COLUMN_NAMES
    )


def national_price_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national index of each price category, aggregated from the regional indices."""
    return compute_national_composite(Inputs(spark, data_dir).table("ipc_valores"))


def price_labelled_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price indices with region and classification names, and publish as `vista_ipc`."""
    inputs = Inputs(spark, data_dir)
    return publish_view(
        "vista_ipc", label_prices(inputs.table("ipc_valores"), inputs.catalog)
    )


def price_table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy copy of the price table, with lower-case column names."""
    legacy_df = run_on_empty_store(copy_prices_to_legacy, spark, data_dir)
    return legacy_df.toDF(*[name.lower() for name in legacy_df.columns])
