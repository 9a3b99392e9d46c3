"""Deflate supermarket turnover to constant prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cifrario.functions.numbers import deflated
from cifrario.plans.dashboard import DASHBOARD_START
from cifrario.plans.job import Outcome, run_on_empty_store, rebuild_table
from cifrario.plans.prices.indices import pivot_regional_indices
from cifrario.sinks.exports import export_series, define_series_export
from cifrario.sinks.store import Store, Table
from cifrario.sources.catalog import GREATER_BUENOS_AIRES, HOME_PROVINCE, NATION
from cifrario.sources.inputs import Inputs
from cifrario.sources.schemas import SCHEMAS

SERIES_KEY = ["id_cadena", "id_provincia", "id_region"]

# Maps each amount column to the price subdivisions whose mean index is its deflator.
DEFLATORS = {
    "total_facturacion": (1,),
    "bebidas": (13, 15),
    "almacen": (4, 7, 10),
    "panaderia": (4,),
    "lacteos": (6,),
    "carnes": (5,),
    "verduleria_fruteria": (9,),
    "alimentos_preparados_rostiseria": (43,),
    "articulos_limpieza_perfumeria": (26, 45),
    "indumentaria_calzado_textiles_hogar": (17,),
    "electronica_hogar": (38,),
    "otros": (1,),
}
# This index is only published for Greater Buenos Aires, so that value is used for all regions.
ELECTRONICS_SUBDIVISION = 38

DEFLATED_TURNOVER = Table("supermercado_deflactado", SCHEMAS["supermercado_encuesta"])
HOME_TOTALS_EXPORT = define_series_export("supermercado_deflactado")


def deflate_turnover(turnover: DataFrame, prices: DataFrame) -> DataFrame:
    """Deflate each area's amounts by its regional price indices; null where an index is missing.

    National rows are excluded because they do not belong to a price region.
    """
    regional_codes = sorted(
        {code for codes in DEFLATORS.values() for code in codes}
        - {ELECTRONICS_SUBDIVISION}
    )
    gba_prices = prices.filter(col("id_region") == GREATER_BUENOS_AIRES)
    electronics_index = pivot_regional_indices(
        gba_prices, _get_index_column_names([ELECTRONICS_SUBDIVISION])
    ).drop("id_region")
    return (
        turnover.filter(col("id_provincia") != NATION)
        .distinct()
        .join(
            pivot_regional_indices(prices, _get_index_column_names(regional_codes)),
            ["id_region", "fecha"],
            "left",
        )
        .join(electronics_index, "fecha", "left")
        .select(
            *SERIES_KEY,
            "fecha",
            *[
                deflated(name, _mean_index(codes)).alias(name)
                for name, codes in DEFLATORS.items()
            ],
        )
    )


def build_deflated_turnover(inputs: Inputs, store: Store) -> Outcome:
    """Rebuild the deflated table and export the home province's totals for the dashboard."""
    turnover = inputs.table("supermercado_encuesta")
    prices = inputs.table("ipc_valores")
    result = rebuild_table(store, DEFLATED_TURNOVER, deflate_turnover(turnover, prices))
    export_filter = (col("id_provincia") == HOME_PROVINCE) & (
        col("fecha") >= DASHBOARD_START
    )
    export_series(
        store,
        HOME_TOTALS_EXPORT,
        DEFLATED_TURNOVER,
        ["id_cadena"],
        "total_facturacion",
        export_filter,
    )
    return result


def supermarket_deflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supermarket turnover by chain, area and item in constant prices."""
    return run_on_empty_store(build_deflated_turnover, spark, data_dir)


def _get_index_column_names(subdivisions: Sequence[int]) -> dict[int, str]:
    return {code: f"indice_{code}" for code in subdivisions}


def _mean_index(subdivisions: Sequence[int]) -> Column:
    return expr(
        f"({' + '.join(_get_index_column_names(subdivisions).values())}) / {len(subdivisions)}"
    )
