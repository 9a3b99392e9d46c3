"""Streaming aggregation of fuel sales into monthly totals per province and product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnotnull, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from cifrario.plans.fuel.sales import add_province_codes, has_plausible_month
from cifrario.sinks.store import Store, Table
from cifrario.sources.schemas import SCHEMAS
from cifrario.streaming import arrivals

UNKNOWN_PRODUCT = "S/D"

MONTHLY_TOTALS = Table(
    "combustible_mensual",
    "id_provincia int, producto string, fecha date, lineas bigint, cantidad double",
    key=("id_provincia", "producto", "fecha"),
)
REJECTED_LINES = Table(
    "informes/combustible_sin_contar", SCHEMAS["ventas_combustible"], key=("fila",)
)


def compute_monthly_totals(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate line count and quantity by known province, product and month (batch or stream)."""
    product = coalesce("producto", lit(UNKNOWN_PRODUCT)).alias("producto")
    return (
        add_province_codes(sales, catalog)
        .filter(_is_valid_line())
        .groupBy("id_provincia", product, "fecha")
        .agg(
            count("*").alias("lineas"), zeroifnull(F.sum("cantidad")).alias("cantidad")
        )
    )


def start_fuel_totals_stream(
    sales: DataFrame,
    catalog: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Upsert the totals that each batch changes, and write invalid lines to `REJECTED_LINES`."""

    def start_upsert_stream(stream: DataFrame, table: Table) -> StreamingQuery:
        def upsert(batch: DataFrame, _: int) -> None:
            arrivals.add_batch(store, table, batch)

        return arrivals.start(stream, store, table.name, upsert, trigger_interval)

    rejected = add_province_codes(sales, catalog).filter(
        ~coalesce(_is_valid_line(), lit(False))
    )
    return [
        start_upsert_stream(compute_monthly_totals(sales, catalog), MONTHLY_TOTALS),
        start_upsert_stream(rejected, REJECTED_LINES),
    ]


def _is_valid_line() -> Column:
    return has_plausible_month() & isnotnull("id_provincia")
