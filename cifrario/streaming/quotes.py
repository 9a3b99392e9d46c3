"""Streaming aggregation of exchange rate readings into daily open, high, low and close (OHLC)."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, min_by, struct, to_date
from pyspark.sql.streaming import StreamingQuery

from cifrario.plans.exchange.quotes import (
    MARKET_KEY,
    MARKET_DAY_KEY,
    READING_ORDER,
    filter_priced_readings,
)
from cifrario.sinks.store import Store, Table
from cifrario.streaming import arrivals

DAILY_RANGES = Table(
    "cotizaciones_diarias",
    "id_area bigint, indicador string, fecha date, apertura double, cierre double, minimo double,"
    " maximo double, cantidad bigint",
    key=tuple(MARKET_DAY_KEY),
)


def compute_daily_ranges(readings: DataFrame) -> DataFrame:
    """Compute daily OHLC buy prices per area and market from batch or streaming readings.

    Redelivered readings are deduplicated by id. On a stream, the seen ids and daily aggregates are
    kept in Spark's state store.
    """
    sort_key = struct(*READING_ORDER)
    return (
        _deduplicate_within_batches(filter_priced_readings(readings, "compra"))
        .dropDuplicates(["lectura_id"])
        .groupBy(*MARKET_KEY, to_date("leido").alias("fecha"))
        .agg(
            min_by("precio", sort_key).alias("apertura"),
            max_by("precio", sort_key).alias("cierre"),
            F.min("precio").alias("minimo"),
            F.max("precio").alias("maximo"),
            count("*").alias("cantidad"),
        )
    )


def start_daily_ranges_stream(
    readings: DataFrame, store: Store, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert the daily aggregates affected by each batch of `readings`."""

    def upsert(batch: DataFrame, _: int) -> None:
        arrivals.add_batch(store, DAILY_RANGES, batch)

    return [
        arrivals.start(
            compute_daily_ranges(readings),
            store,
            DAILY_RANGES.name,
            upsert,
            trigger_interval,
        )
    ]


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming `dropDuplicates` has no map-side aggregation, so all duplicates of a frequently
    redelivered reading would be shuffled to a single task, causing skew.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
