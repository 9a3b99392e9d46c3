"""Change detection: emit a notice when a download differs from its origin's previous download.

The latest download per origin is kept in a separate table, so in-order batches are compared against
that table only. The full history is read only for origins with an out-of-order download.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2
from pyspark.sql.streaming import StreamingQuery

from cifrario.operators.keyed import join_summary, latest_per_key
from cifrario.operators.ordering import last_before, with_prefix_aggregates
from cifrario.operators.ranges import balanced_range_id
from cifrario.operators.reshape import stack
from cifrario.sinks.store import Store, Table
from cifrario.streaming import arrivals

NOTICES = Table(
    "novedades",
    "descarga_id bigint, id_origen bigint, fuente string, anterior_id bigint, es_novedad boolean,"
    " huella string",
    key=("descarga_id",),
)
LATEST_DOWNLOADS = Table(
    "novedades_ultimas",
    "descarga_id bigint, id_origen bigint, fuente string, huella string",
    key=("id_origen",),
)
_ORIGIN_WINDOW_KEYS = ["id_origen"], ["descarga_id"]


def start_news_stream(
    downloads: DataFrame, store: Store, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Detect changes in each batch. Only the content's SHA-256 digest is stored or shuffled."""
    digests = downloads.filter("contenido <> ''").select(
        "descarga_id", "id_origen", "fuente", sha2("contenido", 256).alias("huella")
    )
    return [
        arrivals.start(
            digests,
            store,
            NOTICES.name,
            partial(_process_batch, store),
            trigger_interval,
        )
    ]


def read_news(store: Store) -> DataFrame:
    """Return the downloads with new or changed content, each with the previous download's id."""
    return store.read(NOTICES).filter("es_novedad").drop("es_novedad", "huella")


def find_adjacent_downloads(store: Store, digests: DataFrame) -> DataFrame:
    """Return the stored downloads that may directly precede or follow those in the batch."""
    first_ids = digests.groupBy("id_origen").agg(F.min("descarga_id").alias("_first"))
    latest = store.read(LATEST_DOWNLOADS).join(first_ids, "id_origen")
    out_of_order = latest.filter("_first <= descarga_id").select("id_origen", "_first")
    if not store.has(LATEST_DOWNLOADS) or out_of_order.isEmpty():
        return latest.withColumn("anterior_id", lit(None).cast("bigint"))
    history = join_summary(store.read(NOTICES), out_of_order, ["id_origen"])
    predecessors = latest_per_key(
        history.filter("descarga_id < _first"), *_ORIGIN_WINDOW_KEYS
    )
    successors = history.filter("descarga_id >= _first")
    return stack([latest.filter("_first > descarga_id"), predecessors, successors])


def detect_content_changes(digests: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute `es_novedad` for new downloads and those given a new predecessor by late data."""
    existing = stored.selectExpr(
        *digests.columns, "_first", "anterior_id AS _judged_against"
    )
    combined = stack([digests, existing])
    downloads = combined.groupBy(*digests.columns).agg(
        *[F.max(name).alias(name) for name in ("_first", "_judged_against")]
    )
    lag_columns = {
        "anterior_id": last_before("descarga_id"),
        "_digest_before": last_before("huella"),
    }
    return (
        with_prefix_aggregates(
            downloads,
            *_ORIGIN_WINDOW_KEYS,
            balanced_range_id(combined, "descarga_id"),
            **lag_columns,
        )
        .filter(
            "_first IS NULL OR (descarga_id >= _first AND NOT _judged_against <=> anterior_id)"
        )
        .withColumn("es_novedad", ~col("huella").eqNullSafe(col("_digest_before")))
    )


def _process_batch(store: Store, digests: DataFrame, _: int) -> None:
    """Write notices before the latest downloads, so a replayed batch produces the same notices."""
    if store.has(NOTICES) and not store.has(LATEST_DOWNLOADS):
        store.replace(
            LATEST_DOWNLOADS, latest_per_key(store.read(NOTICES), *_ORIGIN_WINDOW_KEYS)
        )
    # Persist both DataFrames: they are reused, and contents should be read and hashed only once.
    stored = find_adjacent_downloads(store, digests.persist()).persist()
    try:
        arrivals.add_batch(store, NOTICES, detect_content_changes(digests, stored))
        combined = stack([digests, stored.select(*digests.columns)])
        arrivals.add_batch(
            store, LATEST_DOWNLOADS, latest_per_key(combined, *_ORIGIN_WINDOW_KEYS)
        )
    finally:
        stored.unpersist()
        digests.unpersist()
