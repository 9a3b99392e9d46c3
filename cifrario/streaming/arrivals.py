"""Helpers to read file streams and write their micro-batches to the store."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cifrario.sinks.store import MAX_LOADS, Store, Table
from cifrario.sources.schemas import SCHEMAS


def read_parquet_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in `folder` with the declared schema of `table`."""
    # Raise maxFileAge: by default, Spark skips files whose timestamp is more than a week old.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(folder)


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each batch's new or updated rows and its id to `apply_batch`.

    The query stops after processing all available data, unless `every` sets a trigger interval
    (e.g. '5 minutes'). It resumes from the checkpoint saved under `name`.
    """
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/progreso/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(apply_batch)
        .start()
    )


def add_batch(store: Store, table: Table, rows: DataFrame) -> None:
    """Write a batch to `table`, then compact it to limit its load count, including empty loads."""
    store.add(table, rows)
    store.compact(table, MAX_LOADS)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all `queries` to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
