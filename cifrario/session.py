"""SparkSession builder and default configuration for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# None of these settings affects results, so the jobs also run in an externally created session.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listing a few years of monthly partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Sketches are grouped by province or sector and year: a few thousand groups at most.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Streaming queries keep state for every key, which is too much to hold on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark's default suits small rows. An Arrow batch of text is copied several times off-heap,
    # and both the executor and its Python workers retain the memory used by their largest batch.
    _ARROW_BATCH_BYTES_KEY: str(4 << 20),
    # The JVM's case mappings cover Spanish and avoid loading the ICU tables on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording a Python call site per column operation triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` when running under `spark-submit`."""
    builder = SparkSession.builder.appName("cifrario").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Apply the Arrow batch size for text to an externally created session, unless already set."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(
            _ARROW_BATCH_BYTES_KEY, DEFAULT_SPARK_CONF[_ARROW_BATCH_BYTES_KEY]
        )
