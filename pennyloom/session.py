"""Spark session configuration required by the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let adaptive query execution resize the partitions of cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Large rule sets generate methods above the JVM's JIT size limit. This makes Spark split the code instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Allow duplicate JSON keys and keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Use the standard Parquet timestamp type, which other tools can read and which supports statistics.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

LOCAL_SETTINGS = {
    # In local mode, listing a few years of monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}

CLUSTER_SETTINGS = {
    # Streaming deduplication keeps every id in state, which does not fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Static settings, which can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A build or micro-batch generates more classes than the default cache size of 100, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's default settings to a session without overriding explicitly set values."""
    settings = SETTINGS | (LOCAL_SETTINGS if is_local(spark) else CLUSTER_SETTINGS)
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the value from ``spark-submit``."""
    builder = SparkSession.builder.appName("pennyloom").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
