"""Spark session configuration tuned for these jobs, which also run with Spark's defaults."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# By default, Spark launches one listing task per file in a streaming micro-batch.
FILE_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"
}

SETTINGS = {
    **FILE_LISTING_SETTINGS,
    # Speeches can be heavily skewed toward one speaker, party or day.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Hash join speeches to scores, avoiding a sort, when all shuffle partitions fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A load or a micro-batch needs more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Let a load write speeches and rejected rows concurrently, avoiding a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition settings are left to `spark-submit`."""
    merged_settings = {**SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("podium").config(map=merged_settings).getOrCreate()
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override the session's SQL settings and restore the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
