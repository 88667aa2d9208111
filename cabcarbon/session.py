"""SparkSession builders for the CLI and for local mode.

The library works with any session, and these settings do not affect results. Joins on skewed
zone keys rely on adaptive query execution (AQE), so keep the AQE settings on a cluster.
"""

import os
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each load task writes to only one or two partitions, so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_MODE_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
        " -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
    ),
    # Most queries start with the same stages, so let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # On local disk, opening a file or listing a directory is cheaper than launching a task.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}


def create_cluster_session() -> SparkSession:
    """Create a session that takes its master and resources from ``spark-submit``."""
    return (
        SparkSession.builder.appName("cabcarbon")
        .config(map=COMMON_SETTINGS)
        .getOrCreate()
    )


def create_local_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session with one shuffle partition per core."""
    cores = cores or os.cpu_count() or 1
    shuffle_settings = {"spark.sql.shuffle.partitions": str(cores)}
    return (
        SparkSession.builder.appName("cabcarbon")
        .master(f"local[{cores}]")
        .config(
            map={
                **COMMON_SETTINGS,
                **LOCAL_MODE_SETTINGS,
                **shuffle_settings,
                **(settings or {}),
            }
        )
        .getOrCreate()
    )


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them even if the block raises."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a query's shuffle files once its result is written."""
    return changed_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"})
