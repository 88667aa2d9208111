"""Input split sizing and write distribution for large tables."""

import re
import uuid
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcarbon.session import changed_settings

# A trip takes 20 bytes in Parquet but 250 in a sort or hash table, so Spark's default 128 MB split
# would need 1.6 GB. The file open cost is lowered too, so that small files still share a task.
SPLIT_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.files.openCostInBytes": 1 << 20,
}

# Maximum open output files per task: twice the number of input files that fit in one split.
MAX_CONCURRENT_WRITERS = 32
CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# A task that hits the writer limit sorts its remaining rows. Sorting this many trips takes 250 MB.
MAX_SORTED_ROWS = 1_000_000

# Below this average row count per file, small files cost readers more than a shuffle would.
MIN_PART_ROWS = 20_000


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


def read_in_small_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call ``read_fn`` with a capped split size, so that task size does not grow with the table.

    Split size can only be set per session, so the files are read in a copy of the caller's session
    and shared through a global temp view. The caller's config is unchanged. Row groups are never split.
    """
    read_session = spark.newSession()
    settings = spark.conf.getAll
    for key, limit in SPLIT_LIMITS.items():
        settings[key] = str(min(limit, _parse_byte_size(spark.conf.get(key))))
    for key, value in settings.items() - read_session.conf.getAll.items():
        read_session.conf.set(key, value)
    view_name = f"cabcarbon_{uuid.uuid4().hex}"
    read_fn(read_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).select("*")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def enable_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output writers so that partitioned writes skip the sort.

    Spark otherwise sorts each task's rows by partition key first, and one row group can hold a whole
    month. A task with more keys than the writer limit still falls back to sorting its remaining rows.
    """
    max_writers = max(
        MAX_CONCURRENT_WRITERS, int(spark.conf.get(CONCURRENT_WRITERS_SETTING))
    )
    return changed_settings(spark, {CONCURRENT_WRITERS_SETTING: str(max_writers)})


def repartition_if_fragmented(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Rebalance ``df`` for a partitioned write, but only if its rows are fragmented across tasks.

    Each task writes one file per partition key. The shuffle is added if that would produce many small
    files, or if a large task, such as one reading a large row group, would hit the writer limit and
    sort. The check evaluates the partition columns of ``df``, so it should be cheap to read.
    """
    counts_df = df.groupBy(
        F.spark_partition_id().alias("task"), F.struct(*partition_cols).alias("key")
    ).count()
    task_window = Window.partitionBy("task")
    sort_rows = F.when(
        F.count("*").over(task_window) >= MAX_CONCURRENT_WRITERS,
        F.sum("count").over(task_window),
    )
    counts_df = counts_df.withColumn("to_sort", sort_rows.otherwise(0))
    num_files, num_tasks, num_keys, num_rows, max_sort_rows = counts_df.agg(
        F.count("*"),
        F.count_distinct("task"),
        F.count_distinct("key"),
        F.sum("count"),
        F.max("to_sort"),
    ).first()
    has_few_files = (
        num_files <= 2 * (num_tasks + num_keys) or num_files * MIN_PART_ROWS <= num_rows
    )
    is_clustered = has_few_files and (max_sort_rows or 0) <= MAX_SORTED_ROWS
    return df if is_clustered else df.hint("rebalance", *partition_cols)
