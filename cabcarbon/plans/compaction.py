"""Compact a raw table's many small files into fewer files sorted by pickup time.

Each compacted file belongs to one group (fleet and pickup year), and its key is prefixed with the
group name. All other keys in the table identify deliveries that have not been compacted yet.
"""

import logging
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.errors import VerificationError
from cabcarbon.functions.clock import HOUR, slot
from cabcarbon.functions.filenames import file_key
from cabcarbon.functions.hashing import trip_fingerprint
from cabcarbon.operators.joins import broadcast_if_small
from cabcarbon.sources.scratch import checkpoint
from cabcarbon.sources.versions import VersionedTable

logger = logging.getLogger(__name__)

COMPACTED_PREFIX = "arranged"
UNDATED = "undated"

# Rows with a null pickup time cannot be ranked by hour, so they use this many hash buckets instead.
UNDATED_BUCKETS = 1024


class CompactionStats(NamedTuple):
    """A table's data file count and size in bytes, before and after compaction."""

    files_before: int
    bytes_before: int
    files_after: int
    bytes_after: int


def deliver(raw: DataFrame, table: VersionedTable) -> None:
    """Append raw rows unchanged, writing separate data files per fleet and monthly source file."""
    key = F.concat_ws(".", F.lit(uuid.uuid4().hex), "fleet", file_key())
    table.publish(table.stage_by(raw.hint("rebalance", "fleet", "source_file"), key))


def _compaction_group() -> Column:
    year = F.coalesce(F.year("pickup_datetime").cast("string"), F.lit(UNDATED))
    return F.concat_ws(".", F.lit(COMPACTED_PREFIX), "fleet", year)


def _parse_compaction_group(key: str) -> str | None:
    return key.rpartition(".")[0] if key.startswith(f"{COMPACTED_PREFIX}.") else None


def read_year(table: VersionedTable, fleet: str, year: int | None) -> DataFrame:
    """Read one fleet and pickup year, scanning only its compacted files and uncompacted data."""
    group = f"{COMPACTED_PREFIX}.{fleet}.{UNDATED if year is None else year}"
    keys = [
        key
        for key in table.current().parts
        if _parse_compaction_group(key) in (group, None)
    ]
    return table.read(keys).filter(_compaction_group() == group)


def _with_file_keys(df: DataFrame, rows_per_file: int) -> DataFrame:
    """Add a ``file`` key that splits each group by pickup time into the fewest evenly sized files.

    A row's rank is the row count of all earlier hours plus its rank within its own hour, which
    avoids sorting a whole group in a single task.
    """
    bucket = F.pmod(
        F.xxhash64(trip_fingerprint(), "source_file"), F.lit(UNDATED_BUCKETS)
    )
    columns = df.columns
    hour = F.coalesce(slot("pickup_datetime", HOUR), bucket)
    df = df.withColumns({"group": _compaction_group(), "hour": hour})
    group_window = Window.partitionBy("group")
    hour_offsets = checkpoint(
        df.groupBy("group", "hour")
        .count()
        .select(
            "group",
            "hour",
            (F.sum("count").over(group_window.orderBy("hour")) - F.col("count")).alias(
                "earlier"
            ),
            F.sum("count").over(group_window).alias("total"),
        )
    )
    hour_window = Window.partitionBy("group", "hour").orderBy(
        "pickup_datetime", *columns
    )
    rank = F.col("earlier") + F.row_number().over(hour_window) - 1
    target_rows = F.ceil(F.col("total") / F.ceil(F.col("total") / rows_per_file))
    return (
        df.join(broadcast_if_small(hour_offsets), ["group", "hour"])
        .withColumn("file", F.concat_ws(".", "group", F.floor(rank / target_rows)))
        .select(*columns, "file")
    )


def _compute_checksum(df: DataFrame) -> tuple:
    """Return the row count and sum of row hashes, independent of row order and partitioning."""
    row_hash = F.xxhash64(trip_fingerprint(), *df.columns).cast("decimal(38)")
    return tuple(df.agg(F.count("*"), F.sum(row_hash)).first())


def compact(table: VersionedTable, rows_per_file: int = 1_000_000) -> CompactionStats:
    """Compact new deliveries together with the groups they affect, leaving other groups untouched.

    The new files are published atomically, and only if their checksum matches the old files.
    The old files are left for ``clean_up`` so that active readers can finish.
    """
    old_parts = table.current().parts
    pending_keys = [key for key in old_parts if not _parse_compaction_group(key)]
    if pending_keys:
        groups = table.read(pending_keys).select(_compaction_group()).distinct()
        affected = {group for (group,) in groups.collect()}
        keys = pending_keys + [
            key for key in old_parts if _parse_compaction_group(key) in affected
        ]
        df = table.read(keys)
        partitioned_df = _with_file_keys(df, rows_per_file).repartition("file")
        sorted_df = partitioned_df.sortWithinPartitions("file", "pickup_datetime")
        staged = table.stage_by(sorted_df, F.col("file"))
        if _compute_checksum(table.read_parts(staged)) != _compute_checksum(df):
            raise VerificationError(
                f"The arranged files of {table.path} hold other rows"
            )
        table.publish(staged, replacing=keys)
    stats = CompactionStats(*table.size(old_parts), *table.size(table.current().parts))
    logger.info("Compacted %s: %s", table.path, stats)
    return stats
