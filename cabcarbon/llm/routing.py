"""Routing of messages from producer tasks to the tasks that process each shard.

Each task packs its rows into one message per shard, and a single shuffle groups them by shard.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcarbon.llm.blocks import iter_rows, find_run_starts
from cabcarbon.llm.parcels import Columns, pack_columns, stack, unpack_columns

SHARD_MESSAGE_SCHEMA = "shard long, kind int, data binary"

MAX_UNPACKED_ROWS = 1 << 18

Batches = Iterator[pa.RecordBatch]
ShardMessages = Iterator[dict]


def build_message_batch(
    shards: Sequence[int], kind: int, payloads: Sequence[bytes]
) -> pa.RecordBatch:
    """Build a record batch of messages of one kind, matching ``SHARD_MESSAGE_SCHEMA``."""
    return pa.record_batch(
        {
            "shard": pa.array(shards, pa.int64()),
            "kind": pa.array([kind] * len(payloads), pa.int32()),
            "data": pa.array(payloads, pa.binary()),
        }
    )


def unpack_messages(messages: Iterable[dict]) -> Iterator[list[np.ndarray]]:
    """Unpack messages of one kind and yield their rows in batches of bounded size."""
    buffer, num_rows = [], 0
    for message in messages:
        buffer.append(unpack_columns(message["data"]))
        num_rows += len(buffer[-1][0])
        if num_rows >= MAX_UNPACKED_ROWS:
            yield stack(buffer, len(buffer[0]))
            buffer, num_rows = [], 0
    if buffer:
        yield stack(buffer, len(buffer[0]))


def pack_by_shard(shards: np.ndarray, columns: Columns, kind: int) -> pa.RecordBatch:
    """Pack one message per shard; rows compress best when sorted by their first two columns."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    starts = find_run_starts(shards[order])
    payloads = [
        pack_columns([column[order[start:stop]] for column in columns], ordered=2)
        for start, stop in pairwise([*starts, len(order)])
    ]
    return build_message_batch(shards[order[starts]], kind, payloads)


@dataclass(frozen=True)
class ShardRouter:
    """Distributes shards across ``tasks`` shuffle partitions."""

    tasks: int

    def deliver(
        self,
        messages: DataFrame,
        handler: Callable[[int, ShardMessages], Batches],
        schema: StructType | str,
        combine: Callable[[Batches], Batches] | None = None,
    ) -> DataFrame:
        """Stream each shard's messages through ``handler``, ordered by kind.

        If there is a ``lane`` column, the handler is called once per shard and lane. With
        ``combine``, each core processes its shards sequentially and streams all results through it.
        """

        def process_shards(batches: Batches) -> Batches:
            for (shard, _), group in groupby(
                iter_rows(batches), itemgetter("shard", "lane")
            ):
                yield from handler(shard, group)

        def process_partition(batches: Batches) -> Batches:
            return (
                combine(process_shards(batches)) if combine else process_shards(batches)
            )

        if "lane" not in messages.columns:
            messages = messages.withColumn("lane", F.lit(0))
        partitioned = messages.repartition(self.tasks, "shard", "lane")
        ordered = partitioned.sortWithinPartitions("shard", "lane", "kind")
        if combine:
            ordered = ordered.coalesce(
                messages.sparkSession.sparkContext.defaultParallelism
            )
        return ordered.mapInArrow(process_partition, schema)
