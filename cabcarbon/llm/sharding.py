"""A reproducible shuffle into shards, using a Feistel permutation of global row numbers.

A Feistel network permutes the integers below a power of two. Cycle walking (Black and Rogaway,
"Ciphers with Arbitrary Finite Domains", 2002) restricts it to the row count by permuting
out-of-range results again. Shard and slot are derived arithmetically from the permuted number.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.frames import named, add_global_row_number, unique_column_name
from cabcarbon.session import enable_shuffle_cleanup
from cabcarbon.sources.table import LARGE_TABLE_CODEC

FEISTEL_ROUNDS = 8

# Over half of the network's domain is in range, so a walk this long has probability below 2^-128.
MAX_CYCLE_WALK_STEPS = 128


@dataclass(frozen=True)
class Permutation:
    """A seeded bijection on the integers from 0 to ``size`` - 1, as column expressions."""

    size: int
    seed: int = 0

    def forward(self, row_number: Column) -> Column:
        """Map a row number to its permuted position."""
        high_bits, low_bits = self._halves()

        def apply_round(value: Column, key: Column) -> Column:
            low = value.bitwiseAND((1 << low_bits) - 1)
            high = F.shiftright(value, low_bits).bitwiseXOR(
                self._noise(low, key, high_bits)
            )
            return F.shiftleft(low, high_bits).bitwiseOR(high)

        return self._walk(row_number, apply_round, list(range(FEISTEL_ROUNDS)))

    def backward(self, position: Column) -> Column:
        """Map a permuted position back to its row number."""
        high_bits, low_bits = self._halves()

        def invert_round(value: Column, key: Column) -> Column:
            low = F.shiftright(value, high_bits)
            high = value.bitwiseAND((1 << high_bits) - 1)
            high = high.bitwiseXOR(self._noise(low, key, high_bits))
            return F.shiftleft(high, low_bits).bitwiseOR(low)

        return self._walk(position, invert_round, list(reversed(range(FEISTEL_ROUNDS))))

    def _halves(self) -> tuple[int, int]:
        bits = max((self.size - 1).bit_length(), 2)
        return bits - bits // 2, bits // 2

    def _noise(self, half: Column, key: Column, bits: int) -> Column:
        return F.xxhash64(F.lit(self.seed), key, half).bitwiseAND((1 << bits) - 1)

    def _walk(self, start: Column, round_fn: Callable, round_keys: list[int]) -> Column:
        def apply_network(value: Column) -> Column:
            return F.aggregate(F.lit(round_keys), value, round_fn)

        max_steps_error = F.raise_error("A cycle walk did not end")
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(MAX_CYCLE_WALK_STEPS)),
            apply_network(start.cast("long")),
            lambda value, _: F.when(value < self.size, value).otherwise(
                apply_network(value)
            ),
            lambda value: F.when(value < self.size, value).otherwise(max_steps_error),
        )


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within it, replacing columns with those names.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The result depends on
    the rows and the seed, not on partitioning. Rows are numbered by ``doc_id``, nulls first, with
    ties broken by a hash of the whole row. Every row gets a unique position, including duplicates
    and rows with null, empty or very long text. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    index_col = unique_column_name(docs, "row_number")
    row_hash = F.xxhash64(F.to_json(F.struct(*map(named, docs.columns))))
    hashed = docs.withColumn(index_col, row_hash)
    with enable_shuffle_cleanup(docs.sparkSession):
        numbered = add_global_row_number(
            hashed, ["doc_id", index_col], index_col, is_large=True
        )
    position = Permutation(numbered.count(), seed).forward(F.col(index_col))
    shard_cols = {
        "shard": (F.col(index_col) % num_shards).cast("int"),
        "slot": F.expr(f"{index_col} DIV {num_shards}"),
    }
    return (
        numbered.withColumn(index_col, position).withColumns(shard_cols).drop(index_col)
    )


def write_shards(
    df: DataFrame,
    folder: str,
    rows_per_file: int = 100_000,
    codec: str = LARGE_TABLE_CODEC,
) -> None:
    """Write rows with a shard and slot to a new folder, as ``shard=<n>/slot_block=<m>/``.

    Each block is one sorted file of consecutive slots, so large shards are written in parallel.
    ``codec`` defaults to high compression, as the numbered copy, one shuffle and the shards are
    all on disk at once.
    """
    partition_cols = ["shard", "slot_block"]
    blocks = (
        df.withColumn("slot_block", F.expr(f"slot DIV {rows_per_file}"))
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "slot")
    )
    with enable_shuffle_cleanup(df.sparkSession):
        blocks.write.parquet(folder, partitionBy=partition_cols, compression=codec)
