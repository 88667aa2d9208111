"""Bloom filtering to find rows that may match a batch without shuffling the large table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_WORD = 4
BITS_PER_KEY = 6

# Cap the filter size, in 64-bit words, because it is broadcast.
MAX_WORDS = 1 << 22


def flag_possible_matches(
    rows: DataFrame, batch: DataFrame, key: Column, flag_col: str
) -> DataFrame:
    """Add a flag that is true for every row whose 64-bit hash ``key`` occurs in the batch.

    Uses a blocked Bloom filter that stores all bits of a key in one word. The false positive rate
    is about 0.5% for up to 16 million keys and rises beyond that. There are no false negatives.
    """
    num_words = min(batch.count() // KEYS_PER_WORD + 1, MAX_WORDS)
    bit_exprs = [
        f"shiftleft(1L, INT(filter_key >> {6 * i} & 63))" for i in range(BITS_PER_KEY)
    ]
    mask = F.expr(" | ".join(bit_exprs))
    word_index = F.shiftrightunsigned("filter_key", 6 * BITS_PER_KEY) % num_words
    bloom_filter = (
        batch.select(key.alias("filter_key"))
        .groupBy(word_index.alias("filter_word"))
        .agg(F.bit_or(mask).alias("filter_bits"))
    )
    return (
        rows.withColumn("filter_key", key)
        .join(F.broadcast(bloom_filter), word_index == F.col("filter_word"), "left")
        .withColumn(flag_col, F.col("filter_bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop("filter_key", "filter_word", "filter_bits")
    )


def filter_possible_matches(
    rows: DataFrame, batch: DataFrame, key: Column
) -> DataFrame:
    """Return the rows flagged by ``flag_possible_matches``."""
    return (
        flag_possible_matches(rows, batch, key, "may_match")
        .filter("may_match")
        .drop("may_match")
    )
