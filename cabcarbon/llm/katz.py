"""A trigram language model with Good-Turing discounts and Katz backoff (Katz, 1987).

Every n-gram in the corpus is counted, without pruning. The probability of a seen n-gram is its
discounted count divided by the count of its context. The leftover probability mass goes to unseen
words in proportion to their lower-order probabilities, scaled by a backoff weight so that each
context sums to exactly one. The leftover unigram mass goes to the unknown word.

The model is stored as a directory of tables. ``words`` and ``word_backoffs`` have one row per word.
``counts`` and ``pair_backoffs`` have one row per n-gram shard, and the number of shards grows with
the corpus. A task holds one shard in memory, including all distinct words that follow each of its
two-word contexts.
"""

import json
import math
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.llm.blocks import (
    BLOCK_BYTES,
    offsets,
    iter_rows,
    find_run_starts,
    iter_text_blocks,
)
from cabcarbon.llm.ngram_shards import (
    BOUNDARY_ID,
    Discounts,
    Lexicon,
    good_turing_discounts,
    run_totals,
    word_hashes,
    word_totals,
)
from cabcarbon.llm.parcels import (
    pack_columns,
    argsort_rows,
    stack,
    sum_by_key,
    sum_parts_by_key,
    unpack_columns,
)
from cabcarbon.llm.routing import (
    SHARD_MESSAGE_SCHEMA,
    Batches,
    ShardMessages,
    ShardRouter,
    build_message_batch,
    pack_by_shard,
)
from cabcarbon.session import changed_settings, enable_shuffle_cleanup
from cabcarbon.sources.storage import Storage, join
from cabcarbon.sources.table import Table

SUMMARY_FILE = "summary.json"
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SHARDS_PER_TASK = 4
WORD_COUNT_BYTES = 32 << 20
TRIGRAMS, BIGRAMS = range(2)


@dataclass(frozen=True)
class KatzConfig:
    """Training settings, where ``cutoff`` is the highest count that is discounted.

    The other settings do not affect probabilities. ``lexicon_words`` caps the number of words that
    are broadcast; all other words are looked up with joins.
    """

    cutoff: int = 5
    shard_tokens: int = 1_000_000
    lexicon_words: int = 1 << 20

    def __post_init__(self) -> None:
        if min(self.cutoff, self.shard_tokens) < 1:
            raise ValueError("The cutoff and shard size must be positive")


@dataclass(frozen=True)
class KatzModel:
    """A saved model's directory and summary statistics from training."""

    spark: SparkSession
    folder: str
    tokens: int
    vocabulary: int
    shards: int
    lexicon_count: int
    split_count: int
    frequencies: list[list[int]]

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "KatzModel":
        """Load a fully trained model from ``model_dir``."""
        storage = Storage(spark)
        summary_file = join(model_dir, SUMMARY_FILE)
        storage.require(summary_file, "Language model")
        summary = json.loads(storage.read_text(summary_file))
        # Older summaries include a routing setting that no table depends on.
        summary.pop("fan_out", None)
        return cls(spark, model_dir, **summary)

    def table(self, name: str) -> Table:
        """Return the model table with the given name."""
        return Table(self.spark, join(self.folder, name))

    def discounts(self, order: int) -> Discounts:
        """Return the Good-Turing discounts for n-grams of the given order."""
        return good_turing_discounts(self.frequencies[order - 1])

    def kept_count(self) -> Column:
        """Return an expression for the discounted ``count`` in the ``words`` table."""
        amounts = self.discounts(1).amounts.tolist()
        index = F.least("count", F.lit(len(amounts) - 1)).cast("int")
        return F.col("count") - F.get(F.lit(amounts), index)

    def unknown_probability(self) -> float:
        """Return the probability mass left over by unigram discounting, or 1 for an empty model."""
        *rare_frequencies, _ = self.frequencies[0]
        total_discount = self.discounts(1).amounts @ [
            *rare_frequencies,
            self.vocabulary - sum(rare_frequencies),
        ]
        return total_discount / self.tokens if self.tokens else 1.0

    def share_lexicon(self) -> Broadcast:
        """Broadcast the lexicon's fields. The lexicon size is capped during training."""
        in_lexicon = (F.col("count") >= self.lexicon_count) | (
            F.col("word") == BOUNDARY_ID
        )
        lexicon_table = self.table("words").read().where(in_lexicon).toArrow()
        words, counts = sum_by_key(
            np.append(lexicon_table["word"].to_numpy(), BOUNDARY_ID),
            np.append(lexicon_table["count"].to_numpy(), 0),
        )
        order = np.lexsort([-counts, words != BOUNDARY_ID])
        split_words = 1 + int(np.count_nonzero(counts[1:] >= self.split_count))
        fields = pd.Index(words[order]), counts[order], split_words, self.shards
        return self.spark.sparkContext.broadcast(fields)

    def router(self) -> ShardRouter:
        """Return a router that delivers messages to the model's shards."""
        return ShardRouter(
            max(get_shuffle_partitions(self.spark), self.shards // SHARDS_PER_TASK)
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the Arrow batches that Spark sends to Python to ``BLOCK_BYTES``.

    Shard messages are large enough to fill Spark's default 64 MB batch, and several off-heap copies
    of a batch exist during the transfer.
    """
    return changed_settings(spark, {ARROW_BATCH_BYTES: str(BLOCK_BYTES)})


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches, WORD_COUNT_BYTES):
            hashes = [
                word_hashes(chunk["text"])[1] for chunk in iter_text_blocks([block])
            ]
            tokens = np.concatenate([np.full(block.num_rows, BOUNDARY_ID), *hashes])
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["word", "count"]
            )

    partial_counts = texts.mapInArrow(count_partition, "word long, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _summarise_words(words: DataFrame, config: KatzConfig) -> dict:
    """Compute the model's summary statistics from a word count histogram of about 100 buckets."""
    count = F.col("count")
    log_bucket = F.pow(F.lit(2), F.length(F.bin(count)) - 1).cast("long")
    bucket = (
        F.when(count < 8 * config.cutoff + 8, count)
        .otherwise(log_bucket)
        .alias("level")
    )
    histogram = words.groupBy(bucket).agg(
        F.count("*").alias("words"), F.sum(count).alias("tokens")
    )
    histogram = sorted(histogram.collect(), reverse=True)
    num_tokens = sum(row.tokens for row in histogram)
    bucket_sizes = {row.level: row.words for row in histogram}
    fits_in_lexicon = np.cumsum(list(bucket_sizes.values())) <= config.lexicon_words
    return {
        "tokens": num_tokens,
        "vocabulary": sum(bucket_sizes.values()),
        "shards": max(math.ceil(num_tokens / config.shard_tokens), 1),
        "lexicon_count": min(
            compress(bucket_sizes, fits_in_lexicon), default=num_tokens + 1
        ),
        "split_count": config.shard_tokens // 8,
        "frequencies": [
            [bucket_sizes.get(count, 0) for count in range(config.cutoff + 2)]
        ],
    }


def _count_ngrams(
    texts: DataFrame, model: KatzModel, lexicon_bc: Broadcast, config: KatzConfig
) -> DataFrame:
    """Count trigrams sharded by their trailing bigram, then reshard them by context."""
    router = model.router()

    def count_partition(batches: Batches) -> Batches:
        lexicon = Lexicon(*lexicon_bc.value)
        for block in iter_text_blocks(batches):
            for _, first, middle, last in lexicon.trigrams(block["text"]):
                partial_counts = sum_by_key(
                    middle, last, first, np.ones(len(last), np.int64)
                )
                yield pack_by_shard(
                    lexicon.shard_of(*partial_counts[:2]), partial_counts, TRIGRAMS
                )

    def merge_counts(shard: int, messages: ShardMessages) -> Batches:
        partial_counts = (unpack_columns(message["data"]) for message in messages)
        middle, last, first, counts = sum_parts_by_key(
            partial_counts, 4, 2 * config.shard_tokens
        )
        bigram_counts = run_totals(counts, middle, last)
        starts = find_run_starts(middle, last)
        bigrams = pack_columns(
            [middle[starts], last[starts], bigram_counts[starts]], ordered=2
        )
        yield build_message_batch([shard], BIGRAMS, [bigrams])
        shards = Lexicon(*lexicon_bc.value).shard_of(middle, first)
        yield pack_by_shard(
            shards, [middle, last, first, counts, bigram_counts], TRIGRAMS
        )

    def count_frequencies(counts: np.ndarray) -> np.ndarray:
        return np.bincount(
            counts[counts <= config.cutoff + 1], minlength=config.cutoff + 2
        )

    def build_shard_row(shard: int, messages: ShardMessages) -> Batches:
        parts = {TRIGRAMS: [], BIGRAMS: []}
        for message in messages:
            parts[message["kind"]].append(unpack_columns(message["data"]))
        middle, last, first, counts, bigram_counts = stack(parts.pop(TRIGRAMS), 5)
        bigrams = stack(parts.pop(BIGRAMS), 3)
        order = argsort_rows([middle, first])
        row = {
            "shard": shard,
            "trigrams": pack_columns(
                [column[order] for column in (middle, first, last, counts)], 2
            ),
            "lower_counts": pack_columns([bigram_counts[order]]),
            "bigrams": pack_columns(bigrams, ordered=2),
            "trigram_tokens": counts.sum(),
            "bigram_tokens": bigrams[-1].sum(),
            "frequencies": np.append(
                count_frequencies(bigrams[-1]), count_frequencies(counts)
            ),
        }
        yield pa.RecordBatch.from_pylist([row])

    merged_counts = router.deliver(
        texts.mapInArrow(count_partition, SHARD_MESSAGE_SCHEMA),
        merge_counts,
        SHARD_MESSAGE_SCHEMA,
    )
    # Send every shard an empty message so that shards without n-grams still get a row.
    empty_payload = F.lit(pack_columns(stack([], 3)))
    empty_messages = model.spark.range(model.shards).select(
        "id", F.lit(BIGRAMS), empty_payload
    )
    return router.deliver(
        merged_counts.union(empty_messages),
        build_shard_row,
        "shard long, trigrams binary, lower_counts binary, bigrams binary,"
        " trigram_tokens long, bigram_tokens long, frequencies array<long>",
    )


def _compute_bigram_backoffs(model: KatzModel, lexicon_bc: Broadcast) -> DataFrame:
    """Compute the log10 backoff weight of each two-word context, per shard in trigram order."""
    bigram_discounts = model.discounts(2)
    trigram_discounts = model.discounts(3)

    def compute_weights(batches: Batches) -> Batches:
        for row in iter_rows(batches):
            middle, first, _, counts = unpack_columns(row["trigrams"])
            (bigram_counts,), starts = unpack_columns(
                row["lower_counts"]
            ), find_run_starts(middle, first)
            total_discounts = np.add.reduceat(trigram_discounts.of(counts), starts)
            seen_mass = np.add.reduceat(
                bigram_counts - bigram_discounts.of(bigram_counts), starts
            )
            totals = word_totals(middle, counts, Lexicon(*lexicon_bc.value))[starts]
            weights = (
                total_discounts
                / np.add.reduceat(counts, starts)
                * totals
                / (totals - seen_mass)
            )
            packed = pack_columns([np.log10(weights).view(np.int64)])
            yield pa.record_batch({"shard": [row["shard"]], "backoffs": [packed]})

    counts = model.table("counts").read().select("shard", "trigrams", "lower_counts")
    return counts.mapInArrow(compute_weights, "shard long, backoffs binary")


def _compute_unigram_backoffs(model: KatzModel, lexicon_bc: Broadcast) -> DataFrame:
    """Compute the log10 ``backoff`` weight of each one-word context, keyed by word id."""
    unigram_discounts = model.discounts(1)
    bigram_discounts = model.discounts(2)

    def aggregate_contexts(batches: Batches) -> Batches:
        """Yield bigram sums and the words missing from the lexicon, per context and shard."""
        for row in iter_rows(batches):
            lexicon = Lexicon(*lexicon_bc.value)
            middle, last, counts = unpack_columns(row["bigrams"])
            starts = find_run_starts(middle)
            in_lexicon = lexicon.holds(last)
            unigram_counts = np.where(
                in_lexicon, lexicon.counts.take(last, mode="clip"), 0
            )
            list_offsets = offsets(~in_lexicon)[np.append(starts, len(last))]
            yield pa.record_batch(
                {
                    "context": middle[starts],
                    "total": np.add.reduceat(counts, starts),
                    "freed": np.add.reduceat(bigram_discounts.of(counts), starts),
                    "covered": np.add.reduceat(
                        unigram_counts - unigram_discounts.of(unigram_counts), starts
                    ),
                    "unlisted": pa.ListArray.from_arrays(
                        list_offsets, last[~in_lexicon]
                    ),
                }
            )

    schema = (
        "context long, total long, freed double, covered double, unlisted array<long>"
    )
    partial_sums = (
        model.table("counts")
        .read()
        .select("bigrams")
        .mapInArrow(aggregate_contexts, schema)
    )
    rare_word_counts = (
        partial_sums.select("context", F.explode("unlisted").alias("word"))
        .join(model.table("words").read(), "word")
        .select("context", model.kept_count().alias("covered"))
    )
    weight = (
        F.sum("freed")
        / F.sum("total")
        * model.tokens
        / (model.tokens - F.sum("covered"))
    )
    return (
        partial_sums.unionByName(rare_word_counts, allowMissingColumns=True)
        .groupBy(F.col("context").alias("word"))
        .agg(F.log10(weight).alias("backoff"))
    )


def fit_katz(
    docs: DataFrame, model_dir: str, config: KatzConfig = KatzConfig()
) -> KatzModel:
    """Train a model on the ``text`` column and save it to a directory with no existing model.

    Each text is tokenized into words, with A to Z lowercased, plus one end-of-text token. A null or
    empty text contributes only the end token, long texts are not truncated, and duplicate rows are
    counted each time. Other columns are ignored. Empty input produces a model in which every token
    is unknown and has probability 1.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    storage = Storage(spark)
    summary_file = join(model_dir, SUMMARY_FILE)
    if storage.exists(summary_file):
        raise FileExistsError(f"There already is a model in {model_dir}")
    with enable_shuffle_cleanup(spark):
        words = Table(spark, join(model_dir, "words")).replace(_count_words(texts))
    with enable_shuffle_cleanup(spark), limit_arrow_batch_size(spark):
        summary = _summarise_words(words, config)
        model = KatzModel(spark, model_dir, **summary)
        lexicon_bc = model.share_lexicon()
        counts = model.table("counts").replace(
            _count_ngrams(texts, model, lexicon_bc, config)
        )
        width = config.cutoff + 2
        totals = counts.agg(
            *(F.sum(F.col("frequencies")[i]) for i in range(2 * width))
        ).first()
        ngram_frequencies = [
            [total or 0 for total in totals[i : i + width]] for i in (0, width)
        ]
        summary["frequencies"] = summary["frequencies"] + ngram_frequencies
        model = KatzModel(spark, model_dir, **summary)
        model.table("pair_backoffs").write(_compute_bigram_backoffs(model, lexicon_bc))
        model.table("word_backoffs").write(_compute_unigram_backoffs(model, lexicon_bc))
    lexicon_bc.unpersist()
    storage.write_text(summary_file, json.dumps(summary))
    return model
