"""Score texts with a saved Katz model by applying the backoff recursion to every token.

Each step of the recursion is a shuffle. A token's trigram is looked up in the shard for its
context. If the trigram is unseen, the context's backoff weight is applied and the lookup falls back
to the bigram's shard, then to the ``words`` table. Each step returns per-document sums, so the
texts themselves are never shuffled.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cabcarbon.llm.blocks import find_run_starts, iter_text_blocks
from cabcarbon.llm.katz import KatzModel, limit_arrow_batch_size, get_shuffle_partitions
from cabcarbon.llm.ngram_shards import Lexicon, NgramLookup, run_totals, word_totals
from cabcarbon.llm.parcels import argsort_rows, unpack_columns
from cabcarbon.llm.routing import (
    SHARD_MESSAGE_SCHEMA,
    Batches,
    ShardMessages,
    ShardRouter,
    pack_by_shard,
    unpack_messages,
)
from cabcarbon.session import enable_shuffle_cleanup
from cabcarbon.sources.scratch import materialize

# Message kind for queries. It sorts after the model's kinds, so a task loads its shard first.
QUESTIONS = 10
NO_ID = -(2**63)

# A task flushes its partial sums once they cover more than this many documents.
HELD_DOCUMENTS = 1 << 20

SUMS = ("n_tokens", "n_known", "log_counts", "score")
ANSWERS = pa.schema(
    {
        "doc_id": pa.int64(),
        **dict.fromkeys(SUMS, pa.float64()),
        "word": pa.int64(),
        "is_context": pa.bool_(),
        "shard": pa.int64(),
        "data": pa.binary(),
    }
)


def _build_result_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a batch of per-document sums or unresolved queries, with nulls for missing columns."""
    num_rows = len(next(iter(columns.values())))
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type)) for field in ANSWERS
    ]
    return pa.record_batch(arrays, schema=ANSWERS)


def _sum_by_document(doc_ids: np.ndarray, **terms: np.ndarray) -> pa.RecordBatch:
    codes, unique_ids = pd.factorize(doc_ids)
    return _build_result_batch(
        doc_id=unique_ids,
        **{name: np.bincount(codes, term) for name, term in terms.items()}
    )


def _merge_partial_sums(answers: Batches, sums: Sequence[str]) -> Batches:
    """Merge per-document sums across a task's shards, passing unresolved queries through."""

    def merge_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        return _sum_by_document(
            table["doc_id"].to_numpy(),
            **{name: table[name].to_numpy() for name in sums}
        )

    buffer, pending_rows = [], 0
    for batch in answers:
        if batch["score"].null_count:
            yield batch
        elif batch.num_rows:
            buffer.append(batch)
            pending_rows += batch.num_rows
            if pending_rows >= buffer[0].num_rows:
                buffer, pending_rows = [merge_batches(buffer)], 0
                if buffer[0].num_rows > HELD_DOCUMENTS:
                    yield buffer.pop()
    if buffer:
        yield merge_batches(buffer)


def _run_shard_lookups(
    messages: DataFrame,
    router: ShardRouter,
    handler: Callable,
    query_columns: Sequence[str],
    sums: Sequence[str],
) -> DataFrame:
    """Run ``handler`` on each shard and total the ``sums`` columns per document.

    Unresolved queries are deduplicated by document and ``query_columns``, and counted in ``copies``.
    """
    combiner = partial(_merge_partial_sums, sums=sums)
    results = router.deliver(messages, handler, from_arrow_schema(ANSWERS), combiner)
    aggregations = [
        *(F.sum(name).alias(name) for name in sums),
        F.count("*").alias("copies"),
    ]
    return materialize(
        results.groupBy("doc_id", *query_columns).agg(*aggregations), "answers"
    )


def _union_model_shards(
    queries: DataFrame, model: KatzModel, tokens: str, *shard_tables: DataFrame
) -> DataFrame:
    """Union the model's shard messages with the queries, adding a ``lane`` salt to handle skew.

    A hot shard, with several tasks' share of the training tokens, receives proportionally more
    queries. It is replicated that many times, and its queries are hashed across the replicas. There
    are fewer hot shards than tasks. All shards get extra replicas if the model is too small to use
    the session's parallelism.
    """
    num_partitions = get_shuffle_partitions(model.spark)
    relative_load = (
        F.col(tokens) * min(num_partitions, model.shards) / max(model.tokens, 1)
    )
    replica_counts = (
        model.table("counts")
        .read()
        .select("shard", F.floor(relative_load).alias("lanes"))
    )
    num_replicas = F.coalesce("lanes", F.lit(1)) * max(
        num_partitions // (8 * model.shards), 1
    )

    def with_replica_counts(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(replica_counts.where("lanes > 1")), "shard", "left")

    replicas = (
        with_replica_counts(table.toDF("shard", "data")).select(
            "shard",
            F.explode(F.sequence(F.lit(0), num_replicas - 1)),
            F.lit(kind),
            "data",
        )
        for kind, table in enumerate(shard_tables)
    )
    salted_queries = with_replica_counts(queries).select(
        "shard", F.pmod(F.xxhash64("data"), num_replicas), F.lit(QUESTIONS), "data"
    )
    return reduce(DataFrame.union, replicas, salted_queries).toDF(
        "shard", "lane", "kind", "data"
    )


def _score_trigrams(
    texts: DataFrame,
    model: KatzModel,
    lexicon_bc: Broadcast,
    pass_index: int,
    passes: int,
) -> DataFrame:
    """Score one pass's shards, returning per-document sums and queries for tokens that back off."""
    discounts = model.discounts(3)
    router = model.router()

    def build_queries(batches: Batches) -> Batches:
        lexicon = Lexicon(*lexicon_bc.value)
        for block in iter_text_blocks(batches):
            for rows, first, middle, last in lexicon.trigrams(block["text"]):
                shards = lexicon.shard_of(middle, first)
                indices = np.flatnonzero(shards % passes == pass_index)
                indices = indices[argsort_rows([middle[indices], first[indices]])]
                doc_ids = block["doc_id"].to_numpy()[rows[indices]]
                queries = [middle[indices], first[indices], last[indices], doc_ids]
                yield pack_by_shard(shards[indices], queries, QUESTIONS)

    def load_shard(
        messages: ShardMessages, lexicon: Lexicon
    ) -> tuple[NgramLookup, NgramLookup, NgramLookup]:
        middle, first, last, counts = unpack_columns(next(messages)["data"])
        (backoffs,) = unpack_columns(next(messages)["data"])
        word_starts = find_run_starts(middle)
        context_starts = find_run_starts(middle, first)
        scores = np.log10(
            (counts - discounts.of(counts)) / run_totals(counts, middle, first)
        )
        return (
            NgramLookup(
                [middle[word_starts]],
                word_totals(middle, counts, lexicon)[word_starts],
                0,
            ),
            NgramLookup(
                [middle[context_starts], first[context_starts]],
                backoffs.view(np.float64),
                0.0,
            ),
            NgramLookup([middle, first, last], scores, np.nan),
        )

    def score_queries(_: int, messages: ShardMessages) -> Batches:
        lexicon = Lexicon(*lexicon_bc.value)
        word_counts, backoffs, trigrams = load_shard(messages, lexicon)
        for middle, first, last, doc_ids in unpack_messages(messages):
            scores = trigrams(middle, first, last)
            unseen = np.isnan(scores)
            scores[unseen] = backoffs(middle[unseen], first[unseen])
            # Each token is the middle of exactly one trigram, counting the start token for the end.
            lexicon_counts = lexicon.counts.take(middle, mode="clip")
            counts = np.where(
                lexicon.holds(middle), lexicon_counts, word_counts(middle)
            )
            yield _sum_by_document(
                doc_ids,
                n_tokens=np.ones(len(counts)),
                n_known=counts > 0,
                log_counts=np.log10(counts + 1),
                score=scores,
            )
            bigrams = middle[unseen], last[unseen]
            bigram_queries = pack_by_shard(
                lexicon.shard_of(*bigrams), [*bigrams, doc_ids[unseen]], QUESTIONS
            )
            yield _build_result_batch(
                shard=bigram_queries["shard"], data=bigram_queries["data"]
            )

    shard_tables = (
        model.table(table)
        .read()
        .where(F.col("shard") % passes == pass_index)
        .select("shard", column)
        for table, column in (("counts", "trigrams"), ("pair_backoffs", "backoffs"))
    )
    messages = _union_model_shards(
        texts.mapInArrow(build_queries, SHARD_MESSAGE_SCHEMA),
        model,
        "trigram_tokens",
        *shard_tables
    )
    return _run_shard_lookups(messages, router, score_queries, ["shard", "data"], SUMS)


def _score_bigrams(
    queries: DataFrame, model: KatzModel, lexicon_bc: Broadcast
) -> DataFrame:
    """Return each document's ``score`` contributions from tokens whose trigram was unseen."""
    unigram_discounts = model.discounts(1)
    bigram_discounts = model.discounts(2)
    num_tokens = max(model.tokens, 1)
    unknown_prob = model.unknown_probability()
    router = model.router()
    backoffs = model.table("word_backoffs").read()
    counts = Lexicon(*lexicon_bc.value).counts
    lexicon_backoffs = backoffs.where(F.col("word") < len(counts)).toArrow()
    word_scores = {
        True: np.bincount(
            lexicon_backoffs["word"].to_numpy(),
            lexicon_backoffs["backoff"].to_numpy(),
            len(counts),
        ),
        False: np.log10(
            np.where(
                counts,
                (counts - unigram_discounts.of(counts)) / num_tokens,
                unknown_prob,
            )
        ),
    }
    word_scores_bc = model.spark.sparkContext.broadcast(word_scores)

    def score_queries(_: int, messages: ShardMessages) -> Batches:
        lexicon = Lexicon(*lexicon_bc.value)
        middle, last, bigram_counts = unpack_columns(next(messages)["data"])
        probs = (bigram_counts - bigram_discounts.of(bigram_counts)) / word_totals(
            middle, bigram_counts, lexicon
        )
        bigrams = NgramLookup([middle, last], np.log10(probs), np.nan)
        for middle, last, doc_ids in unpack_messages(messages):
            scores = bigrams(middle, last)
            unseen = np.isnan(scores)
            scores[unseen] = 0.0
            for is_context, words in ((True, middle), (False, last)):
                use_lexicon = unseen & lexicon.holds(words)
                needs_join = unseen & ~lexicon.holds(words)
                scores[use_lexicon] += word_scores_bc.value[is_context][
                    words[use_lexicon]
                ]
                context_flags = np.full(needs_join.sum(), is_context)
                yield _build_result_batch(
                    doc_id=doc_ids[needs_join],
                    word=words[needs_join],
                    is_context=context_flags,
                )
            yield _sum_by_document(doc_ids, score=scores)

    shards = model.table("counts").read().select("shard", "bigrams")
    exploded_queries = queries.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    messages = _union_model_shards(exploded_queries, model, "bigram_tokens", shards)
    results = _run_shard_lookups(
        messages, router, score_queries, ["word", "is_context"], ["score"]
    )
    words = model.table("words").read()
    unigrams = words.select(
        "word", F.lit(False), F.log10(model.kept_count() / num_tokens)
    )
    terms = unigrams.union(backoffs.select("word", F.lit(True), "backoff"))
    term = F.coalesce(
        "term", F.when(F.col("is_context"), 0.0).otherwise(math.log10(unknown_prob))
    )
    return (
        results.where("word IS NOT NULL")
        .join(terms.toDF("word", "is_context", "term"), ["word", "is_context"], "left")
        .select("doc_id", (term * F.col("copies")).alias("score"))
        .union(results.where("word IS NULL").select("doc_id", "score"))
    )


def score_katz(docs: DataFrame, model: KatzModel, passes: int = 2) -> DataFrame:
    """Compute each document's log10 probability under the model and an add-one unigram baseline.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and
    ``score``. Shard lookups are split across ``passes`` passes. Each pass rereads the texts, but
    more passes keep less shuffle data on disk at once. The number of passes does not affect scores.

    A null or empty text is scored as just its end token, and long texts are not truncated. Rows
    with the same id, including null, are summed into one result. Other columns are ignored, and
    empty input produces an empty result.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    texts = docs.select(doc_id, "text")
    lexicon_bc = model.share_lexicon()
    with enable_shuffle_cleanup(model.spark), limit_arrow_batch_size(model.spark):
        pass_results = [
            _score_trigrams(texts, model, lexicon_bc, i, passes) for i in range(passes)
        ]
        trigram_results = reduce(DataFrame.union, pass_results)
        backoff_scores = _score_bigrams(
            trigram_results.where("shard IS NOT NULL"), model, lexicon_bc
        )
    log_smoothed_total = math.log10(model.tokens + model.vocabulary + 1)
    return (
        trigram_results.where("shard IS NULL")
        .unionByName(backoff_scores, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(*(F.sum(name).alias(name) for name in SUMS))
        .select(
            F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"),
            F.col("n_tokens").cast("long"),
            F.col("n_known").cast("long"),
            (F.col("log_counts") - F.col("n_tokens") * log_smoothed_total).alias(
                "base_score"
            ),
            "score",
        )
    )
