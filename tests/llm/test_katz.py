"""Tests for Katz backoff scores against a recursive reference model normalized by brute force."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest

from cabcarbon.llm import katz_scoring, queries
from cabcarbon.llm.katz import KatzConfig, KatzModel, fit_katz
from cabcarbon.llm.katz_scoring import score_katz
from cabcarbon.llm.ngram_shards import good_turing_discounts
from cabcarbon.llm.routing import ShardRouter
from cabcarbon.sources.scratch import materialize
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    generate_random_text,
    table,
    tokens_of,
    with_conflicting_columns,
)
from tests.plans import get_explain_output, session_settings

START, END, UNKNOWN = " start", " end", " unknown"


def trigrams(text):
    tokens = [START, START, *tokens_of(text), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceKatzModel:
    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for first, middle, last in (
            ngram for text in texts for ngram in trigrams(text)
        ):
            for context in ((), (middle,), (first, middle)):
                self.after[context][last] += 1
        counts_of_counts = Counter(
            (len(key), n)
            for key, word_counts in self.after.items()
            for n in word_counts.values()
        )
        self.discounts = [
            good_turing_discounts([counts_of_counts[size, n] for n in range(7)])
            for size in range(3)
        ]
        self.totals = {
            context: word_counts.total() for context, word_counts in self.after.items()
        }
        self.weight = cache(self._weight)

    def probability(self, context, word):
        if count := self.after[context][word]:
            discount = self.discounts[len(context)].amounts[min(count, 6)]
            return (count - discount) / self.totals[context]
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def _weight(self, context):
        def leftover_mass(history):
            return 1 - math.fsum(
                self.probability(history, word) for word in self.after[context]
            )

        return (
            leftover_mass(context) / leftover_mass(context[1:])
            if context
            else leftover_mass(context)
        )

    def row(self, text):
        unigram_counts = self.after[()]
        ngrams = trigrams(text)
        smoothed_total = self.totals.get((), 0) + len(unigram_counts) + 1
        return (
            len(ngrams),
            sum(last in unigram_counts for *_, last in ngrams),
            sum(
                math.log10((unigram_counts[last] + 1) / smoothed_total)
                for *_, last in ngrams
            ),
            sum(math.log10(self.probability(ngram[:2], ngram[2])) for ngram in ngrams),
        )


@pytest.fixture(scope="module")
def training():
    texts = [generate_random_text(40, n, vocabulary=3 + 9 * n) for n in range(60)]
    return [
        *texts,
        *texts[:5],
        *["Of the " * 30] * 20,
        *["only this follows"] * 9,
        "",
        None,
    ]


def test_discounts_match_good_turing_estimates():
    counts_of_counts = [0, 1_000, 300, 150, 90, 60, 40]
    cutoff_correction = 6 * 40 / 1_000
    for count in range(1, 6):
        estimate = (count + 1) * counts_of_counts[count + 1] / counts_of_counts[count]
        discounted_count = (
            count * (estimate / count - cutoff_correction) / (1 - cutoff_correction)
        )
        assert count - good_turing_discounts(counts_of_counts).amounts[
            count
        ] == pytest.approx(discounted_count)


def test_probabilities_sum_to_one_per_context(training):
    reference = ReferenceKatzModel(training)
    words = [*reference.after[()], UNKNOWN]
    for context in [
        *list(reference.after)[::25],
        ("only", "this"),
        ("never", "seen"),
        ("never", "of"),
    ]:
        assert math.fsum(
            reference.probability(context, word) for word in words
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "settings, passes",
    [(KatzConfig(), 1), (KatzConfig(shard_tokens=200, lexicon_words=30), 2)],
    ids=["one-shard", "split-words-and-joins"],
)
def test_scores_match_reference_model(spark, tmp_path, training, settings, passes):
    texts = training + [
        generate_random_text(50, 100 + n, vocabulary=4 + 40 * n) for n in range(30)
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        fit_katz(make_documents_df(spark, training), str(tmp_path), settings)
        scored_df = score_katz(
            make_documents_df(spark, texts),
            KatzModel.load(spark, str(tmp_path)),
            passes,
        )
    reference = ReferenceKatzModel(training)
    for row, text in zip(scored_df.orderBy("doc_id").collect(), texts, strict=True):
        assert row[1:] == pytest.approx(reference.row(text), rel=1e-9)
    with pytest.raises(FileExistsError):
        fit_katz(make_documents_df(spark, training), str(tmp_path))


def test_spark_routes_lookups_to_many_shards_and_sums_partial_scores(
    spark, tmp_path, training, monkeypatch
):
    def check_plan_and_materialize(df, purpose):
        plan = get_explain_output(df)
        assert "partial_sum(score" in plan
        assert plan.count("MapInArrow") <= 2
        return materialize(df, purpose)

    monkeypatch.setattr(katz_scoring, "materialize", check_plan_and_materialize)
    model = fit_katz(
        make_documents_df(spark, training), str(tmp_path), KatzConfig(shard_tokens=14)
    )
    assert model.shards > 256
    # Unseen trigrams with the same suffix make different shards emit identical backoff lookups.
    texts = [training[9], " of only ".join(training[9].split())]
    scored_df = score_katz(make_documents_df(spark, texts), model, passes=1)
    reference = ReferenceKatzModel(training)
    for row, text in zip(scored_df.orderBy("doc_id").collect(), texts, strict=True):
        assert row[1:] == pytest.approx(reference.row(text), rel=1e-9)


@pytest.mark.parametrize("held", [1_000, 3], ids=["all-held", "passed-on-early"])
def test_task_preaggregates_scores_across_its_shards(
    spark, tmp_path, training, monkeypatch, held
):
    model = fit_katz(
        make_documents_df(spark, training), str(tmp_path), KatzConfig(shard_tokens=100)
    )
    original_deliver = ShardRouter.deliver
    max_rows_per_doc = []

    def deliver_and_count(*args):
        responses_df = materialize(original_deliver(*args), "answers")
        rows_per_doc = Counter(
            row.doc_id for row in responses_df.filter("score IS NOT NULL").collect()
        )
        max_rows_per_doc.append(max(rows_per_doc.values()))
        return responses_df

    monkeypatch.setattr(ShardRouter, "deliver", deliver_and_count)
    monkeypatch.setattr(katz_scoring, "HELD_DOCUMENTS", held)
    texts = [generate_random_text(200, n, vocabulary=300) for n in range(10)]
    reference = ReferenceKatzModel(training)
    scored_df = score_katz(make_documents_df(spark, texts), model, passes=1)
    assert (max(max_rows_per_doc) <= spark.sparkContext.defaultParallelism) == (
        held >= len(texts)
    )
    for row, text in zip(scored_df.orderBy("doc_id").collect(), texts, strict=True):
        assert row[1:] == pytest.approx(reference.row(text), rel=1e-9)


def test_arrow_batch_size_is_capped_only_during_scoring(
    spark, tmp_path, training, monkeypatch
):
    payloads_df = spark.range(0, 300, 1, 1).selectExpr(
        "binary(repeat(string(id % 10), 100000)) data"
    )
    observed_batch_bytes = []

    def measure_batches(batches):
        yield pa.record_batch({"size": [max(batch.nbytes for batch in batches)]})

    def get_max_batch_bytes():
        return payloads_df.mapInArrow(measure_batches, "size long").first().size

    def measure_and_materialize(df, purpose):
        observed_batch_bytes.append(get_max_batch_bytes())
        return materialize(df, purpose)

    monkeypatch.setattr(katz_scoring, "materialize", measure_and_materialize)
    docs_df = make_documents_df(spark, training)
    default_batch_bytes = get_max_batch_bytes()
    score_katz(docs_df, fit_katz(docs_df, str(tmp_path)), passes=1)
    assert max(observed_batch_bytes) < 5 << 20
    assert get_max_batch_bytes() == default_batch_bytes > 25 << 20


@pytest.mark.parametrize(
    "learned", [len(make_edge_case_rows()), 0], ids=["trained", "untrained"]
)
def test_edge_case_scores_are_summed_by_doc_id(spark, tmp_path, learned):
    docs_df = with_conflicting_columns(
        table(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)
    )
    model = fit_katz(docs_df.limit(learned), str(tmp_path))
    reference = ReferenceKatzModel(row[1] for row in make_edge_case_rows()[:learned])
    scores_by_id = {row.doc_id: row[1:] for row in score_katz(docs_df, model).collect()}
    for (doc_id, text, *_), copies in Counter(make_edge_case_rows()).items():
        assert scores_by_id.pop(doc_id) == pytest.approx(
            [copies * value for value in reference.row(text)]
        )
    assert not scores_by_id
    assert score_katz(docs_df.limit(0), model).isEmpty()


def test_sample_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir
):
    sf_dir = str(data_dir / "sf0.001")
    docs_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    texts = dict(docs_df.select("doc_id", "text").collect())
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceKatzModel(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    rows = queries.language_model_scores(spark, sf_dir).collect()
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    for row in rows:
        actual = row.n_tokens, row.n_known, row.base_score, row.score
        assert actual == pytest.approx(reference.row(texts[row.doc_id]), rel=1e-9)
        assert row.train_tokens == reference.totals[()]
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
