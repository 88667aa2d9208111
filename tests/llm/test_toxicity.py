"""Test positive-unlabelled (PU) toxicity classification. The toxic terms are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabcarbon.llm import queries, toxicity
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    generate_random_text,
    table,
    with_conflicting_columns,
)

INSULTS = ["zorblat", "Quizzwump", "vexnutty"]


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus in which every fifth document is toxic."""
    texts = [
        generate_random_text(60, n) + ("" if n % 5 else f" {INSULTS[n % 3]}!")
        for n in range(900)
    ]
    return make_documents_df(spark, texts)


@pytest.fixture(scope="module")
def model(corpus):
    """Fit a model with a third of the toxic documents labelled and the rest left unlabelled."""
    return toxicity.fit_toxicity(
        corpus.filter("doc_id % 5 = 0 AND doc_id < 300"), corpus, 0.2
    )


def test_drops_unlabelled_toxic_documents_and_keeps_clean_ones(corpus, model):
    filtered_df = toxicity.drop_toxic(corpus, model)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(900) if n % 5
    ]


@pytest.mark.parametrize("fifths", [2, 4], ids=["40-percent", "80-percent"])
def test_learns_insults_with_high_class_prior(spark, fifths):
    texts = [
        generate_random_text(60, n) + (f" {INSULTS[n % 3]}!" if n % 5 < fifths else "")
        for n in range(900)
    ]
    docs = make_documents_df(spark, texts)
    positives_df = docs.filter(f"doc_id % 5 < {fifths} AND doc_id < 675")
    filtered_df = toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(positives_df, docs, fifths / 5)
    )
    clean_ids = [n for n in range(900) if n % 5 >= fifths]
    assert sorted(row.doc_id for row in filtered_df.collect()) == clean_ids


def test_insult_that_only_cooccurs_in_training_raises_score_in_isolation(spark):
    insults = {0: " zorblat", 5: " zorblat vexnutty", 10: " zorblat vexnutty"}
    docs = make_documents_df(
        spark,
        [generate_random_text(60, n) + insults.get(n % 15, "") for n in range(900)],
    )
    model = toxicity.fit_toxicity(docs.filter("doc_id % 5 = 0"), docs, 0.2)
    toxic_row, clean_row = (
        model.score(make_documents_df(spark, ["vexnutty", "ba"]))
        .orderBy("doc_id")
        .collect()
    )
    assert toxic_row.score > 2 * clean_row.score


def test_long_text_does_not_dilute_trailing_insult(spark, model):
    texts = ["«ZORBLAT»", f"{generate_random_text(100_000, 1, vocabulary=10)},zorblat"]
    short_row, long_row = (
        model.score(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    )
    assert long_row.score >= short_row.score > toxicity.THRESHOLD


def test_edge_case_rows_score_below_threshold(spark, model):
    docs = with_conflicting_columns(
        table(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)
    )
    scores = [row.score for row in model.score(docs).collect()]
    assert len(scores) == len(make_edge_case_rows())
    assert all(0 <= score < toxicity.THRESHOLD for score in scores)
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    assert model.score(docs.limit(0)).isEmpty()


def test_scores_are_zero_without_matching_positive_labels(spark):
    docs = table(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)
    labels_df = table(
        spark, [(1000, None), (None, 1), (77, 1)], "doc_id long, toxic int"
    )
    for train_df in (docs, docs.limit(0)):
        scored_df = toxicity.fit_from_labels(train_df, labels_df).score(docs)
        assert {row.score for row in scored_df.collect()} == {0}


def test_non_negative_risk_gradients_match_finite_differences():
    positive = np.array([1.0, 0, 0])
    unlabelled = np.array([0, 0.5, 0.5])
    prior = 0.4

    def objective(logits):
        scores = 1 / (1 + np.exp(-logits))
        clean_risk = (unlabelled - prior * positive) @ scores**2
        return (
            -clean_risk
            if clean_risk < 0
            else clean_risk + prior * positive @ (1 - scores) ** 2
        )

    for logits in (np.array([0.3, 1.0, -1.0]), np.array([3.0, -2.0, -3.0])):
        steps = np.eye(3) * 1e-7
        expected = [
            (objective(logits + step) - objective(logits)) / 1e-7 for step in steps
        ]
        gradients = toxicity.risk_gradients(logits, positive, unlabelled, prior)
        assert gradients == pytest.approx(expected, abs=1e-6)


def test_held_out_accuracy_on_large_sample(spark, data_dir):
    sample_dir = str(data_dir / "sf0.1")
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out_df = (
        queries.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(
        held_out_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.85
    assert positive_rates[0] < 0.04


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, tmp_path):
    sample_dir = str(data_dir / "sf0.001")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label = F.when(queries.held_out(4), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    baseline, actual = (
        queries.toxicity_scores(spark, path).collect()
        for path in (sample_dir, str(tmp_path))
    )
    assert sorted(baseline) == sorted(actual)
