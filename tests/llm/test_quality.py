"""Test quality signal counts against brute force, and per-group adaptive thresholds."""

import random
from collections import Counter

import numpy as np
import pytest

from cabcarbon.llm import quality, queries
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    generate_random_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.plans import get_explain_output

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def make_symbol_heavy_text(seed):
    return generate_random_text(80, seed).replace(" ", " | ")


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "A", "#é", "😀|", " ", " ", " ", "\n", "\r\n", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(100)]
    texts += [generate_random_text(count, count, vocabulary=2) for count in range(40)]
    texts += [row[1] for row in make_edge_case_rows()]
    counts_df = quality.count_signals(make_documents_df(spark, texts))
    assert counts_df.orderBy("doc_id").select(*COUNT_COLUMNS).collect() == list(
        map(brute_counts, texts)
    )
    assert "Python" not in get_explain_output(counts_df)


def test_base_rules_accept_text_exactly_at_thresholds(spark):
    at_limit = f"v w x y z {generate_random_text(40, 0)} v w x y z"
    texts = [
        generate_random_text(10, 0),
        generate_random_text(9, 0),
        at_limit,
        f"v w x y z {generate_random_text(39, 0)} v w x y z",
    ]
    counts_df = quality.count_signals(make_documents_df(spark, texts)).orderBy("doc_id")
    assert [row.base_failed for row in counts_df.collect()] == [
        False,
        True,
        False,
        True,
    ]


def test_thresholds_are_per_source_with_language_fallback(spark):
    rows = [(n, generate_random_text(80, n), "en", "books") for n in range(300)]
    rows += [(n, make_symbol_heavy_text(n), "en", "tables") for n in range(300, 360)]
    rows += [
        (400, make_symbol_heavy_text(400), "en", "books"),
        (401, make_symbol_heavy_text(401), "en", "tiny"),
    ]
    rejected = (
        quality.assess_quality(table(spark, rows, DOCUMENTS_SCHEMA))
        .where("NOT kept")
        .collect()
    )
    assert sorted(row.doc_id for row in rejected) == [400, 401]
    assert all("symbols" in row.broken_rules for row in rejected)


def test_duplicate_line_threshold_uses_tail_quantile_when_iqr_is_zero(spark):
    def make_page(seed, num_repeats):
        lines = [
            generate_random_text(20, 100 * seed + line)
            for line in range(49 - num_repeats)
        ]
        return "\n".join(
            f"{line}\nba" if i <= num_repeats else line for i, line in enumerate(lines)
        )

    rows = [(n, make_page(n, 0), "en", "books") for n in range(60)]
    rows += [
        (n, make_page(n, 0 if n % 6 else 10), "en", "songs") for n in range(60, 120)
    ]
    rows += [
        (200, make_page(200, 20), "en", "books"),
        (201, make_page(201, 20), "en", "songs"),
    ]
    rows += [(202, make_page(202, 2) + " & 5%", "en", "books")]
    rejected = (
        quality.assess_quality(table(spark, rows, DOCUMENTS_SCHEMA))
        .where("NOT kept")
        .collect()
    )
    assert [(row.doc_id, row.broken_rules) for row in rejected] == [
        (200, ["duplicate_lines"])
    ]


def test_sketches_merge_exactly_and_approximate_quartiles(spark):
    counts_df = quality.count_signals(
        make_documents_df(spark, [generate_random_text(12, n) for n in range(200)])
    )
    sketches = [
        quality.sketch_signals(counts_df.where(f"doc_id % 2 = {parity}"))
        for parity in (0, 1)
    ]
    merged_df = quality.merge_sketches(sketches[0].union(sketches[1]))
    assert sorted(merged_df.collect()) == sorted(
        quality.sketch_signals(counts_df).collect()
    )
    mean_word_lengths = [row.word_chars / row.n_words for row in counts_df.collect()]
    bounds = (
        quality.adaptive_thresholds(merged_df, quality.QualityPolicy(spreads=0))
        .first()
        .fences
    )
    assert bounds["word_length"] == pytest.approx(
        np.quantile(mean_word_lengths, [0.25, 0.75]), rel=0.02
    )


def test_filters_edge_case_rows_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        table(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)
    )
    filtered_df = quality.drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {
        1003: 1,
        1004: 2,
        None: 1,
    }
    assert quality.assess_quality(docs.limit(0)).isEmpty()


def test_keeps_valid_row_that_shares_id_with_rejected_row(spark):
    valid_rows = [
        (doc_id, generate_random_text(50, n), "en", None)
        for n, doc_id in enumerate([7, None])
    ]
    invalid_rows = [
        (doc_id, text, "en", None)
        for doc_id in (7, None)
        for text in ("too short", None)
    ]
    filtered_df = quality.drop_low_quality(
        table(spark, valid_rows + invalid_rows, DOCUMENTS_SCHEMA)
    )
    assert Counter(filtered_df.collect()) == Counter(valid_rows)


def test_sample_filtering_agrees_with_quality_labels(spark, sample_folder):
    labels_df = spark.read.parquet(f"{sample_folder}/labels.parquet")
    results = (
        queries.quality_verdicts(spark, sample_folder)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert results.query("quality == 0").kept.mean() < 0.05
    assert results.query("quality == 1 and not base_failed").kept.mean() > 0.99
