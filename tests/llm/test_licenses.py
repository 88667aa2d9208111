"""Tests for license detection against exact shingle containment of every template in every text."""

import re

import pytest

from cabcarbon.llm import queries
from cabcarbon.llm.license_notices import LICENSE_TEMPLATES, Template
from cabcarbon.llm.licenses import LicenseScanConfig, find_licenses
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    generate_random_text,
    table,
    with_conflicting_columns,
)


def get_shingles(text):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(tokens, tokens[1:], tokens[2:]))


def brute_force_matches(rows):
    shingles_by_template = {
        template.name: get_shingles(template.text) for template in LICENSE_TEMPLATES
    }
    containment_scores = {
        (doc_id, name): len(template_shingles & doc_shingles) / len(template_shingles)
        for doc_id, doc_shingles in ((row[0], get_shingles(row[1])) for row in rows)
        for name, template_shingles in shingles_by_template.items()
    }
    return {key: score for key, score in containment_scores.items() if score >= 0.8}


def collect_matches(matches_df):
    return {(row.doc_id, row.template): row.containment for row in matches_df.collect()}


def test_detects_notices_at_any_offset_and_with_edits(spark):
    texts = []
    for template in LICENSE_TEMPLATES:
        words = template.text.split()
        texts += [
            f"{generate_random_text(n, n)} {template.text.upper()} {generate_random_text(n % 3, n)}"
            for n in range(17)
        ]
        texts += [
            " ".join([*words[:i], "changed", *words[i + 1 :]])
            for i in range(len(words))
        ]
        texts.append(" ".join(reversed(words)))
    expected = brute_force_matches(enumerate(texts))
    assert collect_matches(find_licenses(make_documents_df(spark, texts))) == expected
    assert min(expected.values()) == 0.8


def test_multi_row_lsh_bands_match_brute_force(spark):
    texts = [
        f"{generate_random_text(n, n)} {LICENSE_TEMPLATES[1].text}" for n in range(5)
    ]
    matches_df = find_licenses(
        make_documents_df(spark, texts),
        LICENSE_TEMPLATES[1:2],
        LicenseScanConfig(rows_per_band=2),
    )
    assert collect_matches(matches_df) == brute_force_matches(enumerate(texts))


@pytest.mark.parametrize("size, similarity", [(1, 1 / 12), (5, 4 / 13)])
def test_band_count_is_minimal_for_false_negative_rate(size, similarity):
    num_bands = LicenseScanConfig().bands([size])
    assert (1 - similarity) ** num_bands <= 1e-4 < (1 - similarity) ** (num_bands - 1)


def test_handles_edge_case_rows(spark):
    duplicate_row = (
        7,
        f"{generate_random_text(50_000, 7)} All rights reserved.",
        None,
        None,
    )
    rows = [
        *make_edge_case_rows(),
        duplicate_row,
        duplicate_row,
        (None, "released under the MIT license", None, None),
    ]
    docs_df = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    actual = (
        find_licenses(docs_df).select("doc_id", "license").orderBy("doc_id").collect()
    )
    assert actual == [(None, "MIT"), (7, "LicenseRef-All-Rights-Reserved")]
    assert find_licenses(docs_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="under 3 words"):
        find_licenses(docs_df, [Template("short", "MIT", "MIT License")])


def test_report_keeps_licenses_for_null_doc_id(spark, tmp_path):
    rows = [
        (None, "released under the MIT license", None, None),
        (1, generate_random_text(20, 1), None, None),
    ]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = queries.license_report(spark, str(tmp_path)).orderBy("doc_id")
    assert report_df.select("doc_id", "licenses").collect() == [
        (None, ["MIT"]),
        (1, []),
    ]


def test_sample_matches_brute_force(spark, sample_folder):
    rows = spark.read.parquet(f"{sample_folder}/documents.parquet").collect()
    report = queries.license_report(spark, sample_folder).collect()
    assert len(report) == len(rows)
    actual = {(row.doc_id, name) for row in report for name in row.templates}
    assert actual == set(brute_force_matches(rows)) != set()
