"""Test near-duplicate clusters against exact all-pairs Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from cabcarbon.llm import minhash, queries
from cabcarbon.llm.minhash import drop_near_duplicates, find_near_duplicates
from cabcarbon.llm.signatures import MinHash
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    find_connected_components,
    make_edge_case_rows,
    generate_random_text,
    table,
    tokens_of,
    with_conflicting_columns,
)


def get_shingles(text):
    words = tokens_of(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_groups(texts):
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 4 * overlap >= 3 * len(shingles[a] | shingles[b])
    ]
    roots = find_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    )


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    "method",
    [
        MinHash(),
        *(MinHash(block_load=8_000, sifted_blocks=blocks) for blocks in (99, 0)),
    ],
    ids=["one-block", "many-blocks", "sifted"],
)
def test_clusters_chains_and_borderline_pairs_match_brute_force(spark, method):
    words = generate_random_text(400, 1).split()
    texts = [
        apply_random_edits(generate_random_text(200, 0), seed % 9, seed)
        for seed in range(120)
    ]
    texts += [" ".join(words[i : i + 100]) for i in range(0, 300, 10)]
    texts += [
        f"{generate_random_text(100, 2)} {generate_random_text(25, seed)}"
        for seed in range(10, 50)
    ]
    texts += [
        generate_random_text(count, seed)
        for seed, count in [(3, 104), (3, 79), (4, 104), (4, 78)]
    ]
    texts += [
        "Two Words",
        "two\n words",
        "two words more",
        "É",
        "é",
        "a a a a a",
        "a a a a a a",
    ]
    random.Random(0).shuffle(texts)
    result_df = find_near_duplicates(make_documents_df(spark, texts), method)
    assert sorted(result_df.collect()) == brute_force_groups(enumerate(texts))


def test_skewed_buckets_need_few_tile_rows_per_document(spark, monkeypatch):
    original_link_tiles = minhash._link_tiles
    row_counts = []

    def spy_link_tiles(tiles_df, method):
        row_counts.append(tiles_df.count())
        return original_link_tiles(tiles_df, method)

    monkeypatch.setattr(minhash, "_link_tiles", spy_link_tiles)
    near_duplicates = [
        apply_random_edits(generate_random_text(200, 0), 2, seed)
        for seed in range(1_000)
    ]
    boilerplate = [
        f"{generate_random_text(100, 1)} {generate_random_text(40, seed)}"
        for seed in range(10, 1_010)
    ]
    # These have lower IDs and share a band with only some near-duplicates, splitting their anchors.
    dissimilar = [generate_random_text(count, 0) for count in (60, 90)]
    docs = make_documents_df(spark, dissimilar + near_duplicates + boilerplate)
    assert (
        find_near_duplicates(docs, MinHash(block_load=15_000)).filter("kept").count()
        == 2 + 1 + 1_000
    )
    assert sum(row_counts) < 3 * 2_000


def test_signature_match_rate_approximates_jaccard_similarity():
    method = MinHash(bands=400)
    texts = pa.array([generate_random_text(80_004, 0), generate_random_text(60_004, 0)])
    signatures = method.signatures(method.shingle_sets(texts))
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(0.75, abs=0.03)


def test_near_duplicate_tile_returns_one_edge_per_duplicate():
    texts = [
        apply_random_edits(generate_random_text(200, 0), 1, seed) for seed in range(300)
    ]
    edges = MinHash().link(
        pa.table({"doc_id": range(300), "label": range(300), "text": texts})
    )
    assert edges.to_pydict() == {"doc_id": list(range(1, 300)), "parent": [0] * 299}


def test_deduplicates_edge_case_rows_and_long_near_duplicate(spark):
    rows = [
        *make_edge_case_rows(),
        (2000, apply_random_edits(make_edge_case_rows()[3][1], 50, 0), "en", "web"),
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:4] for row in deduplicated_df.collect()) == Counter(
        set(make_edge_case_rows())
    )
    assert find_near_duplicates(docs.limit(0)).isEmpty()


def test_sample_matches_brute_force(spark, sample_folder):
    docs = spark.read.parquet(f"{sample_folder}/documents.parquet").select(
        "doc_id", "text"
    )
    result_df = queries.near_duplicate_documents(spark, sample_folder)
    assert sorted(result_df.collect()) == brute_force_groups(docs.collect())
