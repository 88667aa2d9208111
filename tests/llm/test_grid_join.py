"""Tests for the epsilon grid order join against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cabcarbon.llm import queries
from cabcarbon.llm.grid_join import (
    GridJoinConfig,
    find_candidate_block_pairs,
    find_near_duplicate_vectors,
)
from tests.llm.corpora import find_connected_components, table, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_groups(vectors, min_cosine=0.9):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= min_cosine
    component_ids = find_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(normalized))
    ]


@pytest.mark.parametrize(
    "width, method",
    [
        (12, GridJoinConfig()),
        (3, GridJoinConfig(cosine=0.995, dimensions=2, block_values=60, leaf_rows=4)),
    ],
    ids=["one-block", "many-blocks"],
)
def test_neighbour_counts_and_clusters_match_brute_force(spark, width, method):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(500, width))
    vectors[:150] = vectors[0] + 0.3 * rng.normal(size=(150, width))
    vectors[150:200] = vectors[1]
    vectors[200] = 7 * vectors[300]
    rng.shuffle(vectors)
    result_df = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA), method
    )
    assert sorted(result_df.collect()) == brute_force_groups(vectors, method.cosine)


def test_prunes_distant_intervals(spark):
    config = GridJoinConfig(cosine=0.5, dimensions=1, leaf_rows=1)
    neighbours = [(a, b) for a in range(40) for b in (a, a + 1) if b < 40]
    blocks_df = spark.range(40).select(
        F.col("id").alias("block"), F.expr("array(id * 1D) AS point")
    )
    assert sorted(find_candidate_block_pairs(blocks_df, config).collect()) == neighbours
    leaf_pairs = config.close_intervals(np.arange(40.0)[:, None], range(40), range(40))
    assert sorted((left.start, right.start) for left, right in leaf_pairs) == neighbours


def test_block_size_respects_task_limit_and_uses_all_cores():
    config = GridJoinConfig()
    assert config.block_rows(10**9, 64, cores=4000) == config.block_values // 64
    assert config.block_rows(10**9, 4096, cores=4000) == config.block_values // 4096
    assert config.block_rows(40_000, 64, cores=8) == 10_000
    assert config.block_rows(0, 1, cores=8) == config.leaf_rows


def test_cosines_within_float32_error_of_threshold_are_classified_correctly():
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(400, 400))).Q
    cosines = 0.9 + np.resize([1e-11, -1e-11], 200)[:, None]
    paired_vectors = cosines * basis[:200] + np.sqrt(1 - cosines**2) * basis[200:]
    columns = {
        "embedding": np.vstack([basis[:200], paired_vectors]).tolist(),
        "copies": [1] * 400,
    }
    columns |= dict.fromkeys(["position", "vec_id"], np.arange(400))
    columns |= dict.fromkeys(["block", "left", "right"], [0] * 400)
    result = GridJoinConfig(leaf_rows=16).link(pa.table(columns), basis[:, :8])
    edges = zip(result["vec_id"].to_pylist(), result["parent"].to_pylist(), strict=True)
    assert dict(edges) == {
        n + offset: n for n in range(0, 200, 2) for offset in (0, 200)
    }


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    rows = [*enumerate(invalid_vectors * 2), (None, [1.0, 0.0]), (23, [1.0, 0.0, 0.0])]
    rows += [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 0.0]),
        (22, [1e-300, -0.0]),
    ]
    vectors_df = with_conflicting_columns(table(spark, rows, EMBEDDINGS_SCHEMA))
    actual = (
        find_near_duplicate_vectors(vectors_df, GridJoinConfig(cosine=1.0))
        .orderBy("vec_id")
        .collect()
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (None, *range(12))]
    duplicates = [(vec_id, 3, 20, vec_id == 20) for vec_id in (20, 20, 21, 22)]
    assert actual == [*singletons, *duplicates, (23, 0, 23, True)]
    assert find_near_duplicate_vectors(vectors_df.limit(0)).isEmpty()


def test_sample_matches_brute_force(spark, sample_folder):
    rows = (
        spark.read.parquet(f"{sample_folder}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    result_df = queries.near_duplicate_embeddings(spark, sample_folder)
    assert sorted(result_df.collect()) == brute_force_groups(
        np.array([row.embedding for row in rows])
    )
