"""Tests for the helpers shared by the corpus operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabcarbon.llm import blocks, frames, parcels
from tests.llm.corpora import find_connected_components, table, tokens_of

TEXT_FRAGMENTS = [*"aAÄ\0\x08\x0e \t\r", "x" * 7, "x" * 47]
LONGS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 2**24 + 1)


@given(st.lists(st.none() | st.text("aZÄ \t\n\x0b\x0c\r\x1c\x85 "), max_size=6))
def test_split_words_splits_only_on_ascii_whitespace(texts):
    words = blocks.split_words(pa.array(texts, pa.string()))
    assert words.counts.tolist() == [len(tokens_of(text)) for text in texts]
    assert words.vocabulary.take(words.codes).to_pylist() == sum(
        map(tokens_of, texts), []
    )


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_word_hashes_are_consistent_and_collision_free(texts):
    counts, hashes = blocks.hash_words(pa.array(["skipped", *texts]).slice(1))
    assert counts.tolist() == [len(tokens_of(text)) for text in texts]
    words = sum(map(tokens_of, texts), [])
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_union_components_assigns_lowest_reachable_label(edges):
    labels = np.arange(20)
    blocks.union_components(labels, *np.array(edges).T)
    assert dict(enumerate(labels)) == find_connected_components(range(20), edges)


@given(st.lists(st.tuples(LONGS, LONGS, LONGS)), st.integers(0, 3))
def test_pack_columns_round_trips(rows, ordered):
    columns = list(np.array(rows, np.int64).reshape(-1, 3).T)
    assert np.array_equal(
        parcels.unpack_columns(parcels.pack_columns(columns, ordered)), columns
    )


@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**23, 2**24, 2**62])] * 4)))
def test_argsort_rows_matches_stable_sort(rows):
    columns = list(np.array(rows, np.int64).reshape(-1, 4).T)
    assert np.array_equal(parcels.argsort_rows(columns), np.lexsort(columns[::-1]))


def test_incremental_sum_by_key_matches_batch_sum():
    parts = [
        list(np.random.default_rng(seed).integers(0, 4, (3, 50))) for seed in range(9)
    ]
    expected = parcels.sum_by_key(*parcels.stack(parts, 3))
    assert np.array_equal(parcels.sum_parts_by_key(parts, 3, pending_rows=60), expected)
    assert expected[-1].sum() == sum(part[-1].sum() for part in parts)


@pytest.mark.parametrize("row_limit", [10, 0], ids=["broadcast", "salted"])
def test_join_groups_is_null_safe_and_keeps_all_rows(spark, row_limit):
    docs_df = table(
        spark,
        [(1, "a"), (2, None), (None, "a"), (4, "b")],
        "doc_id long, source string",
    )
    groups_df = table(spark, [("a", 1), (None, 2)], "source string, weight int")
    joined_df = frames.join_groups(docs_df, groups_df, ["source"], row_limit=row_limit)
    assert dict(joined_df.select("doc_id", "weight").collect()) == {
        1: 1,
        2: 2,
        None: 1,
        4: None,
    }
    assert joined_df.count() == 4


def test_salted_join_spreads_hot_key_across_all_salts(spark):
    skewed_df = spark.range(4_000).selectExpr("id AS doc_id", "0 AS key")
    totals_df = skewed_df.groupBy("key").agg(
        F.count("*").alias("n"), frames.salt_bitmask("doc_id")
    )
    assert totals_df.select(F.bit_count("salts")).first()[0] == frames.NUM_SALTS
    joined_df = frames.join_salted(skewed_df, totals_df, "key", "doc_id", "inner")
    assert joined_df.filter("n = 4000").count() == 4_000


def test_row_numbers_follow_global_sort_order(spark):
    df = spark.range(0, 3_000, 3, numPartitions=7)
    numbered_df = frames.add_global_row_number(df, [F.desc("id")], "number")
    assert dict(numbered_df.collect()) == {
        2_997 - 3 * number: number for number in range(1_000)
    }
