"""Test that the Feistel shuffle is a deterministic bijection onto contiguous shard slots."""

import time
import zlib
from collections import Counter
from contextlib import suppress
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabcarbon.llm import queries
from cabcarbon.llm.sharding import Permutation, assign_shards, write_shards
from tests.builders import list_data_files, values
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    generate_random_text,
    table,
    with_conflicting_columns,
)
from tests.plans import get_explain_output


def collect_shard_assignments(sharded_df):
    return {row.doc_id: (row.shard, row.slot) for row in sharded_df.collect()}


@pytest.mark.parametrize("size", [1, 2, 5, 64, 65, 2_049])
def test_permutation_is_bijective_and_invertible(spark, size):
    permutation = Permutation(size, seed=3)
    permuted_df = spark.range(size).withColumn("to", permutation.forward(F.col("id")))
    rows = permuted_df.withColumn("back", permutation.backward(F.col("to"))).collect()
    assert sorted(row.to for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_permutes_single_index_without_materializing_range(spark):
    permutation = Permutation(3 * 10**12)
    position = permutation.forward(F.lit(123_456_789_012))
    permuted, restored = (
        spark.range(1).select(position, permutation.backward(position)).first()
    )
    assert permuted < permutation.size
    assert restored == 123_456_789_012


def test_shuffle_depends_on_seed_but_not_partitioning(spark):
    docs = spark.range(1_000).toDF("doc_id")
    sharded_df = assign_shards(docs, 7)
    baseline = collect_shard_assignments(sharded_df)
    assert collect_shard_assignments(assign_shards(docs.repartition(5), 7)) == baseline
    assert collect_shard_assignments(assign_shards(docs, 7, seed=1)) != baseline
    assert (
        abs(np.corrcoef(list(baseline), [slot for _, slot in baseline.values()])[0, 1])
        < 0.1
    )
    assert "Python" not in get_explain_output(sharded_df)


def test_edge_case_rows_get_unique_shard_slots(spark):
    docs = with_conflicting_columns(
        table(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)
    )
    docs = docs.withColumns(
        {"shard": F.lit("old"), "tags": F.create_map(F.lit(1), F.lit(2))}
    )
    rows = assign_shards(docs, 3).collect()
    assert sorted(row.slot * 3 + row.shard for row in rows) == list(
        range(len(make_edge_case_rows()))
    )
    assert Counter(row[:4] for row in rows) == Counter(make_edge_case_rows())
    assert {row.row_number for row in rows} == {"row_number"}
    assert assign_shards(docs.limit(0), 3).isEmpty()


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(50).toDF("doc_id"), 2), str(tmp_path / "out"), 10
    )
    files = sorted((tmp_path / "out" / "shard=1").glob("*/*.parquet"))
    slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
    assert slots == [list(range(10)), list(range(10, 20)), list(range(20, 25))]


def test_scratch_copy_and_shards_each_use_less_disk_than_corpus(
    spark, tmp_path, monkeypatch
):
    texts = [generate_random_text(400, seed) for seed in range(1_000)]
    corpus_dir, shards_dir, scratch_dir = (
        str(tmp_path / name) for name in ("in", "out", "scratch")
    )
    monkeypatch.setattr(
        "cabcarbon.sources.scratch.shared_folder", lambda spark: scratch_dir
    )
    make_documents_df(spark, texts).write.parquet(corpus_dir)
    write_shards(assign_shards(spark.read.parquet(corpus_dir), 4), shards_dir)

    corpus_bytes = sum(file.stat().st_size for file in list_data_files(corpus_dir))
    for files in (list_data_files(scratch_dir), list_data_files(shards_dir)):
        assert 0 < sum(file.stat().st_size for file in files) < 0.8 * corpus_bytes
    assert values(spark.read.parquet(shards_dir), "doc_id", "text") == list(
        enumerate(texts)
    )


def test_text_shuffle_files_are_cleaned_up_after_each_step(spark, tmp_path):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    def assert_shuffle_cleaned_up():
        # Spark removes shuffle files asynchronously.
        deadline = time.monotonic() + 10
        while True:
            with suppress(FileNotFoundError):
                shuffle_bytes = sum(
                    file.stat().st_size
                    for file in list_shuffle_files() - existing_files
                )
                if shuffle_bytes < sum(map(len, texts)) / 20:
                    return
            assert time.monotonic() < deadline, "The shuffled texts are still on disk"
            time.sleep(0.05)

    texts = [generate_random_text(400, seed) for seed in range(200)]
    existing_files = list_shuffle_files()
    sharded_df = assign_shards(make_documents_df(spark, texts), 4)
    assert_shuffle_cleaned_up()
    write_shards(sharded_df, str(tmp_path / "out"))
    assert_shuffle_cleaned_up()


def test_sample_is_split_evenly_across_forty_shards(spark, sample_folder):
    rows = queries.shard_assignment(spark, sample_folder).collect()
    assert sorted(row.slot * 40 + row.shard for row in rows) == list(range(len(rows)))


def test_sizes_and_checksums_match_written_texts(spark, sample_folder, monkeypatch):
    def write_corrupted_shards(sharded_df, output_dir):
        # Simulate corruption of one document.
        text = F.when(F.expr("shard = 0 AND slot = 0"), "damaged").otherwise(
            F.col("text")
        )
        write_shards(sharded_df.withColumn("text", text), output_dir)

    monkeypatch.setattr(queries, "write_shards", write_corrupted_shards, raising=False)
    docs = pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    texts = {doc["doc_id"]: doc["text"].encode() for doc in docs}
    rows = queries.shard_assignment(spark, sample_folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text = b"damaged" if row.shard == row.slot == 0 else texts[row.doc_id]
        assert (row.size, row.text_crc32) == (len(text) + 16, zlib.crc32(text))
