"""Test input split sizing and repartitioning before writes."""

from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabcarbon import YELLOW, Dataset
from cabcarbon.operators import cleaning
from cabcarbon.sources import splits
from tests.builders import list_data_files, values
from tests.plans import get_explain_output, session_settings

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
ROW_COUNT = 40_000


def write_many_row_groups(path):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table({"vendorid": range(ROW_COUNT)}), path, row_group_size=1_000)


@pytest.fixture
def tiny_splits(monkeypatch):
    monkeypatch.setitem(splits.SPLIT_LIMITS, MAX_PARTITION_BYTES_KEY, 32 << 10)


@pytest.fixture
def landing(tmp_path, tiny_splits):
    write_many_row_groups(tmp_path / "landing/yellow_tripdata_2024-01.parquet")
    return tmp_path / "landing"


def assert_written_by_small_tasks(part_files):
    row_counts = [pq.read_metadata(part_file).num_rows for part_file in part_files]
    assert sum(row_counts) == ROW_COUNT
    assert max(row_counts) < ROW_COUNT / 4


@pytest.mark.parametrize(
    ("file", "is_shuffled"), [("id DIV 20", False), ("id % 50", True)]
)
def test_repartitions_only_when_output_is_fragmented(spark, file, is_shuffled):
    df = spark.range(0, 1_000, 1, 8).selectExpr("id", f"{file} AS file")
    partitioned_df = splits.repartition_if_fragmented(df, "file")
    assert ("Exchange" in get_explain_output(partitioned_df)) == is_shuffled
    assert values(partitioned_df, "id") == list(range(1_000))


@pytest.mark.parametrize(
    ("count", "file", "is_shuffled"),
    [
        (1_200_000, "id % 32", True),
        (1_200_000, "id DIV 10000", True),
        (1_200_000, "id % 31", False),
        (800_000, "id % 32", False),
        (0, "id", False),
    ],
)
def test_large_tasks_stay_below_concurrent_writer_limit(
    spark, tmp_path, count, file, is_shuffled
):
    df = spark.range(0, count, 1, 1).selectExpr("id", f"{file} AS file")
    partitioned_df = splits.repartition_if_fragmented(df, "file")
    with splits.enable_concurrent_writers(spark):
        partitioned_df.write.parquet(str(tmp_path / "out"), partitionBy="file")
    row_counts_by_task = defaultdict(list)
    for part_file in list_data_files(tmp_path):
        row_counts_by_task[part_file.name.split("-")[1]].append(
            pq.read_metadata(part_file).num_rows
        )
    assert all(
        len(row_counts) < 32 or sum(row_counts) <= 1_000_000
        for row_counts in row_counts_by_task.values()
    )
    assert sum(map(sum, row_counts_by_task.values())) == count
    assert ("Exchange" in get_explain_output(partitioned_df)) == is_shuffled


@pytest.mark.parametrize(("size", "used"), [("1g", 32 << 10), ("8KB", 8 << 10)])
def test_read_uses_smaller_split_size_and_preserves_session_config(
    spark, landing, size, used
):
    (file,) = landing.iterdir()
    with session_settings(spark, {MAX_PARTITION_BYTES_KEY: size}):
        df = splits.read_in_small_splits(
            spark, lambda session: session.read.parquet(str(file))
        )
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == size
    assert df.sparkSession is spark
    assert df.rdd.getNumPartitions() == pytest.approx(file.stat().st_size / used, abs=1)


def test_deduplication_reads_raw_trips_in_small_splits(spark, tmp_path, tiny_splits):
    for file_stem in "ab":
        write_many_row_groups(tmp_path / f"yellow_trips.parquet/{file_stem}.parquet")
    raw_df = Dataset(spark, str(tmp_path), [YELLOW]).raw_trips()
    assert (
        max(values(raw_df.groupBy(F.spark_partition_id()).count(), "count"))
        < ROW_COUNT / 4
    )
    assert values(cleaning.deduplicate_trips(raw_df), "vendorid") == list(
        range(ROW_COUNT)
    )


def write_one_row_group(path):
    path.parent.mkdir(parents=True, exist_ok=True)
    table = pa.table({"vendorid": range(ROW_COUNT)})
    pq.write_table(table, path, use_dictionary=False, data_page_size=4 << 10)
