"""Test that stored tables hide partial writes from readers and guard against accidental overwrites."""

import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cabcarbon import FLEETS
from cabcarbon.errors import UnexpectedFilesError
from cabcarbon.plans import clean
from cabcarbon.sources import pruning
from cabcarbon.sources.csv_files import write_export
from tests.builders import (
    co2_trips,
    list_data_files,
    make_raw_trips_df,
    make_trip,
    values,
)


def test_append_ignores_temporary_files_from_aborted_write(spark, warehouse):
    clean.store_cleaned(make_raw_trips_df(spark, [make_trip()]), warehouse)
    table_dir = Path(warehouse.cleaned_trips.path)
    stale_task_dir = (
        table_dir / "_temporary/0/task_202401070000_0001_m_000007/fleet=yellow"
    )
    stale_task_dir.mkdir(parents=True)
    shutil.copy(
        list_data_files(table_dir).pop(),
        stale_task_dir / "part-00007-left-over.parquet",
    )
    clean.merge_new_trips(
        make_raw_trips_df(spark, [make_trip(miles=1.0)]), warehouse, "new"
    )
    assert values(warehouse.cleaned_trips.read(), "trip_distance") == [1.0, 10.0]


def test_folder_with_unexpected_files_is_not_overwritten(spark, warehouse):
    user_file = Path(warehouse.exports_folder) / "yellow_trips.csv"
    user_file.parent.mkdir(parents=True)
    user_file.write_text("kept by hand")
    trips_df = co2_trips(spark, [make_trip()])
    with pytest.raises(UnexpectedFilesError):
        write_export(trips_df, warehouse.exports_folder, FLEETS)
    for name in ("exports", "exports/yellow_trips.csv"):
        with pytest.raises(UnexpectedFilesError):
            warehouse.save(name, trips_df)
    assert user_file.read_text() == "kept by hand"


@pytest.mark.parametrize("chosen", [[], [0], [5], [1, 2, 4, 5]])
def test_read_is_pruned_to_incoming_pickup_days(spark, warehouse, chosen):
    days = [(1969, 12, 31), (2023, 12, 31), (2024, 1, 1), (2024, 1, 2), (2024, 3, 1)]
    rows = [make_trip(datetime(*day), vendorid=index) for index, day in enumerate(days)]
    rows.append(make_trip(pickup_datetime=None, vendorid=len(days)))
    clean.store_cleaned(make_raw_trips_df(spark, rows), warehouse)
    incoming_df = make_raw_trips_df(spark, [rows[index] for index in chosen])
    assert (
        values(
            warehouse.cleaned_trips.read(pruning.pickup_day_filter(incoming_df)),
            "vendorid",
        )
        == chosen
    )


@pytest.mark.parametrize("limit", ["MAX_LISTED_DAYS", "MAX_MONTH_RANGES"])
def test_merge_deduplicates_when_pruning_limits_are_exceeded(
    spark, warehouse, monkeypatch, limit
):
    monkeypatch.setattr(pruning, limit, 3)
    sparse_trips_df = make_raw_trips_df(
        spark, [make_trip(datetime(1900 + n * n, 1, 1)) for n in range(12)]
    )
    clean.store_cleaned(sparse_trips_df, warehouse)
    clean.merge_new_trips(sparse_trips_df, warehouse, "new")
    assert values(warehouse.cleaned_trips.read(), "load_batch") == ["base"] * 12


def test_trips_are_stored_with_zstd_compression(spark, warehouse):
    clean.store_cleaned(make_raw_trips_df(spark, [make_trip()]), warehouse)
    (part_file,) = list_data_files(warehouse.cleaned_trips.path)
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "ZSTD"
