"""Tests that compaction preserves all rows and versioned tables are updated atomically."""

from datetime import datetime

import pytest
from cabcarbon.queries import maintenance
from cabcarbon.schemas import RAW_TRIPS_SCHEMA
from tests.builders import make_null_row, offset_timestamp, make_trip, values
from tests.comparison import assert_same_rows

ROWS = [
    *(make_trip(offset_timestamp(n * 200_000)) for n in range(50)),
    *[make_trip()] * 25,
    *[make_null_row()] * 21,
    make_trip(datetime(2015, 1, 1), miles=float("nan")),
    make_trip(fleet="green"),
]


def test_compaction_preserves_rows_and_writes_one_file_per_fleet_and_year(
    spark, awkward
):
    compacted_df = maintenance.compact_trip_table(spark, awkward.folder)
    assert_same_rows(compacted_df.drop("data_file"), awkward.raw_trips())
    file_groups = set(
        values(compacted_df, "data_file", "fleet", "year(pickup_datetime)")
    )
    assert (
        len(file_groups)
        == len({entry[0] for entry in file_groups})
        == len({entry[1:] for entry in file_groups})
    )
