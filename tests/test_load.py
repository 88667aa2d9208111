"""Tests for monthly file ingestion: schema drift, missing or corrupt files, and restarts."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from cabcarbon.schemas import DOUBLE, schema
from cabcarbon.sources.csv_files import read_lookup
from cabcarbon.sources.table import Table
from tests.builders import (
    make_null_row,
    write_landing_files,
    make_raw_trips_df,
    make_trip,
    values,
    write_lookup_csv,
)
from tests.comparison import assert_same_rows

DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 123_456)
ROWS = [
    make_trip(),
    make_trip(),
    make_null_row(),
    make_trip(DST_GAP_TIMESTAMP, miles=float("nan"), store_and_fwd_flag=" ñ"),
    make_trip(datetime(2024, 4, 1), airport_fee=1.5),
    make_trip(fleet="green", trip_type=2),
]


@pytest.fixture
def landing(tmp_path):
    write_landing_files(tmp_path / "landing zone [1]", ROWS)
    return tmp_path / "landing zone [1]"


@pytest.fixture
def lookup_csv(tmp_path):
    return write_lookup_csv(tmp_path / "lookup.csv")


def assert_stored(warehouse, expected_rows):
    assert_same_rows(
        warehouse.raw_trips.read().drop("issued_at"),
        make_raw_trips_df(warehouse.spark, expected_rows),
    )


def test_read_lookup_resolves_columns_by_header_name(spark, tmp_path):
    path = tmp_path / "lookup.csv"
    header = "CO2_grams_per_mile,note,vehicle_type,fuel_type,mpg_city,mpg_highway,vehicle_year_avg"
    path.write_text(f'{header}\n380,"a, b",yellow_taxi,gasoline,,32,2018\n')
    lookup_df = read_lookup(spark, str(path))
    assert values(lookup_df, *lookup_df.columns) == [
        ("yellow_taxi", "gasoline", None, 32, 380, 2018)
    ]
