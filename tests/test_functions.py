"""Tests for column expressions against hand-computed values or plain Python equivalents."""

from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabcarbon import DateRange
from cabcarbon.functions import clock, filenames, formulas, labels, parsing
from cabcarbon.functions.hashing import trip_fingerprint
from cabcarbon.schemas import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, schema
from cabcarbon.sources.literals import create_literal_df
from tests.builders import make_raw_trips_df, collect_records, make_trip

DATETIMES = st.datetimes(datetime(1600, 1, 1), datetime(9000, 1, 1)) | st.datetimes(
    datetime(2024, 3, 10, 1), datetime(2024, 3, 10, 4)
)


def assert_maps(spark, column_fn, input_type, expected):
    input_df = create_literal_df(spark, zip(expected), schema(value=input_type))
    results = collect_records(
        input_df.select(column_fn(F.col("value")).alias("result"))
    )
    assert dict(zip(expected, (row["result"] for row in results))) == expected


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(DATETIMES, DATETIMES), min_size=20, max_size=40))
def test_timestamp_arithmetic_uses_wall_clock_time(spark, pairs):
    input_schema = schema(pickup_datetime=TIMESTAMP_NTZ, dropoff_datetime=TIMESTAMP_NTZ)
    input_df = create_literal_df(spark, pairs, input_schema)
    calendar_columns = ["hour_of_day", "day_of_week", "week_of_year", "month_of_year"]
    derived_df = input_df.withColumn(
        "count", clock.to_micros("pickup_datetime")
    ).select(
        F.expr(formulas.DURATION_MINUTES).alias("minutes"),
        F.expr(formulas.DURATION_HOURS).alias("hours"),
        clock.from_micros("count").alias("restored"),
        *(
            F.expr(formulas.TRIP_FEATURES[name]).alias(name)
            for name in calendar_columns
        ),
    )
    for (pickup, dropoff), row in zip(pairs, collect_records(derived_df)):
        boundaries_crossed = [
            (dropoff - datetime.min) // unit - (pickup - datetime.min) // unit
            for unit in (timedelta(minutes=1), timedelta(hours=1))
        ]
        date_parts = [
            pickup.hour,
            pickup.isoweekday() % 7,
            pickup.isocalendar().week,
            pickup.month,
        ]
        assert list(row.values()) == [*boundaries_crossed, pickup, *date_parts]


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid = {"5.": 5.0, ".5": 0.5, "-1.2e+01": -12.0, "+03": 3.0}
    invalid = [
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "2.4 mi",
        "3\n",
        "٣",
        "9" * 5000,
    ]
    assert_maps(spark, parsing.parse_number, STRING, valid | dict.fromkeys(invalid))


def test_parse_integer_accepts_only_whole_numbers_in_range(spark):
    valid = {"3": 3, "3.0": 3, "03": 3, "-3e0": -3, str(2**53 + 1): 2**53 + 1}
    valid |= {
        "-9007199254740993": -(2**53) - 1,
        f"{-(2**63)}.": -(2**63),
        "+1200e-2": 12,
    }
    valid |= {".00125e5": 125, "-0.0e99999999999": 0, "0" * 30 + "1.0": 1}
    invalid = [
        "3.5",
        "x",
        "NaN",
        "1e30",
        str(2**63),
        str(-(2**63) - 1),
        "1e-99999999999",
    ]
    invalid += ["3.00000000000000000001", "1e2147483647"]
    assert_maps(spark, parsing.parse_integer, STRING, valid | dict.fromkeys(invalid))


def test_casts_doubles_to_integers_only_if_whole_and_in_range(spark):
    invalid = [1.5, float("nan"), float("inf"), 2.0**63, -1e19]
    expected = {2.0: 2, -(2.0**63): -(2**63)} | dict.fromkeys(invalid)
    assert_maps(spark, parsing.whole_number, DOUBLE, expected)


def test_parse_timestamp_rejects_invalid_values_and_formats(spark):
    valid = {"2024-03-10 02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500_000)}
    invalid = [
        "2023-02-29 10:00:00",
        "2024-01-07",
        "2024-01-07T10:00:00",
        "2024-01-07 24:00:00",
    ]
    assert_maps(spark, parsing.parse_timestamp, STRING, valid | dict.fromkeys(invalid))


def test_labels_fall_back_to_numeric_strings(spark):
    assert_maps(
        spark, labels.weekday_name, LONG, {0: "Sunday", 6: "Saturday", 7: "7", -1: "-1"}
    )
    assert_maps(
        spark, labels.month_name, LONG, {0: "0", 12: "December", 2**40: str(2**40)}
    )
    assert_maps(
        spark, labels.month_abbreviation, LONG, {9: "Sep", 1300: "1300", None: None}
    )
    assert_maps(spark, labels.format_measure, DOUBLE, {12345.5: "12345.500000"})


def test_file_month_is_parsed_from_filename_suffix(spark):
    invalid = [
        "x_2024-13.parquet",
        "x_2024-01.parquet.tmp",
        "x_2024-01.PARQUET",
        "2024-01",
        "",
    ]
    expected = {"any_2020-05_2024-02.parquet": date(2024, 2, 1)} | dict.fromkeys(
        invalid
    )
    assert_maps(spark, lambda _: filenames.file_month("value"), STRING, expected)


def test_path_segments_are_decoded(spark):
    expected = {
        "file:/in/a+b%20c.parquet": "a+b c.parquet",
        "s3a://b/x.parquet": "x.parquet",
    }
    assert_maps(spark, filenames.path_segment, STRING, expected)


def test_fingerprint_distinguishes_null_positions_and_ignores_source_file(spark):
    rows = [
        make_trip(extra=1.0),
        make_trip(mta_tax=1.0),
        make_trip(extra=1.0, source_file="other"),
    ]
    original, swapped_nulls, duplicate = collect_records(
        make_raw_trips_df(spark, rows).select(trip_fingerprint())
    )
    assert original == duplicate != swapped_nulls


def test_date_range_bounds_are_inclusive():
    period = DateRange(date(2023, 12, 31), date(2024, 3, 1))
    assert (period.days, period.months) == (62, 4)
    with pytest.raises(ValueError, match="before it starts"):
        DateRange(period.last, period.first)
