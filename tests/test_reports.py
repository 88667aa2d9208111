"""Test tie-breaking, sort order and empty groups in reports."""

import math
from datetime import date, datetime

import pytest

from cabcarbon import DateRange
from cabcarbon.operators import extremes, factors, occupancy, series
from cabcarbon.queries import reports
from cabcarbon.schemas import DOUBLE, LONG, schema
from cabcarbon.sources.literals import create_literal_df
from tests.builders import (
    co2_trips,
    offset_timestamp,
    collect_records,
    make_trip,
    values,
)


def test_heaviest_and_lightest_ties_resolve_to_smallest_bucket(spark):
    # 0.1 + 0.2 and 0.15 + 0.15 differ as doubles, but only beyond the ninth decimal.
    miles_by_hour = [(9, 0.1), (9, 0.2), (4, 0.15), (17, 0.15)]
    rows = [
        make_trip(datetime(2024, 1, 1, hour), miles=miles)
        for hour, miles in miles_by_hour
    ]
    extremes_df = extremes.find_calendar_extremes(
        co2_trips(spark, rows), grains=["hour"]
    )
    assert values(extremes_df, "heaviest_bucket", "lightest_bucket") == [(4, 4)]


def test_findings_label_buckets_and_break_ties_by_earliest_trip(spark):
    rows = [
        make_trip(offset_timestamp(60)),
        make_trip(seconds=900),
        make_trip(),
        make_trip(datetime(2024, 9, 4, 5), miles=1.0),
    ]
    findings = {
        row["finding"]: row
        for row in collect_records(extremes.findings(co2_trips(spark, rows)))
    }
    assert findings.pop("largest_trip")["duration_minutes"] == 15
    assert {name: row["bucket_label"] for name, row in findings.items()} == {
        "heaviest_hour": "10",
        "lightest_hour": "5",
        "heaviest_weekday": "Sunday",
        "lightest_weekday": "Wednesday",
        "heaviest_week": "1",
        "lightest_week": "36",
        "heaviest_month": "January",
        "lightest_month": "September",
    }


def test_empty_input_returns_no_findings_and_twelve_zero_filled_months(spark):
    empty_df = co2_trips(spark, [])
    assert extremes.findings(empty_df).isEmpty()
    comparison_df = series.monthly_comparison(empty_df)
    monthly_totals = values(comparison_df, "month", "yellow_total_kg", "green_total_kg")
    assert monthly_totals == [(month, 0, 0) for month in range(1, 13)]


def test_group_extremes_accept_custom_key_measure_and_format(spark):
    rows = [
        make_trip(seconds=60, miles=50.0, vendorid=7),
        make_trip(vendorid=3),
        make_trip(vendorid=None),
    ]
    trips_df = co2_trips(spark, rows)
    (actual,) = collect_records(
        extremes.find_group_extremes(trips_df, "vendorid", "avg_mph", "%.1f")
    )
    assert (actual["highest_key"], actual["lowest_key"], actual["group_count"]) == (
        7,
        3,
        2,
    )
    assert "vendorid 7, at 3000.0," in actual["message"]


@pytest.mark.parametrize(
    ("query", "keys"),
    [
        (reports.monthly_chart_series, ["month"]),
        (reports.co2_calendar_profile, ["fleet", "grain", "bucket"]),
        (reports.avg_by_group, ["fleet", "pulocationid"]),
    ],
)
def test_series_are_sorted_by_key(spark, awkward_folder, query, keys):
    actual = [
        [row[key] for key in keys]
        for row in collect_records(query(spark, awkward_folder))
    ]
    assert actual == sorted(actual)


def test_monthly_series_supports_partial_months(spark):
    rows = [
        make_trip(datetime(2024, *day))
        for day in [(1, 14), (1, 15), (3, 10, 23, 59), (3, 11)]
    ]
    period = DateRange(date(2024, 1, 15), date(2024, 3, 10))
    monthly_df = series.with_year_on_year(
        series.build_monthly_series(co2_trips(spark, rows), period)
    )
    yellow_df = monthly_df.filter("fleet = 'yellow'")
    assert values(yellow_df, "month(month_start)", "year_to_date_kg") == [
        (1, 4),
        (2, 4),
        (3, 8),
    ]


def test_trip_intervals_exclude_dropoff_time(spark):
    start_time = datetime(2024, 1, 1, 23)
    trips_df = co2_trips(
        spark,
        [
            make_trip(start_time),
            make_trip(offset_timestamp(1800, start_time), seconds=5400, miles=7.5),
        ],
    )
    hourly_totals = values(
        occupancy.compute_hourly_inventory(trips_df),
        "hour_start",
        "active_trips",
        "total_kg",
    )
    assert hourly_totals == [
        (start_time, 2, 5.0),
        (offset_timestamp(3600, start_time), 1, 2.0),
    ]
    peaks = values(
        occupancy.compute_daily_peak_concurrency(trips_df), "peak_at", "peak_trips"
    )
    assert peaks == [(start_time, 1), (offset_timestamp(3600, start_time), 1)]


def test_co2_change_is_decomposed_into_factors(spark):
    yearly_rows = [
        (2020, 10, 100.0, 40.0),
        (2021, 20, 200.0, 80.0),
        (2022, 20, 400.0, 80.0),
    ]
    totals_schema = schema(
        pickup_year=LONG, trips=LONG, total_miles=DOUBLE, total_kg=DOUBLE
    )
    totals_df = create_literal_df(spark, yearly_rows, totals_schema).selectExpr(
        "*", "'green' AS fleet"
    )
    changes_df = factors.decompose_co2_change(totals_df)
    volume_change, distance_and_intensity_change = values(
        changes_df, "pickup_year", *changes_df.columns[-4:]
    )
    assert volume_change == pytest.approx((2021, 40, 40, 0, 0))
    assert distance_and_intensity_change == pytest.approx(
        (2022, 0, 0, 80 * math.log(2), -80 * math.log(2))
    )
