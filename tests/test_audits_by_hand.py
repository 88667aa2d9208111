"""Test audits and breakdowns on small synthetic datasets against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from cabcarbon.operators.export_lines import REQUIRED_COLUMNS
from cabcarbon.queries import breakdowns, exports, quality, timelines
from tests.builders import (
    make_null_row,
    offset_timestamp,
    make_trip,
    values,
    write_dataset,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, *trips, **tables: query(
        spark, write_dataset(tmp_path, trips, **tables)
    )


def export_lines(*lines):
    csv_lines = [",".join(REQUIRED_COLUMNS), *lines]
    return [
        ("a.csv", "yellow", line_number, text)
        for line_number, text in enumerate(csv_lines, 1)
    ]


def test_outlier_days_are_above_double_or_below_half_weekday_median(run):
    miles_by_week = {8: 25.0, 10: 20.0, 12: 5.0, 14: 4.0}
    sundays = [datetime(2024, 1, 7, 10) + timedelta(weeks=week) for week in range(24)]
    rows = [
        make_trip(day, miles=miles_by_week.get(week, 10.0))
        for week, day in enumerate(sundays)
    ]
    outliers_df = run(timelines.unusual_days, *rows).filter(
        "month(pickup_date) BETWEEN 2 AND 5"
    )
    assert values(outliers_df, "pickup_date", "total_kg", "baseline_kg", "ratio") == [
        (date(2024, 3, 3), 10.0, 4.0, 2.5),
        (date(2024, 4, 14), 1.6, 4.0, 0.4),
    ]


def test_coverage_gaps_span_days_without_rows_including_range_boundaries(run):
    days = [(2014, 12, 31), (2015, 1, 2), (2015, 1, 3), (2024, 12, 29)]
    gaps_df = run(
        quality.coverage_gaps,
        make_null_row(),
        *(make_trip(datetime(*d), miles=0.0) for d in days),
    )
    assert values(gaps_df, "fleet", "gap_start", "gap_end", "gap_days") == [
        ("green", date(2015, 1, 1), date(2024, 12, 31), 3_653),
        ("yellow", date(2015, 1, 1), date(2015, 1, 1), 1),
        ("yellow", date(2015, 1, 4), date(2024, 12, 28), 3_647),
        ("yellow", date(2024, 12, 30), date(2024, 12, 31), 2),
    ]


def test_delivery_lag_counts_calendar_months_from_pickup_to_source_file(run):
    january_file = {"source_file": make_trip()["source_file"]}
    late, early = (
        make_trip(datetime(*day), **january_file)
        for day in [(2023, 12, 31), (2024, 3, 1)]
    )
    undated = make_null_row(), make_trip(source_file="notes")
    lags_df = run(
        quality.delivery_lag_profile, make_trip(), make_trip(), late, early, *undated
    )
    assert values(lags_df, "lag_months", "row_count", "files", "cumulative_share") == [
        (-2, 1, 1, 0.25),
        (0, 2, 1, 0.75),
        (1, 1, 1, 1.0),
        (None, 2, 2, None),
    ]


def test_duplicates_are_traced_to_first_file_in_sort_order(run):
    duplicates = [make_trip(source_file=name) for name in "aaBBB"]
    nan_duplicates = [make_trip(miles=float("nan"), source_file=name) for name in "aB"]
    ignored = (
        make_null_row(),
        make_null_row(),
        make_trip(fleet="green", source_file="a"),
    )
    audit_df = run(
        quality.cross_file_duplicates, *duplicates, *nan_duplicates, *ignored
    )
    assert values(audit_df, *audit_df.columns) == [
        ("yellow", "B", "B", 2, 1),
        ("yellow", "B", "a", 3, 2),
    ]


def test_trips_use_emission_factor_effective_on_pickup_date(run):
    monday = date(2024, 1, 8)
    tuesday = date(2024, 1, 9)
    changes = [(100, monday), (200, monday), (None, tuesday), (1, None)]
    revisions = [
        (revision_id, "yellow_taxi", None, None, None, grams, None, day)
        for revision_id, (grams, day) in enumerate(changes)
    ]
    rows = [make_trip(datetime(2024, 1, day)) for day in (7, 8, 9)]
    totals_df = run(breakdowns.co2_by_dated_factor, *rows, emission_revisions=revisions)
    assert values(
        totals_df, "revision_id", "co2_grams_per_mile", "trips", "total_kg"
    ) == [
        (1, 200, 2, 4.0),
        (None, 400, 1, 4.0),
    ]


def test_charge_matches_at_most_one_refund(run):
    refunds = [
        make_trip(total_amount=-25.0, payment_type=payment_type)
        for payment_type in (3, 4, 4)
    ]
    audit_df = run(
        quality.refund_double_counting,
        make_trip(),
        *refunds,
        make_trip(total_amount=-9.0),
    )
    assert values(audit_df, *audit_df.columns) == [("yellow", 2024, 3, 1, 2, 4.0)]


def test_bill_is_unbalanced_beyond_half_cent_tolerance(run):
    totals = (20.0, 20.004, 25.0, 18.0, None)
    audit_df = run(
        quality.unbalanced_bill_audit,
        *(make_trip(total_amount=total) for total in totals),
    )
    assert values(audit_df, "trips", "unchecked", "unbalanced", "net_difference") == [
        (5, 1, 2, 3.0)
    ]


def test_unmatched_zone_is_counted_separately_for_pickup_and_dropoff(run):
    rows = [
        make_trip(offset_timestamp(n), route=route)
        for n, route in enumerate([(1, 9), (9, 9), (None, 1)])
    ]
    unmatched_df = run(quality.unlisted_zone_audit, *rows, taxi_zones=[(1, None, None)])
    assert values(unmatched_df, *unmatched_df.columns) == [
        (9, "dropoff", offset_timestamp(0), offset_timestamp(1), 2, 8.0),
        (9, "pickup", offset_timestamp(1), offset_timestamp(1), 1, 4.0),
    ]


def test_exported_values_are_validated_against_trip_timestamps(run):
    timestamps = "2024-01-07 10:00:00,2024-01-07 10:30:00"
    lines = export_lines(
        f"{timestamps},10,4,30,20,10,7,1,1", f"{timestamps},10,4,30,21,,0,1,1"
    )
    audit_df = run(exports.export_consistency_audit, trip_export_lines=lines)
    assert values(audit_df, "column_name", "checked_values", "wrong_values") == [
        ("avg_mph", 2, 1),
        ("day_of_week", 2, 1),
        ("duration_minutes", 2, 0),
        ("hour_of_day", 1, 0),
        ("month_of_year", 2, 0),
        ("week_of_year", 2, 0),
    ]


def test_exported_hour_must_be_exact_integer_in_bigint_range(run):
    hours = ["3.0", " 0.3e1", f"{2**63 - 1}.0", "", "1e30", "3.00000000000000000001"]
    lines = export_lines(*(f",,,,,,{hour},,," for hour in hours))
    audit_df = run(exports.export_field_audit, trip_export_lines=lines)
    hour_audit_df = audit_df.filter("column_name = 'hour_of_day'")
    assert values(hour_audit_df, "valid_values", "empty_values", "invalid_values") == [
        (3, 1, 2)
    ]
