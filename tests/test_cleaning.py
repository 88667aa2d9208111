"""Tests for cleaning and enrichment using rows with hand-computed expected outcomes."""

from datetime import datetime

import pytest

from cabcarbon import GREEN, Fleet, Limits
from cabcarbon.errors import VerificationError
from cabcarbon.operators import cleaning, defects, enrichment, factors
from cabcarbon.plans import clean
from tests.builders import (
    EMISSIONS_LOOKUP_ROWS,
    make_null_row,
    list_data_files,
    offset_timestamp,
    make_lookup_df,
    make_raw_trips_df,
    make_trip,
    values,
)
from tests.comparison import assert_same_rows

TRIPS_BY_OUTCOME = {
    "kept": [
        make_trip(),
        make_trip(fare_amount=21.0),
        make_trip(passenger_count=None),
        make_trip(passenger_count=100),
        make_trip(miles=100.0),
        make_trip(seconds=86_400),
        make_trip(offset_timestamp(59), seconds=2),
    ],
    "duplicate": [make_trip(), make_trip(source_file="another"), make_null_row()],
    "blank": [make_null_row()],
    "zero_passengers": [
        make_trip(passenger_count=0),
        make_trip(passenger_count=0, miles=0.0),
    ],
    "zero_distance": [make_trip(miles=0.0)],
    "long_distance": [make_trip(miles=100.01), make_trip(miles=float("nan"))],
    "long_duration": [make_trip(seconds=86_400.000001)],
    "not_positive": [
        make_trip(miles=-1.0),
        make_trip(miles=None),
        make_trip(seconds=-93_600),
        make_trip(dropoff_datetime=None),
        make_trip(seconds=59),
        make_null_row() | {"extra": float("nan")},
    ],
}


@pytest.fixture
def raw(spark):
    return make_raw_trips_df(
        spark, [row for rows in TRIPS_BY_OUTCOME.values() for row in rows]
    )


def test_counts_rows_by_outcome(raw):
    outcomes_df = defects.count_row_outcomes(raw)
    yellow_counts = dict(
        values(outcomes_df.filter("fleet = 'yellow'"), "outcome", "row_count")
    )
    assert yellow_counts == {
        outcome: len(rows) for outcome, rows in TRIPS_BY_OUTCOME.items()
    }
    assert (
        values(outcomes_df.filter("fleet = 'green'"), "row_count", "share")
        == [(0, None)] * 8
    )


def test_nulls_and_negatives_pass_cleaning_but_are_dropped_by_enrichment(spark, raw):
    cleaned_df = cleaning.clean(raw)
    expected_df = make_raw_trips_df(
        spark, TRIPS_BY_OUTCOME["kept"] + TRIPS_BY_OUTCOME["not_positive"]
    )
    assert_same_rows(cleaned_df, expected_df.drop("source_file"))
    assert enrichment.enrich(cleaned_df, make_lookup_df(spark)).count() == len(
        TRIPS_BY_OUTCOME["kept"]
    )
    assert enrichment.find_dropped_trips(cleaned_df).count() == len(
        TRIPS_BY_OUTCOME["not_positive"]
    )


def test_cleaning_is_idempotent_and_independent_of_partitioning(awkward):
    recleaned_df = cleaning.clean(awkward.cleaned_trips().repartition(7))
    assert_same_rows(recleaned_df, awkward.cleaned_trips())


def test_limits_are_configurable(spark):
    raw_df = make_raw_trips_df(
        spark,
        [make_trip(miles=5.0, seconds=600), make_trip(miles=5.1), make_trip(miles=1.0)],
    )
    assert values(cleaning.clean(raw_df, Limits(5.0, 600)), "trip_distance") == [5.0]


@pytest.mark.parametrize(
    ("row", "expected"),
    [
        (make_trip(), (4.0, 30, 20.0, 10, 0, 1, 1)),
        (
            make_trip(offset_timestamp(59), seconds=2, fleet="green"),
            (3.0, 1, 600.0, 10, 0, 1, 1),
        ),
        (make_trip(datetime(2021, 1, 1)), (4.0, 30, 20.0, 0, 5, 53, 1)),
        (make_trip(datetime(2024, 12, 30, 23)), (4.0, 30, 20.0, 23, 1, 1, 12)),
        (
            make_trip(datetime(2024, 3, 10, 1, 50, 30), seconds=1180),
            (4.0, 20, 30.0, 1, 0, 10, 3),
        ),
    ],
)
def test_derived_columns(spark, row, expected):
    enriched_df = enrichment.enrich(
        make_raw_trips_df(spark, [row]), make_lookup_df(spark)
    )
    assert values(enriched_df, *enriched_df.columns[-7:]) == [expected]


def test_coverage_audit_reports_duplicate_and_unmatched_lookup_keys(spark):
    trips_df = make_raw_trips_df(spark, [make_trip(), make_trip(fleet="green")])
    lookup_df = make_lookup_df(spark, EMISSIONS_LOOKUP_ROWS + EMISSIONS_LOOKUP_ROWS[1:])
    fleets = [Fleet("yellow", "tpep_", "unlisted"), GREEN]
    enriched_df = enrichment.enrich(trips_df, lookup_df, fleets)
    assert values(enriched_df, "trip_co2_kgs") == [3.0, 3.0, None]
    candidates = [(fleet.name, fleet.vehicle_type) for fleet in fleets]
    audit_df = factors.audit_factor_coverage(
        trips_df, {"lookup": lookup_df}, candidates
    )
    assert values(audit_df, "status", "enriched_rows") == [
        ("repeated", 2),
        ("unmatched", 1),
    ]


def test_clean_job_audit_matches_operator_audit(awkward, warehouse):
    stored_audit_df = clean.clean(awkward.raw_trips(), warehouse)
    assert_same_rows(
        stored_audit_df,
        defects.cleaning_audit(awkward.raw_trips(), awkward.cleaned_trips()),
    )


def test_clean_job_overwrites_table_on_empty_input(spark, raw, warehouse):
    clean.clean(raw, warehouse)
    audit_df = clean.clean(make_raw_trips_df(spark, []), warehouse)
    assert warehouse.cleaned_trips.read().isEmpty()
    assert values(audit_df, "raw_count") == [0] * 18


@pytest.mark.parametrize(
    ("rows", "fault"),
    [
        ([make_trip(), make_trip()], "yellow duplicates: 1"),
        ([make_trip(miles=0.0)], "yellow zero_distance: 1"),
    ],
)
def test_verification_reports_remaining_defects(spark, rows, fault):
    with pytest.raises(VerificationError, match=fault):
        clean.verify_cleaned(make_raw_trips_df(spark, rows))


def test_quarantine_records_all_reasons_and_preserves_row_count(raw, warehouse):
    reasons = values(clean.quarantine(raw, warehouse), "reasons")
    assert reasons.count("blank") == 2
    assert "zero_passengers,zero_distance" in reasons
    assert warehouse.table("passing_trips").read().count() == raw.count() - len(reasons)


def test_merge_appends_only_new_trips_without_rewriting_files(spark, warehouse):
    existing_trip = make_trip(datetime(2015, 5, 5))
    undated_trip = make_trip(pickup_datetime=None)
    clean.store_cleaned(
        make_raw_trips_df(spark, [existing_trip, undated_trip]), warehouse
    )
    base_files = list_data_files(warehouse.cleaned_trips.path)
    batch_df = make_raw_trips_df(
        spark,
        [
            existing_trip,
            undated_trip,
            existing_trip | {"tip_amount": 1.0},
            make_trip(),
            make_trip(),
            make_null_row(),
        ],
    )
    for _ in range(2):
        clean.merge_new_trips(batch_df, warehouse, "new")
        assert (
            values(warehouse.cleaned_trips.read(), "load_batch")
            == ["base"] * 2 + ["new"] * 2
        )
    assert base_files < list_data_files(warehouse.cleaned_trips.path)
