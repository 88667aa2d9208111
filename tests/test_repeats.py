"""Test that duplicate detection avoids shuffling unique trips."""

import pytest

from cabcarbon.operators import cleaning, defects, membership, profiling
from tests.builders import offset_timestamp, make_raw_trips_df, make_trip, values
from tests.comparison import assert_same_rows
from tests.plans import session_settings, count_shuffled_rows

TRIPS, REPEATED = 1_000, 20


@pytest.fixture
def raw(spark, warehouse):
    rows = [
        make_trip(offset_timestamp(n), source_file="a", tip_amount=-0.0)
        for n in range(TRIPS)
    ]
    duplicates = [
        row | {"source_file": "b", "tip_amount": 0.0} for row in rows[:REPEATED]
    ]
    return warehouse.save("delivered", make_raw_trips_df(spark, duplicates + rows))


def test_deduplication_avoids_shuffling_unique_trips(raw):
    deduplicated_df = cleaning.keep_first_deliveries(raw)
    assert 0 < count_shuffled_rows(deduplicated_df, "fare_amount") < TRIPS / 5
    assert (
        values(deduplicated_df, "source_file", "STRING(tip_amount)")
        == [("a", "0.0")] * TRIPS
    )


def test_duplicates_are_counted_without_shuffling_unique_trips(raw):
    checked_df = defects.checked_trips(raw)
    assert 0 < count_shuffled_rows(checked_df, "fare_amount") < TRIPS / 5
    assert values(checked_df, "copies") == [1] * (TRIPS - REPEATED) + [2] * REPEATED


def test_saturated_bloom_filter_does_not_merge_distinct_trips(raw, monkeypatch):
    monkeypatch.setattr(membership, "MAX_WORDS", 1)
    assert (
        cleaning.flag_duplicate_candidates(raw).filter("may_repeat").count()
        > 4 * REPEATED
    )
    assert (
        values(defects.checked_trips(raw), "copies")
        == [1] * (TRIPS - REPEATED) + [2] * REPEATED
    )


def test_fingerprint_check_counts_all_defects_without_shuffling_timestamps(awkward):
    counts_df = defects.count_defects(defects.checked_fingerprints(awkward.raw_trips()))
    assert count_shuffled_rows(counts_df, "pickup_datetime") == 0
    assert_same_rows(
        counts_df, defects.count_defects(defects.checked_trips(awkward.raw_trips()))
    )


def test_cleaning_audit_shuffles_only_duplicate_candidates(raw):
    audit_df = defects.cleaning_audit(raw)
    assert 0 < count_shuffled_rows(audit_df, "fare_amount") < TRIPS / 5
    actual = values(
        audit_df.filter("raw_count > 0"), "check_name", "raw_count", "cleaned_count"
    )
    assert actual == [("duplicates", REPEATED, 0), ("rows", TRIPS + REPEATED, TRIPS)]


def test_row_outcomes_shuffle_only_duplicate_candidates(raw):
    outcomes_df = defects.count_row_outcomes(raw)
    assert 0 < count_shuffled_rows(outcomes_df, "fare_amount") < TRIPS / 5
    actual = values(outcomes_df.filter("row_count > 0"), "outcome", "row_count")
    assert actual == [("duplicate", REPEATED), ("kept", TRIPS)]


def test_duplicates_by_source_avoids_shuffling_unique_trips_without_broadcast(
    spark, raw, monkeypatch
):
    monkeypatch.setattr(cleaning, "broadcast_if_small", lambda df: df)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        source_counts_df = profiling.count_duplicates_by_source(raw)
        assert 0 < count_shuffled_rows(source_counts_df, "fare_amount") < TRIPS / 5
    assert values(source_counts_df, "first_file", "repeat_file", "surplus_rows") == [
        ("a", "b", REPEATED)
    ]
