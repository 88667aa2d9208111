"""Tests that jobs that modify stored tables are idempotent and recover from interruptions."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from cabcarbon.plans import clean, corrections, transform
from cabcarbon.schemas import (
    EMISSION_REVISIONS_SCHEMA,
    RAW_TRIPS_SCHEMA,
    TIMESTAMP_NTZ,
    schema,
)
from cabcarbon.sources.literals import create_literal_df
from cabcarbon.sources.table import Table
from tests.builders import make_df, make_lookup_df, make_raw_trips_df, make_trip, values


def make_reissue_df(spark, day, rows):
    reissued_rows = [row | {"issued_at": datetime(2024, 6, day)} for row in rows]
    return make_df(
        spark, reissued_rows, schema(RAW_TRIPS_SCHEMA, issued_at=TIMESTAMP_NTZ)
    )


def revisions(spark, *changes):
    rows = [
        (
            revision_id,
            vehicle_type,
            None,
            None,
            None,
            grams_per_mile,
            None,
            revision_date,
        )
        for revision_id, (vehicle_type, grams_per_mile, revision_date) in enumerate(
            changes
        )
    ]
    return create_literal_df(spark, rows, EMISSION_REVISIONS_SCHEMA)


def test_reissue_completes_partially_replaced_file(spark, warehouse):
    reissue_df = make_reissue_df(spark, 1, [make_trip(miles=1.0), make_trip(miles=2.0)])
    warehouse.raw_trips.write(reissue_df.limit(1))
    corrections.apply_reissues(reissue_df, warehouse)
    assert values(warehouse.raw_trips.read(), "trip_distance") == [1.0, 2.0]


def test_restatement_upserts_and_deletes_only_affected_months(spark, warehouse):
    def make_trip_in_month(month, source_file):
        return make_trip(datetime(2024, month, 1), source_file=source_file)

    original_rows = [
        make_trip_in_month(1, "a"),
        make_trip_in_month(2, "a"),
        make_trip_in_month(2, "b"),
        make_trip_in_month(5, "b"),
    ]
    corrections.store_monthly_totals(
        make_raw_trips_df(spark, original_rows), make_lookup_df(spark), warehouse
    )
    # Omit May from the raw rows, so its total is preserved only if it is not recomputed.
    raw_df = make_raw_trips_df(spark, original_rows[:3])
    inputs = (
        raw_df,
        make_reissue_df(spark, 1, [make_trip_in_month(3, "a")]),
        make_lookup_df(spark),
    )
    columns = ("month(month_start)", "kg_before", "kg_after")

    first_run_df = corrections.restate_monthly_totals(*inputs, warehouse)
    assert values(first_run_df, *columns) == [
        (1, 4, 0),
        (2, 4, 4),
        (3, 0, 4),
        (5, 4, 4),
    ]
    second_run_df = corrections.restate_monthly_totals(*inputs, warehouse)
    assert values(second_run_df, *columns) == [(2, 4, 4), (3, 4, 4), (5, 4, 4)]
