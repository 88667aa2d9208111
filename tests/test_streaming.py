"""Test that streaming results match batch results regardless of arrival order, restarts and replays."""

import os
import random
import shutil
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabcarbon import FLEETS
from cabcarbon.queries import streams
from cabcarbon.sources.dataset import build_source_schema
from cabcarbon.streaming.combined import AllReports
from cabcarbon.streaming.extremes import RunningExtremes
from cabcarbon.streaming.ingest import CleanAndEnrich, FileQuality, RawIngest
from cabcarbon.streaming.refunds import RefundMatches
from cabcarbon.streaming.spells import ZoneSessions
from cabcarbon.streaming.totals import (
    DailyTotalsPublisher,
    MonthlyTotals,
    SlidingDistrictTotals,
)
from tests.builders import (
    to_fleet_source_rows,
    offset_timestamp,
    make_raw_trips_df,
    make_trip,
    values,
    write_parquet,
)

JOBS = {
    "ingest": (lambda tables, _: RawIngest(tables), streams.STREAM_INGEST_TRIPS_SQL),
    "quality": (lambda tables, _: FileQuality(tables), streams.STREAM_FILE_QUALITY_SQL),
    "refunds": (
        lambda tables, _: RefundMatches(tables),
        streams.STREAM_REFUND_MATCHES_SQL,
    ),
    "enrich": (CleanAndEnrich, streams.STREAM_CLEAN_ENRICH_SQL),
    "months": (MonthlyTotals, streams.STREAM_MONTHLY_TOTALS_SQL),
    "days": (DailyTotalsPublisher, streams.STREAM_DAILY_CLOSE_SQL),
    "extremes": (RunningExtremes, streams.STREAM_RUNNING_EXTREMES_SQL),
    "districts": (SlidingDistrictTotals, streams.STREAM_SLIDING_DISTRICT_CO2_SQL),
    "spells": (ZoneSessions, streams.STREAM_ZONE_SPELLS_SQL),
}


def write_landing_part(folder, part_number, rows):
    for fleet in FLEETS:
        path = folder / fleet.name / f"{part_number}.parquet"
        write_parquet(
            path, to_fleet_source_rows(rows, fleet), build_source_schema(fleet)
        )


def test_late_trip_merges_two_sessions(spark, awkward, warehouse):
    job = ZoneSessions(warehouse, awkward)
    job.process(
        make_raw_trips_df(
            spark, [make_trip(offset_timestamp(s)) for s in (0, 1, 2, 1202, 1203, 1204)]
        ),
        0,
    )
    assert values(job.result(), "trips") == [3, 3]
    job.process(make_raw_trips_df(spark, [make_trip(offset_timestamp(602))]), 1)
    assert values(job.result(), "trips", "last_pickup") == [(7, offset_timestamp(1204))]


def test_batch_rewrites_only_affected_year_partitions(spark, awkward, warehouse):
    job = MonthlyTotals(warehouse, awkward)
    job.process(
        make_raw_trips_df(spark, [make_trip(datetime(2015, 1, 1)), make_trip()]), 0
    )
    initial_files = set(job.result().inputFiles())
    job.process(
        make_raw_trips_df(
            spark, [make_trip(datetime(2015, 1, 1)), make_trip(miles=20.0)]
        ),
        1,
    )
    unchanged_files = initial_files.intersection(job.result().inputFiles())
    assert [path.split("/")[-2] for path in unchanged_files] == ["part_key=2015"]
    assert values(job.result(), "trips", "total_kg", "max_kg") == [
        (1, 4, 4),
        (2, 12, 8),
    ]


def test_daily_totals_record_rejection_reasons(spark, awkward, warehouse):
    february_source = {"source_file": "yellow_tripdata_2024-02.parquet"}
    rows = [
        make_trip(datetime(2024, 1, 30), **february_source),
        make_trip(datetime(2024, 1, 29, 23, 59, 59), **february_source),
        make_trip(datetime(2024, 3, 1), **february_source),
        make_trip(pickup_datetime=None),
        make_trip(source_file="notes"),
    ]
    job = DailyTotalsPublisher(warehouse, awkward, allowed_days_late=2)
    job.process(make_raw_trips_df(spark, rows), 0)
    assert values(job.result(), "day(pickup_date)") == [30]
    reasons = values(job.set_aside.read(), "reason")
    assert reasons == [
        "no_file_month",
        "no_pickup",
        "pickup_after_file_month",
        "too_late",
    ]


def test_late_rows_across_all_days_shuffle_few_historical_rows(
    spark, awkward, warehouse
):
    job = MonthlyTotals(warehouse, awkward)
    job.process(
        make_raw_trips_df(
            spark, [make_trip(offset_timestamp(n * 144)) for n in range(18_000)]
        ),
        0,
    )
    late_df = make_raw_trips_df(
        spark,
        [make_trip(offset_timestamp(day * 86_400 + day % 2)) for day in range(30)],
    )
    assert 15 <= job.seen.matching(late_df, 1).count() < 150
    job.process(late_df, 1)
    assert values(job.result(), "sum(trips)") == [18_015]


def test_published_snapshot_stays_readable_after_refresh(spark, awkward, warehouse):
    job = AllReports(warehouse, awkward)
    job.process(make_raw_trips_df(spark, [make_trip()]), 0)
    snapshot_df = job.result()
    job.process(make_raw_trips_df(spark, [make_trip(), make_trip(miles=20.0)]), 1)
    assert (values(snapshot_df, "largest_kg"), values(job.result(), "largest_kg")) == (
        [4],
        [8],
    )
    assert values(job.reports[MonthlyTotals.name].result(), "trips") == [2]


def test_sessions_extend_across_year_boundary_without_rewriting_other_years(
    spark, awkward, warehouse
):
    def make_new_year_trips(*offsets_seconds):
        return [
            make_trip(offset_timestamp(offset, datetime(2024, 1, 1)))
            for offset in offsets_seconds
        ]

    job = ZoneSessions(warehouse, awkward)
    job.process(
        make_raw_trips_df(
            spark, [*make_new_year_trips(-500, 500), make_trip(datetime(2015, 5, 5))]
        ),
        0,
    )
    partition_2015 = job.table.current().parts["2015"]
    job.process(make_raw_trips_df(spark, make_new_year_trips(50)), 1)
    job.process(make_raw_trips_df(spark, make_new_year_trips(1_100, 1_701)), 2)
    assert values(job.table.read(), "trips") == [1, 1, 4]
    assert job.table.current().parts["2015"] == partition_2015
