"""Test the query plan properties required to run at scale."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cabcarbon import DateRange
from cabcarbon.errors import CabCarbonError
from cabcarbon.operators import (
    cleaning,
    defects,
    distribution,
    enrichment,
    extremes,
    plausibility,
    sampling,
)
from cabcarbon.operators.joins import broadcast_if_small
from cabcarbon.sources import scratch
from cabcarbon.sources.pruning import period_filter, pickup_day_filter
from tests.builders import co2_trips, make_raw_trips_df, make_trip
from tests.plans import get_executed_plan, get_explain_output, session_settings

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_cleaning_pushes_down_filters_and_shuffles_once(awkward):
    assert "LessThanOrEqual(trip_distance,100.0)" in get_explain_output(
        awkward.cleaned_trips(), "formatted"
    )
    assert (
        get_explain_output(awkward.co2_trips()).count("Exchange hashpartitioning") == 1
    )


def test_cleaning_audit_scans_and_shuffles_trips_once(awkward):
    plan = get_explain_output(defects.cleaning_audit(awkward.raw_trips()))
    assert plan.count("Exchange hashpartitioning(pickup_datetime") == 1
    assert plan.count("FileScan") == len(awkward.fleets)


def test_deduplication_does_not_sort(awkward):
    assert "Sort" not in get_explain_output(
        cleaning.keep_first_deliveries(awkward.raw_trips())
    )


def test_enrichment_uses_broadcast_join_without_shuffle(spark, awkward):
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = get_explain_output(
            enrichment.enrich(awkward.raw_trips(), awkward.lookup())
        )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize(("rows", "is_broadcast"), [(10, True), (11, False)])
def test_broadcast_if_small_respects_row_limit(spark, rows, is_broadcast):
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(rows), row_limit=10), "id"
        )
        assert ("Broadcast" in get_explain_output(joined_df)) == is_broadcast


@pytest.mark.parametrize(
    "operator",
    [
        extremes.findings,
        distribution.co2_percentiles,
        distribution.rank_in_zone,
        plausibility.route_outliers,
        sampling.hourly_sample,
    ],
)
def test_operators_that_reuse_trips_scan_them_once(awkward, operator):
    plan = get_executed_plan(operator(awkward.co2_trips()))
    assert plan.count("FileScan parquet [vendorid") == len(awkward.fleets)


def test_top_co2_trips_uses_partial_window_group_limit(awkward):
    assert "row_number(), 10, Partial" in get_explain_output(
        extremes.get_top_co2_trips(awkward.co2_trips(), 10)
    )


@pytest.mark.parametrize(
    "operator", [distribution.rank_in_zone, plausibility.route_outliers]
)
def test_hot_route_uses_skew_join_when_broadcast_is_disabled(
    spark, warehouse, operator
):
    base_df = co2_trips(spark, [make_trip()])
    replicated_df = base_df.withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.lit(60_000)))
    ).repartition(4)
    column_overrides = {
        "pulocationid": F.expr("IF(n % 10 = 0, n % 1000, 1)"),
        "pickup_datetime": F.expr("pickup_datetime + INTERVAL '1' SECOND * n"),
    }
    trips_df = warehouse.save("trips", replicated_df.withColumns(column_overrides))
    small_partition_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with session_settings(spark, NO_AUTOMATIC_BROADCAST | small_partition_settings):
        assert "skew=true" in get_executed_plan(operator(trips_df))


def test_stored_trip_reads_prune_months_and_columns(spark, awkward, warehouse):
    warehouse.enriched_trips.write(awkward.co2_trips())
    since_march_df = warehouse.enriched_trips.read(
        period_filter(DateRange(date(2024, 3, 9), date.max))
    )
    plan = get_explain_output(
        extremes.avg_by_group(since_march_df, "hour_of_day"), "formatted"
    )
    assert "GreaterThanOrEqual(pickup_month,2024-03-01)" in plan
    assert "vendorid" not in plan
    january_df = warehouse.enriched_trips.read(
        pickup_day_filter(make_raw_trips_df(spark, [make_trip()]))
    )
    assert "LessThanOrEqual(pickup_month,2024-01-01)" in get_explain_output(
        january_df, "formatted"
    )


def make_stub_cluster_session(settings):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_session_requires_checkpoint_dir():
    configured_session = make_stub_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(CabCarbonError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_stub_cluster_session({}))
