"""Tests that sketch and sample estimates stay within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabcarbon.operators import sampling, sketches
from cabcarbon.queries import estimates
from cabcarbon.queries.shared_sql import WITH_RAW
from tests.builders import (
    co2_trips,
    offset_timestamp,
    make_raw_trips_df,
    collect_records,
    make_trip,
    values,
)
from tests.comparison import run_sql


def replicate_trip(spark, count):
    """Return ``count`` copies of the default trip with a sequential ``id`` column."""
    trip_df = make_raw_trips_df(spark, [make_trip()])
    return (
        spark.range(count).withColumn("fleet", F.lit("yellow")).join(trip_df, "fleet")
    )


def test_approx_quantiles_are_within_rank_error(spark, sample_folder, sample_trips):
    groups = sample_trips.groupby(["fleet", "pickup_year"]).kg
    actual = collect_records(estimates.approx_co2_quantiles(spark, sample_folder))
    assert len(actual) == len(groups)
    for row in actual:
        kg = groups.get_group((row["fleet"], row["pickup_year"]))
        assert row["trips"] == len(kg)
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_kg"]
            probability = percentile / 100
            assert (kg < estimate).sum() <= (probability + 0.002) * len(kg) + 1
            assert (kg <= estimate).sum() >= (probability - 0.002) * len(kg) - 1


@pytest.mark.parametrize("dataset", ["awkward_folder", "sample_folder"])
def test_approx_distinct_count_is_within_half_a_percent(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    distinct_sql = f"{WITH_RAW} SELECT DISTINCT * EXCLUDE (source_file) FROM raw"
    expected = run_sql(distinct_sql, folder).to_pandas().fleet.value_counts().to_dict()
    actual = values(
        estimates.approx_duplicate_rate(spark, folder), "fleet", "distinct_estimate"
    )
    assert dict(actual) == pytest.approx(expected, rel=0.005, abs=2)


@pytest.mark.parametrize("distinct", [1, 200_000, 3_000_000])
def test_duplicate_rate_stays_accurate_when_sketches_saturate(spark, distinct):
    raw_df = replicate_trip(spark, 4_000_000).withColumn(
        "vendorid", F.col("id") % distinct
    )
    (actual,) = collect_records(sketches.estimate_duplicate_rate(raw_df))
    assert actual["distinct_estimate"] == pytest.approx(distinct, rel=0.005)


def test_approx_distinct_routes_counts_each_route_once_per_period(
    spark, sample_folder, sample_trips
):
    trips_with_route = sample_trips.dropna(subset=["pulocationid", "dolocationid"])
    expected = {}
    for period_format in ("%Y-%m", "%Y", "all"):
        labelled_trips = trips_with_route.assign(
            label=trips_with_route.pickup_datetime.dt.strftime(period_format)
        )
        routes = labelled_trips.drop_duplicates(
            ["fleet", "label", "pulocationid", "dolocationid"]
        )
        expected |= routes.groupby(["fleet", "label"]).size().to_dict()
    rows = collect_records(estimates.approx_distinct_routes(spark, sample_folder))
    actual = {
        (row["fleet"], row["period_label"]): row["route_estimate"] for row in rows
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def assert_frequent_routes(actual_df, raw_pdf):
    counts = raw_pdf.groupby(["fleet", "pulocationid", "dolocationid"]).size()
    error_bound = 0.001 * counts.groupby("fleet").transform("sum")
    estimated = actual_df.toPandas().set_index(counts.index.names).row_estimate
    assert set(counts[counts >= 2 * error_bound].index) <= set(estimated.index)
    assert set(estimated.index) <= set(counts[counts >= error_bound].index)
    assert (
        (estimated - counts[estimated.index]).abs() <= error_bound[estimated.index]
    ).all()


def test_frequent_routes_on_sample_data(spark, sample_folder):
    raw_pdf = run_sql(f"{WITH_RAW} SELECT * FROM raw", sample_folder).to_pandas()
    assert_frequent_routes(
        estimates.approx_frequent_routes(spark, sample_folder), raw_pdf
    )


def test_finds_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    pickup_zone = F.expr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 3 = 1 THEN id % 166 ELSE id END"
    )
    raw_df = replicate_trip(spark, 400_000).withColumn("pulocationid", pickup_zone)
    routes_pdf = (
        raw_df.select("fleet", "pulocationid", "dolocationid").toArrow().to_pandas()
    )
    assert_frequent_routes(sketches.estimate_frequent_routes(raw_df), routes_pdf)


def test_sampled_means_are_within_error_bounds(spark, sample_folder, sample_trips):
    groups = sample_trips.groupby(["fleet", "hour_of_day"]).kg
    actual = collect_records(estimates.sampled_hourly_means(spark, sample_folder))
    assert len(actual) == len(groups)
    for row in actual:
        kg = groups.get_group((row["fleet"], row["hour_of_day"]))
        assert (row["trips"], row["sample_size"]) == (len(kg), min(len(kg), 1000))
        standard_error = kg.std(ddof=0) * np.sqrt(
            (1 - row["sample_size"] / len(kg)) / row["sample_size"]
        )
        assert row["standard_error"] == pytest.approx(standard_error, rel=0.4)
        assert row["avg_kg_estimate"] == pytest.approx(
            kg.mean(), abs=5 * standard_error + 1e-9
        )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    trips_df = co2_trips(
        spark, [make_trip(offset_timestamp(second)) for second in range(2000)]
    )

    def sample_pickups(df, seed):
        return values(sampling.hourly_sample(df, 100, seed), "pickup_datetime")

    sample = sample_pickups(trips_df, 1)
    assert len(set(sample)) == 100
    assert 30 < sum(pickup < offset_timestamp(1000) for pickup in sample) < 70
    assert (
        sample
        == sample_pickups(trips_df.repartition(5), 1)
        != sample_pickups(trips_df, 2)
    )
