"""Tests that evaluate models on holdout trips and synthetic data with known patterns."""

import math
import random
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from cabcarbon import Dataset
from cabcarbon.errors import MissingInputError
from cabcarbon.models import hour_effects, profiles
from cabcarbon.models.forecast import forecast_year
from cabcarbon.models.staged import ModelSpec, Stage, StagedModel, fit
from cabcarbon.plans import learning
from cabcarbon.queries import learning as queries
from cabcarbon.schemas import DATE, DOUBLE, STRING, schema
from cabcarbon.sources.literals import create_literal_df
from tests.builders import (
    co2_trips,
    offset_timestamp,
    make_lookup_df,
    make_raw_trips_df,
    collect_records,
    make_trip,
    values,
)


@pytest.fixture
def sample(spark, sample_folder):
    return Dataset(spark, sample_folder)


def split(trips_pdf):
    is_holdout = trips_pdf.pickup_datetime >= "2023-01-01"
    return trips_pdf[~is_holdout], trips_pdf[is_holdout]


def compute_baseline_errors(trips_pdf, column):
    train_pdf, holdout_pdf = split(trips_pdf)
    return (
        holdout_pdf[column]
        - holdout_pdf.fleet.map(train_pdf.groupby("fleet")[column].median())
    ).abs()


def test_stages_fit_residuals_and_skip_unknown_keys(spark, tmp_path):
    input_schema = schema(fleet=STRING, zone=STRING, y=DOUBLE)
    train_rows = [("a", "near", 1.0)] * 3 + [("a", "far", 5.0)] * 2
    spec = ModelSpec("y", 9.0, (Stage(("fleet",)), Stage(("zone",), prior_rows=2)))
    fit(create_literal_df(spark, train_rows, input_schema), spec, str(tmp_path))
    holdout_rows = [
        ("a", "far", 0.0),
        ("a", "new", 1.0),
        ("a", None, 2.0),
        ("b", None, 3.0),
    ]
    scored_df = StagedModel.load(spark, str(tmp_path)).score(
        create_literal_df(spark, holdout_rows, input_schema)
    )
    actual = values(scored_df, "y", "estimate", "baseline")
    assert actual == [(0, 3, 1), (1, 1, 1), (2, 1, 1), (3, 9, 9)]


def test_model_cannot_be_loaded_after_failed_refit(spark, tmp_path):
    train_df = create_literal_df(spark, [("a", 1.0)], schema(fleet=STRING, y=DOUBLE))
    fit(train_df, ModelSpec("y", 0.0, (Stage(("fleet",)),)), str(tmp_path))
    with pytest.raises(AnalysisException):
        fit(
            train_df,
            ModelSpec("y", 5.0, (Stage(("fleet",)), Stage(("absent",)))),
            str(tmp_path),
        )
    with pytest.raises(MissingInputError, match="No finished model"):
        StagedModel.load(spark, str(tmp_path))


def test_co2_predictions_beat_median_baseline(sample, sample_trips, warehouse):
    predictions_pdf = learning.predict_co2(sample.co2_trips(), warehouse).toPandas()
    errors = (predictions_pdf.predicted_kg - predictions_pdf.actual_kg).abs()
    baseline_errors = compute_baseline_errors(sample_trips, "kg")
    assert len(predictions_pdf) == len(baseline_errors)
    assert errors.mean() <= 0.5 * baseline_errors.mean()
    metrics_pdf = warehouse.table("co2_predictions_quality").read().toPandas()
    errors_by_fleet = metrics_pdf[["model_mean_error", "baseline_mean_error"]]
    reported_errors = np.average(errors_by_fleet, axis=0, weights=metrics_pdf.held_out)
    assert list(reported_errors) == pytest.approx(
        [errors.mean(), baseline_errors.mean()], rel=0.01
    )


def test_duration_predictions_beat_median_baseline(spark, sample_folder, sample_trips):
    predictions_pdf = queries.predict_trip_duration(spark, sample_folder).toPandas()
    baseline_errors = compute_baseline_errors(sample_trips, "duration_minutes")
    assert len(predictions_pdf) == len(baseline_errors)
    errors = (
        predictions_pdf.predicted_minutes - predictions_pdf.duration_minutes
    ).abs()
    assert errors.median() <= 0.4 * baseline_errors.median()


def test_imputed_distances_beat_median_baseline(spark, sample_folder, sample_trips):
    predictions_pdf = queries.impute_missing_distance(spark, sample_folder).toPandas()
    holdout_pdf = predictions_pdf[predictions_pdf.row_kind == "holdout"]
    baseline_errors = compute_baseline_errors(sample_trips, "trip_distance")
    assert len(predictions_pdf) > len(holdout_pdf) == len(baseline_errors)
    assert predictions_pdf.predicted_miles.between(0, 100, inclusive="right").all()
    errors = (holdout_pdf.predicted_miles - holdout_pdf.actual_miles).abs()
    assert errors.median() <= 0.3 * baseline_errors.median()


def test_imputes_only_missing_distances(spark, warehouse):
    train_rows = [make_trip(datetime(2020, 1, day), miles=5.0) for day in (1, 2, 3)]
    missing_distance_rows = [
        make_trip(miles=miles) for miles in (None, None, 0.0, math.nan)
    ]
    invalid_rows = [
        make_trip(miles=-1.0),
        make_trip(miles=101.0),
        make_trip(miles=None, passenger_count=0),
    ]
    raw_df = make_raw_trips_df(spark, train_rows + missing_distance_rows + invalid_rows)
    imputed_df = learning.impute_distance(raw_df, make_lookup_df(spark), warehouse)
    assert values(imputed_df, "row_kind", "actual_miles") == [("imputed", None)] * 3
    assert values(warehouse.table("imputed_co2").read(), "imputed_kg") == pytest.approx(
        [3 * 2.0]
    )


def test_heavy_trip_scores_meet_auc_threshold(sample, warehouse):
    def compute_auc(pdf):
        num_positives = pdf.is_heavy.sum()
        u_statistic = (
            pdf.heavy_score.rank()[pdf.is_heavy].sum()
            - num_positives * (num_positives + 1) / 2
        )
        return u_statistic / (num_positives * (len(pdf) - num_positives))

    scores_pdf = learning.score_heavy_trips(sample.co2_trips(), warehouse).toPandas()
    assert scores_pdf.heavy_score.between(0, 1).all()
    assert compute_auc(scores_pdf) >= 0.65
    reported_auc = dict(
        values(warehouse.table("heavy_trip_scores_quality").read(), "fleet", "auc")
    )
    expected_auc = {
        fleet: compute_auc(fleet_pdf)
        for fleet, fleet_pdf in scores_pdf.groupby("fleet")
    }
    assert reported_auc == pytest.approx(expected_auc, abs=1e-3)


def test_holdout_trips_do_not_leak_into_training(spark, warehouse):
    train_rows = [make_trip(datetime(2022, 12, 31, 23, 59, 59), miles=5.0)]
    routes = [(1, 2), (1, 2), (None, 2), (77, None), (77, 78)]
    holdout_rows = [
        make_trip(datetime(2023, 1, 1), miles=50.0 + n, route=r)
        for n, r in enumerate(routes)
    ]
    unseen_fleet_trip = make_trip(fleet="green", route=(8, 9))
    rows = [*train_rows, *holdout_rows, unseen_fleet_trip]
    predictions_df = learning.predict_co2(co2_trips(spark, rows), warehouse)
    assert values(predictions_df, "predicted_kg") == pytest.approx([0.6] + [2.0] * 5)


def test_forecast_is_robust_to_missing_and_outlier_months(spark):
    def compute_seasonal_kg(year, month):
        return 1000 * 0.95 ** (year - 2015 + month / 12) * (1 + 0.2 * math.sin(month))

    outliers = {
        (2023, 4): 3.0,
        (2023, 11): 0.0,
        (2022, 4): 0.0,
        (2023, 7): 50_000.0,
        (2024, 1): 1e9,
    }
    rows = [
        (
            fleet,
            date(year, month, 1),
            outliers.get((year, month), compute_seasonal_kg(year, month)) * scale,
        )
        for fleet, scale in [("yellow", 1), ("green", 0)]
        for year in range(2015, 2025)
        for month in range(1, 13)
    ]
    monthly_df = create_literal_df(
        spark, rows, schema(fleet=STRING, month_start=DATE, total_kg=DOUBLE)
    )
    actual = values(
        forecast_year(monthly_df, 2024), "fleet", "month_start", "forecast_kg"
    )
    expected = [0] * 12 + [compute_seasonal_kg(2024, month) for month in range(1, 13)]
    assert [kg for *_, kg in actual] == pytest.approx(expected, rel=0.01)


def test_forecast_on_sample_data_is_within_tolerance(spark, sample_folder):
    forecast_pdf = queries.forecast_monthly_co2(spark, sample_folder).toPandas()
    yellow_pdf = forecast_pdf[forecast_pdf.fleet == "yellow"]
    assert len(forecast_pdf) == 24
    assert (
        yellow_pdf.forecast_kg - yellow_pdf.actual_kg
    ).abs().sum() <= 0.15 * yellow_pdf.actual_kg.sum()


def test_trip_clusters_are_compact_and_assigned_by_nearest_centroid(
    spark, sample_folder, sample_trips
):
    clusters_pdf = (
        queries.cluster_trip_profiles(spark, sample_folder)
        .toPandas()
        .sort_values("cluster_id")
    )
    points = np.log(sample_trips[["trip_distance", "avg_mph"]].to_numpy())
    centroids = np.log(clusters_pdf[["centre_miles", "centre_mph"]].to_numpy())
    squared_distances = (((points[:, None] - centroids) / points.std(axis=0)) ** 2).sum(
        axis=2
    )
    assignments = squared_distances.argmin(axis=1)
    assert clusters_pdf.centre_miles.is_monotonic_increasing
    assert squared_distances.min(axis=1).mean() <= 0.7
    assert list(clusters_pdf.trips) == list(np.bincount(assignments))
    assert list(clusters_pdf.total_kg) == pytest.approx(
        np.bincount(assignments, sample_trips.kg)
    )


def test_trip_profiles_with_fewer_trips_than_clusters(spark):
    clusters_df = profiles.trip_profiles(
        co2_trips(spark, [make_trip(), make_trip(offset_timestamp(60))])
    )
    assert values(clusters_df, "cluster_id", "trips") == [(1, 2)] + [
        (n, 0) for n in range(2, 7)
    ]
    assert profiles.trip_profiles(co2_trips(spark, [])).isEmpty()


def test_hour_effects_match_least_squares_per_connected_component(spark):
    rng = random.Random(0)
    components = [([0, 1, 2, 23], [1, 2, 3]), ([7, 8], [4, 5]), ([12], [6])]
    cells = [
        (rng.choice(h), rng.choice(z), n) for n, (h, z) in enumerate(components * 40)
    ]
    rows = [
        make_trip(
            datetime(2024, 1, 1, hour), miles=rng.uniform(1, 9) + zone, route=(zone, n)
        )
        for hour, zone, n in cells
    ]
    trips_pdf = co2_trips(spark, rows).toPandas()
    expected = {}
    for hours, _ in components:
        component_pdf = trips_pdf[trips_pdf.hour_of_day.isin(hours)]
        dummies = np.hstack(
            [
                pd.get_dummies(component_pdf.hour_of_day),
                pd.get_dummies(component_pdf.pulocationid),
            ]
        )
        effects = np.linalg.lstsq(dummies * 1.0, component_pdf.trip_co2_kgs)[0][
            : len(hours)
        ]
        effects -= np.average(effects, weights=dummies.sum(axis=0)[: len(hours)])
        expected |= dict(zip(hours, trips_pdf.trip_co2_kgs.mean() + effects))
    actual_df = hour_effects.zone_adjusted_hour_means(
        co2_trips(spark, [*rows, make_trip(route=(None, 1))])
    )
    assert dict(values(actual_df, "hour_of_day", "adjusted_avg_kg")) == pytest.approx(
        expected
    )


def test_flags_injected_anomalies_with_correct_reason(spark, warehouse):
    rng = random.Random(0)

    def make_random_trip(
        trip_id, zone, distance_factor=1.0, duration_factor=1.0, fare_factor=1.0
    ):
        miles = zone * distance_factor * rng.uniform(0.9, 1.1)
        seconds = 300 * miles * duration_factor * rng.uniform(0.8, 1.25)
        fare = (3 + 2.5 * miles) * fare_factor
        return make_trip(
            offset_timestamp(trip_id),
            seconds,
            miles,
            (0, zone),
            fare_amount=fare,
            vendorid=trip_id,
        )

    normal_trips = [
        make_random_trip(trip_id, rng.randint(1, 8)) for trip_id in range(10, 900)
    ]
    anomalous_trips = [
        make_random_trip(1, 2, distance_factor=4),
        make_random_trip(2, 3, duration_factor=0.15),
        make_random_trip(3, 4, fare_factor=20),
    ]
    null_route_trip = make_trip(
        miles=60.0, route=(None, None), fare_amount=None, vendorid=4
    )
    scored_df = learning.score_anomalies(
        co2_trips(spark, [*normal_trips, *anomalous_trips, null_route_trip]), warehouse
    )
    rows_by_id = {row["vendorid"]: row for row in collect_records(scored_df)}
    flagged = {
        trip_id: row["suspect_aspect"]
        for trip_id, row in rows_by_id.items()
        if row["is_anomaly"]
    }
    assert flagged == {1: "distance", 2: "duration", 3: "fare"}
    assert (len(rows_by_id), rows_by_id[4]["anomaly_score"]) == (894, 0)
