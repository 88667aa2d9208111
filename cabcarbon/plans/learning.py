"""Jobs that train a model on earlier trips, save it, and score later trips with the saved model.

Each job writes its predictions to a table and its holdout metrics to ``<table>_quality``. Models
are saved under ``models/`` in the warehouse.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.aggregates import trip_count
from cabcarbon.functions.formulas import HAS_DURATION, co2_kgs
from cabcarbon.models import anomalies, designs
from cabcarbon.models.evaluation import absolute_errors, compute_auc
from cabcarbon.models.features import with_model_features
from cabcarbon.models.forecast import forecast_year
from cabcarbon.models.staged import ModelSpec, StagedModel, fit
from cabcarbon.operators import cleaning, enrichment, series
from cabcarbon.schemas import ROUTE_COLUMNS, TRIP_TIME_COLUMNS
from cabcarbon.settings import (
    FLEETS,
    LIMITS,
    REPORTING_PERIOD,
    DateRange,
    Fleet,
    Limits,
)
from cabcarbon.sources.scratch import materialize
from cabcarbon.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

HOLDOUT_START_DATE = date(2023, 1, 1)
TRIP_KEY = ("fleet", *TRIP_TIME_COLUMNS, *ROUTE_COLUMNS)


def _materialize_examples(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize the model inputs to avoid cleaning trips in every stage, then add features."""
    projected = trips.select(
        *TRIP_KEY, "trip_distance", "duration_minutes", *extra_columns
    )
    return with_model_features(materialize(projected, "examples"))


def _is_held_out(holdout_start: date) -> Column:
    return F.col("pickup_datetime").cast("date") >= holdout_start


def _train_model(
    train_df: DataFrame, spec: ModelSpec, warehouse: Warehouse, name: str
) -> StagedModel:
    model_path = warehouse.path("models", name)
    fit(train_df, spec, model_path)
    return StagedModel.load(warehouse.spark, model_path)


def _train_and_score_holdout(
    examples: DataFrame,
    spec: ModelSpec,
    warehouse: Warehouse,
    name: str,
    holdout_start: date,
) -> DataFrame:
    model = _train_model(
        examples.filter(~_is_held_out(holdout_start)), spec, warehouse, name
    )
    return model.score(examples.filter(_is_held_out(holdout_start)))


def _report_metrics(metrics: DataFrame, warehouse: Warehouse, name: str) -> None:
    stored = warehouse.save(f"{name}_quality", metrics)
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "Held-out quality of %s: %s",
            name,
            [row.asDict() for row in stored.collect()],
        )


def _save_with_error_metrics(
    scored: DataFrame,
    warehouse: Warehouse,
    name: str,
    label_col: str,
    prediction_col: str,
) -> DataFrame:
    stored = warehouse.save(name, scored)
    _report_metrics(
        absolute_errors(stored, label_col, prediction_col, "baseline"), warehouse, name
    )
    return stored.drop("baseline")


def predict_co2(
    trips: DataFrame, warehouse: Warehouse, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict CO2 for holdout trips from the features known at booking: fleet and zones."""
    name = "co2_predictions"
    examples = _materialize_examples(trips, "co2_grams_per_mile")
    scored = _train_and_score_holdout(
        examples, designs.DISTANCE_AT_BOOKING, warehouse, name, holdout_start
    )
    predictions = scored.selectExpr(
        *TRIP_KEY,
        f"{co2_kgs('trip_distance')} AS actual_kg",
        f"{co2_kgs('exp(estimate)')} AS predicted_kg",
        f"{co2_kgs('exp(baseline)')} AS baseline",
    )
    return _save_with_error_metrics(
        predictions, warehouse, name, "actual_kg", "predicted_kg"
    )


def predict_duration(
    trips: DataFrame, warehouse: Warehouse, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict holdout trip duration in minutes by fleet, distance, time of week and pickup zone."""
    name = "duration_predictions"
    examples = _materialize_examples(trips)
    scored = _train_and_score_holdout(
        examples, designs.DURATION, warehouse, name, holdout_start
    )
    predictions = scored.selectExpr(
        *TRIP_KEY,
        "trip_distance",
        "duration_minutes",
        "exp(estimate) AS predicted_minutes",
        "exp(baseline) AS baseline",
    )
    return _save_with_error_metrics(
        predictions, warehouse, name, "duration_minutes", "predicted_minutes"
    )


def score_heavy_trips(
    trips: DataFrame,
    warehouse: Warehouse,
    threshold_kg: float = 3.0,
    holdout_start: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Predict the probability that each holdout trip's CO2 exceeds ``threshold_kg``.

    The features are fleet, zone and hour.
    """
    name = "heavy_trip_scores"
    labelled = trips.withColumn("is_heavy", F.round("trip_co2_kgs", 6) > threshold_kg)
    examples = _materialize_examples(labelled, "is_heavy").selectExpr(
        "*", "DOUBLE(is_heavy) AS heavy"
    )
    scored = _train_and_score_holdout(
        examples, designs.HEAVY_AT_PICKUP, warehouse, name, holdout_start
    )
    probability = "least(greatest(estimate, 0D), 1D) AS heavy_score"
    scores = scored.selectExpr(
        "fleet", *TRIP_TIME_COLUMNS, "pulocationid", "is_heavy", probability
    )
    stored = warehouse.save(name, scores)
    _report_metrics(compute_auc(stored, "is_heavy", "heavy_score"), warehouse, name)
    return stored


def impute_distance(
    raw: DataFrame,
    lookup: DataFrame,
    warehouse: Warehouse,
    fleets: Sequence[Fleet] = FLEETS,
    limits: Limits = LIMITS,
    holdout_start: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Impute miles and CO2 for otherwise valid trips with a null, NaN or zero distance.

    These rows have ``row_kind`` set to ``imputed``. Holdout trips with a known distance are also
    scored and marked ``holdout``. Imputed CO2 totals per fleet are written to ``imputed_co2``.
    """
    name = "distance_estimates"
    candidates = cleaning.filter_valid_rows(
        raw, limits, ["zero_passengers", "long_duration"]
    )
    is_known = F.expr(
        f"(trip_distance > 0 AND trip_distance <= {limits.max_miles}D) IS TRUE"
    )
    is_missing = F.expr(
        "trip_distance IS NULL OR isnan(trip_distance) OR trip_distance = 0"
    )
    trips = cleaning.deduplicate_trips(
        candidates.filter(HAS_DURATION).filter(is_known | is_missing)
    )
    examples = _materialize_examples(enrichment.with_features(trips))
    is_training = is_known & ~_is_held_out(holdout_start)
    model = _train_model(
        examples.filter(is_training), designs.DISTANCE_AFTER_TRIP, warehouse, name
    )
    estimates = (
        enrichment.with_emission_factor(
            model.score(examples.filter(~is_training)), lookup, fleets
        )
        .withColumn(
            "predicted_miles", F.least(F.exp("estimate"), F.lit(limits.max_miles))
        )
        .select(
            *TRIP_KEY,
            F.when(is_known, "holdout").otherwise("imputed").alias("row_kind"),
            F.when(is_known, F.col("trip_distance")).alias("actual_miles"),
            "predicted_miles",
            F.expr(co2_kgs("predicted_miles")).alias("predicted_kg"),
            F.exp("baseline").alias("baseline"),
        )
    )
    stored = _save_with_error_metrics(
        estimates, warehouse, name, "actual_miles", "predicted_miles"
    )
    imputed = stored.filter("row_kind = 'imputed'").groupBy("fleet")
    imputed_totals = imputed.agg(
        trip_count(), F.sum("predicted_kg").alias("imputed_kg")
    )
    warehouse.table("imputed_co2").write(imputed_totals)
    return stored


def forecast_last_year(
    trips: DataFrame,
    warehouse: Warehouse,
    period: DateRange = REPORTING_PERIOD,
    fleets: Sequence[Fleet] = FLEETS,
) -> DataFrame:
    """Forecast monthly CO2 for the last year of ``period`` from its earlier years."""
    forecast = forecast_year(
        series.build_monthly_series(trips, period, fleets), period.last.year
    )
    scored = forecast.withColumnRenamed("baseline_kg", "baseline")
    return _save_with_error_metrics(
        scored, warehouse, "co2_forecast", "actual_kg", "forecast_kg"
    )


def score_anomalies(
    trips: DataFrame, warehouse: Warehouse, threshold: float = 6.0
) -> DataFrame:
    """Fit models on all trips and compute each trip's anomaly score from its residuals."""
    projected = materialize(trips.select(*anomalies.INSPECTED_COLUMNS), "examples")
    examples = anomalies.with_anomaly_features(projected)
    models = {
        target: _train_model(examples, spec, warehouse, f"usual_{target}")
        for target, spec in anomalies.ANOMALY_MODEL_SPECS.items()
    }
    residuals = warehouse.save(
        "trip_deviations", anomalies.compute_residuals(examples, models)
    )
    return anomalies.anomaly_scores(residuals, threshold)
