"""Detect trips with an anomalous combination of distance, duration and fare."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.clock import pickup_year
from cabcarbon.functions.parsing import is_finite
from cabcarbon.models.designs import TYPICAL_FARE, TYPICAL_MILES, TYPICAL_MINUTES
from cabcarbon.models.features import TIME_OF_WEEK, ZONE_PAIR, with_model_features
from cabcarbon.models.staged import LOG_RESOLUTION, ModelSpec, Stage, StagedModel
from cabcarbon.operators.joins import broadcast_if_small
from cabcarbon.operators.ranking import compute_binned_quantiles
from cabcarbon.schemas import ROUTE_COLUMNS, TRIP_TIME_COLUMNS
from cabcarbon.sources.scratch import checkpoint

INSPECTED_COLUMNS = (
    "fleet",
    "vendorid",
    *TRIP_TIME_COLUMNS,
    *ROUTE_COLUMNS,
    "ratecodeid",
    "trip_distance",
    "duration_minutes",
    "fare_amount",
)

# Predict distance from the zones, duration from distance and time of week, and fare from distance,
# duration and that year's tariff. Each trip contributes to its own group's median, so a group
# needs a few rows before an outlier can be detected.
ANOMALY_MODEL_SPECS = {
    "distance": ModelSpec(
        "log_miles", math.log(TYPICAL_MILES), (Stage(ZONE_PAIR, min_rows=3),)
    ),
    "duration": ModelSpec(
        "log_minutes",
        math.log(TYPICAL_MINUTES),
        (
            Stage(("distance_band",), min_rows=3),
            Stage(("fleet", *TIME_OF_WEEK), prior_rows=10),
        ),
    ),
    "fare": ModelSpec(
        "log_fare",
        math.log(TYPICAL_FARE),
        (
            Stage(("tariff", "distance_band"), min_rows=3),
            Stage(("tariff", "pickup_year"), prior_rows=3),
            Stage(("tariff", "duration_band"), prior_rows=10),
        ),
    ),
}

# Compare residuals within a tariff, since negotiated fares vary more than metered ones.
PEER_GROUP_KEYS = ["fleet", "tariff"]

# This fraction of a normal distribution lies within this many standard deviations of the mean.
SPREAD_QUANTILE = 0.9
SPREAD_Z_SCORE = 1.645

# Floor on the spread, so residuals of a few percent are not flagged even when most are zero.
MIN_SPREAD = 0.05


def with_anomaly_features(trips: DataFrame) -> DataFrame:
    """Add the columns used by ``ANOMALY_MODEL_SPECS``. Refunds use the absolute fare amount."""
    fare = F.abs("fare_amount")
    return with_model_features(trips).select(
        "*",
        pickup_year(),
        F.when(is_finite(fare), F.log1p(fare)).alias("log_fare"),
        F.coalesce(F.col("ratecodeid").cast("string"), F.lit("")).alias("tariff"),
    )


def compute_residuals(
    trip_features: DataFrame, models: Mapping[str, StagedModel]
) -> DataFrame:
    """Compute log(actual / expected) per trip and metric; null if no similar trips were seen."""
    for metric, model in models.items():
        residual = F.col(ANOMALY_MODEL_SPECS[metric].target) - F.col("estimate")
        trip_features = model.score(trip_features).withColumn(
            metric, F.when(F.col("is_familiar"), residual)
        )
    return trip_features.select(*INSPECTED_COLUMNS, "tariff", *models)


def _compute_robust_stddevs(residuals: DataFrame) -> DataFrame:
    """Compute a map from metric to robust standard deviation for each fleet and tariff."""
    unpivoted = residuals.unpivot(
        PEER_GROUP_KEYS, list(ANOMALY_MODEL_SPECS), "aspect", "deviation"
    )
    abs_residual = F.abs("deviation")
    quantiles = compute_binned_quantiles(
        unpivoted,
        [*PEER_GROUP_KEYS, "aspect"],
        abs_residual,
        LOG_RESOLUTION,
        SPREAD_QUANTILE,
    )
    stddev = F.greatest(F.col("quantile") / SPREAD_Z_SCORE, F.lit(MIN_SPREAD))
    stddev_by_metric = F.map_from_entries(F.collect_list(F.struct("aspect", stddev)))
    return checkpoint(
        quantiles.groupBy(*PEER_GROUP_KEYS).agg(stddev_by_metric.alias("spreads"))
    )


def anomaly_scores(residuals: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Score each trip by the largest absolute robust z-score among its residuals.

    ``suspect_aspect`` names that metric, and each ``<metric>_ratio`` is actual / expected.
    """
    metric_scores = [
        F.expr(
            f"struct(abs({metric}) / spreads.{metric} AS score, '{metric}' AS aspect)"
        )
        for metric in ANOMALY_MODEL_SPECS
    ]
    # The standard deviation lookup has one row per fleet and tariff.
    return (
        residuals.join(
            broadcast_if_small(_compute_robust_stddevs(residuals)),
            PEER_GROUP_KEYS,
            "left",
        )
        .withColumn("worst", F.greatest(*metric_scores))
        .selectExpr(
            *INSPECTED_COLUMNS,
            *(f"exp({metric}) AS {metric}_ratio" for metric in ANOMALY_MODEL_SPECS),
            "coalesce(worst.score, 0D) AS anomaly_score",
            "IF(worst.score > 0, worst.aspect, NULL) AS suspect_aspect",
        )
        .withColumn("is_anomaly", F.col("anomaly_score") > threshold)
    )
