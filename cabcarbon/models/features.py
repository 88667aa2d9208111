"""Feature columns for the trip models.

Distance, duration and fare are skewed and have multiplicative errors, so they are log-transformed.
"""

from pyspark.sql import DataFrame

MODEL_FEATURES = {
    "log_miles": "ln(trip_distance)",
    "log_minutes": "ln(duration_minutes)",
    "distance_band": "floor(8 * ln(trip_distance))",
    "duration_band": "floor(4 * ln(duration_minutes))",
    "hour_of_day": "hour(pickup_datetime)",
    "is_weekend": "weekday(pickup_datetime) >= 5",
    "within_zone": "pulocationid = dolocationid",
    # A route is about the same length in either direction, so both share one grouping key.
    "low_zone": "IF(isnull(pulocationid = dolocationid), NULL, least(pulocationid, dolocationid))",
    "high_zone": "greatest(pulocationid, dolocationid)",
}
TIME_OF_WEEK = ("hour_of_day", "is_weekend")
ZONE_PAIR = ("low_zone", "high_zone")


def with_model_features(trips: DataFrame) -> DataFrame:
    """Add the ``MODEL_FEATURES`` columns. Each model uses only the features its stages reference."""
    passthrough_columns = [name for name in trips.columns if name not in MODEL_FEATURES]
    return trips.selectExpr(
        *passthrough_columns,
        *(f"{sql} AS {name}" for name, sql in MODEL_FEATURES.items()),
    )
