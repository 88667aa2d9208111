"""Machine learning queries: prediction, forecasting, clustering and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.models import hour_effects, profiles
from cabcarbon.plans import learning
from cabcarbon.sources.dataset import Dataset
from cabcarbon.sources.warehouse import Warehouse


def predict_trip_co2(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict CO2 for each held-out trip from features available at booking time."""
    trips = Dataset(spark, folder).co2_trips()
    return learning.predict_co2(trips, Warehouse.at(spark, output))


def predict_trip_duration(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict the duration of each held-out trip in minutes."""
    trips = Dataset(spark, folder).trips()
    return learning.predict_duration(trips, Warehouse.at(spark, output))


def impute_missing_distance(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Impute miles and CO2 for trips missing a distance and held-out trips with a known one."""
    dataset = Dataset(spark, folder)
    return learning.impute_distance(
        dataset.raw_trips(), dataset.lookup(), Warehouse.at(spark, output)
    )


def classify_heavy_trips(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict each held-out trip's probability of exceeding 3 kg of CO2, as of pickup time."""
    trips = Dataset(spark, folder).co2_trips()
    return learning.score_heavy_trips(trips, Warehouse.at(spark, output))


def forecast_monthly_co2(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return year-ahead monthly CO2 forecasts and actuals for the last reporting year."""
    trips = Dataset(spark, folder).co2_trips()
    return learning.forecast_last_year(trips, Warehouse.at(spark, output))


def cluster_trip_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Group trips into six clusters by length and speed, with trip count and CO2 per cluster."""
    return profiles.trip_profiles(Dataset(spark, folder).co2_trips())


def zone_adjusted_hour_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean CO2 per hour, both unadjusted and controlling for pickup zone."""
    return hour_effects.zone_adjusted_hour_means(Dataset(spark, folder).co2_trips())


def trip_anomaly_scores(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score each trip for anomalous combinations of zones, distance, duration and fare."""
    trips = Dataset(spark, folder).trips()
    return learning.score_anomalies(trips, Warehouse.at(spark, output))
