"""Approximate queries based on sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.operators import cleaning, enrichment, sampling, sketches
from cabcarbon.schemas import ENRICHED_TRIPS_SCHEMA
from cabcarbon.sources.dataset import Dataset
from cabcarbon.sources.warehouse import Warehouse


def approx_co2_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of trip CO2 per fleet and year."""
    return sketches.estimate_co2_quantiles(Dataset(spark, folder).co2_trips())


def approx_duplicate_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the duplicate rate without the shuffle that deduplication requires."""
    return sketches.estimate_duplicate_rate(Dataset(spark, folder).raw_trips())


def approx_distinct_routes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct route counts per month, per year and overall from stored sketches."""
    valid_with_duplicates = cleaning.filter_valid_rows(
        Dataset(spark, folder).raw_trips()
    )
    monthly_sketches = sketches.build_monthly_route_sketches(
        enrichment.filter_measurable_trips(valid_with_duplicates)
    )
    return sketches.estimate_distinct_routes(
        Warehouse.at(spark, output).save("route_sketches", monthly_sketches)
    )


def approx_frequent_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent routes in the raw data, with approximate counts."""
    return sketches.estimate_frequent_routes(Dataset(spark, folder).raw_trips())


def sampled_hourly_means(
    spark: SparkSession, folder: str, seed: int = 0, output: str | None = None
) -> DataFrame:
    """Store a sample stratified by fleet and hour, and estimate mean CO2 with standard errors."""
    sample = sampling.hourly_sample(Dataset(spark, folder).co2_trips(), seed=seed)
    output_sample = sample.select(*ENRICHED_TRIPS_SCHEMA.names, "stratum_trips")
    return sampling.estimate_stratum_means(
        Warehouse.at(spark, output).save("sampled_trips", output_sample)
    )
