"""Deterministic stratified sampling of trips, and sample-based estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.hashing import trip_fingerprint
from cabcarbon.operators.ranking import get_top_n_per_group
from cabcarbon.schemas import TRIP_TIME_COLUMNS

STRATUM_COLUMNS = ("fleet", "hour_of_day")


def hourly_sample(trips: DataFrame, size: int = 1000, seed: int = 0) -> DataFrame:
    """Sample ``size`` trips per fleet and pickup hour (all if fewer) and add ``stratum_trips``.

    Selects the trips with the lowest seeded hashes, so the sample is independent of partitioning
    and task retries. A log2 histogram of the hashes provides a cutoff for pre-filtering, so only
    about ``2 * size`` trips per stratum are shuffled and sorted.
    """
    hashed_trips = trips.withColumn(
        "ticket", F.shiftrightunsigned(trip_fingerprint(seed), 1)
    )
    bucketed_trips = hashed_trips.withColumn(
        "magnitude", F.coalesce(F.floor(F.log2("ticket")), F.lit(0))
    )
    stratum_window = Window.partitionBy(*STRATUM_COLUMNS)
    preceding_count = F.sum("tickets").over(
        stratum_window.orderBy("magnitude")
    ) - F.col("tickets")
    cutoffs = (
        bucketed_trips.groupBy(*STRATUM_COLUMNS, "magnitude")
        .agg(F.count("*").alias("tickets"))
        .withColumn("is_needed", preceding_count < size)
        .groupBy(*STRATUM_COLUMNS)
        .agg(
            F.sum("tickets").alias("stratum_trips"),
            F.max(F.when(F.col("is_needed"), F.col("magnitude"))).alias("cutoff"),
        )
        .select(F.struct(*STRATUM_COLUMNS).alias("stratum"), "stratum_trips", "cutoff")
    )
    # Broadcast the cutoffs (at most 24 per fleet). A struct join key adds no inferred filter on the
    # trips, so both sides of the join share one pass over the input.
    with_cutoffs = bucketed_trips.join(
        F.broadcast(cutoffs), F.struct(*STRATUM_COLUMNS) == F.col("stratum")
    )
    candidates = with_cutoffs.filter("magnitude <= cutoff")
    sample = get_top_n_per_group(
        candidates, STRATUM_COLUMNS, ["ticket", *TRIP_TIME_COLUMNS], size, "place"
    )
    return sample.select(*trips.columns, "stratum_trips")


def estimate_stratum_means(
    sample: DataFrame, stratum_cols: Sequence[str] = STRATUM_COLUMNS
) -> DataFrame:
    """Estimate mean CO2 per stratum and its standard error, with finite population correction."""
    standard_error_sql = "IF(sample_size = trips, 0D, deviation * sqrt((1 - sample_size / trips) / sample_size))"
    return (
        sample.groupBy(*stratum_cols, F.col("stratum_trips").alias("trips"))
        .agg(
            F.count("*").alias("sample_size"),
            F.avg("trip_co2_kgs").alias("avg_kg_estimate"),
            F.stddev_samp("trip_co2_kgs").alias("deviation"),
        )
        .withColumn("standard_error", F.expr(standard_error_sql))
        .drop("deviation")
    )
