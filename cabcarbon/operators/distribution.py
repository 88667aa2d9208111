"""Exact distribution statistics for trip CO2."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.aggregates import total_kg, trip_count
from cabcarbon.functions.formulas import co2_kgs
from cabcarbon.operators.grids import fill_grid, cross_join_fleets, build_number_grid
from cabcarbon.operators.ranking import interpolated_percentile, compute_value_ranks
from cabcarbon.schemas import TRIP_TIME_COLUMNS
from cabcarbon.settings import FLEETS, LIMITS, Fleet, Limits

PERCENTS = (50, 90, 99)


def co2_percentiles(
    trips: DataFrame,
    keys: Sequence[str] = ("fleet", "hour_of_day"),
    percents: Sequence[int] = PERCENTS,
) -> DataFrame:
    """Compute exact percentiles and the maximum of trip CO2 per group."""
    ranks = compute_value_ranks(trips, keys, "trip_co2_kgs")
    return ranks.groupBy(*keys).agg(
        F.sum("ties").alias("trips"),
        *(
            interpolated_percentile("trip_co2_kgs", p / 100).alias(f"p{p}_kg")
            for p in percents
        ),
        F.max("trip_co2_kgs").alias("max_kg"),
    )


def aggregate_by_distance_band(
    trips: DataFrame, limits: Limits = LIMITS, fleets: Sequence[Fleet] = FLEETS
) -> DataFrame:
    """Aggregate trips and CO2 into one-mile bands (rounded up), with cumulative shares of both."""
    band = F.ceil("trip_distance").alias("band_miles")
    totals = trips.groupBy("fleet", band).agg(trip_count(), total_kg())
    bands = build_number_grid(
        trips.sparkSession, "band_miles", 1, math.ceil(limits.max_miles)
    )
    window = Window.partitionBy("fleet")
    shares = {
        name: F.try_divide(
            F.sum(metric).over(window.orderBy("band_miles")), F.sum(metric).over(window)
        )
        for name, metric in [
            ("cumulative_trip_share", "trips"),
            ("cumulative_kg_share", "total_kg"),
        ]
    }
    return fill_grid(cross_join_fleets(bands, fleets), totals).withColumns(shares)


def rank_in_zone(trips: DataFrame) -> DataFrame:
    """Compute each trip's distance percentile and ratio to mean CO2 within its fleet and zone.

    Ranks are computed per distinct distance and joined back, so no single task sorts all trips of
    a busy zone. Adaptive query execution broadcasts the ranks if they are small enough, or else
    splits skewed partitions.
    """
    zone_keys = ["fleet", "pulocationid"]
    trips_with_zone = trips.filter("pulocationid IS NOT NULL")
    ranks = compute_value_ranks(trips_with_zone, zone_keys, "trip_distance")
    return trips_with_zone.join(ranks, [*zone_keys, "trip_distance"]).selectExpr(
        *zone_keys,
        *TRIP_TIME_COLUMNS,
        "trip_co2_kgs",
        "at_most / group_size AS zone_percentile",
        f"try_divide(trip_co2_kgs, {co2_kgs('group_mean')}) AS ratio_to_zone_mean",
    )
