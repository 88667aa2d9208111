"""Ride-pooling analysis: trips that could have shared a vehicle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.aggregates import sum_where, sum_columns, total_kg, trip_count
from cabcarbon.functions.clock import MICROS_PER_SECOND, to_micros
from cabcarbon.schemas import ROUTE_COLUMNS

# Length of each time block, as a multiple of the maximum wait.
BLOCK_LENGTH_IN_WAITS = 24


def poolable_trips(
    trips: DataFrame, max_wait_seconds: int = 300, seats: int = 4
) -> DataFrame:
    """Aggregate total and poolable trip counts and CO2 by fleet and pickup hour.

    A trip is poolable if another trip in any fleet takes the same route, starts within
    ``max_wait_seconds`` of it, and fits in the remaining seats. Records with identical pickup and
    dropoff times are treated as the same ride and do not match each other.

    To avoid a self-join, matches for each party size are derived from the running count of
    compatible parties at both ends of the wait interval. Windows are partitioned by route and time
    block, and trips near a block boundary are replicated into the adjacent block.
    """
    wait_micros = max_wait_seconds * MICROS_PER_SECOND
    block_micros = max(wait_micros, MICROS_PER_SECOND) * BLOCK_LENGTH_IN_WAITS
    is_eligible = F.expr(
        "pulocationid IS NOT NULL AND dolocationid IS NOT NULL"
        f" AND passenger_count BETWEEN 1 AND {seats - 1}"
    )
    overlapping_blocks = F.sequence(
        *(
            F.expr(f"(start + {offset}) DIV {block_micros}")
            for offset in (-wait_micros, wait_micros)
        )
    )
    parties = (
        trips.groupBy(
            to_micros("pickup_datetime").alias("start"),
            "dropoff_datetime",
            *ROUTE_COLUMNS,
            "fleet",
            "hour_of_day",
            F.when(is_eligible, F.col("passenger_count")).alias("party"),
        )
        .agg(trip_count(), total_kg())
        .withColumn("block", F.explode(overlapping_blocks))
    )

    block_window = Window.partitionBy("block", *ROUTE_COLUMNS)
    through_wait_window = block_window.orderBy("start").rangeBetween(
        Window.unboundedPreceding, wait_micros
    )
    before_wait_window = block_window.orderBy("start").rangeBetween(
        Window.unboundedPreceding, -wait_micros - 1
    )
    same_ride_window = Window.partitionBy(
        "block", *ROUTE_COLUMNS, "start", "dropoff_datetime"
    )
    is_poolable = F.lit(False)
    for party_size in range(1, seats):
        compatible_count = F.count(F.when(F.col("party") <= seats - party_size, 1))
        match_count = (
            compatible_count.over(through_wait_window)
            - compatible_count.over(before_wait_window)
            - compatible_count.over(same_ride_window)
        )
        is_poolable |= (F.col("party") == party_size) & (match_count > 0)

    return (
        parties.withColumn("is_poolable", is_poolable)
        .filter(f"block = start DIV {block_micros}")
        .groupBy("fleet", "hour_of_day")
        .agg(
            *sum_columns("trips", "total_kg"),
            sum_where(F.col("is_poolable"), "trips").alias("poolable_trips"),
            sum_where(F.col("is_poolable"), "total_kg").alias("poolable_kg"),
        )
    )
