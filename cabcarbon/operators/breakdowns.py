"""CO2 breakdowns by rate code, payment type, vehicle type and passenger count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.aggregates import (
    sum_where,
    sum_columns,
    total_kg,
    total_miles,
    trip_count,
)
from cabcarbon.functions.clock import pickup_year
from cabcarbon.functions.formulas import co2_kgs
from cabcarbon.operators.grids import cross_join_fleets
from cabcarbon.settings import FLEETS, Fleet

CUBE_DIMENSIONS = ("pickup_year", "vendorid", "ratecodeid", "payment_type")


def build_co2_cube(
    trips: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute each fleet's totals for every subset of the dimensions.

    ``rolled_up`` has a 1 for each rolled-up dimension. Trips are pre-aggregated to the finest
    grain, so the cube expands the aggregated rows rather than the individual trips.
    """
    measures = ["trips", "total_miles", "total_kg"]
    rolled_up = F.concat(*(F.grouping(name).cast("string") for name in dimensions))
    all_fleets = F.grouping("fleet").alias("all_fleets")
    return (
        trips.select("*", pickup_year())
        .groupBy("fleet", *dimensions)
        .agg(trip_count(), total_miles(), total_kg())
        .cube("fleet", *dimensions)
        .agg(all_fleets, rolled_up.alias("rolled_up"), *sum_columns(*measures))
        .filter("all_fleets = 0")
        .select("fleet", "rolled_up", *dimensions, *measures)
    )


def simulate_vehicle_swaps(
    trips: DataFrame, lookup: DataFrame, fleets: Sequence[Fleet] = FLEETS
) -> DataFrame:
    """Estimate each fleet's yearly CO2 and fuel use for every vehicle type in ``lookup``."""
    yearly_totals = (
        trips.groupBy("fleet", pickup_year(), "co2_grams_per_mile")
        .agg(total_miles())
        .withColumn("actual_kg", F.expr(co2_kgs("total_miles")))
        .drop("co2_grams_per_mile")
    )
    return (
        yearly_totals.join(cross_join_fleets(lookup, fleets), "fleet")
        .withColumn("swapped_kg", F.expr(co2_kgs("total_miles")))
        .selectExpr(
            "fleet",
            "pickup_year",
            "vehicle_type",
            "total_miles",
            "actual_kg",
            "swapped_kg",
            "actual_kg - swapped_kg AS saved_kg",
            "IF(mpg_city > 0, total_miles / mpg_city, NULL) AS city_gallons",
            "IF(mpg_highway > 0, total_miles / mpg_highway, NULL) AS highway_gallons",
        )
    )


def compute_co2_per_passenger(trips: DataFrame, max_passengers: int = 9) -> DataFrame:
    """Compute yearly CO2 per passenger and passenger mile for trips with a valid passenger count."""
    passenger_count = F.col("passenger_count")
    has_valid_count = passenger_count.between(1, max_passengers)
    valid_trip_kg = sum_where(has_valid_count, "trip_co2_kgs")
    total_passengers = sum_where(has_valid_count, "passenger_count")
    passenger_miles = F.sum(
        F.when(has_valid_count, passenger_count * F.col("trip_distance"))
    )
    return trips.groupBy("fleet", pickup_year()).agg(
        F.count_if(has_valid_count).alias("counted_trips"),
        (F.count("*") - F.count_if(has_valid_count)).alias("unknown_trips"),
        total_passengers.alias("passengers"),
        F.try_divide(valid_trip_kg, total_passengers).alias("kg_per_passenger"),
        F.try_divide(valid_trip_kg, passenger_miles).alias("kg_per_passenger_mile"),
        F.try_divide(
            sum_where(passenger_count == 1, "trip_co2_kgs"), valid_trip_kg
        ).alias("solo_kg_share"),
    )
