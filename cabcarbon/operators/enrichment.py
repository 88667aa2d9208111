"""Enrich cleaned trips with CO2, duration, speed and calendar columns, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions import formulas
from cabcarbon.operators.joins import broadcast_if_small
from cabcarbon.schemas import ENRICHED_TRIPS_SCHEMA, TRIP_TIME_COLUMNS
from cabcarbon.settings import FLEETS, Fleet


def with_features(trips: DataFrame) -> DataFrame:
    """Add the duration, speed and calendar columns."""
    return trips.withColumns(
        {name: F.expr(sql) for name, sql in formulas.TRIP_FEATURES.items()}
    )


def filter_measurable_trips(cleaned: DataFrame) -> DataFrame:
    """Keep trips with a positive distance that end in a later clock minute, and add features."""
    return with_features(
        cleaned.filter(f"{formulas.HAS_DISTANCE} AND {formulas.HAS_DURATION}")
    )


def map_vehicles_to_fleets(vehicles: DataFrame, fleets: Sequence[Fleet]) -> DataFrame:
    """Explode each row into one row per ``fleet`` that uses its ``vehicle_type``."""
    fleet_names = [
        F.when(F.col("vehicle_type") == fleet.vehicle_type, fleet.name)
        for fleet in fleets
    ]
    return vehicles.withColumn("fleet", F.explode(F.array(*fleet_names))).dropna(
        subset="fleet"
    )


def with_emission_factor(
    df: DataFrame, lookup: DataFrame, fleets: Sequence[Fleet] = FLEETS
) -> DataFrame:
    """Add the ``co2_grams_per_mile`` of each row's fleet.

    The factor is null if the fleet's vehicle type is missing from the lookup, and duplicate lookup
    keys fan out the join. ``factors.audit_factor_coverage`` reports both cases.
    """
    factors = map_vehicles_to_fleets(lookup, fleets).select(
        "fleet", "co2_grams_per_mile"
    )
    return df.join(broadcast_if_small(factors), "fleet", "left")


def with_co2(
    trips: DataFrame, lookup: DataFrame, fleets: Sequence[Fleet] = FLEETS
) -> DataFrame:
    """Add ``co2_grams_per_mile`` and ``trip_co2_kgs``."""
    with_factors = with_emission_factor(trips, lookup, fleets)
    return with_factors.withColumn("trip_co2_kgs", F.expr(formulas.TRIP_CO2_KGS))


def filter_known_co2(trips: DataFrame) -> DataFrame:
    """Keep trips whose fleet has an emission factor; only these are included in CO2 reports."""
    return trips.filter("co2_grams_per_mile IS NOT NULL")


def enrich(
    cleaned: DataFrame, lookup: DataFrame, fleets: Sequence[Fleet] = FLEETS
) -> DataFrame:
    """Build the enriched trip table from cleaned trips."""
    return with_co2(filter_measurable_trips(cleaned), lookup, fleets).selectExpr(
        *ENRICHED_TRIPS_SCHEMA.names
    )


def find_dropped_trips(cleaned: DataFrame) -> DataFrame:
    """Return the cleaned trips that ``enrich`` drops for an invalid ``distance`` or ``duration``."""
    reason_sql = (
        f"CASE WHEN ({formulas.HAS_DISTANCE}) IS NOT TRUE THEN 'distance'"
        f" WHEN ({formulas.HAS_DURATION}) IS NOT TRUE THEN 'duration' END"
    )
    with_reasons = with_features(cleaned).selectExpr(
        "fleet",
        *TRIP_TIME_COLUMNS,
        "trip_distance",
        "duration_minutes",
        f"{formulas.DURATION_HOURS} AS duration_hours",
        "avg_mph",
        f"{reason_sql} AS drop_reason",
    )
    return with_reasons.filter("drop_reason IS NOT NULL")
