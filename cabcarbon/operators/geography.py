"""CO2 aggregations by zone, district and route. Trips are aggregated before the zone join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.aggregates import sum_where, sum_columns, total_kg, trip_count
from cabcarbon.operators.ranking import get_top_n_per_group
from cabcarbon.schemas import ROUTE_COLUMNS
from cabcarbon.settings import FLEETS, Fleet
from cabcarbon.sources.scratch import checkpoint

# Round route totals before ranking so that floating-point summation order cannot break ties.
TIE_DECIMALS = 5


def filter_known_routes(df: DataFrame) -> DataFrame:
    """Return rows with non-null pickup and dropoff zones."""
    return df.filter("pulocationid IS NOT NULL AND dolocationid IS NOT NULL")


def aggregate_by_route(trips: DataFrame) -> DataFrame:
    """Aggregate trip count and CO2 by fleet and route, including null zones."""
    return trips.groupBy("fleet", *ROUTE_COLUMNS).agg(trip_count(), total_kg())


def build_zone_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trip count and CO2 by pickup zone, with district and fleet subtotals."""
    rollup_level = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'zone' WHEN 3 THEN 'district' ELSE 'fleet' END"
    )
    group_cols = ["fleet", "district", "pulocationid", "zone_name"]
    return (
        trips.groupBy("fleet", "pulocationid")
        .agg(trip_count(), total_kg())
        .join(
            zones.withColumnRenamed("locationid", "pulocationid"),
            "pulocationid",
            "left",
        )
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(rollup_level.alias("rollup_level"), *sum_columns("trips", "total_kg"))
        .select("rollup_level", *group_cols, "trips", "total_kg")
    )


def get_top_routes(trips: DataFrame, n: int = 20) -> DataFrame:
    """Return each fleet's top ``n`` routes by CO2, with their share of the fleet's total CO2."""
    route_totals = checkpoint(aggregate_by_route(trips))
    fleet_totals = route_totals.groupBy("fleet").agg(
        F.sum("total_kg").alias("fleet_kg")
    )
    order_by = [F.round("total_kg", TIE_DECIMALS).desc(), *ROUTE_COLUMNS]
    fleet_share = F.try_divide("total_kg", "fleet_kg").alias("fleet_share")
    return (
        get_top_n_per_group(
            filter_known_routes(route_totals), ["fleet"], order_by, n, "route_rank"
        )
        .join(fleet_totals, "fleet")
        .select("fleet", "route_rank", *ROUTE_COLUMNS, "trips", "total_kg", fleet_share)
    )


def compute_district_flows(
    trips: DataFrame, zones: DataFrame, fleets: Sequence[Fleet] = FLEETS
) -> DataFrame:
    """Compute trip count, CO2 per fleet and share of the origin's CO2 for each district pair."""
    origins = zones.selectExpr(
        "locationid AS pulocationid", "district AS from_district"
    )
    destinations = zones.selectExpr(
        "locationid AS dolocationid", "district AS to_district"
    )
    fleet_aggs = [
        sum_where(F.col("fleet") == fleet.name, "total_kg").alias(f"{fleet.name}_kg")
        for fleet in fleets
    ]
    origin_kg = F.sum("total_kg").over(Window.partitionBy("from_district"))
    return (
        aggregate_by_route(trips)
        .join(origins, "pulocationid", "left")
        .join(destinations, "dolocationid", "left")
        .groupBy("from_district", "to_district")
        .agg(*sum_columns("trips", "total_kg"), *fleet_aggs)
        .withColumn("origin_share", F.try_divide("total_kg", origin_kg))
        .drop("total_kg")
    )


def find_unmatched_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find zone IDs missing from the zone table, with their time range, trip count and CO2."""
    return (
        trips.selectExpr(
            "stack(2, 'pickup', pulocationid, 'dropoff', dolocationid) AS (trip_end, locationid)",
            "pickup_datetime",
            "trip_co2_kgs",
        )
        .filter("locationid IS NOT NULL")
        .groupBy("locationid", "trip_end")
        .agg(
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            trip_count(),
            total_kg(),
        )
        .join(zones, "locationid", "left_anti")
    )
