"""Graph queries on the zone-to-zone trip network."""

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.network import areas, flow_rank, paths, shifts
from cabcarbon.operators.geography import filter_known_routes, aggregate_by_route
from cabcarbon.sources.dataset import Dataset
from cabcarbon.sources.scratch import checkpoint


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score zones by their visit frequency in a random walk over trip flows."""
    return flow_rank.flow_rank(Dataset(spark, folder).trips())


def lowest_co2_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Compare shortest-path and direct-route CO2 from each fleet's busiest zone to all others."""
    return paths.lowest_co2_paths(Dataset(spark, folder).co2_trips())


def _load_route_totals(spark: SparkSession, folder: str) -> DataFrame:
    return checkpoint(
        aggregate_by_route(filter_known_routes(Dataset(spark, folder).co2_trips()))
    )


def zone_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's travel area (community), with intra-area and outbound trips and CO2."""
    routes = _load_route_totals(spark, folder)
    return areas.zones_by_area(routes, areas.detect_travel_areas(routes))


def travel_area_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trips and CO2 by origin and destination travel area, including intra-area flows."""
    routes = _load_route_totals(spark, folder)
    return areas.area_flows(routes, areas.detect_travel_areas(routes))


def vehicle_trip_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Infer likely vehicle shifts, with the deadhead (empty) miles and CO2 between fares."""
    return shifts.summarize_vehicle_shifts(
        shifts.chain_trips(Dataset(spark, folder).co2_trips())
    )
