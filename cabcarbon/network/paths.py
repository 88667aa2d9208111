"""CO2-weighted shortest paths from each fleet's busiest zone, over observed routes."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.functions.aggregates import sum_columns
from cabcarbon.network.small_graphs import (
    IN_MEMORY_EDGE_LIMIT,
    collect_if_small,
    index_nodes,
)
from cabcarbon.operators.geography import aggregate_by_route
from cabcarbon.schemas import DOUBLE, LONG, ROUTE_COLUMNS, STRING, schema
from cabcarbon.sources.literals import create_literal_df
from cabcarbon.sources.scratch import checkpoint

PATHS_SCHEMA = schema(
    fleet=STRING, origin_id=LONG, locationid=LONG, path_kg=DOUBLE, direct_kg=DOUBLE
)


def _build_edges(trips: DataFrame, min_trips: int) -> DataFrame:
    """Return each fleet's routes with at least ``min_trips`` trips, weighted by mean CO2.

    Self-loops and routes back to the fleet's origin are excluded.
    """
    routes = checkpoint(aggregate_by_route(trips.filter("pulocationid IS NOT NULL")))
    busiest_zone = F.min_by("pulocationid", F.struct(-F.col("trips"), "pulocationid"))
    origins = (
        routes.groupBy("fleet", "pulocationid")
        .agg(*sum_columns("trips"))
        .groupBy("fleet")
        .agg(busiest_zone.alias("origin_id"))
    )
    # Safe to broadcast: there is only one origin per fleet.
    return (
        routes.join(F.broadcast(origins), "fleet")
        .filter(
            f"trips >= {min_trips} AND dolocationid NOT IN (pulocationid, origin_id)"
        )
        .selectExpr("fleet", "origin_id", *ROUTE_COLUMNS, "total_kg / trips AS leg_kg")
    )


def _paths_in_memory(
    spark: SparkSession, all_edges: dict[str, np.ndarray]
) -> DataFrame:
    rows = []
    for fleet, origin in set(zip(all_edges["fleet"], all_edges["origin_id"].tolist())):
        edges = {
            name: column[all_edges["fleet"] == fleet]
            for name, column in all_edges.items()
        }
        zones, source, target = index_nodes(
            edges["pulocationid"], edges["dolocationid"]
        )
        is_direct = edges["pulocationid"] == origin
        direct_kg = dict(zip(target[is_direct], edges["leg_kg"][is_direct]))
        cost, prev_cost = np.where(zones == origin, 0.0, np.inf), None
        while not np.array_equal(cost, prev_cost):
            prev_cost = cost.copy()
            np.minimum.at(cost, target, prev_cost[source] + edges["leg_kg"])
        reachable = np.flatnonzero(np.isfinite(cost) & (zones != origin))
        rows += [
            (fleet, origin, zones[idx], cost[idx], direct_kg.get(idx))
            for idx in reachable
        ]
    return create_literal_df(spark, rows, PATHS_SCHEMA)


def _paths_on_cluster(edges: DataFrame) -> DataFrame:
    path_keys = ["fleet", "origin_id", "locationid"]
    out_edges = checkpoint(edges.withColumnRenamed("pulocationid", "locationid"))
    paths = out_edges.filter("locationid = origin_id").selectExpr(
        "fleet",
        "origin_id",
        "dolocationid AS locationid",
        "leg_kg AS path_kg",
        "leg_kg AS direct_kg",
        "true AS improved",
    )
    while not paths.filter("improved").isEmpty():
        frontier_edges = paths.filter("improved").join(out_edges, path_keys)
        candidate_paths = frontier_edges.selectExpr(
            "fleet",
            "origin_id",
            "dolocationid AS locationid",
            "path_kg + leg_kg AS offer",
        )
        min_cost = F.least(F.min("path_kg"), F.min("offer"))
        paths = checkpoint(
            paths.unionByName(candidate_paths, allowMissingColumns=True)
            .groupBy(*path_keys)
            .agg(
                min_cost.alias("path_kg"),
                F.min("direct_kg").alias("direct_kg"),
                (~min_cost.eqNullSafe(F.min("path_kg"))).alias("improved"),
            )
        )
    return paths.select(*PATHS_SCHEMA.names)


def lowest_co2_paths(
    trips: DataFrame, min_trips: int = 3, in_memory_limit: int = IN_MEMORY_EDGE_LIMIT
) -> DataFrame:
    """Return the minimum path CO2 and the direct route CO2, if any, per fleet and reachable zone.

    Edges are relaxed until no path cost decreases, as in Bellman-Ford.
    """
    edges = _build_edges(trips, min_trips)
    local_edges = collect_if_small(edges, in_memory_limit)
    if local_edges is None:
        return _paths_on_cluster(edges)
    return _paths_in_memory(trips.sparkSession, local_edges)
