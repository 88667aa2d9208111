"""Rank zones by PageRank over the trip flow graph."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.functions.aggregates import sum_where, sum_columns, trip_count
from cabcarbon.network.small_graphs import (
    IN_MEMORY_EDGE_LIMIT,
    collect_if_small,
    index_nodes,
)
from cabcarbon.operators.geography import filter_known_routes
from cabcarbon.schemas import DOUBLE, LONG, ROUTE_COLUMNS, schema
from cabcarbon.sources.literals import create_literal_df
from cabcarbon.sources.scratch import checkpoint, materialize

VISITS_SCHEMA = schema(locationid=LONG, visits=DOUBLE)


def _visits_in_memory(
    spark: SparkSession, routes: dict[str, np.ndarray], damping: float, max_iter: int
) -> DataFrame:
    zones, origin, destination = index_nodes(
        routes["pulocationid"], routes["dolocationid"]
    )
    transition_prob = (
        damping * routes["trips"] / np.bincount(origin, routes["trips"])[origin]
    )
    visits = np.ones(len(zones))
    for _ in range(max_iter):
        visits = 1.0 + np.bincount(
            destination, transition_prob * visits[origin], len(zones)
        )
    return create_literal_df(spark, zip(zones.tolist(), visits.tolist()), VISITS_SCHEMA)


def _visits_on_cluster(
    routes: DataFrame, zones: DataFrame, damping: float, max_iter: int, tolerance: float
) -> DataFrame:
    """Run power iteration on ranks that sum to 1, which converge faster than raw visit counts."""
    zones = checkpoint(zones)
    transitions = checkpoint(
        routes.withColumnRenamed("pulocationid", "locationid")
        .join(zones, "locationid")
        .selectExpr(
            "locationid", "dolocationid", f"{damping}D * trips / departures AS chance"
        )
    )
    num_zones = zones.count()
    ranks = zones.select(
        "*", F.lit(1 / num_zones).alias("visits"), F.lit(1.0).alias("change")
    )
    for _ in range(max_iter):
        non_dangling_sum = sum_where(F.col("departures") > 0, "visits")
        non_dangling_mass, residual = ranks.agg(
            non_dangling_sum, F.sum(F.abs("change"))
        ).first()
        if residual * damping <= tolerance * (1 - damping):
            break
        contributions = (
            transitions.join(ranks, "locationid")
            .groupBy(F.col("dolocationid").alias("locationid"))
            .agg(F.sum(F.col("visits") * F.col("chance")).alias("arriving"))
        )
        new_rank = (
            F.coalesce("arriving", F.lit(0.0))
            + (1 - damping * non_dangling_mass) / num_zones
        )
        updated = ranks.join(contributions, "locationid", "left").withColumns(
            {"visits": new_rank, "change": new_rank - F.col("visits")}
        )
        ranks = materialize(updated.drop("arriving"), "shares")
    return ranks.select("locationid", "visits")


def flow_rank(
    trips: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    in_memory_limit: int = IN_MEMORY_EDGE_LIMIT,
) -> DataFrame:
    """Compute each zone's PageRank ``score``, its stationary probability in a random walk.

    With probability ``damping`` the walk follows a random trip from its current zone. Otherwise, or
    if there is none, it restarts in a random zone. Scores are therefore proportional to the expected
    visits when one walk starts in every zone, which needs no special handling of dangling nodes.
    """
    routes = checkpoint(
        filter_known_routes(trips).groupBy(*ROUTE_COLUMNS).agg(trip_count())
    )
    zones = (
        routes.selectExpr(
            "stack(2, pulocationid, trips, 0L, dolocationid, 0L, trips)"
            " AS (locationid, departures, arrivals)"
        )
        .groupBy("locationid")
        .agg(*sum_columns("departures", "arrivals"))
    )
    max_iter = math.ceil(math.log(tolerance * (1 - damping), damping))
    local_routes = collect_if_small(routes, in_memory_limit)
    if local_routes is None:
        visits = _visits_on_cluster(routes, zones, damping, max_iter, tolerance)
    else:
        visits = _visits_in_memory(trips.sparkSession, local_routes, damping, max_iter)
    total_visits = visits.agg(F.sum("visits")).first()[0]
    score = (F.col("visits") / F.lit(total_visits).cast("double")).alias("score")
    return zones.join(visits, "locationid").select(*zones.columns, score)
