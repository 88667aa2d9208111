"""Group zones into travel areas using modularity-based community detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.aggregates import sum_where, sum_columns
from cabcarbon.network.modularity import ClusterGraph, MemoryGraph, optimize_modularity
from cabcarbon.network.small_graphs import (
    IN_MEMORY_EDGE_LIMIT,
    collect_if_small,
    index_nodes,
)
from cabcarbon.schemas import LONG, schema
from cabcarbon.sources.literals import create_literal_df
from cabcarbon.sources.scratch import materialize


def detect_travel_areas(
    routes: DataFrame,
    resolution: float = 1.0,
    in_memory_limit: int = IN_MEMORY_EDGE_LIMIT,
) -> DataFrame:
    """Assign an ``area_id`` to each ``locationid``, given ``trips`` per route between known zones.

    An area's id is its lowest zone id. A higher ``resolution`` gives smaller areas.
    ``in_memory_limit`` selects driver or distributed execution and does not affect the result.
    """
    edges = materialize(
        routes.selectExpr(
            "stack(2, pulocationid, dolocationid, dolocationid, pulocationid) AS (source, target)",
            "trips AS weight",
        )
        .groupBy("source", "target")
        .agg(*sum_columns("weight")),
        "edges",
    )
    scale = resolution / (edges.agg(F.sum("weight")).first()[0] or 1)
    if (arrays := collect_if_small(edges, in_memory_limit)) is None:
        areas = optimize_modularity(ClusterGraph(edges, scale))
    else:
        graph = MemoryGraph(
            *index_nodes(arrays["source"], arrays["target"]), arrays["weight"], scale
        )
        assignments = zip(graph.ids.tolist(), optimize_modularity(graph).tolist())
        areas = create_literal_df(
            routes.sparkSession, assignments, schema(node=LONG, area=LONG)
        )
    area_ids = areas.groupBy("area").agg(F.min("node").alias("area_id"))
    return areas.join(area_ids, "area").selectExpr("node AS locationid", "area_id")


def _with_areas(routes: DataFrame, areas: DataFrame) -> DataFrame:
    with_origin = routes.join(areas.toDF("pulocationid", "from_area"), "pulocationid")
    return with_origin.join(areas.toDF("dolocationid", "to_area"), "dolocationid")


def area_flows(routes: DataFrame, areas: DataFrame) -> DataFrame:
    """Sum trips and CO2 by origin and destination area, including intra-area flows."""
    flows = _with_areas(routes, areas).groupBy("from_area", "to_area")
    return flows.agg(*sum_columns("trips", "total_kg"))


def zones_by_area(routes: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each zone's area and its departing trips and CO2, split into intra- and inter-area.

    Columns prefixed with ``area_`` hold the same totals for the zone's whole area.
    """
    is_intra_area = F.col("from_area") == F.col("to_area")
    departures = (
        _with_areas(routes, areas)
        .groupBy(F.col("pulocationid").alias("locationid"))
        .agg(
            sum_where(is_intra_area, "trips").alias("trips_within"),
            sum_where(~is_intra_area, "trips").alias("trips_leaving"),
            sum_where(is_intra_area, "total_kg").alias("kg_within"),
            sum_where(~is_intra_area, "total_kg").alias("kg_leaving"),
        )
    )
    zones = areas.join(departures, "locationid", "left").fillna(0)
    area_totals = zones.groupBy("area_id").agg(
        F.count("*").alias("area_zones"),
        *(F.sum(name).alias(f"area_{name}") for name in departures.columns[1:]),
    )
    return zones.join(area_totals, "area_id")
