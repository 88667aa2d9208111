"""Parallel Louvain modularity optimization for detecting communities (travel areas).

This is the multilevel method of Blondel et al. (2008) with parallel moves: nodes move to the
neighbouring area with the highest gain, areas become the nodes of a coarser graph, and each level
is refined during uncoarsening. Weights are integers and all ties are broken by id, so the NumPy
and Spark implementations take identical steps.
"""

from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.aggregates import sum_columns
from cabcarbon.sources.scratch import materialize

# Gains below this fraction of a node's degree are treated as rounding error.
MIN_GAIN = 1e-9

# The modulus and multiplier of the minimal standard (MINSTD) random number generator.
MODULUS = 2**31 - 1
MULTIPLIER = 48_271


def _is_sampled[Ids: (np.ndarray, Column)](
    ids: Ids, step: int, inverse_rate: int
) -> Ids:
    """Deterministically flag about 1 in ``inverse_rate`` nodes as eligible to move in this step."""
    hashed = ((ids % MODULUS + MODULUS) % MODULUS + step + 1) * MULTIPLIER % MODULUS
    return (hashed * hashed % MODULUS + step) * MULTIPLIER % MODULUS % inverse_rate == 0


@dataclass(frozen=True)
class MemoryGraph:
    """NumPy graph with edges in both directions. Endpoints and areas index the sorted ``ids``."""

    ids: np.ndarray
    source: np.ndarray
    target: np.ndarray
    weight: np.ndarray
    scale: float

    def apart(self) -> np.ndarray:
        """Assign each node to its own singleton area."""
        return np.arange(len(self.ids))

    def quality(self, areas: np.ndarray) -> float:
        """Return the modularity multiplied by the total edge weight."""
        internal_weight = int(
            self.weight[areas[self.source] == areas[self.target]].sum()
        )
        degrees = np.bincount(areas[self.source], self.weight)
        return internal_weight - self.scale * sum(
            int(degree) ** 2 for degree in degrees
        )

    def moved(
        self, areas: np.ndarray, step: int, inverse_rate: int
    ) -> np.ndarray | None:
        """Apply the best move and a sample of other improving moves; return None if none exist."""
        num_nodes = len(self.ids)
        is_non_loop = self.source != self.target
        degrees = np.bincount(self.source, self.weight, num_nodes)
        pair_keys = np.append(
            self.source * num_nodes + areas[self.target],
            self.apart() * num_nodes + areas,
        )
        pair_keys, pair_idx = np.unique(pair_keys, return_inverse=True)
        weight_to_area = np.bincount(
            pair_idx, np.append(self.weight * is_non_loop, np.zeros(num_nodes))
        )
        node, candidate_area = np.divmod(pair_keys, max(num_nodes, 1))
        is_current_area = candidate_area == areas[node]
        other_degrees = (
            np.bincount(areas, degrees)[candidate_area]
            - is_current_area * degrees[node]
        )
        score = weight_to_area - self.scale * degrees[node] * other_degrees
        best_idx = np.lexsort([candidate_area, -score, node])[
            np.searchsorted(node, self.apart())
        ]
        gain = score[best_idx] - score[is_current_area]
        has_gain = gain > MIN_GAIN * degrees
        if not has_gain.any():
            return None
        is_selected = _is_sampled(self.ids, step, inverse_rate) | (
            self.apart() == (gain * has_gain).argmax()
        )
        return np.where(has_gain & is_selected, candidate_area[best_idx], areas)

    def coarsened(self, areas: np.ndarray) -> Self | None:
        """Contract each area into one node; return None if all areas are singletons."""
        unique_areas, area_idx = np.unique(areas, return_inverse=True)
        if len(unique_areas) == len(areas):
            return None
        endpoints = area_idx[self.source], area_idx[self.target]
        return MemoryGraph(self.ids[unique_areas], *endpoints, self.weight, self.scale)

    def merged(self, areas: np.ndarray, coarse_areas: np.ndarray) -> np.ndarray:
        """Project the coarse graph's area assignments back onto this graph's nodes."""
        unique_areas, area_idx = np.unique(areas, return_inverse=True)
        return unique_areas[coarse_areas[area_idx]]


@dataclass(frozen=True)
class ClusterGraph:
    """Spark graph with materialized edges in both directions.

    Area assignments are DataFrames with ``node``, ``area`` and ``degree`` columns.
    """

    edges: DataFrame
    scale: float

    def apart(self) -> DataFrame:
        """Assign each node to its own singleton area."""
        degrees = self.edges.groupBy("source").agg(F.sum("weight").alias("degree"))
        singletons = degrees.selectExpr("source AS node", "source AS area", "degree")
        return materialize(singletons, "areas")

    def quality(self, areas: DataFrame) -> float:
        """Return the modularity multiplied by the total edge weight."""
        internal_edges = (
            self._between(areas)
            .filter("source = target")
            .selectExpr("weight", "0 AS square")
        )
        degrees = areas.groupBy("area").agg(
            F.sum("degree").cast("decimal(18)").alias("degree")
        )
        terms = internal_edges.union(degrees.selectExpr("0", "degree * degree"))
        internal_weight, squared_degree_sum = terms.agg(
            *sum_columns("weight", "square")
        ).first()
        return internal_weight - self.scale * int(squared_degree_sum)

    def moved(self, areas: DataFrame, step: int, inverse_rate: int) -> DataFrame | None:
        """Apply the best move and a sample of other improving moves; return None if none exist."""
        is_current_area = F.col("option") == F.col("area")
        other_degrees = F.col("total") - F.when(
            is_current_area, F.col("degree")
        ).otherwise(0)
        score = F.col("weight") - self.scale * F.col("degree") * other_degrees
        candidate_moves = materialize(
            self.edges.filter("source <> target")
            .join(areas.selectExpr("node AS target", "area AS option"), "target")
            .selectExpr("source AS node", "option", "weight")
            .union(areas.selectExpr("node", "area", "0L"))
            .groupBy("node", "option")
            .agg(*sum_columns("weight"))
            .join(areas.groupBy("area").sum("degree").toDF("option", "total"), "option")
            .join(areas, "node")
            .groupBy("node", "area", "degree")
            .agg(
                F.min_by("option", F.struct(-score, "option")).alias("option"),
                (F.max(score) - F.max(F.when(is_current_area, score))).alias("gain"),
            ),
            "areas",
        )
        has_gain = F.col("gain") > MIN_GAIN * F.col("degree")
        if not (
            best_move := candidate_moves.filter(has_gain)
            .orderBy(F.desc("gain"), "node")
            .first()
        ):
            return None
        is_selected = _is_sampled(F.col("node"), step, inverse_rate) | (
            F.col("node") == best_move.node
        )
        new_area = F.when(has_gain & is_selected, F.col("option")).otherwise(
            F.col("area")
        )
        return candidate_moves.select("node", new_area.alias("area"), "degree")

    def coarsened(self, areas: DataFrame) -> Self | None:
        """Contract each area into one node; return None if all areas are singletons."""
        if areas.groupBy("area").count().filter("count > 1").isEmpty():
            return None
        edges = (
            self._between(areas).groupBy("source", "target").agg(*sum_columns("weight"))
        )
        return ClusterGraph(materialize(edges, "edges"), self.scale)

    def merged(self, areas: DataFrame, coarse_areas: DataFrame) -> DataFrame:
        """Project the coarse graph's area assignments back onto this graph's nodes."""
        joined = areas.join(
            coarse_areas.selectExpr("node AS area", "area AS larger"), "area"
        )
        return materialize(
            joined.selectExpr("node", "larger AS area", "degree"), "areas"
        )

    def _between(self, areas: DataFrame) -> DataFrame:
        return (
            self.edges.join(
                areas.selectExpr("node AS source", "area AS from_area"), "source"
            )
            .join(areas.selectExpr("node AS target", "area AS to_area"), "target")
            .selectExpr("from_area AS source", "to_area AS target", "weight")
        )


type Graph = MemoryGraph | ClusterGraph
type Areas = np.ndarray | DataFrame


def _run_local_moves(graph: Graph, areas: Areas) -> Areas:
    """Move nodes between areas until no move improves modularity.

    Parallel moves can cancel out, so a step with no net gain is retried at a lower sampling rate.
    """
    quality, inverse_rate = graph.quality(areas), 2
    for step in count():
        if (
            inverse_rate > MODULUS
            or (new_areas := graph.moved(areas, step, inverse_rate)) is None
        ):
            return areas
        if (new_quality := graph.quality(new_areas)) > quality:
            areas = new_areas
            quality = new_quality
            inverse_rate = max(inverse_rate // 2, 1)
        else:
            inverse_rate *= 4


def optimize_modularity(graph: Graph) -> Areas:
    """Return locally optimal area assignments, which no single-node move can improve."""
    areas = _run_local_moves(graph, graph.apart())
    if (coarse_graph := graph.coarsened(areas)) is None:
        return areas
    return _run_local_moves(
        graph, graph.merged(areas, optimize_modularity(coarse_graph))
    )
