"""Cluster trips with k-means on standardised log distance and log speed.

Spark aggregates the trips into weighted cells of a fixed grid, so the cost of the k-means
iterations and restarts is independent of the trip count. Spark then assigns every trip to its
nearest centroid using its exact feature values.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.aggregates import sum_columns, total_kg, trip_count
from cabcarbon.schemas import DOUBLE, LONG, schema
from cabcarbon.sources.literals import create_literal_df
from cabcarbon.sources.scratch import checkpoint

CENTROIDS_SCHEMA = schema(cluster_id=LONG, centre_miles=DOUBLE, centre_mph=DOUBLE)
AXES = ("log_miles", "log_mph")

# The grid has at most 321 x 321 cells, 20 per standard deviation. Outliers go in the edge cells.
CELLS_PER_STDDEV = 20
MAX_CELL_INDEX = 160

RESTARTS = 8


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum(np.subtract.outer(p, c) ** 2 for p, c in zip(points.T, centroids.T))


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample initial centroids with k-means++, favouring points far from those already chosen."""
    indices, sampling_weights = [], weights
    for _ in range(k):
        indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        point_costs = weights * _squared_distances(points, points[indices]).min(axis=1)
        sampling_weights = point_costs if point_costs.any() else weights
    return points[indices]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm while the cost strictly decreases, which guarantees termination."""
    best_cost = np.inf
    while True:
        distances = _squared_distances(points, centroids)
        labels, cost = distances.argmin(axis=1), weights @ distances.min(axis=1)
        if not cost < best_cost:
            return centroids
        sizes = np.bincount(labels, weights, len(centroids))[:, None]
        sums = np.transpose(
            [np.bincount(labels, weights * p, len(centroids)) for p in points.T]
        )
        best_cost, centroids = cost, np.divide(
            sums, sizes, out=centroids.copy(), where=sizes > 0
        )


def _fit_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the centroids of the lowest-cost k-means restart, sorted by the first feature."""
    rng = np.random.default_rng(seed)
    initial_centroids = [
        _init_centroids(points, weights, k, rng) for _ in range(RESTARTS)
    ]
    solutions = [
        _run_lloyd(points, weights, centroids) for centroids in initial_centroids
    ]
    costs = [
        weights @ _squared_distances(points, centroids).min(axis=1)
        for centroids in solutions
    ]
    best = solutions[np.argmin(costs)]
    return best[np.lexsort(best.T[::-1])]


def _aggregate_grid_cells(points: DataFrame) -> np.ndarray:
    """Return the trip-weighted feature means and trip count of each non-empty grid cell."""
    max_index = F.lit(MAX_CELL_INDEX)
    bin_indices = [F.floor(F.col(axis) * CELLS_PER_STDDEV) for axis in AXES]
    cell_keys = [
        F.least(F.greatest(index, -max_index), max_index) for index in bin_indices
    ]
    means = [F.expr(f"sum({axis} * trips) / sum(trips) AS {axis}") for axis in AXES]
    cells = points.groupBy(*cell_keys).agg(*means, *sum_columns("trips"))
    return np.array(sorted(cells.collect()))[:, len(AXES) :]


def trip_profiles(trips: DataFrame, k: int = 6, seed: int = 0) -> DataFrame:
    """Return ``k`` centroids with their trip counts and CO2, numbered by ascending distance."""
    spark = trips.sparkSession
    points = checkpoint(
        trips.groupBy("trip_distance", "avg_mph")
        .agg(trip_count(), total_kg())
        .selectExpr(
            "ln(trip_distance) AS log_miles",
            "ln(avg_mph) AS log_mph",
            "trips",
            "total_kg",
        )
    )
    moments = points.selectExpr(
        *(
            f"sum(pow({axis}, {power}) * trips) / sum(trips)"
            for power in (1, 2)
            for axis in AXES
        )
    ).first()
    if moments[0] is None:
        return create_literal_df(
            spark, [], schema(CENTROIDS_SCHEMA, trips=LONG, total_kg=DOUBLE)
        )
    mean, mean_square = np.reshape(moments, (2, len(AXES)))
    variance = mean_square - mean**2
    stddev = np.sqrt(np.where(variance > 1e-12, variance, 1.0))
    standardised = points.withColumns(
        {
            axis: (F.col(axis) - m) / sd
            for axis, m, sd in zip(AXES, mean.tolist(), stddev.tolist())
        }
    )

    cells = _aggregate_grid_cells(standardised)
    centroids = _fit_kmeans(cells[:, :-1], cells[:, -1], k, seed)

    distances = [
        F.hypot(F.col(AXES[0]) - x, F.col(AXES[1]) - y) for x, y in centroids.tolist()
    ]
    cluster_totals = (
        standardised.withColumn("distances", F.array(*distances))
        .groupBy(
            F.expr("array_position(distances, array_min(distances)) AS cluster_id")
        )
        .agg(*sum_columns("trips", "total_kg"))
    )
    unscaled = np.exp(centroids * stddev + mean).tolist()
    rows = [
        (cluster_id, *centroid) for cluster_id, centroid in enumerate(unscaled, start=1)
    ]
    return (
        create_literal_df(spark, rows, CENTROIDS_SCHEMA)
        .join(cluster_totals, "cluster_id", "left")
        .fillna(0)
    )
