"""Helpers for processing small zone graphs on the driver.

Spark always aggregates trips to one edge per zone pair. A city has a few hundred zones, so the
graph is small regardless of trip count, and dozens of distributed iterations would be dominated by
overhead. Graphs within the size limit are therefore processed in memory. Larger ones, such as
graphs of grid cells or intersections, are processed on the cluster.
"""

import numpy as np
from pyspark.sql import DataFrame

IN_MEMORY_EDGE_LIMIT = 500_000


def collect_if_small(edges: DataFrame, limit: int) -> dict[str, np.ndarray] | None:
    """Collect sorted edges as one array per column; return None if they exceed ``limit`` rows."""
    table = edges.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        return None
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return {name: sorted_table[name].to_numpy() for name in sorted_table.column_names}


def index_nodes(sources: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct node ids, and the source and target indices into them."""
    ids, indices = np.unique(np.concatenate([sources, targets]), return_inverse=True)
    return ids, indices[: len(sources)], indices[len(sources) :]
