"""Find near-duplicate embeddings with the epsilon grid order join of Böhm et al. (2001).

Unit vectors with a cosine similarity of at least t lie within epsilon = sqrt(2 - 2t) of each other,
and orthogonal projection never increases that distance. Vectors are sorted by cell in a grid of
width epsilon over the leading principal components. Two intervals of the sorted sequence are joined
by recursive splitting, pruning any pair whose bounding boxes are more than epsilon apart.

Spark splits the intervals down to blocks, and each task continues the recursion locally. The join
is exact. Pruning depends on the data: if the spread in every direction is well below epsilon, all
block pairs must be compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.blocks import union_components, offsets, concat_ranges
from cabcarbon.llm.frames import join_salted, add_global_row_number, salt_bitmask
from cabcarbon.operators.components import connected_components
from cabcarbon.operators.joins import broadcast_if_small
from cabcarbon.sources.scratch import materialize

# Number of subintervals that Spark splits each interval into at each level.
FAN_OUT = 16

# PCA uses only this many leading coordinates, which bounds the size of the covariance matrix.
MAX_PCA_INPUT_DIMS = 1024

# Tolerance for projection rounding error, so that pairs exactly at the threshold are not pruned.
EPSILON = 1e-9


def _normalize_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    starts = offsets(lengths)[:-1]
    values = vectors.flatten().to_numpy().astype(np.float64)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths)
    truncated_lengths = np.minimum(lengths, width)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < truncated_lengths[:, None]] = values[
        concat_ranges(starts, truncated_lengths)
    ]
    return matrix


def _project(vectors: pa.Array, axes: np.ndarray) -> np.ndarray:
    return _normalize_vectors(vectors, len(axes)) @ axes


@dataclass(frozen=True)
class GridJoinConfig:
    """Grid join settings, where ``cosine`` is the minimum cosine similarity for a match.

    The other settings only affect performance. A task holds two blocks in memory, each limited to
    ``block_values`` coordinates or one leaf, whichever is larger.
    """

    cosine: float = 0.9
    dimensions: int = 8
    block_values: int = 1 << 22
    leaf_rows: int = 512

    @property
    def epsilon(self) -> float:
        """The maximum Euclidean distance between two matching unit vectors."""
        return math.sqrt(2 - 2 * self.cosine + EPSILON)

    def block_rows(self, num_vectors: int, max_length: int, cores: int) -> int:
        """Return the largest block size, in rows, that fits and gives every core a block pair.

        A vector is shuffled once per block it is compared with, so larger blocks shuffle less data.
        """
        rows_for_parallelism = math.ceil(num_vectors / math.ceil(math.sqrt(2 * cores)))
        return max(
            min(rows_for_parallelism, self.block_values // max_length), self.leaf_rows
        )

    def close_intervals(
        self, points: np.ndarray, left: range, right: range
    ) -> Iterator[tuple[range, range]]:
        """Yield each unordered pair of leaf intervals that may contain a match, exactly once."""
        if not (left and right):
            return
        left_points = points[left.start : left.stop]
        right_points = points[right.start : right.stop]
        gaps = np.maximum(
            left_points.min(0) - right_points.max(0),
            right_points.min(0) - left_points.max(0),
        ).clip(0)
        if gaps @ gaps > self.epsilon**2:
            return
        if max(len(left), len(right)) <= self.leaf_rows:
            yield left, right
            return
        for left_half in self._halves(left):
            for right_half in self._halves(right):
                if left_half.start <= right_half.start:
                    yield from self.close_intervals(points, left_half, right_half)

    def _halves(self, rows: range) -> list[range]:
        middle = len(rows) // 2
        return [rows] if len(rows) <= self.leaf_rows else [rows[:middle], rows[middle:]]

    def link(self, tile: pa.Table, axes: np.ndarray) -> pa.Table:
        """Return the match count and component root of each matched vector in a block pair.

        All vectors must have the same length. A float32 prefilter drops rows that miss the
        threshold by more than its rounding error, and the rest are verified in float64. Edges
        within an existing component are counted but skip the union step.
        """
        embeddings = tile["embedding"].combine_chunks()
        num_rows = tile.num_rows
        length = len(embeddings[0])
        vectors = _normalize_vectors(embeddings, length)
        points = _project(embeddings, axes)
        vectors_f32 = vectors.astype(np.float32)
        prefilter_threshold = self.cosine - (length + 2) * np.finfo(np.float32).eps
        blocks = tile["block"].to_numpy()
        copies = tile["copies"].to_numpy()
        block_ranges = (
            range(*np.searchsorted(blocks, [block, block + 1]))
            for block in (tile["left"][0].as_py(), tile["right"][0].as_py())
        )
        match_counts = np.zeros(num_rows, np.int64)
        labels = np.arange(num_rows)
        for left, right in self.close_intervals(points, *block_ranges):
            right_rows = slice(right.start, right.stop)
            max_similarity = (
                vectors_f32[right_rows] @ vectors_f32[left.start : left.stop].T
            ).max(axis=0)
            left_rows = left.start + np.flatnonzero(
                max_similarity >= prefilter_threshold
            )
            is_match = vectors[left_rows] @ vectors[right_rows].T >= self.cosine
            is_match &= left_rows[:, None] < np.arange(right.start, right.stop)
            match_counts[left_rows] += is_match @ copies[right_rows]
            match_counts[right_rows] += copies[left_rows] @ is_match
            rows, columns = np.nonzero(
                is_match & (labels[left_rows, None] != labels[right_rows])
            )
            union_components(labels, left_rows[rows], right.start + columns)
        result = tile.select(["position", "vec_id"]).append_column(
            "links", [match_counts]
        )
        return result.append_column("parent", tile["vec_id"].take(labels)).filter(
            match_counts > 0
        )


def _compute_principal_axes(
    vectors: DataFrame, max_length: int, dimensions: int
) -> np.ndarray:
    """Return the top principal axes as orthonormal columns, using moments of all unit vectors."""
    width = max(min(max_length, MAX_PCA_INPUT_DIMS), dimensions)

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((width + 1, width + 1))
        for batch in batches:
            rows = np.column_stack(
                [_normalize_vectors(batch[0], width), np.ones(batch.num_rows)]
            )
            moments += rows.T @ rows
        cells = np.flatnonzero(moments)
        yield pa.record_batch({"cell": cells, "moment": moments.ravel()[cells]})

    partial_moments = vectors.select("embedding").mapInArrow(
        compute_moments, "cell long, moment double"
    )
    cells, sums = partial_moments.groupBy("cell").sum("moment").toArrow().columns
    moments = np.zeros((width + 1, width + 1))
    moments.flat[cells.to_numpy()] = sums.to_numpy()
    scatter = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) / max(
        moments[-1, -1], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :dimensions]


def _add_grid_position(
    vectors: DataFrame, axes: np.ndarray, config: GridJoinConfig
) -> DataFrame:
    """Add each vector's projected ``point`` and its ``position`` in grid order."""

    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        points = _project(embeddings, axes)
        return pa.ListArray.from_arrays(
            np.arange(len(points) + 1) * axes.shape[1], points.ravel()
        )

    cell = F.transform("point", lambda value: F.floor(value / config.epsilon))
    projected = vectors.withColumn("point", project("embedding")).withColumn(
        "cell", cell
    )
    return add_global_row_number(
        projected, ["length", "cell", "fingerprint"], "position"
    )


def find_candidate_block_pairs(
    sorted_vectors: DataFrame, config: GridJoinConfig
) -> DataFrame:
    """Return the block pairs, ``left`` <= ``right``, that remain after bounding box pruning."""

    def box_corner(agg_func: str, column: str) -> Column:
        return F.array(
            *(
                F.expr(f"{agg_func}({column}[{dim}])")
                for dim in range(config.dimensions)
            )
        )

    def squared_gap(low: str, high: str) -> Column:
        gaps = F.zip_with(
            low, high, lambda start, end: F.greatest(start - end, F.lit(0.0))
        )
        return F.aggregate(gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap)

    boxes = sorted_vectors.groupBy("block").agg(
        box_corner("min", "point"), box_corner("max", "point")
    )
    boxes = materialize(boxes.toDF("block", "low", "high"), "boxes")
    num_levels = math.ceil(math.log(boxes.count() + 1, FAN_OUT))
    pairs = sorted_vectors.sparkSession.range(1).selectExpr("id AS left", "id AS right")
    for level in reversed(range(num_levels)):
        intervals = boxes.groupBy(F.expr(f"block DIV {FAN_OUT**level}")).agg(
            box_corner("min", "low"), box_corner("max", "high")
        )
        for side in ("left", "right"):
            child_ids = F.sequence(
                F.col(side) * FAN_OUT, F.col(side) * FAN_OUT + (FAN_OUT - 1)
            )
            bounds = intervals.toDF(side, f"{side}_low", f"{side}_high")
            pairs = pairs.withColumn(side, F.explode(child_ids)).join(bounds, side)
        squared_distance = squared_gap("left_low", "right_high") + squared_gap(
            "right_low", "left_high"
        )
        is_candidate = (F.col("left") <= F.col("right")) & (
            squared_distance <= config.epsilon**2
        )
        pairs = pairs.filter(is_candidate).select("left", "right")
    return materialize(pairs, "block-pairs")


def _find_similarity_edges(
    sorted_vectors: DataFrame, axes: np.ndarray, config: GridJoinConfig
) -> DataFrame:
    """Return the match count (``links``) and one spanning edge per vector and block pair."""

    def match_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("position")
        length_groups = (
            tile.filter(pc.field("length") == length)
            for length in tile["length"].unique()
        )
        return pa.concat_tables(config.link(rows, axes) for rows in length_groups)

    block_ids = F.explode(F.array_distinct(F.array("left", "right")))
    pairs_by_block = find_candidate_block_pairs(sorted_vectors, config).withColumn(
        "block", block_ids
    )
    rows = sorted_vectors.select(
        "block", "position", "vec_id", "copies", "length", "embedding"
    )
    tiles = rows.join(broadcast_if_small(pairs_by_block), "block").groupBy(
        "left", "right"
    )
    schema = "position long, vec_id long, links long, parent long"
    return materialize(tiles.applyInArrow(match_tile, schema), "vector-links")


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: GridJoinConfig = GridJoinConfig()
) -> DataFrame:
    """Cluster (``vec_id``, ``embedding``) rows whose cosine similarity meets the threshold.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows it matches
    directly), ``component_id`` (the minimum id in its connected component) and ``kept`` (whether
    the row has that id).

    A vector that is null, empty or zero, contains a null or non-finite value, or has no id matches
    nothing and is kept. Vectors of different lengths never match. Identical vectors, including
    duplicate rows, are deduplicated before comparison and match each other. Other columns are
    ignored, and empty input produces an empty result.
    """
    is_valid = F.expr(
        "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    fingerprint = F.struct(*(F.xxhash64(F.lit(seed), "embedding") for seed in range(2)))
    rows = embeddings.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.when(is_valid, fingerprint).alias("fingerprint"),
    )
    vectors = materialize(
        rows.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
            salt_bitmask("vec_id"),
        )
        .withColumn("length", F.size("embedding")),
        "vectors",
    )
    num_vectors, max_length = vectors.selectExpr(
        "count(*)", "coalesce(max(length), 1)"
    ).first()
    axes = _compute_principal_axes(vectors, max_length, config.dimensions)
    cores = embeddings.sparkSession.sparkContext.defaultParallelism
    block = F.expr(f"position DIV {config.block_rows(num_vectors, max_length, cores)}")
    sorted_vectors = _add_grid_position(vectors, axes, config).withColumn(
        "block", block
    )
    edges = _find_similarity_edges(sorted_vectors, axes, config)
    components = connected_components(edges.select("vec_id", "parent")).toDF(
        "vec_id", "lowest"
    )
    match_counts = edges.groupBy("position").agg(F.sum("links").alias("links"))
    results = (
        sorted_vectors.join(match_counts, "position", "left")
        .join(components, "vec_id", "left")
        .selectExpr(
            "fingerprint",
            "salts",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(lowest, vec_id) AS lowest",
        )
    )
    return (
        join_salted(rows.drop("embedding"), results, "fingerprint", "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(lowest, vec_id) AS component_id",
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
