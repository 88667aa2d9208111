"""Near-duplicate detection with MinHash LSH, signature verification and connected components.

Documents that share a band are candidates. Candidate pairs are never enumerated, since one bucket
may hold a third of the corpus. Instead, candidates are compared in tiles of bounded size, and each
tile emits at most one edge per document:

1. Documents with identical shingle sets are linked first, and only one remains a candidate.
2. The candidates of each anchor are hash-partitioned into blocks and linked within each block. The
   remaining representatives are repartitioned, so a near-duplicate cluster of any size is reduced
   to one document in a few passes.
3. For anchors that are still heavily skewed, large components are compared through one
   representative each. Documents with too much unique content to match, such as those that only
   share boilerplate, are filtered out.
4. Buckets that still span several components are compared exhaustively, block against block. Blocks
   of a bucket's largest component are never compared with each other.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.blocks import mix64, iter_text_blocks
from cabcarbon.llm.frames import (
    join_groups,
    join_salted,
    salt_bitmask,
    filter_by_ids,
    exclude_ids,
)
from cabcarbon.llm.signatures import MinHash
from cabcarbon.operators.components import connected_components
from cabcarbon.operators.joins import broadcast_if_small
from cabcarbon.sources.scratch import materialize

# A document's load is its estimated word count plus a fixed overhead, which limits the number of
# documents per block. Load is capped at one block, since a document cannot be split across blocks.
WORD_BYTES = 6
DOCUMENT_LOAD = 500


def _with_min_doc_id(rows: DataFrame, key: str, output_col: str) -> DataFrame:
    """Keep rows whose key is shared by several documents, adding their min id as ``output_col``."""
    shared_keys = (
        rows.groupBy(key)
        .agg(
            F.min("doc_id").alias(output_col),
            F.max("doc_id").alias("highest"),
            salt_bitmask("doc_id"),
        )
        .filter(F.col(output_col) < F.col("highest"))
    )
    return join_salted(rows, shared_keys.drop("highest"), key, "doc_id", "inner")


def _bucket_members(sketches: DataFrame, method: MinHash) -> DataFrame:
    """Return the members of each multi-document ``bucket``, with its minimum id as ``pivot``."""
    band_bytes = 2 * method.rows_per_band
    band = F.col("band")
    buckets = sketches.withColumn(
        "band", F.explode(F.lit(list(range(method.bands))))
    ).select(
        "doc_id",
        F.xxhash64(
            band, F.substring("signature", band * band_bytes + 1, band_bytes)
        ).alias("bucket"),
    )
    return materialize(_with_min_doc_id(buckets, "bucket", "pivot"), "buckets")


def _link_tiles(placed: DataFrame, method: MinHash) -> DataFrame:
    def link_tile(tile: pa.Table) -> pa.Table:
        return method.link(tile)

    tiles = placed.select("anchor", "tile", "doc_id", "label", "text").groupBy(
        "anchor", "tile"
    )
    return materialize(
        tiles.applyInArrow(link_tile, "doc_id long, parent long"), "near-links"
    )


def _block_count(load: Column, method: MinHash) -> Column:
    return F.ceil(load / method.block_load)


def _assign_block(num_blocks_col: str, seed: int) -> Column:
    """Hash each document to a block index, defaulting to 0 when the block count is null."""
    return F.coalesce(
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col(num_blocks_col)), F.lit(0)
    )


def _link_within_blocks(candidates: DataFrame, method: MinHash) -> DataFrame:
    """Link within blocks, repeating on an anchor's representatives while its block count halves."""
    edges = []
    columns = ["doc_id", "anchor", "load", "text"]
    candidates = candidates.selectExpr(*columns, "BIGINT(NULL) AS blocks_before")
    while True:
        skewed_anchors = materialize(
            candidates.groupBy("anchor", "blocks_before")
            .agg(_block_count(F.sum("load"), method).alias("blocks"))
            .filter("blocks > 1")
            .selectExpr("anchor", "blocks", "2 * blocks > blocks_before AS is_stalled"),
            "crowds",
        )
        active = join_groups(candidates, skewed_anchors, ["anchor"]).filter(
            "is_stalled IS NOT TRUE"
        )
        tile_columns = {
            "tile": _assign_block("blocks", len(edges)),
            "label": F.col("doc_id"),
        }
        edges.append(_link_tiles(active.withColumns(tile_columns), method))
        if skewed_anchors.filter("is_stalled IS NOT TRUE").isEmpty():
            return reduce(DataFrame.union, edges)
        skewed_rows = active.filter("blocks > 1").selectExpr(
            *columns, "blocks AS blocks_before"
        )
        candidates = exclude_ids(skewed_rows, edges[-1])


def _with_component_labels(candidates: DataFrame, components: DataFrame) -> DataFrame:
    labels = broadcast_if_small(components.toDF("doc_id", "label"))
    labelled = candidates.join(labels, "doc_id", "left")
    return labelled.withColumn("label", F.coalesce("label", "doc_id"))


def _join_anchors(labelled: DataFrame, assignments: DataFrame) -> DataFrame:
    anchors = broadcast_if_small(
        materialize(assignments.select("doc_id", "anchor"), "meetings")
    )
    return labelled.drop("anchor").join(anchors, "doc_id")


def _find_unresolved_members(members: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return the members of buckets spanning several components, with their assigned ``anchor``.

    Each bucket is assigned its members' minimum anchor, to co-locate it with their other buckets.
    """
    members = members.join(broadcast_if_small(labelled.drop("text", "load")), "doc_id")
    unresolved = (
        members.groupBy("bucket")
        .agg(
            F.min("anchor").alias("anchor"), _spans_components(), salt_bitmask("doc_id")
        )
        .filter("spans_components")
    )
    assignments = join_salted(
        members.drop("anchor"), unresolved, "bucket", "doc_id", "inner"
    )
    return assignments.select("doc_id", "anchor").distinct()


def _spans_components() -> Column:
    return (F.min("label") < F.max("label")).alias("spans_components")


def _filter_linkable(rows: DataFrame, method: MinHash) -> DataFrame:
    """Keep documents that share enough shingles with their anchor's other components combined."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            hashes, bounds = method.shingle_sets(block["text"])
            sizes = np.diff(bounds)
            doc_rows = block.drop_columns("text").append_column("size", pa.array(sizes))
            doc_rows = doc_rows.take(np.repeat(np.arange(len(sizes)), sizes))
            shingle_keys = hashes ^ mix64(doc_rows["anchor"].to_numpy())
            yield doc_rows.append_column(
                "shingle", pa.array(shingle_keys.view(np.int64))
            )

    doc_shingles = rows.select("doc_id", "anchor", "label", "text").mapInArrow(
        explode_shingles,
        "doc_id long, anchor long, label long, size long, shingle long",
    )
    shingle_stats = doc_shingles.groupBy("shingle").agg(
        _spans_components(), salt_bitmask("doc_id")
    )
    return (
        join_salted(
            doc_shingles,
            shingle_stats.filter("spans_components"),
            "shingle",
            "doc_id",
            "inner",
        )
        .groupBy("doc_id", "anchor", "size")
        .count()
        .filter(100 * F.col("count") >= method.percent * F.col("size"))
        .select("doc_id", "anchor")
    )


def _find_skewed_anchors(rows: DataFrame, method: MinHash) -> DataFrame:
    """Find the anchors that are too large for one tile.

    ``inner`` is the block count of the ``largest`` component, and ``outer`` that of all the others.
    """
    return materialize(
        rows.groupBy("anchor", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("anchor")
        .agg(
            F.max_by("label", "load").alias("largest"),
            _block_count(F.max("load"), method).alias("inner"),
            _block_count(F.sum("load") - F.max("load"), method).alias("outer"),
            F.sum("load").alias("total"),
        )
        .filter(F.col("total") > 2 * method.block_load),
        "crowds",
    )


def _link_across_blocks(
    rows: DataFrame, skewed_anchors: DataFrame, method: MinHash
) -> DataFrame:
    """Compare all document pairs of each anchor, except those within its largest component."""
    in_largest = F.col("label") == F.col("largest")
    block = F.when(in_largest, F.col("outer") + _assign_block("inner", -1)).otherwise(
        _assign_block("outer", -1)
    )
    num_partners = F.when(in_largest, F.col("outer")).otherwise(
        F.col("outer") + F.col("inner")
    )
    tile = F.shiftleft(F.least(block, "partner"), 32) + F.greatest(block, "partner")
    tiled = (
        join_groups(rows, skewed_anchors, ["anchor"])
        .filter(~F.col("outer").eqNullSafe(0))
        .withColumn(
            "partner",
            F.explode(F.sequence(F.lit(0), F.coalesce(num_partners, F.lit(1)) - 1)),
        )
        .withColumn("tile", tile)
    )
    return _link_tiles(tiled, method)


def _find_spanning_edges(
    candidates: DataFrame, members: DataFrame, method: MinHash
) -> DataFrame:
    """Return edges that transitively connect every pair of similar documents sharing a bucket."""
    components = connected_components(_link_within_blocks(candidates, method))
    labelled = _with_component_labels(candidates, components)
    unresolved = _join_anchors(labelled, _find_unresolved_members(members, labelled))
    skewed_anchors = _find_skewed_anchors(unresolved, method)
    is_large = F.coalesce("outer", F.lit(0)) > method.sifted_blocks
    if not skewed_anchors.filter(is_large).isEmpty():
        representatives = (
            unresolved.groupBy("anchor", "label")
            .agg(F.min("doc_id").alias("doc_id"), F.sum("load").alias("load"))
            .filter(F.col("load") > method.block_load)
        )
        new_edges = _link_within_blocks(
            _join_anchors(labelled, representatives), method
        )
        components = connected_components(components.union(new_edges))
        labelled = _with_component_labels(candidates, components)
        unresolved = _join_anchors(
            labelled, _find_unresolved_members(members, labelled)
        )
        with_sizes = join_groups(
            unresolved, _find_skewed_anchors(unresolved, method), ["anchor"]
        )
        small_groups = with_sizes.filter(~is_large).select("doc_id", "anchor")
        unresolved = _join_anchors(
            labelled,
            small_groups.union(_filter_linkable(with_sizes.filter(is_large), method)),
        )
        skewed_anchors = _find_skewed_anchors(unresolved, method)
    return components.union(_link_across_blocks(unresolved, skewed_anchors, method))


def find_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Cluster documents whose word shingle sets are similar, directly or transitively.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id
    in its cluster) and ``kept`` (whether the row has that id). Every edge is verified on the full
    shingle sets, and the similarity threshold is inclusive.

    A null or wordless text matches nothing, a text shorter than a shingle counts as one shingle,
    and long texts are processed in full. A row with a null id matches nothing and is kept. Rows
    with the same id belong to the same cluster. Other columns are ignored, and empty input gives an
    empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, n_shingles long, fingerprint binary, signature binary"
    sketches = materialize(texts.mapInArrow(method.sketch, schema), "sketches")
    linkable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")

    exact_matches = _with_min_doc_id(
        linkable.select("doc_id", "fingerprint"), "fingerprint", "parent"
    )
    duplicates = materialize(exact_matches.filter("doc_id <> parent"), "copies")
    deduplicated = linkable.join(
        broadcast_if_small(duplicates), ["doc_id", "fingerprint"], "left_anti"
    )

    members = _bucket_members(deduplicated, method)
    anchors = materialize(
        members.groupBy("doc_id").agg(F.min("pivot").alias("anchor")), "anchors"
    )
    load = F.least(
        F.octet_length("text") / WORD_BYTES + DOCUMENT_LOAD, F.lit(method.block_load)
    )
    candidates = materialize(
        texts.join(broadcast_if_small(anchors), "doc_id").withColumn("load", load),
        "candidates",
    )
    edges = _find_spanning_edges(candidates, members, method)
    components = connected_components(
        edges.union(duplicates.select("doc_id", "parent"))
    )
    return (
        sketches.join(
            broadcast_if_small(components.toDF("doc_id", "lowest")), "doc_id", "left"
        )
        .select(
            "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id")
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the minimum id in each cluster, deduplicated by id and text."""
    flagged_ids = materialize(
        find_near_duplicates(docs, method)
        .groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1"),
        "surplus",
    )
    unique_docs = exclude_ids(docs, flagged_ids)
    repeated_ids = flagged_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(docs, repeated_ids).dropDuplicates(["doc_id", "text"])
    )
