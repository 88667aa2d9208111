"""Shingle sets, MinHash signatures, and near-duplicate matching within a single task."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from cabcarbon.llm.blocks import (
    GOLDEN_RATIO_64,
    hash_strings,
    union_components,
    offsets,
    concat_ranges,
    mix64,
    split_words,
    iter_text_blocks,
)

# Shingles per chunk, sized to stay in the CPU cache while all hash functions are applied.
CACHED_SHINGLES = 1 << 15


class ShingleSets(NamedTuple):
    """The sorted, distinct 64-bit shingle hashes of several texts, with each text's offsets."""

    hashes: np.ndarray
    bounds: np.ndarray

    def of(self, row: int) -> np.ndarray:
        """Return the shingle set of one text."""
        return self.hashes[self.bounds[row] : self.bounds[row + 1]]


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with a Jaccard threshold in percent, a signature shape and a block size.

    With the defaults, a pair exactly at the threshold shares no band with probability 2 in 100,000.
    ``block_load`` bounds task memory, and candidate groups of more than ``sifted_blocks`` blocks
    are prefiltered before comparison. Neither setting affects the result.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 40
    rows_per_band: int = 5
    seed: int = 0
    block_load: int = 1_000_000
    sifted_blocks: int = 8

    def shingle_sets(self, texts: pa.Array) -> ShingleSets:
        """Build each text's shingle set, padding non-empty texts to at least one shingle."""
        words = split_words(texts)
        lengths = np.where(
            words.counts > 0, np.maximum(words.counts, self.shingle_words), 0
        )
        text_starts = offsets(lengths)[:-1]
        padded = np.zeros(lengths.sum() + self.shingle_words, np.uint64)
        padded[concat_ranges(text_starts, words.counts)] = hash_strings(
            words.vocabulary
        )[words.codes]
        rolling_hashes = np.zeros(lengths.sum(), np.uint64)
        for offset in range(self.shingle_words):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += padded[offset : offset + len(rolling_hashes)]
        counts = np.maximum(lengths - self.shingle_words + 1, 0)
        hashes = mix64(rolling_hashes[concat_ranges(text_starts, counts)])
        bounds = offsets(counts)
        for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            hashes[start:stop].sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = hashes[1:] != hashes[:-1]
        is_first[bounds[:-1][counts > 0]] = True
        return ShingleSets(hashes[is_first], offsets(is_first)[bounds])

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Return the low 16 bits of each text's minimum under each multiply-add hash function."""
        size = self.bands * self.rows_per_band
        factors, addends = np.random.default_rng(self.seed).integers(
            0, 2**64, (2, size), np.uint64
        )
        row_ids = np.repeat(np.arange(len(sets.bounds) - 1), np.diff(sets.bounds))
        minima = np.full((size, len(sets.bounds) - 1), 2**64 - 1, np.uint64)
        for offset in range(0, len(row_ids), CACHED_SHINGLES):
            chunk = sets.hashes[offset : offset + CACHED_SHINGLES]
            rows, starts = np.unique(
                row_ids[offset : offset + CACHED_SHINGLES], return_index=True
            )
            hashed = np.empty_like(chunk)
            chunk_minima = np.empty((size, len(rows)), np.uint64)
            for factor, addend, hash_minima in zip(
                factors | 1, addends, chunk_minima, strict=True
            ):
                np.multiply(chunk, factor, out=hashed)
                hashed += addend
                np.minimum.reduceat(hashed, starts, out=hash_minima)
            minima[:, rows] = np.minimum(minima[:, rows], chunk_minima)
        return np.ascontiguousarray(minima.T, np.uint16)

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's shingle set size, 128-bit set fingerprint and signature."""
        for block in iter_text_blocks(batches):
            sets = self.shingle_sets(block["text"])
            fingerprints = [
                xxhash.xxh3_128_digest(sets.of(row)) for row in range(block.num_rows)
            ]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_shingles": np.diff(sets.bounds),
                    "fingerprint": fingerprints,
                    "signature": [row.tobytes() for row in self.signatures(sets)],
                }
            )

    def link(self, tile: pa.Table) -> pa.Table:
        """Return edges spanning a tile's near duplicates; a shared ``label`` means already linked."""
        tile = tile.sort_by("doc_id")
        sets = self.shingle_sets(tile["text"].combine_chunks())
        signatures = self.signatures(sets)
        band_keys = np.zeros((tile.num_rows, self.bands), np.uint64)
        for row in range(self.rows_per_band):
            band_keys = (
                band_keys * GOLDEN_RATIO_64 + signatures[:, row :: self.rows_per_band]
            )
        _, roots, inverse = np.unique(
            tile["label"], return_index=True, return_inverse=True
        )
        labels = roots[inverse]
        for row in range(tile.num_rows - 1):
            candidates = row + np.flatnonzero(labels[row:] != labels[row])
            candidates = candidates[
                (band_keys[candidates] == band_keys[row]).any(axis=1)
            ]
            agreement = (signatures[candidates] == signatures[row]).mean(axis=1)
            for other in candidates[agreement >= self._least_agreement()]:
                if labels[other] != labels[row] and self._similar(
                    sets.of(row), sets.of(other)
                ):
                    union_components(labels, np.array([row]), np.array([other]))
        ids = tile["doc_id"].to_numpy()
        merged_roots = roots[labels[roots] != roots]
        return pa.table(
            {"doc_id": ids[merged_roots], "parent": ids[labels[merged_roots]]}
        )

    def _least_agreement(self) -> float:
        """Return the expected signature agreement at the threshold minus 5 standard deviations."""
        p = self.percent / 100
        return p - 5 * math.sqrt(p * (1 - p) / (self.bands * self.rows_per_band))

    def _similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        merged = np.sort(np.concatenate([left, right]))
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= self.percent * (
            len(merged) - intersection_size
        )
