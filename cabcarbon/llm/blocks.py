"""Executor-side Arrow and NumPy helpers for tokenizing, hashing, run detection and union-find."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 4 << 20

# Hashing is vectorized for words up to this length. Longer words are rare and hashed individually.
SHORT_WORD_BYTES = 48

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class TokenizedBlock(NamedTuple):
    """Per-row word counts and dictionary-encoded words for a block of texts."""

    counts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def owners(self) -> np.ndarray:
        """Return the row index of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_batch(
    batch: pa.RecordBatch, sizes: pa.Array, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch between rows where the cumulative size crosses a multiple of ``capacity``."""
    starts = find_run_starts(offsets(sizes.fill_null(0).to_numpy())[:-1] // capacity)
    for start, stop in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, stop - start)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, copying one at a time because rows can be large."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield from batch.slice(i, 1).to_pylist()


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield blocks with roughly ``block_bytes`` bytes of ``text`` to bound task memory usage."""
    for batch in batches:
        yield from split_batch(batch, pc.binary_length(batch["text"]), block_bytes)


def split_words(texts: pa.Array) -> TokenizedBlock:
    """Lowercase ASCII letters and split on ASCII whitespace. Null texts produce no words."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    return TokenizedBlock(counts, encoded.indices.to_numpy(), encoded.dictionary)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned 64-bit hash of each string."""
    as_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(as_bytes)
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text word counts and a 64-bit hash per word, tokenizing like ``split_words``.

    Words are read directly from the byte buffer, eight bytes at a time, to avoid creating strings.
    """
    lowered = pc.ascii_lower(texts).cast(pa.string()).fill_null("")
    terminated = pc.binary_join_element_wise(lowered, "", " ")
    text_offsets = offsets(pc.binary_length(terminated).to_numpy())
    data = np.frombuffer(terminated.buffers()[2], np.uint8, text_offsets[-1])
    data = np.pad(data, (1, 8), constant_values=ord(" "))
    is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    starts, ends = np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T
    uint64_view = np.ndarray(len(data) - 8, "<u8", data, offset=1, strides=1)

    def read_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return uint64_view[positions] << (64 - 8 * np.minimum(remaining, 8)).view(
            np.uint64
        )

    lengths = ends - starts
    hashes = (
        mix64(read_chunks(starts, lengths)) + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    pending = np.flatnonzero(lengths > 8)
    for byte_offset in range(8, SHORT_WORD_BYTES, 8):
        chunks = read_chunks(
            starts[pending] + byte_offset, lengths[pending] - byte_offset
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[lengths[pending] > byte_offset + 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] + 1 : ends[i] + 1])
    return np.diff(np.searchsorted(starts, text_offsets)), hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection where each output bit depends on all input bits."""
    values = values.view(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), SPLITMIX_MULTIPLIERS, strict=True):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + count)`` into one array."""
    return np.repeat(starts - offsets(counts)[:-1], counts) + np.arange(counts.sum())


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. For integers, sorting is faster than NumPy's hash table."""
    values = np.sort(values, axis=None)
    return values[find_run_starts(values)]


def union_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union index pairs in place, labeling each connected component with its lowest index."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels[:] = parent_labels
