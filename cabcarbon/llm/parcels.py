"""Pack a task's integer rows for one shard into a single compressed Spark row, called a parcel.

A corpus has about one n-gram per token, so one Spark row per n-gram would be many times larger than
the text. In a parcel, sorted columns of small ids take a few bytes per row.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import zstandard

from cabcarbon.llm.blocks import find_run_starts

# Values are stored in three bytes. The sentinel marks a larger value, stored separately in full.
WIDE_SENTINEL = 0xFFFFFF
NARROW_BYTES = 3

Columns = Sequence[np.ndarray]


def pack_columns(columns: Columns, ordered: int = 0) -> bytes:
    """Losslessly compress 64-bit columns, of which the first ``ordered`` are roughly sorted."""
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [
        stream.compress(np.array([len(columns), len(columns[0])], np.int64).tobytes())
    ]
    for i, column in enumerate(columns):
        base = column.min() if len(column) else 0
        narrow = np.minimum((column - base).view(np.uint64), WIDE_SENTINEL).astype(
            "<u4"
        )
        wide = column[narrow == WIDE_SENTINEL]
        is_ordered = i < ordered
        if is_ordered:
            narrow[1:] ^= narrow[:-1].copy()
        planes = [
            (narrow >> 8 * plane).astype(np.uint8) for plane in range(NARROW_BYTES)
        ]
        # Flush each byte plane as a separate block so that it gets its own entropy coding.
        for section in (np.append([base, is_ordered, len(wide)], wide), *planes):
            parts.append(stream.compress(section.tobytes()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def unpack_columns(data: bytes) -> list[np.ndarray]:
    """Decompress the columns serialized by ``pack_columns``."""
    stream = zstandard.ZstdDecompressor().stream_reader(data)

    def read_array(count: int, dtype: type) -> np.ndarray:
        return np.frombuffer(stream.read(count * np.dtype(dtype).itemsize), dtype)

    num_columns, num_rows = read_array(2, np.int64)
    columns = []
    for _ in range(num_columns):
        base, is_ordered, num_wide = read_array(3, np.int64)
        wide = read_array(num_wide, np.int64)
        narrow = np.zeros(num_rows, "<u4")
        for plane in narrow.view(np.uint8).reshape(-1, 4).T[:NARROW_BYTES]:
            plane[:] = read_array(num_rows, np.uint8)
        if is_ordered:
            narrow = np.bitwise_xor.accumulate(narrow)
        columns.append(narrow + base)
        columns[-1][narrow == WIDE_SENTINEL] = wide
    return columns


def _rank_ids(ids: np.ndarray) -> np.ndarray:
    """Map ids to small order-preserving integers by dense-ranking wide ids after the others."""
    is_wide = ids >= WIDE_SENTINEL
    ranks = np.where(is_wide, 0, ids)
    ranks[is_wide] = (
        ranks.max(initial=0) + 1 + np.unique(ids[is_wide], return_inverse=True)[1]
    )
    return ranks


def argsort_rows(columns: Columns) -> np.ndarray:
    """Return the indices that sort rows by several id columns, stable-sorting from last to first.

    NumPy's sort is several times faster than its argsort, so each row's index is packed into the
    low bits of a sort key, with as many columns as fit in the higher bits.
    """
    indices = order = np.arange(len(columns[0]))
    index_bits = len(indices).bit_length()
    keys = indices
    used_bits = index_bits
    index_mask = (1 << index_bits) - 1
    for column in reversed(columns):
        ranks = _rank_ids(column)
        rank_bits = int(ranks.max(initial=0)).bit_length()
        if used_bits + rank_bits > 63:
            order = order[np.sort(keys) & index_mask]
            keys = indices
            used_bits = index_bits
        keys = ranks[order] << used_bits | keys
        used_bits = used_bits + rank_bits
    return order[np.sort(keys) & index_mask]


def sum_by_key(*columns: np.ndarray) -> list[np.ndarray]:
    """Sum the last column grouped by all the others, returning columns sorted by key."""
    order = argsort_rows(columns[:-1])
    *keys, counts = (column[order] for column in columns)
    starts = find_run_starts(*keys)
    return [*(key[starts] for key in keys), np.add.reduceat(counts, starts)]


def stack(parts: Sequence[Columns], num_columns: int) -> list[np.ndarray]:
    """Concatenate the rows of several parts in order."""
    empty = np.empty(0, np.int64)
    return [
        np.concatenate([empty, *(part[i] for part in parts)])
        for i in range(num_columns)
    ]


def sum_parts_by_key(
    parts: Iterable[Columns], num_columns: int, pending_rows: int
) -> list[np.ndarray]:
    """Apply ``sum_by_key`` incrementally to a stream of parts to limit memory use.

    Buffered rows are merged once they outnumber both ``pending_rows`` and the aggregated rows.
    """
    buffer, num_pending = [], 0
    for part in parts:
        buffer.append(part)
        num_pending += len(part[0])
        if num_pending > max(pending_rows, len(buffer[0][0])):
            buffer = [sum_by_key(*stack(buffer, num_columns))]
            num_pending = 0
    return sum_by_key(*stack(buffer, num_columns))
