"""Row-level hashing of trips."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabcarbon.schemas import TRIP_DEDUP_KEY


def trip_fingerprint(seed: int = 0) -> Column:
    """Return a 64-bit hash of the deduplication key, so duplicate trips hash to the same value.

    ``xxhash64`` skips nulls, so a null bitmask is included in the hash to distinguish
    ``(1, null)`` from ``(null, 1)``.
    """
    null_mask = " + ".join(
        f"IF({name} IS NULL, {1 << i}L, 0L)" for i, name in enumerate(TRIP_DEDUP_KEY)
    )
    return F.expr(f"xxhash64({seed}L, {null_mask}, {', '.join(TRIP_DEDUP_KEY)})")
