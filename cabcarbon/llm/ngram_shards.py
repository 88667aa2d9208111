"""Task-local state of a trigram model: word ids, discounts, and the counts of one shard.

A trigram is written (first, middle, last), and its lower-order bigram is (middle, last). Sharding
by the middle word co-locates a trigram with its context and bigram, avoiding further joins. A word
too frequent for one shard is salted with its neighbour to spread it over all shards.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from cabcarbon.llm.blocks import (
    hash_words,
    offsets,
    concat_ranges,
    find_run_starts,
    mix64,
)

# One token marks both ends of a text: BOS when used as context, EOS when predicted.
BOUNDARY_ID = 0

SLICE_TOKENS = 1 << 20


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text word counts and word hashes, which are positive and far above any rank."""
    counts, hashes = hash_words(texts)
    return counts, (hashes >> 2 | 1 << 62).view(np.int64)


def hash_ngrams(*words: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each n-gram of word ids."""
    key = mix64(words[0])
    for word in words[1:]:
        key = mix64(key ^ word.view(np.uint64))
    return key


class Lexicon(NamedTuple):
    """Vocabulary of the most frequent words, with ranks as ids; other words use their hashes."""

    index: pd.Index
    counts: np.ndarray
    split_words: int
    shards: int

    def holds(self, ids: np.ndarray) -> np.ndarray:
        """Return a mask of the ids that are vocabulary ranks rather than hashes."""
        return ids < len(self.counts)

    def shard_of(self, middle: np.ndarray, neighbour: np.ndarray) -> np.ndarray:
        """Return shard ids; ``neighbour`` is a context's first word or a bigram's last word."""
        salt = np.where(middle < self.split_words, neighbour, 0)
        return (hash_ngrams(middle, salt) % np.uint64(self.shards)).view(np.int64)

    def trigrams(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (row, first, middle, last) arrays for all tokens of a block, in bounded slices."""
        counts, hashes = word_hashes(texts)
        ranks = self.index.get_indexer(hashes)
        starts = offsets(counts + 3)
        padded = np.full(starts[-1], BOUNDARY_ID)
        padded[concat_ranges(starts[:-1] + 2, counts)] = np.where(
            ranks < 0, hashes, ranks
        )
        positions = concat_ranges(starts[:-1], counts + 1)
        rows = np.repeat(np.arange(len(texts), dtype=np.int32), counts + 1)
        for start in range(0, len(positions), SLICE_TOKENS):
            idx = positions[start : start + SLICE_TOKENS]
            yield rows[start : start + SLICE_TOKENS], padded[idx], padded[1:][
                idx
            ], padded[2:][idx]


class Discounts(NamedTuple):
    """Discount amounts indexed by count; the last entry applies to all larger counts."""

    amounts: np.ndarray

    def of(self, counts: np.ndarray) -> np.ndarray:
        """Return the discount for each count."""
        return self.amounts.take(counts, mode="clip")


# Used when Good-Turing gives no discount between 0 and the count, as can happen in a tiny corpus.
FALLBACK_DISCOUNT = 0.5

# Counts above the cutoff are reliable, but get a small discount so no word has zero probability.
TOKEN_DISCOUNT = 0.01


def good_turing_discounts(frequencies: Sequence[int]) -> Discounts:
    """Compute Katz discounts from the number of n-grams that occur 0, 1, ..., cutoff + 1 times."""
    freqs = np.asarray(frequencies, float)
    counts = np.arange(1, len(freqs) - 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (len(freqs) - 1) * freqs[-1] / freqs[1]
        ratios = ((counts + 1) * freqs[2:] / (counts * freqs[1:-1]) - correction) / (
            1 - correction
        )
    is_valid = (ratios > 0) & (ratios < 1) & (correction < 1)
    amounts = np.where(is_valid, counts * (1 - ratios), FALLBACK_DISCOUNT)
    return Discounts(np.concatenate([[0.0], amounts, [TOKEN_DISCOUNT]]))


def run_totals(values: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Return, for each row, the sum of the values in its run of consecutive equal keys."""
    starts = find_run_starts(*keys)
    return np.repeat(
        np.add.reduceat(values, starts), np.diff(starts, append=len(values))
    )


def word_totals(middle: np.ndarray, counts: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    """Return each middle word's total count, from the lexicon if salted, else from this shard."""
    is_salted = middle < lexicon.split_words
    return np.where(
        is_salted, lexicon.counts.take(middle, mode="clip"), run_totals(counts, middle)
    )


class NgramLookup:
    """A vectorized lookup table from n-grams to values."""

    def __init__(
        self, ngrams: Sequence[np.ndarray], values: np.ndarray, default: float
    ) -> None:
        keys = hash_ngrams(*ngrams)
        self._index = pd.Index(keys)
        self._values = np.append(values, default)
        if not self._index.is_unique:
            # On a 64-bit hash collision, both n-grams resolve to the first one's value.
            is_first = ~self._index.duplicated()
            self._index = self._index[is_first]
            self._values = np.append(values[is_first], default)

    def __call__(self, *ngrams: np.ndarray) -> np.ndarray:
        return self._values[self._index.get_indexer(hash_ngrams(*ngrams))]
