"""Blocked Bloom filters: a key's bits all fall in one 64-bit word, so a lookup is a single memory read."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

_BITS_PER_KEY = 4
_MAX_SCREEN_WORDS = 1 << 21


def locate_bits(
    hashes: np.ndarray, n_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask of each hash in a filter of `n_words` words."""
    masks = np.zeros(len(hashes), np.uint64)
    for i in range(_BITS_PER_KEY):
        masks |= np.uint64(1) << ((hashes >> 6 * i) & 63)
    return ((hashes >> 32) * np.asarray(n_words, np.uint64) >> 32).view(np.int64), masks


def contains(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    word_indices, masks = locate_bits(hashes, len(bloom_filter))
    return bloom_filter[word_indices] & masks == masks


def build_bloom_filter(hashes_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter from a column of hashes on the executors, keeping it small enough to broadcast.

    The size is capped at 16 MiB. Beyond that, more hashes only increase the false positive rate.
    """
    n_words = min(4 * hashes_df.count() + 1, _MAX_SCREEN_WORDS)

    def compute_masks(batches):
        for batch in batches:
            word_indices, masks = locate_bits(
                batch[0].to_numpy().view(np.uint64), n_words
            )
            yield pa.record_batch({"at": word_indices, "bits": masks.view(np.int64)})

    word_masks = (
        hashes_df.mapInArrow(compute_masks, "at long, bits long")
        .groupBy("at")
        .agg(bit_or("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_words, np.uint64)
    bloom_filter[word_masks[0].to_numpy()] = word_masks[1].to_numpy().view(np.uint64)
    return bloom_filter
