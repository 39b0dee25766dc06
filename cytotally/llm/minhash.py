"""SuperMinHash signatures (Ertl, 2017) of word shingles, with LSH banding."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from cytotally.llm.batches import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    map_texts,
    counts_to_row_indices,
)
from cytotally.llm.words import (
    NON_BLANK_TABLE,
    WordBatch,
    distinct_per_row,
    random_at_index,
    mix64,
)

MAX_SIGNATURE_LENGTH = 256
_UNSET = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class LshBanding:
    bands: int
    rows: int

    @classmethod
    def reaching(cls, threshold: float, miss_rate: float) -> LshBanding:
        """Choose a banding whose false negative rate at similarity `threshold` is at most `miss_rate`.

        Uses the most rows per band (up to five) that fit in a signature, with the fewest bands needed.
        """
        for rows in range(5, 0, -1):
            bands = math.ceil(
                math.log(miss_rate) / math.log(max(1 - threshold**rows, miss_rate))
            )
            if bands * rows <= MAX_SIGNATURE_LENGTH:
                return cls(bands, rows)
        raise ValueError(
            f"No signature of {MAX_SIGNATURE_LENGTH} values finds pairs at {threshold} so reliably."
        )


def compute_shingle_sets(
    texts: list[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a flat array, and the count per text."""
    shingles, _, sizes = distinct_per_row(
        *WordBatch.of(texts, NON_BLANK_TABLE).shingles(width)
    )
    return shingles, sizes


def compute_signatures(
    elements: np.ndarray, sizes: np.ndarray, length: int
) -> np.ndarray:
    """Compute a SuperMinHash signature of `length` values for each set.

    Each element generates a random permutation of the signature slots and a candidate value between
    j and j + 1 for the slot at rank j. A single element is therefore unlikely to be the minimum in
    many slots, which lowers the variance. All sets are processed one rank at a time, and a set stops
    as soon as all its slots are filled, since later ranks only produce larger values. For a long
    text, rank 0 is enough.
    """
    signatures = np.full((len(sizes), length), _UNSET)
    set_indices = counts_to_row_indices(sizes)
    permutations = permutation_indices = None
    for rank in range(length):
        random_bits = random_at_index(elements, rank)
        swap_indices = rank + ((random_bits & 0xFFFFFFFF) * (length - rank) >> 32).view(
            np.int64
        )
        slots = (
            permutations[permutation_indices, swap_indices] if rank else swap_indices
        )
        np.minimum.at(
            signatures.ravel(),
            set_indices * length + slots,
            (random_bits >> 32) + (rank << 32),
        )
        active = (signatures == _UNSET).any(axis=1)[set_indices]
        if not active.any():
            break
        elements = elements[active]
        set_indices = set_indices[active]
        swap_indices = swap_indices[active]
        if rank:
            permutation_indices = permutation_indices[active]
        else:
            permutation_indices = np.arange(len(set_indices))
            permutations = np.tile(
                np.arange(length, dtype=np.uint8), (len(set_indices), 1)
            )
        permutations[permutation_indices, swap_indices] = permutations[
            permutation_indices, rank
        ]
    return signatures


def shingle_hashes(text: Column | str, width: int) -> Column:
    """Return an array column of each text's sorted, distinct shingle hashes."""

    def hash_shingles(texts: list[bytes]) -> pa.Array:
        shingles, sizes = compute_shingle_sets(texts, width)
        return to_list_array(shingles.view(np.int64), sizes)

    return map_texts(text, hash_shingles, "array<long>")


def minhash_sketch(text: Column | str, width: int, banding: LshBanding) -> Column:
    """Return a struct of `n_shingles`, a 128-bit shingle set `fingerprint`, and the LSH hashes in `bands`."""

    def compute_sketches(texts: list[bytes]) -> pa.Array:
        shingles, sizes = compute_shingle_sets(texts, width)
        signatures = compute_signatures(shingles, sizes, banding.bands * banding.rows)
        band_hashes = np.tile(
            mix64(np.arange(banding.bands, dtype=np.uint64)), len(texts)
        )
        for row in signatures.reshape(-1, banding.rows).T:
            band_hashes = mix64(band_hashes + row)
        shingle_sets = np.split(shingles, counts_to_offsets(sizes)[1:-1])
        return to_struct_array(
            n_shingles=sizes,
            fingerprint=pa.array(
                [
                    hashlib.blake2b(hashes, digest_size=16).digest()
                    for hashes in shingle_sets
                ]
            ),
            bands=to_list_array(
                band_hashes.view(np.int64), np.full(len(texts), banding.bands)
            ),
        )

    return map_texts(
        text,
        compute_sketches,
        "struct<n_shingles: long, fingerprint: binary, bands: array<long>>",
    )
