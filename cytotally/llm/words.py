"""Tokenize batches of texts into 64-bit word and shingle hashes."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from cytotally.llm.batches import counts_to_offsets, concat_ranges

SPACE = ord(" ")
# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lower-cases A-Z and maps every separator to a space."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


# Two tokenization modes: split on ASCII whitespace, or on anything other than letters and digits.
# All non-ASCII characters are treated as letters.
NON_BLANK_TABLE = _build_translation_table(string.whitespace.encode())
ALPHANUMERIC_TABLE = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def random_at_index(seeds: np.ndarray, index: int) -> np.ndarray:
    """Return the pseudorandom number at `index` in each seed's SplitMix64 stream."""
    return mix64(seeds + np.uint64((index + 1) * int(GOLDEN_GAMMA) % 2**64))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per sliding window of `width` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


@dataclass(frozen=True)
class WordBatch:
    """Tokenized texts. Word i is `data[starts[i]:][:lengths[i]]`, delimited by spaces. Text j has `counts[j]` words."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], translation_table: bytes) -> WordBatch:
        data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(data, np.uint8) != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2].copy()
        text_starts = counts_to_offsets([len(text) + 1 for text in texts]) + 1
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.diff(np.searchsorted(starts, text_starts)),
        )

    def packed(self, offsets: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Pack `length` bytes (at most eight) from each offset into a uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[offsets] << (64 - 8 * np.minimum(length, 8)).astype(
            np.uint64
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed over all of its bytes."""
        hashes = (
            mix64(self.packed(self.starts, self.lengths))
            + self.lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_word_idx = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = self.packed(
            self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        np.add.at(
            hashes, word_idx, mix64(chunks + offsets.view(np.uint64) * GOLDEN_GAMMA)
        )
        return mix64(hashes)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word shingles in order, and the shingle count per text.

        A text with at least one but fewer than `width` words produces a single shingle.
        """
        offsets = counts_to_offsets(self.counts + width - 1)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], self.counts)] = self.hashes
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return window_hashes(padded, width)[concat_ranges(offsets[:-1], counts)], counts

    def phrases(self, first_idx: np.ndarray, last_idx: np.ndarray) -> list[bytes]:
        """Return the normalised text of each word range from `first_idx` to `last_idx`, inclusive."""
        ends = self.starts[last_idx] + self.lengths[last_idx]
        return [
            self.data[start:end]
            for start, end in zip(self.starts[first_idx].tolist(), ends.tolist())
        ]


def distinct_per_row(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values, their frequencies in that row, and the distinct count per row."""
    values = values.copy()
    offsets = counts_to_offsets(counts)
    for row in np.split(values, offsets[1:-1]):
        row.sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts[:-1]],
        np.diff(run_starts),
        np.diff(np.searchsorted(run_starts, offsets)),
    )
