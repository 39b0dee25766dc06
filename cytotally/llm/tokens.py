"""Compute token ids and token counts with a SentencePiece (.model) or `tokenizers` (.json) file.

Each task processes its texts in batches of similar byte size and splits them at safe boundaries,
such as spaces that no token spans. The backend encodes each distinct segment once, also in batches
balanced by size. For byte-pair encoding (BPE) models, long segments such as Chinese text or encoded
data are processed in overlapping windows. Long texts therefore need no more backend memory than short
ones, and the result is identical to encoding the whole text.
"""

from __future__ import annotations

import os
import re
import string
from functools import cached_property
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cytotally.llm.batches import (
    to_list_array,
    counts_to_offsets,
    flat,
    map_texts,
    row_sums,
    iter_text_batches,
    to_utf8_bytes,
)
from cytotally.llm.words import SPACE
from cytotally.runtime import get_current_scratch

TEXT_BATCH_BYTES = 4 << 20
_SEGMENT_BATCH_BYTES = 1 << 14
_CACHE_BYTES = 32 << 20
_WINDOW_CHARACTERS = 1 << 16
# Repetitive text aligns with the previous window at only one start offset per token, so try up to this many.
_MAX_SPLICE_ATTEMPTS = 128
# Sample text used to check that encoding by segments matches encoding the whole text.
_PROBE_TEXT = " It's 12  words, or so:\n été (not 字) . \t end ".encode()


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_IS_LETTER = _build_byte_mask(string.ascii_letters)
_IS_VISIBLE = _build_byte_mask(
    string.ascii_letters + string.digits + string.punctuation
)


class _SentencePieceBackend:
    # SentencePiece prepends a space to its input, so each segment's leading space is stripped before encoding.
    lead = b" "
    swallows_spaces = is_byte_level = False

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)

    @cached_property
    def merges_pairs(self) -> bool:
        """Whether this is a BPE model. BPE scores are integer ranks; other model types use log probabilities."""
        return all(
            self.model.get_score(token_id).is_integer()
            for token_id in range(self.model.piece_size())
        )

    def spellings(self) -> list[str]:
        return [
            self.model.id_to_piece(token_id).replace("▁", " ")
            for token_id in range(self.model.piece_size())
        ]

    def encode(self, segments: list[str]) -> pa.ListArray:
        ids = self.model.encode([segment[1:] for segment in segments], num_threads=1)
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32),
            [len(segment_ids) for segment_ids in ids],
        )


class _HuggingFaceBackend:
    lead = b""

    def __init__(self, content: bytes):
        self.model = tokenizers.Tokenizer.from_buffer(content)
        self.model.no_truncation()
        self.model.no_padding()
        added_tokens = self.model.get_added_tokens_decoder().values()
        pre_tokenizer = self.model.pre_tokenizer
        self.swallows_spaces = any(token.rstrip for token in added_tokens)
        # True if the standard byte-level regex alone determines the pre-tokenization boundaries.
        self.is_byte_level = (
            isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not (pre_tokenizer.add_prefix_space or self.model.normalizer)
            and not any(
                token.lstrip or token.single_word or "\n" in token.content
                for token in added_tokens
            )
        )
        self.merges_pairs = self.is_byte_level and isinstance(
            self.model.model, tokenizers.models.BPE
        )

    def spellings(self) -> list[str]:
        return [
            self.model.decode([token_id], False)
            for token_id in range(self.model.get_vocab_size())
        ]

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token. Byte-level vocabularies use one character per byte, except in added tokens."""
        sizes = [
            len(self.model.id_to_token(token_id) or "")
            for token_id in range(self.model.get_vocab_size())
        ]
        for token_id, added_token in self.model.get_added_tokens_decoder().items():
            sizes[token_id] = len(added_token.content.encode())
        return np.array(sizes)

    def _encode_apart(self, segments: list[str]) -> pa.ListArray:
        encoded = self.model.encode(
            segments, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(segments)
        )
        return to_list_array(np.array(encoded.ids, np.int32), counts)

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        """Encode space-prefixed words as one string, twice as fast. Fall back if tokens and words do not align."""
        (encoded,) = self.model.encode_batch_fast(
            ["".join(words)], add_special_tokens=False
        )
        ids = np.array(encoded.ids, np.int32)
        token_ends = counts_to_offsets(self._token_bytes[ids])
        word_ends = counts_to_offsets([len(word.encode()) for word in words])
        boundaries = np.searchsorted(token_ends, word_ends)
        if boundaries[-1] != len(ids) or not np.array_equal(
            token_ends[boundaries], word_ends
        ):
            return self._encode_apart(words)
        return to_list_array(ids, np.diff(boundaries))

    def encode(self, segments: list[str]) -> pa.ListArray:
        if not self.merges_pairs:
            return self._encode_apart(segments)
        # The byte-level regex always splits between a visible character and a space.
        is_spaced = np.array(
            [
                segment[0] == " " != segment[-1] and segment[-1].isprintable()
                for segment in segments
            ],
            bool,
        )
        spaced, others = (
            list(compress(segments, mask.tolist())) for mask in (is_spaced, ~is_spaced)
        )
        indices = (
            np.where(is_spaced, is_spaced.cumsum(), len(spaced) + (~is_spaced).cumsum())
            - 1
        )
        return pa.concat_arrays(
            [self._encode_together(spaced), self._encode_apart(others)]
        ).take(indices)


_BACKENDS_BY_SUFFIX = {".model": _SentencePieceBackend, ".json": _HuggingFaceBackend}


def _find_safe_boundaries(data: np.ndarray, is_text_end: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces that follow a visible character and are not at the end of a text."""
    offsets = np.flatnonzero((data[1:] == SPACE) & (data[:-1] > SPACE)) + 1
    last, second_last, third_last = (
        data.take(offsets - lag, mode="clip") for lag in (1, 2, 3)
    )
    # No Unicode whitespace character or space marker starts with one of these UTF-8 lead bytes.
    is_two_byte = (second_last >= 0xC3) & (second_last <= 0xDF)
    is_three_byte = (third_last == 0xE0) | (third_last >= 0xE4) & (third_last <= 0xED)
    return offsets[
        ((last < 0x7F) | is_two_byte | is_three_byte) & ~is_text_end[offsets + 1]
    ]


def _find_byte_level_boundaries(data: np.ndarray, punctuation: str) -> np.ndarray:
    """Return the offsets between a letter and a `punctuation` character, and on both sides of an isolated newline."""
    offsets = np.flatnonzero(_build_byte_mask(punctuation)[data[1:]]) + 1
    newlines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
    newlines = newlines[
        _IS_VISIBLE[data[newlines - 1]] & _IS_VISIBLE[data[newlines + 1]]
    ]
    return np.concatenate(
        [offsets[_IS_LETTER[data[offsets - 1]]], newlines, newlines + 1]
    )


def _encode_in_windows(
    backend: _SentencePieceBackend | _HuggingFaceBackend, segment: str, window_size: int
) -> np.ndarray:
    """Encode a segment with a BPE model, about `window_size` characters at a time.

    A token sequence is the encoding of a text if every adjacent pair is the encoding of its own text (Berglund
    and van der Merwe, 2023). Two windows can therefore be spliced wherever they have the same tokens at the same
    position. To verify this, the overlap is encoded separately: its last three quarters must be a suffix of the
    first window, and its first three quarters a prefix of the second. If no splice point is found, retry with
    larger windows.
    """
    prefix = backend.lead.decode()

    def encode(start: int, stop: int) -> np.ndarray:
        return backend.encode([prefix + segment[start:stop]]).values.to_numpy()

    def splice_next_window(
        ids: np.ndarray, stop: int
    ) -> tuple[np.ndarray, np.ndarray] | None:
        overlap = window_size // 32
        for start in range(stop - overlap, stop - 2 * overlap, -1)[
            :_MAX_SPLICE_ATTEMPTS
        ]:
            overlap_ids = encode(start, stop)
            quarter = len(overlap_ids) // 4
            match_length = len(overlap_ids) - quarter
            # The middle half must contain a whole character, which can take up to four tokens.
            if quarter >= 4 and np.array_equal(
                ids[-match_length:], overlap_ids[quarter:]
            ):
                next_ids = encode(start, stop + window_size)
                is_aligned = np.array_equal(
                    next_ids[:match_length], overlap_ids[:match_length]
                )
                return (ids[:-match_length], next_ids[quarter:]) if is_aligned else None
        return None

    parts = [encode(len(prefix), window_size)]
    for stop in range(window_size, len(segment), window_size):
        if not (spliced := splice_next_window(parts.pop(), stop)):
            return _encode_in_windows(backend, segment, 4 * window_size)
        parts += spliced
    return np.concatenate(parts)


class Encoder:
    """Tokenizer for use in Spark tasks. The file is read once and broadcast, so only the driver needs it.

    A relative `path` is resolved against the `TOKENIZER_DIR` environment variable. If the vocabulary has
    tokens that span spaces, texts are encoded without splitting. Invalid UTF-8 is decoded as U+FFFD.
    """

    def __init__(self, spark: SparkSession, path: str):
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        if file.suffix not in _BACKENDS_BY_SUFFIX:
            raise ValueError(
                f"A tokenizer file ends in {' or '.join(_BACKENDS_BY_SUFFIX)}: {path}"
            )
        content = file.read_bytes()
        self._kind = _BACKENDS_BY_SUFFIX[file.suffix]
        self._content = get_current_scratch(spark).broadcast(content)
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        backend = self._kind(content)
        vocab_text = "\n".join(backend.spellings())
        safe_punctuation = set(string.punctuation) - set(
            re.findall("(?<=[A-Za-z])[^A-Za-z]", vocab_text)
        )
        self._marks = "".join(safe_punctuation) if backend.is_byte_level else ""
        crosses_spaces = backend.swallows_spaces or re.search(r"\S ", vocab_text)
        self.splits = not crosses_spaces and self._probe(backend, True) == self._probe(
            backend, False
        )

    def _probe(
        self, backend: _SentencePieceBackend | _HuggingFaceBackend, split: bool
    ) -> list[int]:
        segments, _ = self._segments([_PROBE_TEXT], split)
        return backend.encode(
            [segment.decode() for segment in segments.to_pylist()]
        ).values.to_pylist()

    @cached_property
    def _library(self) -> _SentencePieceBackend | _HuggingFaceBackend:
        return self._kind(self._content.value)

    def _segments(self, texts: list[bytes], split: bool) -> tuple[pa.Array, np.ndarray]:
        texts = [text and self._kind.lead + text for text in texts]
        data = b"".join(texts)
        text_offsets = counts_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if split:
            is_boundary[
                _find_safe_boundaries(np.frombuffer(data, np.uint8), is_boundary)
            ] = True
        if split and self._marks:
            is_boundary[
                _find_byte_level_boundaries(np.frombuffer(data, np.uint8), self._marks)
            ] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return segments, np.diff(np.searchsorted(boundaries, text_offsets))

    def _encode(self, batch: list[bytes]) -> pa.ListArray:
        backend = self._library
        segments = [segment.decode(errors="replace") for segment in batch]
        if max(map(len, segments)) <= _WINDOW_CHARACTERS or not backend.merges_pairs:
            return backend.encode(segments)
        ids = [
            _encode_in_windows(backend, segment, _WINDOW_CHARACTERS)
            for segment in segments
        ]
        return to_list_array(
            np.concatenate(ids), [len(segment_ids) for segment_ids in ids]
        )

    def _look_up(
        self, texts: list[bytes]
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return a lookup table of encoded segments, each segment's index in it, and the segment count per text."""
        segments, counts = self._segments(texts, self.splits)
        dict_array = pa.concat_arrays([self._known, segments]).dictionary_encode()
        cache_misses = dict_array.dictionary[len(self._known) :]
        encoded = [
            self._encode(batch)
            for _, batch in iter_text_batches(cache_misses, _SEGMENT_BATCH_BYTES)
        ]
        table = pa.concat_arrays([self._known_ids, *encoded])
        indices = dict_array.indices[len(self._known) :]
        if table.nbytes + dict_array.dictionary.nbytes <= _CACHE_BYTES:
            self._known, self._known_ids = dict_array.dictionary, table
        return table, indices.to_numpy(), counts

    def lengths(self, texts: list[bytes]) -> np.ndarray:
        """Return the token count of each text."""
        table, indices, counts = self._look_up(texts)
        return row_sums(pc.list_value_length(table).to_numpy()[indices], counts)

    def ids(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        table, indices, counts = self._look_up(texts)
        ids, lengths = flat(table.take(indices))
        return ids, row_sums(lengths, counts)


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_bytes` and `n_tokens` columns for each `text`, without a shuffle.

    BOS, EOS and padding tokens are not counted, and texts are not truncated. Both counts are 0 for null
    and empty texts. Duplicate rows are counted separately, existing columns with these names are
    overwritten, and empty input returns no rows.
    """
    encoder = Encoder(docs.sparkSession, tokenizer_path)
    n_tokens = map_texts(
        "text", lambda texts: pa.array(encoder.lengths(texts)), "long", TEXT_BATCH_BYTES
    )
    return docs.withColumns(
        {"n_bytes": length(to_utf8_bytes("text")).cast("long"), "n_tokens": n_tokens}
    )
