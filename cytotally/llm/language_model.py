"""An n-gram language model stored in a log-frequency Bloom filter (Talbot and Osborne, 2007).

An n-gram seen c times has level 1 + floor(log2 c) and is inserted into the filter once for each level
up to that. Probing successive levels until one misses recovers the count within a factor of two, at
about 1.5 bytes per n-gram. No n-grams are pruned, so the filter grows with the corpus.

The filter is sharded, one shard per task, and tiered by frequency. As many upper tiers as fit within a
size limit are broadcast, so common n-grams are always looked up locally. The remaining keys are shuffled
to the lower tiers without their texts. Scores do not depend on which tiers are broadcast.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr

from cytotally.llm import bloom
from cytotally.llm.batches import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    flat,
    coalesce_batches,
    map_texts,
    release_memory,
    row_sums,
    iter_text_batches,
    to_utf8_bytes,
)
from cytotally.llm.frames import (
    broadcast_if_small,
    with_unique_id,
    document_key,
    unwrap_rows,
    wrap_rows,
)
from cytotally.llm.vocabulary import END_TOKEN, Vocabulary, tokenize_texts
from cytotally.llm.words import GOLDEN_GAMMA, random_at_index
from cytotally.operators.joins import skew_join
from cytotally.runtime import (
    get_current_scratch,
    checkpoint_with_stats,
    session_defaults,
)

BROADCAST_BYTES = 128 << 20
# An n-gram belongs to the highest tier whose floor is below its level.
TIER_FLOORS = np.array([0, 2, 5, 9, 14, 20])

_ENTRIES_PER_WORD = 7
_COUNTING_BYTES = 4 << 20
# The shuffled counts are about as large as the corpus and are not needed once the filter is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Approximate filter bytes and number of keys per lookup task.
_RACK_BYTES, _LANE_KEYS = 2 << 20, 4 << 20
_BLOCK_SCHEMA = """origins array<struct<doc_id: long, text_hash: long>>, counts array<long>, levels binary,
            shards binary, n_keys long, questions array<struct<rack: long, keys: binary>>"""


@dataclass(frozen=True)
class NgramLayout:
    """Encodes n-grams as 64-bit keys: the shard in the upper 32 bits and a fingerprint in the lower 32."""

    order: int
    shards: int

    @property
    def shard_type(self) -> type:
        return np.min_scalar_type(self.shards).type

    def keys(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys and the token count per text. Row n - 1 holds the n-grams ending at each token."""
        tokens, counts = tokenize_texts(texts)
        hashes = [tokens]
        for size in range(1, self.order):
            hashes.append(
                random_at_index(
                    _lag_tokens(hashes[-1], counts, END_TOKEN) * GOLDEN_GAMMA + tokens,
                    size,
                )
            )
        hashes = np.array(hashes)
        return ((hashes >> 32) * self.shards >> 32 << 32) | (
            hashes & 0xFFFFFFFF
        ), counts


def _lag_tokens(values: np.ndarray, counts: np.ndarray, fill_value) -> np.ndarray:
    """Return the previous token's value for each token, or `fill_value` for the first token of a text."""
    shifted = np.roll(values, 1)
    shifted[counts_to_offsets(counts)[:-1]] = fill_value
    return shifted


def _group_by_shard(keys: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Group sorted keys into one row per `shard`, with lists of fingerprints (`prints`) and of `columns`."""
    shards, sizes = np.unique(keys >> 32, return_counts=True)
    arrays = {"prints": keys.astype(np.uint32).view(np.int32), **columns}
    return {
        "shard": shards.astype(np.int64),
        **{name: to_list_array(arr, sizes) for name, arr in arrays.items()},
    }


def build_filter(prints: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the words of a Bloom filter with each distinct fingerprint inserted up to its count's level."""
    seeds = prints.astype(np.uint32).astype(np.uint64)
    levels = np.frexp(counts)[1]
    words = np.zeros(levels.sum() // _ENTRIES_PER_WORD + 1, np.uint64)
    for level in range(levels.max(initial=0)):
        seeds = seeds[levels > level]
        levels = levels[levels > level]
        np.bitwise_or.at(
            words, *bloom.locate_bits(random_at_index(seeds, level), len(words))
        )
    return words


def probe_levels(
    words: np.ndarray, offsets: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Count the consecutive levels present for each key. Shard s is `words[offsets[s]:offsets[s + 1]]`."""
    shard = (keys >> 32).view(np.int64)
    seeds = keys & 0xFFFFFFFF
    shard_start = offsets[shard]
    shard_size = np.diff(offsets)[shard]
    levels = np.zeros(len(keys), np.int8)
    active = np.flatnonzero(shard_size)
    for level in count():
        if not len(active):
            return levels
        word_idx, bits = bloom.locate_bits(
            random_at_index(seeds[active], level), shard_size[active]
        )
        active = active[words[shard_start[active] + word_idx] & bits == bits]
        levels[active] += 1


def build_tiers(
    shard: int, prints: np.ndarray, counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one `BloomModel.filters` row for each non-empty tier of the shard."""
    floors = TIER_FLOORS[np.searchsorted(TIER_FLOORS, np.frexp(counts)[1]) - 1]
    for floor in np.unique(floors).tolist():
        words = build_filter(prints[floors == floor], counts[floors == floor])
        row = {
            "floor": floor,
            "shard": shard,
            "n_words": len(words),
            "words": words.tobytes(),
        }
        yield pa.RecordBatch.from_pylist([row])


@dataclass(frozen=True)
class FilterTier:
    """The concatenated filters of the sorted `shards`, for the tier of n-grams above level `floor`."""

    floor: int
    shards: np.ndarray
    bounds: np.ndarray
    words: np.ndarray

    @classmethod
    def all_of(cls, filters: pa.Table) -> list[FilterTier]:
        """Build the tiers from `BloomModel.filters` rows, highest tier first."""
        floors, shards, n_words = (
            filters[name].to_numpy() for name in ("floor", "shard", "n_words")
        )
        order, tiers = np.argsort(shards), []
        for floor in np.unique(floors)[::-1].tolist():
            tier_rows = order[floors[order] == floor]
            words = np.frombuffer(
                b"".join(filters["words"][i].as_buffer() for i in tier_rows), np.uint64
            )
            tiers.append(
                cls(
                    floor,
                    shards[tier_rows].view(np.uint64),
                    counts_to_offsets(n_words[tier_rows]),
                    words,
                )
            )
        return tiers

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's level, or 0 if absent. A false positive must pass `floor` + 1 probes."""
        shard_idx = np.searchsorted(self.shards[:-1], keys >> 32)
        levels = probe_levels(
            self.words,
            self.bounds,
            (shard_idx.view(np.uint64) << 32) | (keys & 0xFFFFFFFF),
        )
        return np.where(
            (self.shards[shard_idx] == keys >> 32) & (levels > self.floor), levels, 0
        )


def lookup_levels(tiers: list[FilterTier], keys: np.ndarray) -> np.ndarray:
    """Return each key's level from the first tier that contains it, or 0 if none does."""
    levels = np.zeros(len(keys), np.int8)
    missing = np.arange(len(keys))
    for tier in tiers:
        levels[missing] = tier.levels(keys[missing])
        missing = missing[levels[missing] == 0]
    return levels


@dataclass(frozen=True)
class Smoothing:
    """Witten-Bell-style interpolation with lower-order contexts.

    For a context seen c times, the lower-order estimate is weighted as `strength * c ** growth`
    observations. This approximates the number of distinct successors, which follows Heaps' law.
    Unigrams use additive smoothing with `pseudo_count`, normalized by `total`.
    """

    total: float
    pseudo_count: float
    strength: float
    growth: float

    def log_probabilities(self, levels: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, given the levels of its `NgramLayout` keys."""
        typical_count = np.append(0, 1.5 * 2.0 ** np.arange(127) - 0.5)
        # Text starts are as frequent as text ends, and the last token is always an end token.
        level, start_level = levels[0], levels[0, -1]
        probability = np.minimum(
            (typical_count[level] + self.pseudo_count) / self.total, 1
        )
        for ngram_level in levels[1:]:
            context_level = _lag_tokens(level, counts, start_level)
            # An n-gram cannot be more frequent than its prefix or suffix. This cap removes many false positives.
            level = np.minimum(ngram_level, np.minimum(context_level, level))
            weight = (self.strength * np.maximum(typical_count, 1) ** self.growth)[
                context_level
            ]
            probability = (typical_count[level] + weight * probability) / (
                typical_count[context_level] + weight
            )
        return row_sums(np.log10(probability), counts)


@dataclass(frozen=True)
class BloomModel:
    """A fitted model. `filters` holds `n_words` and `words` per `shard` and tier (identified by `floor`)."""

    filters: DataFrame
    layout: NgramLayout
    smoothing: Smoothing


def fit(
    docs: DataFrame,
    vocabulary: Vocabulary,
    order: int = 2,
    shard_ngrams: int = 1 << 20,
    strength: float = 10,
    growth: float = 0.75,
) -> BloomModel:
    """Fit a model on all n-grams of up to `order` tokens. `vocabulary` must come from the same texts.

    A null text counts as a single end token, duplicate rows are each counted, and empty input gives
    every token probability 1. Counts are pre-aggregated per batch before the shuffle and merged
    incrementally per shard, so a frequent n-gram does not cause skew.
    """
    layout = NgramLayout(order, order * vocabulary.n_tokens // shard_ngrams + 1)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _COUNTING_BYTES // 2):
            for _, texts in iter_text_batches(batch[0], _COUNTING_BYTES):
                keys, counts = np.unique(layout.keys(texts)[0], return_counts=True)
                # Most n-grams occur once, so store counts only for those that repeat.
                yield pa.record_batch(
                    _group_by_shard(
                        keys[counts > 1], counts=counts[counts > 1].astype(np.int32)
                    )
                )
                singletons = _group_by_shard(keys[counts == 1])
                yield pa.record_batch(
                    {
                        **singletons,
                        "counts": pa.nulls(
                            len(singletons["shard"]), pa.list_(pa.int32())
                        ),
                    }
                )

    def build_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fingerprints = np.empty(0, np.int32)
        counts = np.empty(0)
        for batch in coalesce_batches(batches, _COUNTING_BYTES):
            batch_fingerprints, sizes = flat(batch["prints"])
            batch_counts = np.ones(len(batch_fingerprints))
            batch_counts[np.repeat(np.array(batch["counts"].is_valid()), sizes)] = (
                batch["counts"].flatten()
            )
            fingerprints, codes = np.unique(
                np.append(fingerprints, batch_fingerprints), return_inverse=True
            )
            counts = np.bincount(codes, np.append(counts, batch_counts))
        yield from build_tiers(key[0].as_py(), fingerprints, counts)

    texts = docs.select(to_utf8_bytes("text").alias("text"))
    partial_counts = texts.mapInArrow(
        count_ngrams, "shard long, prints array<int>, counts array<int>"
    )
    shards = partial_counts.groupBy("shard")
    filters = shards.applyInArrow(
        build_shard, "floor long, shard long, n_words long, words binary"
    )
    smoothing = Smoothing(
        vocabulary.smoothed_total, vocabulary.pseudo_count, strength, growth
    )
    with session_defaults(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return BloomModel(checkpoint_with_stats(filters), layout, smoothing)


@dataclass(frozen=True)
class _TierPlacement:
    """A model's tiers, split into the broadcast `upper` tiers and the distributed `lower` tiers with their size."""

    upper: Broadcast
    lower: DataFrame
    lower_bytes: int

    @classmethod
    def of(cls, model: BloomModel, broadcast_bytes: int) -> _TierPlacement:
        # In addition to its words, each row needs one entry in `shards` and one in `bounds`.
        tier_bytes = dict(
            model.filters.groupBy("floor").agg(expr("8 * sum(n_words + 2)")).collect()
        )
        while tier_bytes and tier_bytes[max(tier_bytes)] <= broadcast_bytes:
            broadcast_bytes -= tier_bytes.pop(max(tier_bytes))
        is_lower = col("floor") <= max(tier_bytes, default=-1)
        upper = FilterTier.all_of(model.filters.filter(~is_lower).toArrow())
        upper_broadcast = get_current_scratch(model.filters.sparkSession).broadcast(
            upper
        )
        return cls(
            upper_broadcast, model.filters.filter(is_lower), sum(tier_bytes.values())
        )


def _probe_texts(
    texts: list[bytes], layout: NgramLayout, tiers: list[FilterTier]
) -> tuple[np.ndarray, ...]:
    """Return the n-gram keys, their levels in `tiers` (0 if not found) and the token count per text."""
    keys, counts = layout.keys(texts)
    distinct_keys, codes = np.unique(keys, return_inverse=True)
    return keys, lookup_levels(tiers, distinct_keys)[codes], counts


def _score_with_broadcast(
    docs: DataFrame, model: BloomModel, tiers: Broadcast, name: str
) -> DataFrame:
    layout, smoothing = model.layout, model.smoothing

    def score_batch(texts: list[bytes]) -> pa.Array:
        _, levels, counts = _probe_texts(texts, layout, tiers.value)
        return pa.array(smoothing.log_probabilities(levels, counts))

    return docs.withColumn(name, map_texts("text", score_batch, "double"))


def _compress_array(values: np.ndarray) -> bytes:
    """Split the values into byte planes (all first bytes, then all second bytes, etc.) and compress each plane."""
    compressor = zlib.compressobj(strategy=zlib.Z_RLE)
    planes = values.view(np.uint8).reshape(-1, values.itemsize)
    parts = [
        compressor.compress(plane.tobytes()) + compressor.flush(zlib.Z_BLOCK)
        for plane in planes.T
    ]
    return b"".join(parts) + compressor.flush()


def _decompress_array(data: bytes, kind: type) -> np.ndarray:
    return (
        np.frombuffer(zlib.decompress(data), np.uint8)
        .reshape(kind().itemsize, -1)
        .T.flatten()
        .view(kind)
    )


def _build_lookup_blocks(
    docs: DataFrame, layout: NgramLayout, upper: Broadcast, shards_per_group: int
) -> DataFrame:
    """Reduce each `block` of about 1 MiB of text to its document keys (`origins`) and upper-tier `levels`.

    The `n_keys` unresolved keys become lookup requests (`questions`), one per group of `shards_per_group`
    consecutive shards (`rack`). Keys are stably sorted by shard only, so `shards`, which is stored in text
    order, is enough to map the results back to their positions.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"]):
                keys, levels, counts = _probe_texts(texts, layout, upper.value)
                shards = (keys[levels == 0] >> 32).astype(layout.shard_type)
                missing = keys[levels == 0][np.argsort(shards, kind="stable")]
                group_ids, sizes = np.unique(
                    (missing >> 32).view(np.int64) // shards_per_group,
                    return_counts=True,
                )
                requests = pa.array(
                    [
                        _compress_array(missing[a:b])
                        for a, b in pairwise(counts_to_offsets(sizes))
                    ],
                    pa.binary(),
                )
                block = {
                    "origins": to_list_array(batch["origin"][rows], [len(texts)]),
                    "counts": to_list_array(counts, [len(texts)]),
                    "levels": [_compress_array(levels)],
                    "shards": [_compress_array(shards)],
                    "n_keys": [len(missing)],
                    "questions": to_list_array(
                        to_struct_array(rack=group_ids, keys=requests), [len(group_ids)]
                    ),
                }
                yield pa.record_batch(block)
        release_memory()

    return with_unique_id(
        docs.select(document_key(), to_utf8_bytes("text").alias("text")).mapInArrow(
            build_blocks, _BLOCK_SCHEMA
        ),
        "block",
    )


def _resolve_lookups(
    blocks: DataFrame, shard_groups: DataFrame, n_groups: int
) -> DataFrame:
    """Return each `block` that has lookup requests, with the resolved levels as `answers` in request order."""

    def lookup_group(requests: pa.Table, filters: pa.Table) -> pa.Table:
        tiers, results = FilterTier.all_of(filters), []
        for _, compressed in iter_text_batches(requests["keys"]):
            key_arrays = [_decompress_array(keys, np.uint64) for keys in compressed]
            levels = lookup_levels(tiers, np.concatenate(key_arrays))
            results += [
                _compress_array(levels[a:b])
                for a, b in pairwise(counts_to_offsets(list(map(len, key_arrays))))
            ]
        return requests.select(["block", "rack"]).append_column(
            "levels", pa.array(results, pa.binary())
        )

    # Salt the blocks (`lane`) and replicate each shard group per salt, so task size does not grow with the input.
    n_salts = (blocks.agg(F.sum("n_keys")).first()[0] or 0) // (
        n_groups * _LANE_KEYS
    ) + 1
    requests = blocks.selectExpr(
        "block", "inline(questions)", f"pmod(hash(block), {n_salts}) AS lane"
    )
    replicas = shard_groups.withColumn(
        "lane", expr(f"explode(sequence(0, {n_salts - 1}))")
    )
    cogrouped = requests.groupBy("rack", "lane").cogroup(
        replicas.groupBy("rack", "lane")
    )
    results = cogrouped.applyInArrow(
        lookup_group, "block long, rack long, levels binary"
    ).groupBy("block")
    return results.agg(
        expr("sort_array(collect_list(struct(rack, levels))).levels AS answers")
    )


def _compute_scores(
    docs: DataFrame, model: BloomModel, placement: _TierPlacement
) -> DataFrame:
    """Return the document key (`origin`) and `score` of each row."""
    if not placement.lower_bytes:
        return _score_with_broadcast(
            docs.select(document_key(), "text"), model, placement.upper, "score"
        ).drop("text")
    layout, smoothing = model.layout, model.smoothing

    def score_block(
        counts: list[int], upper_levels: bytes, shards: bytes, results: list | None
    ) -> np.ndarray:
        levels = _decompress_array(upper_levels, np.int8).reshape(layout.order, -1)
        if results:
            positions = np.flatnonzero(levels == 0)[
                _decompress_array(shards, layout.shard_type).argsort(kind="stable")
            ]
            levels.put(
                positions,
                np.concatenate(
                    [_decompress_array(result, np.int8) for result in results]
                ),
            )
        return smoothing.log_probabilities(levels, np.array(counts))

    def score_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(score_block, *(column.to_pylist() for column in columns)),
            pa.list_(pa.float64()),
        )

    shards_per_group = max(layout.shards * _RACK_BYTES // placement.lower_bytes, 1)
    shard_groups = placement.lower.withColumn(
        "rack", expr(f"shard DIV {shards_per_group}")
    )
    blocks = _build_lookup_blocks(docs, layout, placement.upper, shards_per_group)
    resolved = blocks.join(
        _resolve_lookups(blocks, shard_groups, -(-layout.shards // shards_per_group)),
        "block",
        "left",
    )
    scores = arrow_udf(score_batch, "array<double>")(
        "counts", "levels", "shards", "answers"
    )
    scored = resolved.select("origins", scores.alias("scores"))
    return scored.selectExpr(
        "inline_outer(arrays_zip(origins, scores)) AS (origin, score)"
    )


def _deduplicate_scores(scores: DataFrame) -> DataFrame:
    return scores.groupBy("origin").agg(expr("min(score) AS score"))


def score_texts(
    docs: DataFrame, model: BloomModel, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return each distinct `origin` with its `score`, the log10 probability of its full text and end token.

    At most `broadcast_bytes` of the filter are broadcast, and no text is shuffled or copied. A null text
    is scored as an empty string, other columns are ignored, and empty input returns no rows.
    """
    return _deduplicate_scores(
        _compute_scores(docs, model, _TierPlacement.of(model, broadcast_bytes))
    )


def with_scores(
    docs: DataFrame,
    model: BloomModel,
    name: str = "score",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add or replace column `name` with the score from `score_texts`. Duplicate rows get the same score.

    Unless the whole filter is broadcast, this needs a join, which shuffles the rows if there are too
    many scores to broadcast.
    """
    placement = _TierPlacement.of(model, broadcast_bytes)
    if not placement.lower_bytes:
        return _score_with_broadcast(docs, model, placement.upper, name)
    scores = broadcast_if_small(
        _deduplicate_scores(_compute_scores(docs, model, placement))
    )
    return unwrap_rows(
        skew_join(wrap_rows(docs, document_key()), scores, ["origin"]),
        **{name: col("score")},
    )
