"""Toxicity classifier using averaged subword embeddings and a linear softmax (Joulin et al., 2017).

Each word and its character n-grams are hashed into an embedding table, and a text is represented by
the mean of those embeddings. A misspelt insult shares most n-grams with the correct spelling, so it
is detected even if it is absent from the training data. N-grams are computed over UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, length, lit, xxhash64

from cytotally.llm.batches import (
    balanced_slices,
    map_texts,
    counts_to_row_indices,
    concat_ranges,
    row_sums,
    to_utf8_bytes,
)
from cytotally.llm.frames import get_consistent_labels, join_labels
from cytotally.llm.words import ALPHANUMERIC_TABLE, WordBatch, distinct_per_row, mix64
from cytotally.runtime import get_current_scratch, checkpoint_with_stats

NUM_BUCKETS = 1 << 20
NGRAM_SIZES = (4, 5, 6)
_CHUNK_BYTES = 1 << 19
# The smoothing pseudo-count per class and bucket, and the log count ratio below which a bucket is ignored.
_PRIOR_USES, _CHANCE_LOG_RATIO = 5, 1.5


@dataclass(frozen=True)
class SubwordBags:
    """Sparse matrix that averages bucket values per text, factored as texts x distinct words x buckets."""

    buckets: np.ndarray
    buckets_per_word: np.ndarray
    words: np.ndarray
    shares: np.ndarray
    words_per_text: np.ndarray

    @classmethod
    def stretches(
        cls, texts: list[bytes], n_bytes: int = _CHUNK_BYTES
    ) -> Iterator[SubwordBags]:
        """Yield chunks that sum to the full matrix, each holding the n-grams that start in about `n_bytes` bytes."""
        words = WordBatch.of(texts, ALPHANUMERIC_TABLE)
        codes, distinct_hashes = pd.factorize(words.hashes)
        occurrence_idx = np.empty(len(distinct_hashes), np.int64)
        occurrence_idx[codes] = np.arange(len(codes))
        # Include the surrounding spaces as word boundary markers.
        starts = words.starts[occurrence_idx] - 1
        lengths = words.lengths[occurrence_idx] + 2
        buckets_per_word = 1 + sum(
            np.maximum(lengths - size + 1, 0) for size in NGRAM_SIZES
        )
        codes, term_counts, words_per_text = distinct_per_row(codes, words.counts)
        shares = term_counts / np.repeat(
            row_sums(buckets_per_word[codes] * term_counts, words_per_text),
            words_per_text,
        )

        n_segments = -(lengths // -n_bytes)
        segment_words = counts_to_row_indices(n_segments)
        segment_offsets = n_bytes * concat_ranges(0, n_segments)
        for chunk in balanced_slices(
            np.minimum(lengths[segment_words] - segment_offsets, n_bytes), n_bytes
        ) or [slice(0)]:
            word_idx, offsets = segment_words[chunk], segment_offsets[chunk]
            ngram_counts = [
                np.clip(lengths[word_idx] - offsets - size + 1, 0, n_bytes)
                for size in NGRAM_SIZES
            ]
            is_first = offsets == 0
            buckets_per_segment = is_first + sum(ngram_counts)
            buckets = np.empty(buckets_per_segment.sum(), np.int64)
            write_pos = np.cumsum(buckets_per_segment) - is_first
            buckets[write_pos[is_first]] = (
                distinct_hashes[word_idx[is_first]] % NUM_BUCKETS
            )
            for size, counts in zip(NGRAM_SIZES, ngram_counts):
                write_pos -= counts
                ngrams = words.packed(
                    concat_ranges(starts[word_idx] + offsets, counts), size
                )
                buckets[concat_ranges(write_pos, counts)] = mix64(ngrams) % NUM_BUCKETS
            chunk_buckets_per_word = np.bincount(
                word_idx, buckets_per_segment, len(distinct_hashes)
            ).astype(np.int64)
            yield cls(buckets, chunk_buckets_per_word, codes, shares, words_per_text)

    @classmethod
    def of(cls, texts: list[bytes]) -> SubwordBags:
        chunks = list(cls.stretches(texts))
        return replace(
            chunks[0],
            buckets=np.concatenate([chunk.buckets for chunk in chunks]),
            buckets_per_word=sum(chunk.buckets_per_word for chunk in chunks),
        )

    def only(self, buckets: np.ndarray) -> SubwordBags:
        """Return the matrix restricted to the given sorted `buckets`, reindexed from 0."""
        bucket_mask = np.isin(self.buckets, buckets)
        buckets_per_word = row_sums(bucket_mask, self.buckets_per_word)
        word_mask = buckets_per_word[self.words] > 0
        reindexed = np.searchsorted(buckets, self.buckets[bucket_mask])
        return SubwordBags(
            reindexed,
            buckets_per_word,
            self.words[word_mask],
            self.shares[word_mask],
            row_sums(word_mask, self.words_per_text),
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean bucket value of each text, or 0 for a text with no words."""
        word_sums = row_sums(bucket_values[self.buckets], self.buckets_per_word)
        return row_sums(word_sums[self.words] * self.shares, self.words_per_text)

    def distribute(
        self, text_values: np.ndarray, weights: np.ndarray | float
    ) -> np.ndarray:
        """Return the weighted sum of text values per bucket. With `self.shares`, this is the transpose of `average`."""
        weighted_values = np.repeat(text_values, self.words_per_text) * weights
        word_sums = np.bincount(self.words, weighted_values, len(self.buckets_per_word))
        return np.bincount(self.buckets, np.repeat(word_sums, self.buckets_per_word))


@dataclass(frozen=True)
class SubwordModel:
    """The `embeddings` of the trained `buckets` and the softmax layer. Untrained buckets have zero embeddings."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def margins(self) -> tuple[np.ndarray, float]:
        """Return the contributions of each bucket and of the bias to the log odds of label 1.

        Averaging and the output layer are both linear, so the layer can be applied to the embeddings first.
        """
        bucket_margins = np.zeros(NUM_BUCKETS, np.float32)
        bucket_margins[self.buckets] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        return bucket_margins, float(self.bias[1] - self.bias[0])


def _predict_probability(
    chunks: Iterable[SubwordBags], bucket_margins: np.ndarray, bias: float
) -> np.ndarray:
    return np.exp(
        -np.logaddexp(0, -sum(bags.average(bucket_margins) for bags in chunks) - bias)
    )


class _Adam:
    """In-place Adam optimiser (Kingma and Ba, 2015). The low beta values suit a few full-batch steps."""

    decays = 0.8, 0.9

    def __init__(self, values: np.ndarray, rate: np.ndarray | float):
        self.values = values
        self.rate = rate
        self.steps = 0
        self.mean = np.zeros_like(values)
        self.square = np.zeros_like(values)

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean += (1 - self.decays[0]) * (gradient - self.mean)
        self.square += (1 - self.decays[1]) * (gradient**2 - self.square)
        bias_correction = (1 - self.decays[1] ** self.steps) ** 0.5 / (
            1 - self.decays[0] ** self.steps
        )
        self.values -= (
            self.rate * bias_correction * self.mean / (np.sqrt(self.square) + 1e-16)
        )


def train(
    texts: list[bytes],
    labels: np.ndarray,
    prior: float,
    dimensions: int = 8,
    epochs: int = 30,
    rate: float = 15,
) -> SubwordModel:
    """Jointly train the embeddings and softmax on cross-entropy, giving label 1 a total weight of `prior`.

    A bucket's learning rate grows with the log ratio of its frequency in toxic to non-toxic texts,
    and is 0 where that ratio could be due to chance. Otherwise the model would overfit on the many
    rare n-grams before learning the few predictive ones.
    """
    rng = np.random.default_rng(0)
    weights = rng.standard_normal((dimensions, 2), np.float32)
    bias = np.log([1 - prior, prior])
    bags = SubwordBags.of(texts)
    bucket_counts = np.array(
        [bags.distribute(labels == label, 1.0) for label in (0, 1)]
    )
    if not bucket_counts.any(axis=1).all():
        return SubwordModel(
            np.empty(0, np.int64), np.empty((0, dimensions), np.float32), weights, bias
        )

    log_counts = np.log(
        bucket_counts * bucket_counts.sum() / bucket_counts.sum(axis=1, keepdims=True)
        + _PRIOR_USES
    )
    log_ratio = log_counts[1] - log_counts[0]
    excess_log_ratio = log_ratio - min(_CHANCE_LOG_RATIO, log_ratio.max() / 2)
    buckets = np.flatnonzero(excess_log_ratio > 0)
    bucket_scale = (excess_log_ratio[buckets, None] / excess_log_ratio.max()).astype(
        np.float32
    )
    embeddings = (
        0.1 * bucket_scale * rng.standard_normal((len(buckets), dimensions), np.float32)
    )

    sample_weights = (np.array([1 - prior, prior]) / np.bincount(labels))[labels]
    optimisers = (
        _Adam(embeddings, rate * bucket_scale),
        _Adam(weights, 0.15),
        _Adam(bias, 0.15),
    )
    bags, class_signs = bags.only(buckets), np.array([-1, 1], np.float32)
    for _ in range(epochs):
        errors = sample_weights * (
            _predict_probability(
                [bags], embeddings @ weights @ class_signs, bias @ class_signs
            )
            - labels
        )
        margin_gradients = bags.distribute(errors, bags.shares).astype(np.float32)
        gradients = (
            np.outer(margin_gradients, weights @ class_signs),
            np.outer(margin_gradients @ embeddings, class_signs),
            errors.sum() * class_signs,
        )
        for optimiser, gradient in zip(optimisers, gradients):
            optimiser.step(gradient)
    return SubwordModel(buckets, embeddings, weights, bias)


def _sample_per_class(
    docs: DataFrame, labels: DataFrame, class_rows: int, class_bytes: int
) -> pa.Table:
    """Sample texts from each class in `doc_id` hash order, up to the row and byte limits."""
    id_hash = xxhash64("doc_id")
    sampled_labels = [
        labels.where(col("label") == label).orderBy(id_hash).limit(class_rows)
        for label in (0, 1)
    ]
    texts = join_labels(docs, sampled_labels[0].union(sampled_labels[1])).withColumn(
        "text", to_utf8_bytes("text")
    )
    texts = texts.where(length("text") <= class_bytes // 10)
    texts = checkpoint_with_stats(
        texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )
    sizes = texts.select(
        "label", id_hash.alias("lot"), length("text").alias("n_bytes")
    ).toArrow()
    sizes = sizes.sort_by("lot").to_pandas()
    max_hashes = (
        sizes[sizes.groupby("label").n_bytes.cumsum() <= class_bytes]
        .groupby("label")
        .lot.max()
    )
    hash_cutoff = array(*(lit(int(max_hashes.get(label, 0))) for label in (0, 1)))[
        col("label")
    ]
    return texts.where(id_hash <= hash_cutoff).toArrow().sort_by("doc_id")


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    class_rows: int = 5000,
    class_bytes: int = 4 << 20,
) -> SubwordModel:
    """Train on a sample of untruncated labelled texts, limited to `class_rows` and `class_bytes` per class.

    Sampling is deterministic by id, and the sample is reweighted to the true class proportions. Texts
    larger than a tenth of `class_bytes` are excluded. Null and conflicting labels are ignored, and
    duplicate ids are reduced to their lexicographically smallest text. Unless both classes contain
    words, every text gets the same score: the smoothed proportion of label 1, or 0.25 with no labels.
    """
    labels = checkpoint_with_stats(
        join_labels(docs, get_consistent_labels(labels, label)).drop("text").distinct()
    )
    prior = labels.selectExpr("(count_if(label = 1) + 0.5D) / (count(*) + 2)").first()[
        0
    ]
    sample = _sample_per_class(docs, labels, class_rows, class_bytes)
    return train(sample["text"].to_pylist(), sample["label"].to_numpy(), prior)


def _toxicity_score(docs: DataFrame, model: SubwordModel) -> Column:
    broadcast_margins = get_current_scratch(docs.sparkSession).broadcast(
        model.margins()
    )

    def score_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            _predict_probability(SubwordBags.stretches(texts), *broadcast_margins.value)
        )

    return map_texts("text", score_batch, "double")


def with_scores(docs: DataFrame, model: SubwordModel, name: str = "score") -> DataFrame:
    """Add the toxicity probability, computed from the full `text` column alone and without a shuffle.

    Null texts and texts with no words are scored by the bias, and duplicate rows get the same score.
    Very long words are processed in chunks, not truncated. An existing `name` column is replaced, and
    empty input returns no rows.
    """
    return docs.withColumn(name, _toxicity_score(docs, model))


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return docs.where(_toxicity_score(docs, model) < threshold)
