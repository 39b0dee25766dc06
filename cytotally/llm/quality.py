"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

High-quality documents cluster tightly in a space of simple text features, while low-quality ones vary
in many directions. One Gaussian per class, each with its own covariance, captures this where a linear
classifier cannot. The sufficient statistics are sums, so fitting takes one pass over all labelled documents.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from cytotally.llm.batches import (
    to_list_array,
    map_texts,
    row_sums,
    iter_text_batches,
    to_utf8_bytes,
)
from cytotally.llm.frames import get_consistent_labels, join_labels
from cytotally.llm.words import NON_BLANK_TABLE, WordBatch, distinct_per_row

# Character classes whose fraction of a text's bytes is used as a feature.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "#$%&*+<=>@\\^_`{|}~",
    "\"'()-/:;[]",
    "\n",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(code) in char_class for char_class in _CHAR_CLASSES] for code in range(256)],
    float,
)
N_STATISTICS = len(_CHAR_CLASSES) + 10


def statistics(texts: list[bytes]) -> np.ndarray:
    """Return one feature row per text. Sizes are log-transformed and ratios are arcsine-transformed."""
    words = WordBatch.of(texts, NON_BLANK_TABLE)
    n_words = np.maximum(words.counts, 1)
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    n_bytes = np.maximum(byte_counts.sum(axis=1), 1)
    _, word_freqs, n_distinct = distinct_per_row(words.hashes, words.counts)
    trigrams, n_trigrams = words.shingles(3)
    lines_per_text = [text.splitlines() for text in texts]
    size_features = [
        words.counts,
        row_sums(words.lengths, words.counts) / n_words,
        np.sqrt(row_sums(words.lengths**2.0, words.counts) / n_words),
    ]
    ratio_features = [
        *(byte_counts @ _BYTE_CLASS_MATRIX).T / n_bytes,
        byte_counts[:, 128:].sum(axis=1) / n_bytes,
        row_sums(words.lengths == 1, words.counts) / n_words,
        row_sums(words.lengths <= 3, words.counts) / n_words,
        n_distinct / n_words,
        row_sums(word_freqs * (word_freqs - 1.0), n_distinct) / n_words**2,
        (n_trigrams - distinct_per_row(trigrams, n_trigrams)[2])
        / np.maximum(n_trigrams, 1),
        np.array(
            [
                sum(map(len, lines)) - sum(map(len, set(lines)))
                for lines in lines_per_text
            ]
        )
        / n_bytes,
    ]
    return np.vstack([np.log1p(size_features), np.arcsin(np.sqrt(ratio_features))]).T


@dataclass(frozen=True)
class ClassGaussian:
    """A class-conditional Gaussian: its log prior, mean, and the lower Cholesky factor of its covariance."""

    log_prior: float
    mean: np.ndarray
    factor: np.ndarray

    @cached_property
    def _whitening(self) -> np.ndarray:
        return np.linalg.inv(self.factor).T

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        sq_mahalanobis = (((features - self.mean) @ self._whitening) ** 2).sum(axis=1)
        return self.log_prior - np.log(np.diag(self.factor)).sum() - sq_mahalanobis / 2


@dataclass(frozen=True)
class GaussianDiscriminant:
    bad: ClassGaussian
    good: ClassGaussian

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, ridge: float
    ) -> GaussianDiscriminant:
        """Build a model from `moments[label]`, the summed outer products of (1, features) with itself."""
        class_counts = moments[:, 0, 0]
        n_features = moments.shape[1] - 1
        log_priors = np.log((class_counts + 1) / (class_counts.sum() + 2))
        if not class_counts.all():
            return cls(
                *(
                    ClassGaussian(prior, np.zeros(n_features), np.eye(n_features))
                    for prior in log_priors
                )
            )
        means = moments[:, 0, 1:] / class_counts[:, None]
        scatters = moments[:, 1:, 1:] - np.einsum(
            "c,ci,cj->cij", class_counts, means, means
        )
        pooled_cov = scatters.sum(axis=0) / class_counts.sum()
        diagonal_cov = np.diag(np.diag(pooled_cov) + 1e-6)

        def fit_gaussian(label: int) -> ClassGaussian:
            # Shrink more towards the pooled covariance when a class has few documents per feature.
            shrinkage = max(pooling, n_features / (n_features + class_counts[label]))
            covariance = (1 - shrinkage) * scatters[label] / class_counts[
                label
            ] + shrinkage * pooled_cov
            factor = np.linalg.cholesky((1 - ridge) * covariance + ridge * diagonal_cov)
            return ClassGaussian(log_priors[label], means[label], factor)

        return cls(fit_gaussian(0), fit_gaussian(1))

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1."""
        return np.exp(
            -np.logaddexp(
                0, self.bad.log_density(features) - self.good.log_density(features)
            )
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    pooling: float = 0.05,
    ridge: float = 0.1,
) -> GaussianDiscriminant:
    """Fit the classifier on all documents labelled 0 or 1 in `labels`.

    Each class's covariance is shrunk towards the pooled covariance by `pooling`, then towards the
    pooled variances by `ridge`, which must be positive. Null and conflicting labels are ignored, and
    duplicate documents count once per occurrence. If either class is missing, every text gets the same
    score: the smoothed proportion of label 1, which is 0.5 if there are no labels at all.
    """
    dim = N_STATISTICS + 1

    def accumulate_moments(batches):
        moments = np.zeros((2, dim, dim))
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"]):
                features = np.column_stack([np.ones(len(texts)), statistics(texts)])
                for class_label, class_moments in enumerate(moments):
                    class_features = features[
                        batch["label"][rows].to_numpy() == class_label
                    ]
                    class_moments += class_features.T @ class_features
        yield pa.record_batch({"sums": to_list_array(moments.ravel(), [moments.size])})

    examples = join_labels(docs, get_consistent_labels(labels, label)).select(
        to_utf8_bytes("text").alias("text"), "label"
    )
    partial_sums = examples.mapInArrow(accumulate_moments, "sums array<double>").select(
        posexplode("sums")
    )
    moments = np.zeros((2, dim, dim))
    for pos, total in partial_sums.groupBy("pos").sum("col").collect():
        moments.flat[pos] = total
    return GaussianDiscriminant.from_moments(moments, pooling, ridge)


def with_scores(
    docs: DataFrame, model: GaussianDiscriminant, name: str = "score"
) -> DataFrame:
    """Add column `name` with the probability that each document is high quality.

    The score depends only on the full `text` and requires no shuffle. A null text is scored as an empty
    string, whose features are all 0, and duplicate rows get the same score. An existing `name` column
    is replaced, and empty input returns no rows.
    """
    score = map_texts(
        "text", lambda texts: pa.array(model.probability(statistics(texts))), "double"
    )
    return docs.withColumn(name, score)
