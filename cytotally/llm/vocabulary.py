"""Exact corpus token counts and baseline unigram scores for language models."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, log10, struct

from cytotally.llm.batches import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    map_texts,
    row_sums,
    iter_text_batches,
    to_utf8_bytes,
)
from cytotally.llm.frames import with_unique_id, unwrap_rows
from cytotally.llm.words import GOLDEN_GAMMA, NON_BLANK_TABLE, WordBatch
from cytotally.operators.joins import skew_join
from cytotally.runtime import checkpoint_with_stats

END_TOKEN = GOLDEN_GAMMA
_COUNTING_BYTES = 4 << 20
_LOOKUP_SCHEMA = "struct<n_tokens: long, gain: double, rare: array<long>>"


def tokenize_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word hashes followed by `END_TOKEN`, and the token count per text."""
    words = WordBatch.of(texts, NON_BLANK_TABLE)
    return (
        np.insert(words.hashes, counts_to_offsets(words.counts)[1:], END_TOKEN),
        words.counts + 1,
    )


@dataclass(frozen=True)
class Vocabulary:
    """A `count` per `token`, in `counts`. `by_level[k]` is the number of tokens whose count has k + 1 bits."""

    counts: DataFrame
    n_tokens: int
    by_level: dict[int, int]
    pseudo_count: float

    @property
    def smoothed_total(self) -> float:
        """The total token count plus one pseudo-count per distinct token and one for the unknown token."""
        return self.n_tokens + self.pseudo_count * (sum(self.by_level.values()) + 1)

    def least_count_of_top(self, max_tokens: int) -> int:
        """Return the smallest power-of-two count threshold that at most `max_tokens` tokens reach."""
        min_level = 0
        while (
            sum(size for level, size in self.by_level.items() if level >= min_level)
            > max_tokens
        ):
            min_level += 1
        return 1 << min_level


def build_vocabulary(docs: DataFrame, pseudo_count: float = 0.1) -> Vocabulary:
    """Count words by their 64-bit hashes, plus one end token per text.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A null text contributes only an end
    token, and duplicate rows are counted each time.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in iter_text_batches(batch[0], _COUNTING_BYTES):
                token_counts = np.unique(
                    tokenize_texts(texts)[0].view(np.int64), return_counts=True
                )
                yield pa.record_batch(list(token_counts), ["token", "count"])

    partial_counts = docs.select(to_utf8_bytes("text").alias("text")).mapInArrow(
        count_batches, "token long, count long"
    )
    counts = checkpoint_with_stats(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    level_stats = (
        counts.groupBy(expr("length(bin(count)) - 1"))
        .agg(count("*"), F.sum("count"))
        .collect()
    )
    by_level = {level: n_distinct for level, n_distinct, _ in level_stats}
    return Vocabulary(
        counts, sum(total for *_, total in level_stats), by_level, pseudo_count
    )


def score_unigrams(
    docs: DataFrame, vocabulary: Vocabulary, broadcast_tokens: int = 1 << 20
) -> DataFrame:
    """Replace `text` with `n_tokens`, `n_known` (the number of in-vocabulary tokens) and `base_score`.

    The score is the sum of the tokens' smoothed log10 probabilities. Up to `broadcast_tokens` of the
    most frequent tokens are broadcast and looked up map-side, as they would be hot keys in a join.
    The remaining tokens are joined. A null text is a single end token, duplicate rows get the same
    score, and other columns pass through unless their names collide with the three output columns.
    """
    min_count = vocabulary.least_count_of_top(broadcast_tokens)
    pseudo_count = vocabulary.pseudo_count
    frequent = (
        vocabulary.counts.filter(col("count") >= min_count).toArrow().sort_by("token")
    )
    # Gain is a token's log probability minus an unknown token's. The last entry is a sentinel for lookup misses.
    gains = np.append(np.log10(1 + frequent["count"].to_numpy() / pseudo_count), 0)
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        (np.append(frequent["token"].to_numpy(), 2**63 - 1), gains)
    )

    def lookup_tokens(texts: list[bytes]) -> pa.Array:
        (frequent_tokens, frequent_gains), (tokens, counts) = (
            broadcast_lookup.value,
            tokenize_texts(texts),
        )
        distinct_tokens, codes = np.unique(tokens.view(np.int64), return_inverse=True)
        positions = np.searchsorted(frequent_tokens, distinct_tokens)
        gain = np.where(
            frequent_tokens[positions] == distinct_tokens, frequent_gains[positions], 0
        )[codes]
        rare_tokens = to_list_array(
            tokens[gain == 0].view(np.int64), row_sums(gain == 0, counts)
        )
        return to_struct_array(
            n_tokens=counts, gain=row_sums(gain, counts), rare=rare_tokens
        )

    passthrough = struct("*").dropFields("text").alias("row")
    df = docs.select(
        passthrough, map_texts("text", lookup_tokens, _LOOKUP_SCHEMA).alias("found")
    ).select("row", "found.*")
    df = with_unique_id(df.withColumn("n_rare", F.size("rare")), "number")
    rare_df = df.selectExpr("number", "explode(rare) AS token")
    rare_df = skew_join(
        rare_df, vocabulary.counts.filter(col("count") < min_count), ["token"]
    ).groupBy("number")
    rare_gain = F.sum(log10(1 + col("count") / pseudo_count))
    rare_df = rare_df.agg(
        count("*").alias("n_rare_known"), rare_gain.alias("rare_gain")
    )
    unknown_score = math.log10(pseudo_count / vocabulary.smoothed_total)
    return unwrap_rows(
        df.drop("rare").join(rare_df, "number", "left"),
        n_tokens=col("n_tokens"),
        n_known=expr("n_tokens - n_rare + coalesce(n_rare_known, 0)"),
        base_score=expr("gain + coalesce(rare_gain, 0)")
        + col("n_tokens") * unknown_score,
    )
