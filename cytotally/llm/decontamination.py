"""Detect benchmark contamination with a prefix-filtered set similarity join (Xiao et al., 2008).

Each window of a benchmark item is a set of positional shingles. If a document span must contain
k of the n shingles, it contains at least one of any n - k + 1. Only that many are joined, choosing
the rarest in the corpus. Length and position filters prune most candidate pairs, and the remaining
ones are verified against the actual words.

The corpus is scanned twice and never shuffled: tasks emit only the shingles that pass a fixed-size
Bloom filter. There is no limit on the size of the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
)

from cytotally.llm import bloom
from cytotally.llm.batches import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    map_texts,
    counts_to_row_indices,
    concat_ranges,
    iter_text_batches,
    to_utf8_bytes,
)
from cytotally.llm.frames import (
    broadcast_if_small,
    document_key,
    unwrap_rows,
    wrap_rows,
)
from cytotally.llm.words import ALPHANUMERIC_TABLE, WordBatch, window_hashes
from cytotally.operators.joins import skew_join, union_all
from cytotally.runtime import get_current_scratch, checkpoint_with_stats

SHINGLE_WORDS = 3
_PROBES_SCHEMA = "struct<n_words: long, probes: array<struct<shingle: long, at: long, lead: long, context: binary>>>"


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's sliding windows: the single-spaced `phrase`, shingle `width` and shingle hashes."""

    def build_windows(
        item_ids: pa.Array, texts: list[bytes]
    ) -> Iterator[pa.RecordBatch]:
        words = WordBatch.of(texts, ALPHANUMERIC_TABLE)
        lengths = np.minimum(words.counts, window_words)
        for width in range(1, SHINGLE_WORDS + 1):
            counts = (words.counts - lengths + 1) * (
                np.minimum(lengths, SHINGLE_WORDS) == width
            )
            item_idx, starts = counts_to_row_indices(counts), concat_ranges(
                counts_to_offsets(words.counts)[:-1], counts
            )
            sizes = lengths[item_idx] - width + 1
            shingles = window_hashes(words.hashes, width)[concat_ranges(starts, sizes)]
            phrases = [
                b" ".join(phrase.split())
                for phrase in words.phrases(starts, starts + lengths[item_idx] - 1)
            ]
            yield pa.record_batch(
                {
                    "item_id": item_ids.take(item_idx),
                    "phrase": pa.array(phrases, pa.binary()),
                    "width": np.full(len(item_idx), width, np.int32),
                    "shingles": to_list_array(shingles.view(np.int64), sizes),
                }
            )

    def build_partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"]):
                yield from build_windows(batch[0][rows], texts)

    items = benchmark.select("item_id", to_utf8_bytes("text").alias("text"))
    schema = (
        f"item_id {items.dtypes[0][1]}, phrase binary, width int, shingles array<long>"
    )
    return items.mapInArrow(build_partition_windows, schema).withColumn(
        "phrase", col("phrase").cast("string")
    )


def _filter_shingles(
    words: WordBatch, widths: list[int], bloom_filter: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, start position and text index of shingles that pass the Bloom filter, by position."""
    hashes_by_width = [window_hashes(words.hashes, width) for width in widths]
    hits_by_width = [
        np.flatnonzero(bloom.contains(bloom_filter, hashes))
        for hashes in hashes_by_width
    ]
    shingles = np.concatenate(
        [hashes[hits] for hashes, hits in zip(hashes_by_width, hits_by_width)]
    ).view(np.int64)
    starts = np.concatenate(hits_by_width)
    shingle_widths = np.repeat(widths, [len(hits) for hits in hits_by_width])
    offsets = counts_to_offsets(words.counts)
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    order = np.argsort(starts)
    order = order[(starts + shingle_widths <= offsets[text_idx + 1])[order]]
    return shingles[order], starts[order], text_idx[order]


def _build_prefixes(
    docs: DataFrame, windows: DataFrame, widths: list[int], containment: float
) -> DataFrame:
    """Return each distinct window's rarest shingles with their `offset`. Any match contains at least one."""
    bloom_filter = get_current_scratch(docs.sparkSession).broadcast(
        bloom.build_bloom_filter(windows.select(explode("shingles")))
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in iter_text_batches(batch[0]):
                shingles, _, _ = _filter_shingles(
                    WordBatch.of(texts, ALPHANUMERIC_TABLE), widths, bloom_filter.value
                )
                yield pa.record_batch(
                    list(np.unique(shingles, return_counts=True)), ["shingle", "n"]
                )

    partial_counts = docs.select(to_utf8_bytes("text").alias("text")).mapInArrow(
        count_shingles, "shingle long, n long"
    )
    frequencies = partial_counts.groupBy("shingle").agg(F.sum("n").alias("frequency"))
    min_overlap = ceil(size("shingles") * lit(containment).cast("decimal(10, 9)"))
    window_shingles = (
        windows.select("phrase", "width", "shingles")
        .distinct()
        .withColumns(
            {"needed": min_overlap, "prefix_size": size("shingles") - min_overlap + 1}
        )
        .select(
            "phrase",
            "width",
            "needed",
            "prefix_size",
            posexplode("shingles").alias("offset", "shingle"),
        )
    )
    by_frequency = Window.partitionBy("phrase").orderBy(
        asc_nulls_first("frequency"), "shingle", "offset"
    )
    ranked = skew_join(window_shingles, frequencies, ["shingle"], "left").withColumn(
        "rank", row_number().over(by_frequency)
    )
    return ranked.filter("rank <= prefix_size AND frequency > 0").drop(
        "rank", "prefix_size", "frequency"
    )


def _build_probes(
    docs: DataFrame, prefixes: DataFrame, widths: list[int], window_words: int
) -> DataFrame:
    """Return each row's `origin`, `n_words` and `probes` (its shingles that may be in a prefix).

    Each probe has a word position `at` and a `context` that starts `lead` words earlier and covers
    every window that could contain the shingle.
    """
    bloom_filter = get_current_scratch(docs.sparkSession).broadcast(
        bloom.build_bloom_filter(prefixes.select("shingle"))
    )

    def extract_probes(texts: list[bytes]) -> pa.Array:
        words = WordBatch.of(texts, ALPHANUMERIC_TABLE)
        shingles, positions, text_idx = _filter_shingles(
            words, widths, bloom_filter.value
        )
        offsets = counts_to_offsets(words.counts)
        starts = np.maximum(positions - window_words + 1, offsets[text_idx])
        contexts = words.phrases(
            starts, np.minimum(positions + window_words, offsets[text_idx + 1]) - 1
        )
        probes = to_struct_array(
            shingle=shingles,
            at=positions - offsets[text_idx],
            lead=positions - starts,
            context=pa.array(contexts, pa.binary()),
        )
        return to_struct_array(
            n_words=words.counts,
            probes=to_list_array(probes, np.bincount(text_idx, minlength=len(texts))),
        )

    return docs.select(
        document_key(), map_texts("text", extract_probes, _PROBES_SCHEMA).alias("scan")
    ).select("origin", "scan.*")


def _verify_matches(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return verified matches: the document's `origin`, the window's `phrase`, its `start` and `length`."""
    pairs = skew_join(
        probes.selectExpr("origin", "n_words", "inline(probes)"), prefixes, ["shingle"]
    )
    aligned = pairs.withColumns(
        {"words": split("phrase", " "), "start": expr("at - offset")}
    )
    candidates = aligned.filter(
        "size(words) <= n_words AND start BETWEEN 0 AND n_words - size(words)"
    )
    doc_span = expr(
        "slice(split(string(context), ' +'), int(lead - offset) + 1, size(words))"
    )
    shingle_match_sql = (
        "place -> slice(words, place, width) = slice(stretch, place, width)"
    )
    verified = candidates.withColumn("stretch", doc_span).filter(
        f"words = stretch OR size(filter(sequence(1, size(words) - width + 1), {shingle_match_sql})) >= needed"
    )
    return verified.selectExpr("origin", "phrase", "start", "size(words) AS length")


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int, containment: float
) -> tuple[DataFrame, DataFrame, DataFrame]:
    if window_words < 1 or not 0 < containment <= 1:
        raise ValueError(
            "A window needs at least one word, and a containment above 0 and at most 1."
        )
    windows = checkpoint_with_stats(_build_benchmark_windows(benchmark, window_words))
    widths = windows.agg(collect_set("width")).first()[0] or [SHINGLE_WORDS]
    prefixes = checkpoint_with_stats(
        _build_prefixes(docs, windows, widths, containment)
    )
    probes = checkpoint_with_stats(_build_probes(docs, prefixes, widths, window_words))
    return windows, probes, _verify_matches(probes, prefixes)


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, sorted `hit_words` positions and sorted matching `item_ids`.

    `benchmark` has columns `item_id` and `text`. Words are runs of letters and digits, with A-Z
    lowercased. A window is `window_words` consecutive words of an item, or the whole item if it is
    shorter. It matches an equally long document span that has at least the fraction `containment` of
    its shingles at the same positions; 1 requires an exact match. Every word in that span is a hit.

    Null and empty texts have no words and match nothing. Duplicate rows are each reported. Items that
    share an ID count as one, and an item with a null ID produces hits but is not listed in `item_ids`.
    An empty benchmark produces no hits, and an empty corpus produces no rows.
    """
    windows, probes, matches = _compute_overlap(
        docs, benchmark, window_words, containment
    )
    matches = checkpoint_with_stats(matches)
    matched_phrases = matches.select("origin", "phrase").distinct()
    matched_items = skew_join(
        matched_phrases, windows.select("phrase", "item_id").distinct(), ["phrase"]
    )
    positions = matches.selectExpr(
        "origin", "explode(sequence(start, start + length - 1)) AS place"
    )
    array_columns = {"hit_words": "place", "item_ids": "item_id"}
    hits = union_all([matched_items.drop("phrase"), positions]).groupBy("origin")
    hits = hits.agg(
        *(
            sort_array(collect_set(column)).alias(name)
            for name, column in array_columns.items()
        )
    )
    return skew_join(probes.drop("probes"), hits, ["origin"], "left").select(
        "origin.doc_id",
        "n_words",
        *(coalesce(name, array()).alias(name) for name in array_columns),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
) -> DataFrame:
    """Return the rows for which `find_overlap` reports no hits, preserving all columns."""
    _, _, matches = _compute_overlap(docs, benchmark, window_words, containment)
    contaminated = broadcast_if_small(matches.select("origin").distinct())
    return unwrap_rows(
        skew_join(
            wrap_rows(docs, document_key()), contaminated, ["origin"], "left_anti"
        )
    )
