"""Join, union and partitioning helpers that keep work balanced across tasks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, isnotnull, lit

from cytotally.runtime import SizedCheckpoint, checkpoint_with_size

# The Bloom filter's false positive rate stays below 10% up to this many keys per word, then rises quickly.
SCREEN_WORDS, _KEYS_PER_WORD = 1 << 19, 10
_MAX_SCREEN_WORDS = 1 << 23
_ROOMY_KEYS_PER_WORD = 6
# Each broadcast row has several words of overhead, so store a full cache line of words per row.
_WORDS_PER_CACHE_LINE = 16


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join so that adaptive query execution can split a hot key of `left_df` across tasks.

    Spark splits a skewed join only if both sides come directly from the join's own shuffle and
    nothing downstream relies on that partitioning. This rules out the most common cases:
    `right_df` was just aggregated by the join key, or the result is grouped by it. Joining on an
    extra column derived from the key forces a dedicated shuffle without changing the result.
    Spark still broadcasts a small `right_df` based on its own size check.

    With `null_safe`, null keys match each other.
    """
    left_df, right_df = (
        df.withColumn("_route", F.hash(*on)) for df in (left_df, right_df)
    )
    join_keys = ["_route", *on]
    if not null_safe:
        return left_df.join(right_df, join_keys, how).drop("_route")
    aliases = {key: f"_other_{key}" for key in join_keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        "_route", *aliases.values()
    )


def with_membership_flag(
    df: DataFrame,
    keys_df: DataFrame,
    on: Sequence[str],
    flag_col: str,
    null_safe: bool = False,
) -> DataFrame:
    """Add a boolean column indicating whether each row's key is in `keys_df`, which must be distinct."""
    flags_df = keys_df.select(*on, lit(True).alias(flag_col))
    return skew_join(df, flags_df, on, "left", null_safe).withColumn(
        flag_col, isnotnull(flag_col)
    )


def _build_bloom_filter(
    keys_df: DataFrame, on: Sequence[str], words: int
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of the keys and the join condition that tests a row against it."""
    key_hash = f"xxhash64({', '.join(on)})"
    word_index = f"pmod(shiftright({key_hash}, 12), {words})"
    line = expr(f"{word_index} DIV {_WORDS_PER_CACHE_LINE}")
    slot = f"int({word_index} % {_WORDS_PER_CACHE_LINE})"
    bitmask = f"(shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(shiftright({key_hash}, 6) & 63)))"
    hashed_df = keys_df.select(
        line.alias("_line"), expr(f"{slot} AS _slot"), expr(f"{bitmask} AS _bits")
    )
    word_aggs = ", ".join(
        f"bit_or(if(_slot = {i}, _bits, 0L))" for i in range(_WORDS_PER_CACHE_LINE)
    )
    bloom_df = hashed_df.groupBy("_line").agg(expr(f"array({word_aggs}) AS _words"))
    return broadcast(bloom_df), (line == col("_line")) & expr(
        f"(_words[{slot}] & {bitmask}) = {bitmask}"
    )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], words: int = SCREEN_WORDS
) -> DataFrame:
    """Return the rows whose key is in `keys_df`, plus some false positives.

    The keys are broadcast as a Bloom filter of at most `words` 64-bit words, regardless of key count.
    Rows with the same key, including a null key, are either all kept or all dropped.
    """
    return df.join(*_build_bloom_filter(keys_df, on, words), "left_semi")


def bloom_filter_size(keys: SizedCheckpoint) -> int:
    """Return a Bloom filter size in words that scales with the key count, capped at a ~90 MB broadcast."""
    return min(keys.count // _ROOMY_KEYS_PER_WORD + 1, _MAX_SCREEN_WORDS)


def _should_use_bloom_filter(keys: SizedCheckpoint, words: int) -> bool:
    return not keys.is_small and keys.count <= _KEYS_PER_WORD * words


def prefilter_for_join(
    df: DataFrame, keys: SizedCheckpoint, on: Sequence[str], words: int = SCREEN_WORDS
) -> DataFrame:
    """Drop most non-matching rows ahead of a join with `keys`.

    The Bloom filter is built only when it reduces shuffling. If the keys are small enough to broadcast,
    or so numerous that they would saturate the filter, `df` is returned unchanged and nothing is scanned.
    """
    return (
        apply_bloom_filter(df, keys.rows, on, words)
        if _should_use_bloom_filter(keys, words)
        else df
    )


def anti_join(df: DataFrame, keys: SizedCheckpoint, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `keys`. Null keys never match.

    Rows rejected by a Bloom filter of the keys are not shuffled. For the rest, only the distinct keys
    are shuffled for an exact check, followed by the few false-positive rows. This costs two scans of
    `df` and one more of its key columns.
    """
    keys_df = keys.rows.select(*on)
    words = bloom_filter_size(keys)
    if not _should_use_bloom_filter(keys, words):
        return skew_join(df, keys_df, on, "left_anti").select(df.columns)
    bloom_filter = _build_bloom_filter(keys_df, on, words)
    maybe_matched_df = df.join(*bloom_filter, "left_semi")
    sides = {
        False: maybe_matched_df.select(*on),
        True: keys_df.filter(" AND ".join(f"`{k}` IS NOT NULL" for k in on)),
    }
    all_keys_df = union_all(
        side_df.withColumn("_listed", lit(is_listed))
        for is_listed, side_df in sides.items()
    )
    unmatched_keys = checkpoint_with_size(
        all_keys_df.groupBy(*on)
        .agg(F.max("_listed").alias("_listed"))
        .filter("NOT _listed")
        .select(*on)
    )
    candidates_df = prefilter_for_join(
        maybe_matched_df, unmatched_keys, on, bloom_filter_size(unmatched_keys)
    )
    false_positives_df = skew_join(
        candidates_df, unmatched_keys.rows, on, "left_semi", null_safe=True
    )
    return df.join(*bloom_filter, "left_anti").unionByName(false_positives_df)


def reindex_summary(summary_df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Return one summary row for each of `values` in `column`, filling missing rows with nulls."""
    single_row_df = summary_df.sparkSession.range(1, numPartitions=1)
    index_df = single_row_df.select(explode(lit(list(values))).alias(column))
    return index_df.join(summary_df, column, "left")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key across all shuffle partitions, for small but compute-heavy data.

    Without an explicit partition count, Spark would coalesce the small partitions and leave most cores idle.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
