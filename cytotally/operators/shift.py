"""The Hodges-Lehmann shift: exact order statistics of the pairwise differences between two arms.

The n1 * n2 differences are never materialised. With both arms sorted, binary search counts how many
are at or below a threshold, and the search range is narrowed until a single value remains.
Strata with few distinct values are processed within one task. Larger strata are split into
blocks, and each pass counts only the block pairs that overlap the search range.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from decimal import Decimal
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from cytotally.operators.differences import (
    ValueBlock,
    PairwiseDifferences,
    select,
    evenly_spaced_thresholds,
)
from cytotally.operators.joins import skew_join, repartition_by_keys
from cytotally.operators.measure import Arms, Measure
from cytotally.operators.ordered import slice_by_range, with_running_aggregates
from cytotally.runtime import (
    SESSION_DEFAULTS,
    ARROW_BATCH_BYTES_KEY,
    checkpoint,
    checkpoint_with_stats,
    session_defaults,
)

# Each search finds one order statistic for one stratum. Pair counts can overflow a long.
_SEARCH_KEYS = ["_stratum", "_target"]
_SEARCH_KEY_SCHEMA = "_stratum bigint, _target string"
_PAIR_COUNT_TYPE = "decimal(38, 0)"


def _split_arms(pdf: pd.DataFrame, column: str) -> tuple[ValueBlock, ValueBlock]:
    sorted_pdf = pdf.sort_values(column)
    first, second = (sorted_pdf[sorted_pdf["_arm"] == arm] for arm in (1, 2))
    return tuple(
        ValueBlock(arm[column].to_numpy(), arm["_weight"].to_numpy())
        for arm in (first, second)
    )


def _target_ranks(x: ValueBlock, y: ValueBlock, z: float) -> dict[str, int]:
    """Return the ranks of the two middle differences and of the confidence bounds, if they exist."""
    n1 = int(x.weights.sum())
    n2 = int(y.weights.sum())
    n_pairs = n1 * n2
    ranks = {"lower_middle": (n_pairs + 1) // 2, "upper_middle": n_pairs // 2 + 1}
    ci_low_rank = math.floor(n_pairs / 2 - z * math.sqrt(n_pairs * (n1 + n2 + 1) / 12))
    if ci_low_rank >= 1:
        ranks |= {"ci_low": ci_low_rank, "ci_high": n_pairs + 1 - ci_low_rank}
    return ranks


def _iter_arm_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield each contiguous (stratum, arm) chunk of the sorted batches, with copies of its values and weights."""
    for batch in filter(len, batches):
        strata, arms, values, weights = (
            batch[c].to_numpy() for c in ("_stratum", "_arm", "_value", "_weight")
        )
        boundaries = np.flatnonzero(np.diff(strata) | np.diff(arms)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield int(strata[start]), int(arms[start]), values[
                start:end
            ].copy(), weights[start:end].copy()


def _concat_chunks(chunks: Iterator[tuple]) -> ValueBlock:
    _, _, values, weights = zip(*chunks)
    return ValueBlock(np.concatenate(values), np.concatenate(weights))


def _search_in_tasks(counts_df: DataFrame, z: float) -> DataFrame:
    """Search each stratum within one task, streaming sorted input so only one stratum is in memory at a time."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stratum, chunks in groupby(_iter_arm_chunks(batches), key=itemgetter(0)):
            x, y = (
                _concat_chunks(arm_chunks)
                for _, arm_chunks in groupby(chunks, key=itemgetter(1))
            )
            ranks = _target_ranks(x, y, z)
            differences = [select(x, y, rank) for rank in ranks.values()]
            del x, y
            yield pa.record_batch(
                {
                    "_stratum": [stratum] * len(ranks),
                    "_target": [*ranks],
                    "_difference": differences,
                }
            )

    sorted_df = repartition_by_keys(counts_df, ["_stratum"]).sortWithinPartitions(
        "_stratum", "_arm", "_value"
    )
    return sorted_df.mapInArrow(
        search_partition, f"{_SEARCH_KEY_SCHEMA}, _difference double"
    )


def _split_into_blocks(counts_df: DataFrame, block_size: int) -> DataFrame:
    """Split each arm into sorted blocks of at most `block_size` values and roughly equal weight.

    A value whose weight exceeds that of an average block gets its own block. Together, these rules keep
    the number of block pairs near any difference proportional to the number of blocks.
    """
    arm_keys = ["_stratum", "_arm"]
    sum_exprs = {"_seen": lit(1), "_mass": col("_weight")}
    cumulative_df = with_running_aggregates(
        slice_by_range(counts_df, [*arm_keys, "_value"]),
        arm_keys,
        ["_value"],
        "sum",
        sum_exprs,
    )
    block_weight_sql = f"({block_size} * (_mass_total DIV _seen_total + 1))"
    block_id_sql = f"(_seen - 1) DIV {block_size} + (_mass - _weight) DIV {block_weight_sql} + _mass DIV {block_weight_sql}"
    return cumulative_df.groupBy(*arm_keys, expr(f"{block_id_sql} AS _block")).agg(
        expr("min(_value) AS _first"),
        expr("max(_value) AS _last"),
        expr("sum(_weight) AS _weight"),
        expr("sort_array(collect_list(struct(_value, _weight))) AS _levels"),
    )


def _init_search_bounds(blocks_df: DataFrame, z: float) -> DataFrame:
    """Compute initial bounds for each target difference from the blocks' minimum and maximum values.

    Each search holds the range `_low` to `_high`, the block pairs `_x` and `_y` that overlap
    it, and the `_rank` of the target among the differences of those pairs.
    """

    def init_stratum_searches(
        key: tuple, block_stats_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        x_first, y_first = _split_arms(block_stats_pdf, "_first")
        x_last, y_last = _split_arms(block_stats_pdf, "_last")
        x_blocks, y_blocks = (
            arm.values for arm in _split_arms(block_stats_pdf, "_block")
        )
        min_diffs = PairwiseDifferences(x_last, y_first)
        max_diffs = PairwiseDifferences(x_first, y_last)
        searches = []
        for target, rank in _target_ranks(x_first, y_first, z).items():
            low = select(x_last, y_first, rank)
            high = select(x_first, y_last, rank)
            starts, ends = min_diffs.cuts(high), max_diffs.cuts_below(low)
            x_ids = np.concatenate(
                [x_blocks[start:end] for start, end in zip(starts, ends)]
            )
            y_ids = np.repeat(y_blocks, ends - starts)
            searches.append(
                (
                    *key,
                    target,
                    Decimal(rank - max_diffs.probe(ends).count),
                    low,
                    high,
                    x_ids,
                    y_ids,
                )
            )
        return pd.DataFrame(searches)

    fields = f"_rank {_PAIR_COUNT_TYPE}, _low double, _high double, _x array<bigint>, _y array<bigint>"
    return (
        blocks_df.drop("_levels")
        .groupBy("_stratum")
        .applyInPandas(init_stratum_searches, f"{_SEARCH_KEY_SCHEMA}, {fields}")
    )


def _join_block_pairs(searches_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return one row per search and block pair, with both blocks' values and weights."""
    pairs_df = searches_df.selectExpr(*_SEARCH_KEYS, "inline(arrays_zip(_x, _y))")
    for arm, side in ((1, "x"), (2, "y")):
        arm_blocks_df = blocks_df.where(f"_arm = {arm}").selectExpr(
            "_stratum",
            f"_block AS _{side}",
            f"_levels._value AS {side}",
            f"_levels._weight AS {side}_weight",
        )
        pairs_df = pairs_df.join(arm_blocks_df, ["_stratum", f"_{side}"])
    return repartition_by_keys(pairs_df, [*_SEARCH_KEYS, "_x", "_y"])


def _probe_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the differences at or below each threshold, reading one block pair at a time without copying."""
    types = (
        pa.int64(),
        pa.string(),
        pa.float64(),
        pa.decimal128(38, 0),
        pa.float64(),
        pa.float64(),
    )
    names = [*_SEARCH_KEYS, "_threshold", "_count", "_below", "_above"]
    for batch in filter(len, batches):
        probes = []
        for i, pair in enumerate(
            batch.select([*_SEARCH_KEYS, "_low", "_high"]).to_pylist()
        ):
            x, y = (
                ValueBlock(
                    *[batch[c][i].values.to_numpy() for c in (side, f"{side}_weight")]
                )
                for side in "xy"
            )
            differences = PairwiseDifferences(x, y)
            differences.keep(differences.cuts(pair["_high"]), smaller=True)
            differences.keep(differences.cuts_below(pair["_low"]), smaller=False)
            for threshold in evenly_spaced_thresholds(pair["_low"], pair["_high"], 15):
                count, below, above = differences.probe(differences.cuts(threshold))
                probes.append(
                    (
                        pair["_stratum"],
                        pair["_target"],
                        threshold,
                        Decimal(count),
                        below,
                        above,
                    )
                )
        yield pa.record_batch(
            [pa.array(column, dtype) for column, dtype in zip(zip(*probes), types)],
            names,
        )


def _narrow_search_bounds(searches_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Run one pass, narrowing each unresolved range to the differences between two adjacent thresholds."""
    schema = f"{_SEARCH_KEY_SCHEMA}, _threshold double, _count {_PAIR_COUNT_TYPE}, _below double, _above double"
    probes_df = pairs_df.join(
        searches_df.where("_low < _high"), _SEARCH_KEYS
    ).mapInArrow(_probe_pairs, schema)
    totals_df = probes_df.groupBy(*_SEARCH_KEYS, "_threshold").agg(
        expr("sum(_count) AS _count"),
        expr("max(_below) AS _below"),
        expr("min(_above) AS _above"),
    )
    return (
        searches_df.join(totals_df, _SEARCH_KEYS, "left")
        .groupBy(*_SEARCH_KEYS, "_rank")
        .agg(
            expr("max(if(_count < _rank, _above, _low)) AS _low"),
            expr("min(if(_count >= _rank, _below, _high)) AS _high"),
        )
    )


def _search_in_blocks(counts_df: DataFrame, z: float, block_size: int) -> DataFrame:
    blocks_df = checkpoint(_split_into_blocks(counts_df, block_size))
    initial_searches_df = checkpoint(_init_search_bounds(blocks_df, z))
    pairs_df = checkpoint(_join_block_pairs(initial_searches_df, blocks_df))
    searches_df = checkpoint_with_stats(initial_searches_df.drop("_x", "_y"))
    # Limit Arrow batches by bytes: each row holds two whole blocks, so the usual row limit allows very large batches.
    with session_defaults(
        counts_df.sparkSession,
        {ARROW_BATCH_BYTES_KEY: SESSION_DEFAULTS[ARROW_BATCH_BYTES_KEY]},
    ):
        while not searches_df.where("_low < _high").isEmpty():
            searches_df = checkpoint_with_stats(
                _narrow_search_bounds(searches_df, pairs_df)
            )
    return searches_df.selectExpr(*_SEARCH_KEYS, "_low AS _difference")


def hodges_lehmann(
    rows: DataFrame,
    keys: Sequence[str],
    measure: Measure,
    arms: Arms,
    z: float = 1.96,
    task_values: int = 2_000_000,
    block_size: int = 32_768,
) -> DataFrame:
    """Compute `shift`, the median pairwise difference (second arm minus first), per stratum with both arms.

    `ci_low` and `ci_high` are the Moses confidence bounds for the normal quantile `z`, or null if the
    arms are too small. No task processes more than `task_values` distinct values of a stratum.
    """
    values_df = measure.present(rows, *keys, arms.number()).where("_arm IS NOT NULL")
    counts_df = checkpoint(
        values_df.groupBy(*keys, "_arm", "_value").agg(expr("sum(_weight) AS _weight"))
    )
    sizes_df = counts_df.groupBy(*keys).agg(
        *[expr(f"sum(if(_arm = {arm}, _weight, 0)) AS n{arm}") for arm in (1, 2)],
        expr(f"count(*) > {task_values} AS _large"),
    )
    strata_df = checkpoint_with_stats(
        sizes_df.where("n1 > 0 AND n2 > 0").withColumn(
            "_stratum", monotonically_increasing_id()
        )
    )
    indexed_df = skew_join(counts_df, strata_df, keys, null_safe=True).drop(
        *keys, "n1", "n2"
    )

    differences_df = _search_in_tasks(indexed_df.where("NOT _large"), z)
    if not strata_df.where("_large").isEmpty():
        differences_df = differences_df.unionByName(
            _search_in_blocks(indexed_df.where("_large"), z, block_size)
        )

    def get_difference(target: str) -> Column:
        return expr(f"max(if(_target = '{target}', _difference, NULL))")

    estimates_df = (
        differences_df.join(strata_df, "_stratum")
        .groupBy(*keys, "n1", "n2")
        .agg(
            (
                (get_difference("lower_middle") + get_difference("upper_middle")) / 2
            ).alias("shift"),
            get_difference("ci_low").alias("ci_low"),
            get_difference("ci_high").alias("ci_high"),
        )
    )
    return arms.name_columns(estimates_df)
