"""Bootstrap intervals and permutation tests that avoid duplicating rows per replicate.

One task computes all replicates for a block of units with a matrix product, and Spark sums the
results across blocks. Replicate 0 is always the observed data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count_if,
    desc,
    expr,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from cytotally.operators.draws import BlockConfig, with_replacement, without_replacement
from cytotally.operators.joins import skew_join
from cytotally.operators.measure import Arms, Measure
from cytotally.operators.ranks import with_ranks
from cytotally.runtime import checkpoint, checkpoint_with_stats


def _schema_ddl(df: DataFrame, columns: Sequence[str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.select(*columns).dtypes)


def _resampled_sums(
    units_df: DataFrame,
    keys: list[str],
    columns: list[str],
    n_resamples: int,
    seed: int,
    blocks: BlockConfig,
) -> DataFrame:
    """Resample each group in `keys` and sum `columns` per block and `_replicate`."""

    def resample_block(block_pdf: pd.DataFrame) -> pd.DataFrame:
        values = block_pdf.sort_values("_slot")[columns].to_numpy()
        first_row = block_pdf.head(1)
        sample_sizes = np.full(n_resamples, first_row["_units"].item())
        draw_counts, rng = blocks.share(
            block_pdf,
            sample_sizes,
            with_replacement,
            [seed, first_row["_stream"].item()],
        )
        weights = np.ones((n_resamples + 1, len(block_pdf)))
        for replicate, count in enumerate(draw_counts, start=1):
            weights[replicate] = np.bincount(
                rng.integers(len(block_pdf), size=count), minlength=len(block_pdf)
            )
        sums_pdf = (
            first_row[[*keys, "_units"]].iloc[[0] * len(weights)].reset_index(drop=True)
        )
        return sums_pdf.assign(
            _replicate=sums_pdf.index, **dict(zip(columns, (weights @ values).T))
        )

    group_seed = shiftrightunsigned(xxhash64(*keys), 1)
    assigned_df = blocks.assign(units_df, keys, columns).withColumn(
        "_stream", group_seed
    )
    fields = _schema_ddl(assigned_df, [*keys, "_units"]) + "".join(
        f", `{column}` double" for column in columns
    )
    return blocks.grouped(assigned_df, keys).applyInPandas(
        resample_block, f"{fields}, _replicate int"
    )


def bootstrap_mean_difference(
    units_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    arms: Arms,
    n_resamples: int = 1000,
    seed: int = 0,
    confidence: float = 0.95,
    min_arm_size: int = 30,
    blocks: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Compute the mean difference (second arm minus first) and its percentile interval per stratum and `column`.

    Each row is one unit; rows with a null in any of `columns` are dropped. Each arm is resampled with
    replacement at its original size. The interval is null if an arm has fewer than `min_arm_size` units.
    """
    columns, arm_keys = list(columns), [*keys, "_arm"]
    arms_df = units_df.select("*", arms.number()).dropna(subset=["_arm", *columns])
    sums_df = _resampled_sums(arms_df, arm_keys, columns, n_resamples, seed, blocks)

    def mean_sql(arm: int) -> str:
        # Decimal sums are order-independent, so the same seed gives bit-identical results.
        arm_filter = f"FILTER (WHERE _arm = {arm})"
        return f"double(sum(CAST(_sum AS decimal(38, 16))) {arm_filter}) / max(_units) {arm_filter}"

    replicates_df = (
        sums_df.unpivot([*arm_keys, "_units", "_replicate"], columns, "column", "_sum")
        .groupBy(*keys, "column", "_replicate")
        .agg(
            *[expr(f"max(if(_arm = {arm}, _units, NULL)) AS n{arm}") for arm in (1, 2)],
            expr(f"{mean_sql(2)} - {mean_sql(1)} AS _difference"),
        )
        .where("_difference IS NOT NULL")
    )
    ci_quantiles = {"ci_low": (1 - confidence) / 2, "ci_high": (1 + confidence) / 2}
    resampled_sql = (
        f"if(_replicate > 0 AND least(n1, n2) >= {min_arm_size}, _difference, NULL)"
    )
    intervals_df = replicates_df.groupBy(*keys, "column", "n1", "n2").agg(
        expr("max(if(_replicate = 0, _difference, NULL)) AS difference"),
        *[
            expr(f"percentile({resampled_sql}, {quantile}D) AS {name}")
            for name, quantile in ci_quantiles.items()
        ],
    )
    return arms.name_columns(intervals_df)


def _permuted_rank_sums(
    ranked_df: DataFrame,
    keys: list[str],
    first_arm_size: int,
    n_permutations: int,
    seed: int,
    blocks: BlockConfig,
) -> DataFrame:
    """Compute the total count `n`, first-arm count `n1` and first-arm rank sum `_sum` per test and `_replicate`."""

    def permute_block(block_pdf: pd.DataFrame) -> pd.DataFrame:
        slot_ids = block_pdf["_slot"].to_numpy()
        n_slots = slot_ids.max() + 1
        draw_counts, rng = blocks.share(
            block_pdf,
            np.full(n_permutations, first_arm_size),
            without_replacement,
            [seed],
        )
        first_arm_mask = np.zeros((n_permutations + 1, n_slots))
        first_arm_mask[0, slot_ids] = block_pdf["_arm"] == 1
        first_arm_mask[1:] = rng.permuted(
            np.arange(n_slots) < draw_counts[:, None], axis=1
        )

        test_ids = block_pdf.groupby(keys, dropna=False).ngroup().to_numpy()
        counts, ranks = np.zeros((2, test_ids.max() + 1, n_slots))
        np.add.at(counts, (test_ids, slot_ids), 1)
        np.add.at(ranks, (test_ids, slot_ids), block_pdf["centred_rank"].to_numpy())
        tests_pdf = block_pdf[[*keys, "n"]].iloc[
            np.unique(test_ids, return_index=True)[1]
        ]
        return tests_pdf.assign(
            _sizes=list(counts @ first_arm_mask.T), _sums=list(ranks @ first_arm_mask.T)
        )

    schema = f"{_schema_ddl(ranked_df, [*keys, 'n'])}, _sizes array<double>, _sums array<double>"
    return (
        blocks.grouped(ranked_df)
        .applyInPandas(permute_block, schema)
        .select(
            *keys,
            "n",
            expr("posexplode(arrays_zip(_sizes, _sums)) AS (_replicate, _part)"),
        )
        .groupBy(*keys, "n", "_replicate")
        .agg(expr("sum(_part._sizes) AS n1"), expr("sum(_part._sums) AS _sum"))
    )


def _family_wise_p_values(
    rank_sums_df: DataFrame, keys: list[str], n_permutations: int
) -> DataFrame:
    """Return each test's observed `statistic` and the fraction of permutations whose maximum is at least as large."""
    observed_z = expr("max(if(_replicate = 0, _z, NULL))").over(
        Window.partitionBy(*keys)
    )
    stats_df = (
        rank_sums_df.withColumn(
            "_z", expr("try_divide(abs(_sum), sqrt(n1 * (n - n1) * (n + 1) / 12))")
        )
        .withColumn("_observed", observed_z)
        .where("_observed IS NOT NULL")
    )
    # Aggregate to one row per permutation and one per test. Permutation maxima are scaled up slightly
    # so that they still count when they equal an observed statistic up to floating-point error.
    test_key = when(expr("_replicate = 0"), struct(*keys)).alias("_test")
    max_stats_df = stats_df.groupBy("_replicate", test_key).agg(
        expr(
            "if(_replicate = 0, max(_z), coalesce(max(_z), 0) * (1 + 1E-12)) AS statistic"
        )
    )
    exceedance_count = count_if(expr("_replicate > 0")).over(
        Window.orderBy(desc("statistic"))
    )
    return (
        max_stats_df.withColumn(
            "p_family", (exceedance_count + 1) / (n_permutations + 1)
        )
        .where("_replicate = 0")
        .select("_test.*", "statistic", "p_family")
    )


def max_rank_permutation_test(
    units_df: DataFrame,
    values_df: DataFrame,
    join_key: str,
    keys: Sequence[str],
    columns: Sequence[str],
    arms: Arms,
    n_permutations: int = 999,
    seed: int = 0,
    blocks: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Compute family-wise p-values from the maximum standardised U (Westfall and Young, 1993).

    Each row of `units_df` has an arm and is joined to `values_df` on `join_key`. One test is run for
    each combination of `keys` and `column` that has both arms. Each permutation reassigns the arm labels
    among the units, for all tests at once. Returns each test's `statistic` and `p_family`, the fraction
    of permutations whose maximum statistic is at least as large.
    """
    arms_df = units_df.select("*", arms.number()).dropna(subset=[join_key, "_arm"])
    values_df = values_df.select(join_key, *keys, *columns).dropna(
        how="all", subset=list(columns)
    )
    values_df = checkpoint(
        skew_join(
            values_df, arms_df.select(join_key).distinct(), [join_key], "left_semi"
        )
    )
    matched_units_df = skew_join(
        arms_df, values_df.select(join_key).distinct(), [join_key], "left_semi"
    )
    assigned_df = checkpoint_with_stats(
        blocks.assign(matched_units_df, [], [join_key, "_arm"])
    )

    test_keys = [*keys, "column"]
    id_cols = [*keys, *assigned_df.drop(join_key).columns]
    long_df = skew_join(values_df, assigned_df, [join_key]).unpivot(
        id_cols, list(columns), "column", "_cell"
    )
    ranked_df = with_ranks(long_df, test_keys, Measure("_cell")).drop("_cell")
    first_arm_size = assigned_df.where("_arm = 1").count()
    rank_sums_df = _permuted_rank_sums(
        ranked_df, test_keys, first_arm_size, n_permutations, seed, blocks
    )
    return _family_wise_p_values(rank_sums_df, test_keys, n_permutations)
