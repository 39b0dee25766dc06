"""Reproducible fixed-size uniform sampling from groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, row_number, xxhash64

from cytotally.operators.joins import skew_join
from cytotally.runtime import checkpoint_with_stats


def _interarrival_time_sql(copy_index: str) -> str:
    """Build SQL for the exponential interarrival time of a row's next copy, after `copy_index` arrivals."""
    uniform_sql = (
        f"(shiftrightunsigned(xxhash64(_content, {copy_index}), 11) + 1) / pow(2, 53)"
    )
    return f"-ln({uniform_sql}) / (_weight - {copy_index})"


def sample_per_group(
    df: DataFrame, keys: Sequence[str], weight_col: str, size: int, seed: int
) -> DataFrame:
    """Sample `size` rows per group without replacement, and add `group_size`.

    Rows of `df` must be distinct, and each represents `weight_col` copies. Every copy gets a random
    arrival time derived from a hash of its content and the earliest are selected, so the result does
    not depend on input order. Only copies below a cutoff are generated and shuffled: about
    ``2 * size + 100`` per group. The probability of getting fewer than `size` is below 1e-40.
    """
    group_sizes_df = checkpoint_with_stats(
        df.groupBy(*keys).agg(F.sum(weight_col).alias("group_size"))
    )
    hashed_df = df.withColumn("_content", xxhash64(lit(seed), *df.columns))
    within_cutoff_sql = f"-expm1(-({{}})) <= {2 * size + 100} / group_size".format
    arrival_times_sql = f"""aggregate(
        sequence(0L, least(_weight, {size}) - 1),
        array(0D),
        (times, copy) -> if({within_cutoff_sql("times[0]")}, array_prepend(times, times[0] + {_interarrival_time_sql("copy")}), times),
        times -> slice(times, 1, size(times) - 1))"""
    candidates_df = (
        skew_join(
            hashed_df.withColumnRenamed(weight_col, "_weight"),
            group_sizes_df,
            keys,
            null_safe=True,
        )
        .filter(within_cutoff_sql(_interarrival_time_sql("0L")))
        .withColumn("_arrival", explode(expr(arrival_times_sql)))
        .filter(within_cutoff_sql("_arrival"))
    )
    arrival_rank = row_number().over(
        Window.partitionBy(*keys).orderBy("_arrival", "_content")
    )
    sampled_df = candidates_df.withColumn("_place", arrival_rank).filter(
        f"_place <= {size}"
    )
    return sampled_df.drop("_content", "_weight", "_arrival", "_place")
