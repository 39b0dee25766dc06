"""Window functions for groups that are too large for one task.

A standard window sends an entire group to one task. Here each group is first split into *slices* of
consecutive rows, identified by `SLICE_COLUMN`. Windows run within each slice, and only per-slice
summaries are combined per group. Results do not depend on the slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    first,
    least,
    lit,
    spark_partition_id,
)

from cytotally.operators.joins import union_all
from cytotally.operators.measure import Measure
from cytotally.runtime import checkpoint, checkpoint_with_size

SLICE_COLUMN = "_slice"
# Measure for the output of `value_counts`. When given it, rank tests and box plots reuse the existing slices.
VALUE_COUNT_MEASURE = Measure("_value", "_weight")

_CUTS_PER_PARTITION, _MAX_CUTS = 32, 1 << 16


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def slice_by_range(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range-partition rows into slices of roughly equal size. `order_by` must start with the group keys.

    The boundaries are sampled, so the result is checkpointed to give all consumers the same slices.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def slice_by_value(df: DataFrame) -> DataFrame:
    """Checkpoint rows and assign slices by `_value` without shuffling them. Equal values share a slice.

    The boundaries are a hash-based sample of the values, a few dozen per shuffle partition, so they do
    not depend on the file layout. Sampling takes one scan of the column. Aggregate duplicate values
    first, or a frequent value will reduce the number of boundaries sampled.
    """
    checkpointed = checkpoint_with_size(df)
    df, n_partitions = checkpointed.rows, int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    target_splits = min(_CUTS_PER_PARTITION * n_partitions, _MAX_CUTS)
    is_sampled = f"pmod(xxhash64(_value), {max(checkpointed.count, 2 * target_splits)}) < {target_splits}"
    sample_df = df.select("_value").filter(is_sampled).dropna().distinct()
    splits = sorted({-inf, 0.0, inf, *(value for (value,) in sample_df.collect())})
    # Adding 0 normalizes -0.0 to 0.0, which Bucketizer's binary search would otherwise treat as distinct.
    normalized_df = df.withColumn("_place", expr("coalesce(_value, 0) + 0D"))
    sliced_df = Bucketizer(
        splits=splits, inputCol="_place", outputCol=SLICE_COLUMN
    ).transform(normalized_df)
    return sliced_df.withColumn(SLICE_COLUMN, col(SLICE_COLUMN).cast("int")).drop(
        "_place"
    )


def value_counts(
    df: DataFrame, keys: Sequence[str], measure: Measure, by: Sequence[str] = ()
) -> DataFrame:
    """Sum `_weight` per group, `by` value and distinct `_value` (including null), then slice by value."""
    counts_df = (
        measure.of(df, *keys, *by)
        .groupBy(*keys, *by, "_value")
        .agg(expr("sum(_weight) AS _weight"))
    )
    return slice_by_value(counts_df)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    agg_name: str,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a running ``sum``, ``min`` or ``max`` to sliced rows, up to and including the current row.

    Each entry in `values` adds the running aggregate under its name and the group-wide aggregate
    under ``<name>_total``. Each slice is prepended with a carry-in row holding the aggregate of all
    preceding slices, so the data is shuffled once and no join is needed.
    """
    agg_fn = getattr(F, agg_name)
    group_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    slice_window = cumulative_frame(
        Window.partitionBy(SLICE_COLUMN, *keys).orderBy(desc("_opening"), *order_by)
    )

    values_df = df.withColumns(dict(values))
    slice_totals_df = values_df.groupBy(SLICE_COLUMN, *keys).agg(
        *[agg_fn(name).alias(name) for name in values]
    )
    carry_in_df = slice_totals_df.select(
        SLICE_COLUMN,
        *keys,
        expr("true AS _opening"),
        *[
            agg_fn(name).over(preceding_frame(group_window)).alias(name)
            for name in values
        ],
        *[
            agg_fn(name).over(unbounded_frame(group_window)).alias(f"{name}_total")
            for name in values
        ],
    )
    result_cols = {name: agg_fn(name).over(slice_window) for name in values}
    result_cols |= {
        f"{name}_total": first(f"{name}_total").over(slice_window) for name in values
    }
    return (
        union_all([values_df, carry_in_df])
        .withColumns(result_cols)
        .filter("_opening IS NULL")
        .drop("_opening")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the 1-based row number within each group as `position` and the group size as `position_total`."""
    sliced_df = slice_by_range(df, [*keys, *order_by])
    return with_running_aggregates(
        sliced_df, keys, order_by, "sum", {"position": lit(1)}
    ).drop(SLICE_COLUMN)


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_offset: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add new window columns to sliced rows, looking at most `max_offset` rows back or ahead.

    Interior rows are computed within their slice. Rows near a slice boundary are recomputed per
    group along with the neighbours they need: at most ``4 * max_offset`` rows per slice.
    """
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    slice_size = count("*").over(unbounded_frame(slice_window))
    row_number = F.row_number().over(slice_window)
    depth_df = df.withColumn("_depth", least(row_number, slice_size - row_number + 1))

    interior_df = depth_df.withColumns(build_columns(slice_window)).filter(
        f"_depth > {max_offset}"
    )
    boundary_df = (
        depth_df.filter(f"_depth <= {2 * max_offset}")
        .withColumns(build_columns(Window.partitionBy(*keys).orderBy(*order_by)))
        .filter(f"_depth <= {max_offset}")
    )
    return interior_df.unionByName(boundary_df).drop("_depth")
