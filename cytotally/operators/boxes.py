"""Exact box plot statistics without fully sorting each group.

The input is scanned once into a table of value counts, range-partitioned into slices of roughly equal
size. That table is then scanned twice. The first scan builds a histogram with one bin per slice, which
identifies the few slices that can contain a quartile or a fence. The second shuffles only those slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    sequence,
    when,
)

from cytotally.operators.joins import skew_join
from cytotally.operators.measure import Measure
from cytotally.operators.ordered import (
    VALUE_COUNT_MEASURE,
    SLICE_COLUMN,
    value_counts,
    unbounded_frame,
)
from cytotally.runtime import checkpoint_with_stats

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Position of each quartile among n sorted values: definition 5 of Hyndman and Fan (1996), which
# box plots use and Spark's `percentile` does not.
_QUARTILE_POSITION_SQL = {
    name: f"least(greatest(n * {quantile}D + 0.5D, 1), n)"
    for name, quantile in QUARTILES.items()
}

# Whether a slice contains either of the two values that a quartile is interpolated from.
_CONTAINS_QUARTILE_SQL = {
    name: f"_through >= floor({pos}) AND _before < ceil({pos})"
    for name, pos in _QUARTILE_POSITION_SQL.items()
}
_CONTAINS_ANY_QUARTILE_SQL = " OR ".join(_CONTAINS_QUARTILE_SQL.values())

_LANE_SLICES = 16


def _tukey_fences_sql(q1: str = "q1", q3: str = "q3") -> tuple[str, str]:
    """Return SQL for Tukey's fences, 1.5 interquartile ranges below `q1` and above `q3`."""
    return f"{q1} - 1.5D * ({q3} - {q1})", f"{q3} + 1.5D * ({q3} - {q1})"


def _over_clause(keys: Sequence[str]) -> str:
    return (
        f"OVER (PARTITION BY {', '.join(f'`{key}`' for key in keys)})"
        if keys
        else "OVER ()"
    )


def _count_values(rows: DataFrame, keys: Sequence[str], measure: Measure) -> DataFrame:
    counts = (
        rows if measure == VALUE_COUNT_MEASURE else value_counts(rows, keys, measure)
    )
    return counts.filter("_value IS NOT NULL")


def _build_histogram(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each slice's range (`_low`, `_high`), cumulative weights (`_before`, `_through`) and group `n`."""
    window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    agg_exprs = "sum(_weight) AS _held", "min(_value) AS _low", "max(_value) AS _high"
    slices = counts.groupBy(SLICE_COLUMN, *keys).agg(*map(expr, agg_exprs))
    cumulative = slices.withColumns(
        {
            "n": F.sum("_held").over(unbounded_frame(window)),
            "_through": F.sum("_held").over(window),
        }
    )
    return cumulative.withColumn("_before", expr("_through - _held"))


def _select_candidate_bins(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the slices that contain a quartile or may contain a fence, and assign them to buckets (`_lane`).

    The quartile slices give lower and upper bounds on the quartiles, and therefore on the fences. For slices
    guaranteed to be inside a fence, only the extreme values are needed: `_sure_low` and `_sure_high`.
    A gap in the values can leave many slices within a fence's bounds, so each group's slices are split into
    fixed-size buckets. The quartile slices (at most six) are replicated to every bucket.
    """
    over_group = _over_clause(keys)
    with_bounds = histogram.selectExpr(
        "*",
        f"{_CONTAINS_ANY_QUARTILE_SQL} AS _holds",
        *[
            f"min(if({_CONTAINS_QUARTILE_SQL[name]}, _low, NULL)) {over_group} AS _{name}_low"
            for name in ("q1", "q3")
        ],
        *[
            f"max(if({_CONTAINS_QUARTILE_SQL[name]}, _high, NULL)) {over_group} AS _{name}_high"
            for name in ("q1", "q3")
        ],
    )
    max_lower_fence, min_upper_fence = _tukey_fences_sql("_q1_high", "_q3_low")
    min_lower_fence, max_upper_fence = _tukey_fences_sql("_q1_low", "_q3_high")
    candidates = with_bounds.selectExpr(
        "*",
        f"_low < {max_lower_fence} AND _high >= {min_lower_fence} AS _at_lower",
        f"_high > {min_upper_fence} AND _low <= {max_upper_fence} AS _at_upper",
        f"min(if(_low >= {max_lower_fence}, _low, NULL)) {over_group} AS _sure_low",
        f"max(if(_high <= {min_upper_fence}, _high, NULL)) {over_group} AS _sure_high",
    ).filter("_holds OR _at_lower OR _at_upper")
    window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    bucket, last_bucket = (
        floor(count("*").over(frame) / _LANE_SLICES)
        for frame in (window, unbounded_frame(window))
    )
    buckets = when(col("_holds"), sequence(lit(0), last_bucket)).otherwise(
        array(bucket)
    )
    output_cols = SLICE_COLUMN, *keys, "n", "_before", "_sure_low", "_sure_high"
    return candidates.withColumn("_lanes", buckets).select(
        *output_cols, explode("_lanes").alias("_lane")
    )


def _rank_values(
    counts: DataFrame,
    slices: DataFrame,
    keys: Sequence[str],
    partition_cols: Sequence[str],
) -> DataFrame:
    """Return the values in `slices` with their group's cumulative weight `_through`, partitioned by `partition_cols`."""
    values = skew_join(
        counts, checkpoint_with_stats(slices), [SLICE_COLUMN, *keys], null_safe=True
    )
    cumulative_weight = col("_before") + F.sum("_weight").over(
        Window.partitionBy(*partition_cols, SLICE_COLUMN).orderBy("_value")
    )
    return values.repartition(*partition_cols).withColumn("_through", cumulative_weight)


def _quartile_expressions(window: str = "") -> list[str]:
    """Return SQL for the quartiles of `_rank_values` output, as aggregates or window expressions."""
    low, high = (
        f"min(if(_through >= {round_fn}({{0}}), _value, NULL)) {{1}}"
        for round_fn in ("floor", "ceil")
    )
    interpolate_sql = f"{low} + ({{0}} - floor({{0}})) * ({high} - {low})".format
    return [
        f"{interpolate_sql(pos, window)} AS {name}"
        for name, pos in _QUARTILE_POSITION_SQL.items()
    ]


def compute_quartiles(
    rows: DataFrame, keys: Sequence[str], measure: Measure
) -> DataFrame:
    """Return `n`, `q1`, `median` and `q3` per group. For even `n`, the median averages the middle two values."""
    counts = _count_values(rows, keys, measure)
    slices = (
        _build_histogram(counts, keys)
        .filter(_CONTAINS_ANY_QUARTILE_SQL)
        .select(SLICE_COLUMN, *keys, "n", "_before")
    )
    ranked = _rank_values(counts, slices, keys, [*keys, "n"])
    return checkpoint_with_stats(
        ranked.groupBy(*keys, "n").agg(*map(expr, _quartile_expressions()))
    )


def box_summary(rows: DataFrame, keys: Sequence[str], measure: Measure) -> DataFrame:
    """Return `n`, quartiles and whiskers per group. A whisker ends at the most extreme value within its fence."""
    counts, bucket_keys, (lower_fence, upper_fence) = (
        _count_values(rows, keys, measure),
        [*keys, "_lane"],
        _tukey_fences_sql(),
    )
    ranked = _rank_values(
        counts,
        _select_candidate_bins(_build_histogram(counts, keys), keys),
        keys,
        bucket_keys,
    )
    min_sql = ", ".join(
        f"min(if({value} >= {lower_fence}, {value}, NULL))"
        for value in ("_value", "_sure_low")
    )
    max_sql = ", ".join(
        f"max(if({value} <= {upper_fence}, {value}, NULL))"
        for value in ("_value", "_sure_high")
    )
    return (
        ranked.selectExpr("*", *_quartile_expressions(_over_clause(bucket_keys)))
        .groupBy(*keys, "n", *QUARTILES)
        .agg(
            expr(f"least(q1, {min_sql}) AS lower_whisker"),
            expr(f"greatest(q3, {max_sql}) AS upper_whisker"),
        )
        .select(*keys, "n", "lower_whisker", *QUARTILES, "upper_whisker")
    )


def find_box_outliers(
    rows: DataFrame, keys: Sequence[str], measure: Measure
) -> DataFrame:
    """Return the rows whose value is strictly outside their group's fences. Scans the input a second time."""
    quartiles = compute_quartiles(rows, keys, measure).select(*keys, "q1", "q3")
    joined = skew_join(measure.present(rows, "*"), quartiles, keys, null_safe=True)
    return joined.filter(
        "_value < {} OR _value > {}".format(*_tukey_fences_sql())
    ).select(rows.columns)
