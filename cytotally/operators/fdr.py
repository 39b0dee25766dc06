"""False discovery rate control for multiple testing (Benjamini and Hochberg, 1995).

Both adjustments add `p_adj` to a DataFrame with a `p_value` column. Tests with a null p-value are
excluded from their family and get a null `p_adj`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_first, expr, try_divide

from cytotally.operators.joins import skew_join
from cytotally.operators.ordered import (
    SLICE_COLUMN,
    preceding_frame,
    slice_by_range,
    with_running_aggregates,
    unbounded_frame,
)
from cytotally.runtime import checkpoint


def benjamini_hochberg(tests: DataFrame, family: Sequence[str] = ()) -> DataFrame:
    """Adjust p-values for small, report-sized families, such as one test per population and visit day.

    Each family is sorted in a single task. For families that grow with the data, use
    `benjamini_hochberg_sliced`.
    """
    desc_window = Window.partitionBy(*family).orderBy(desc_nulls_first("p_value"))
    family_size = count("p_value").over(unbounded_frame(desc_window))
    rank = family_size - count("p_value").over(preceding_frame(desc_window))
    scaled_df = tests.withColumn(
        "p_adj", col("p_value") * try_divide(family_size, rank)
    )
    return scaled_df.withColumn("p_adj", F.min("p_adj").over(desc_window))


def benjamini_hochberg_sliced(
    tests: DataFrame, family: Sequence[str] = ()
) -> DataFrame:
    """Apply the Benjamini-Hochberg adjustment to families of any size, at the cost of a few extra stages."""
    tests = checkpoint(tests)
    desc_order = [desc("p_value")]
    counts_df = (
        tests.filter("p_value IS NOT NULL")
        .groupBy(*family, "p_value")
        .agg(expr("count(*) AS _tied"))
    )
    counts_df = slice_by_range(counts_df, [*family, *desc_order])
    cumulative_df = with_running_aggregates(
        counts_df, family, desc_order, "sum", {"_seen": col("_tied")}
    )
    scaled_p_value = expr(
        "p_value * (_seen_total / (_seen_total - _seen + _tied)) AS _scaled"
    )
    scaled_df = checkpoint(
        cumulative_df.select(*family, "p_value", SLICE_COLUMN, scaled_p_value)
    )
    adjusted_df = with_running_aggregates(
        scaled_df, family, desc_order, "min", {"p_adj": col("_scaled")}
    )
    join_keys = [*family, "p_value"]
    return skew_join(
        tests,
        adjusted_df.select(*join_keys, "p_adj"),
        join_keys,
        "left",
        null_safe=True,
    )


def filter_significant(
    tests: DataFrame, alpha: float = 0.05, inclusive: bool = True
) -> DataFrame:
    """Return the tests with ``p_adj <= alpha``, or ``p_adj < alpha`` if `inclusive` is false."""
    p_adj = col("p_adj")
    return tests.filter(p_adj <= alpha if inclusive else p_adj < alpha)
