"""Optimal cutoffs for separating two arms, based on Youden's J statistic (Youden, 1950)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cytotally.operators.measure import Arms, Measure
from cytotally.operators.ordered import slice_by_range, with_running_aggregates


def find_optimal_cutoffs(
    df: DataFrame, keys: Sequence[str], measure: Measure, arms: Arms
) -> DataFrame:
    """Find the `cutoff` that maximises `sensitivity` plus `specificity` in each stratum with both arms.

    `direction` is ``high`` if values above the cutoff are classified as the second arm, and ``low`` if the
    remaining values are. Sums are compared exactly. Ties are broken by the smallest cutoff, then by ``high``.
    """
    values = measure.present(df, *keys, arms.number()).filter("_arm IS NOT NULL")
    arm_counts = [
        expr(f"sum(if(_arm = {arm}, _weight, 0)) AS _at{arm}") for arm in (1, 2)
    ]
    value_counts = slice_by_range(
        values.groupBy(*keys, "_value").agg(*arm_counts), [*keys, "_value"]
    )
    cumulative = with_running_aggregates(
        value_counts,
        keys,
        ["_value"],
        "sum",
        {f"up_to{arm}": col(f"_at{arm}") for arm in (1, 2)},
    )
    cumulative = cumulative.withColumnsRenamed(
        {f"up_to{arm}_total": f"n{arm}" for arm in (1, 2)}
    )

    # Youden's J (sensitivity + specificity - 1) for the high direction, scaled by n1 * n2.
    scaled_j = expr(
        "cast(up_to1 AS decimal(18)) * cast(n2 AS decimal(18)) - cast(up_to2 AS decimal(18)) * n1"
    )
    best_cutoff = expr(
        "min(struct(-abs(lead), _value AS cutoff, lead >= 0 AS high, up_to1, up_to2)) AS best"
    )
    strata = (
        cumulative.filter("n1 > 0 AND n2 > 0")
        .withColumn("lead", scaled_j)
        .groupBy(*keys, "n1", "n2")
        .agg(best_cutoff)
    )
    report = strata.selectExpr(
        *keys,
        "n1",
        "n2",
        "best.cutoff",
        "if(best.high, 'high', 'low') AS direction",
        "if(best.high, n2 - best.up_to2, best.up_to2) / n2 AS sensitivity",
        "if(best.high, best.up_to1, n1 - best.up_to1) / n1 AS specificity",
    )
    return arms.name_columns(report)
