"""Two-arm comparisons based on means and variances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from cytotally.functions import tails
from cytotally.operators.measure import Arms, Measure


def _arm_moments(
    df: DataFrame, keys: Sequence[str], measure: Measure, arms: Arms
) -> DataFrame:
    """Compute `n`, `mean` and the sum of squared deviations `ss` per stratum and arm (suffix 1 or 2).

    Spark's numerically stable variance does not support weights. There are few distinct weights,
    so the variance is computed per weight and the partial results are merged.
    """
    partials_df = (
        measure.of(df, *keys, arms.number())
        .groupBy(*keys, "_arm", "_weight")
        .agg(
            expr("_weight * count(_value) AS _n"),
            expr("avg(_value) AS _mean"),
            expr("var_pop(_value) AS _variance"),
            expr("min(_value) AS _min"),
            expr("max(_value) AS _max"),
        )
    )
    stratum_window = Window.partitionBy(*keys)
    means, moments = {}, []
    for arm in (1, 2):
        arm_filter = f"FILTER (WHERE _arm = {arm})"
        arm_count = expr(f"if(_arm = {arm}, _n, 0)")
        weighted_sum = F.sum(arm_count * col("_mean")).over(stratum_window)
        means[f"mean{arm}"] = try_divide(
            weighted_sum, F.sum(arm_count).over(stratum_window)
        )
        sum_of_squares = (
            f"sum(_n * (_variance + pow(_mean - mean{arm}, 2))) {arm_filter}"
        )
        moments += [
            F.sum(arm_count).alias(f"n{arm}"),
            expr(
                f"if(min(_min) {arm_filter} = max(_max) {arm_filter}, 0, {sum_of_squares}) AS ss{arm}"
            ),
        ]
    return partials_df.withColumns(means).groupBy(*keys, *means).agg(*moments)


def student_t(
    df: DataFrame, keys: Sequence[str], measure: Measure, arms: Arms
) -> DataFrame:
    """Run a two-sided, pooled-variance Student's t-test on the mean difference (second arm minus first).

    `t` and `p_value` are null if either arm is empty or both have zero variance.
    """
    t_sql = """CASE WHEN ss1 + ss2 > 0
           THEN (mean2 - mean1) / sqrt((ss1 + ss2) / (n1 + n2 - 2) * (1 / n1 + 1 / n2)) END AS t"""
    tests_df = _arm_moments(df, keys, measure, arms).select(
        *keys, "n1", "n2", "mean1", "mean2", expr(t_sql)
    )
    p_value = tails.student_t_two_sided_p_value(col("t"), expr("n1 + n2 - 2"))
    return arms.name_columns(tests_df.withColumn("p_value", p_value), ("n", "mean"))


def standardized_difference(
    df: DataFrame, keys: Sequence[str], measure: Measure, arms: Arms
) -> DataFrame:
    """Compute the mean difference (second arm minus first) over the square root of the average variance.

    `std_difference` is null if either arm has fewer than two values or both have zero variance.
    """
    difference_sql = """CASE WHEN least(n1, n2) > 1 AND ss1 + ss2 > 0
        THEN (mean2 - mean1) / sqrt((ss1 / (n1 - 1) + ss2 / (n2 - 1)) / 2) END AS std_difference"""
    balance_df = _arm_moments(df, keys, measure, arms).select(
        *keys, "n1", "n2", "mean1", "mean2", expr(difference_sql)
    )
    return arms.name_columns(balance_df, ("n", "mean"))
