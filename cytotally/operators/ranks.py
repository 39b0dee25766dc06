"""Exact ranks and rank-based statistical tests, computed for all strata at once.

Values are ranked within range-partitioned slices, so no task processes a whole stratum. Frequent
values are pre-aggregated to avoid skew: a value that makes up a third of a stratum becomes one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
)

from cytotally.functions import tails
from cytotally.operators.joins import skew_join
from cytotally.operators.levels import slice_statistics
from cytotally.operators.measure import Arms, Measure, Measures
from cytotally.operators.ordered import (
    VALUE_COUNT_MEASURE,
    SLICE_COLUMN,
    preceding_frame,
    with_running_aggregates,
    value_counts,
)
from cytotally.runtime import checkpoint

# Use the exact Mann-Whitney test if an arm has at most this many values and there are no ties.
EXACT_ARM_LIMIT = 8

# Mean and tie-corrected variance of U under the null hypothesis.
_U_MEAN_SQL = "(double(n1) * n2 / 2)"
_U_VARIANCE_SQL = (
    "(double(n1) * n2 / 12 * (n1 + n2 + 1 - ties / (n1 + n2) / (n1 + n2 - 1)))"
)


def _ranked_counts(
    df: DataFrame, keys: Sequence[str], measure: Measure, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `value_counts` of non-null values, with `n` and `centred_rank` added."""
    counts_df = value_counts(df, keys, measure, by).filter("_value IS NOT NULL")
    cumulative_weight = col("_through")
    tie_weight = col("_weight")
    total_weight = col("_through_total")
    if by:
        tie_window = Window.partitionBy(SLICE_COLUMN, *keys, "_value")
        cumulative_weight = F.max(cumulative_weight).over(tie_window)
        tie_weight = F.sum(tie_weight).over(tie_window)
    return with_running_aggregates(
        counts_df, keys, ["_value"], "sum", {"_through": col("_weight")}
    ).select(
        *keys,
        *by,
        "_value",
        "_weight",
        total_weight.alias("n"),
        (cumulative_weight - (tie_weight + total_weight) / 2).alias("centred_rank"),
    )


def with_ranks(df: DataFrame, keys: Sequence[str], measure: Measure) -> DataFrame:
    """Add `n` (the group's total weight) and `centred_rank` (the row's average rank minus the mean rank).

    Zero-weight rows are ranked without affecting other ranks. Rows with a null value are
    dropped. The input is read twice, so checkpoint it if it is expensive to compute.
    """
    value_ranks_df = _ranked_counts(df, keys, measure).drop("_weight")
    ranked_df = skew_join(
        measure.present(df, "*"), value_ranks_df, [*keys, "_value"], null_safe=True
    )
    return ranked_df.drop("_value", "_weight")


def _merge_runs(
    runs_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    u: str = "u",
    ties: str = "ties",
    levels: str = "levels",
) -> DataFrame:
    """Merge consecutive runs of values per key, given SQL expressions for the per-run statistics.

    Each run contributes its own U, plus its first-arm count times the second-arm count of all preceding runs.
    """
    preceding_n2 = F.sum("n2").over(
        preceding_frame(Window.partitionBy(*keys).orderBy(order_col))
    )
    return (
        runs_df.withColumn("_below", preceding_n2)
        .groupBy(*keys)
        .agg(
            expr("sum(n1) AS n1"),
            expr("sum(n2) AS n2"),
            expr(f"sum({u} + double(n1) * coalesce(_below, 0)) AS u"),
            expr(f"sum({ties}) AS ties"),
            expr(f"sum({levels}) AS levels"),
        )
    )


def _slice_statistics_per_measure(
    df: DataFrame, keys: Sequence[str], measures: Measures, arms: Arms
) -> DataFrame:
    """Compute `slice_statistics` per measure, ignoring rows in neither arm. `keys` must include `measures.key`."""
    row_keys = [key for key in keys if key != measures.key]
    size_exprs = [
        f"coalesce(if(_arm = {arm}, _weight, 0), 0) AS _n{arm}" for arm in (1, 2)
    ]
    arms_df = (
        measures.of(df, *row_keys, arms.number())
        .filter("_arm IS NOT NULL")
        .selectExpr("*", *size_exprs)
    )
    slices_df = slice_statistics(
        arms_df, row_keys, [f"_value{i}" for i in range(len(measures.values))]
    )
    return slices_df.withColumn(
        measures.key, lit(list(measures.values))[col("_column")]
    )


def _u_statistics(
    df: DataFrame, keys: Sequence[str], measure: Measure | Measures, arms: Arms
) -> DataFrame:
    """Compute `n1`, `n2`, `u`, the tie term `ties` and the distinct value count `levels` per stratum.

    Aggregates by slice and then by stratum, without joining back to the input rows.
    """
    # Map rows with no arm or no value to a zero-weight null level so their stratum stays in the output.
    weight_exprs = {
        arm: f"if(_arm = {arm} AND _value IS NOT NULL, _weight, 0)" for arm in (1, 2)
    }
    value_expr = expr("if(_arm IS NULL, NULL, _value) AS _value")
    if isinstance(measure, Measures):
        slices_df = _slice_statistics_per_measure(df, keys, measure, arms)
    elif measure == VALUE_COUNT_MEASURE:
        size_exprs = [
            expr(f"sum({weight}) AS n{arm}") for arm, weight in weight_exprs.items()
        ]
        arms_df = df.select("*", arms.number()).select(
            SLICE_COLUMN, *keys, value_expr, "_arm", "_weight"
        )
        slices_df = _merge_runs(
            arms_df.repartition(SLICE_COLUMN, *keys)
            .groupBy(SLICE_COLUMN, *keys, "_value")
            .agg(*size_exprs),
            [SLICE_COLUMN, *keys],
            "_value",
            u="double(n1) * n2 / 2",
            ties="double(n1 + n2) * (n1 + n2 - 1) * (n1 + n2 + 1)",
            levels="if(_value IS NULL, 0, 1)",
        )
    else:
        size_exprs = [
            expr(f"coalesce({weight}, 0) AS _n{arm}")
            for arm, weight in weight_exprs.items()
        ]
        slices_df = slice_statistics(
            measure.of(df, *keys, arms.number()).select(*keys, value_expr, *size_exprs),
            keys,
        )
    return _merge_runs(slices_df, keys, SLICE_COLUMN).withColumn(
        "u", expr("if(n1 > 0 AND n2 > 0, u, NULL)")
    )


def rank_effect(
    df: DataFrame, keys: Sequence[str], measure: Measure, arms: Arms
) -> DataFrame:
    """Compute the arm sizes, U and `effect` (U as a fraction of all pairs) per stratum.

    U counts the pairs in which the first arm's value is greater, plus half of the tied pairs.
    A stratum with an empty arm is returned with null `u` and `effect`.
    """
    effect = expr("try_divide(u, double(n1) * n2) AS effect")
    stats_df = _u_statistics(df, keys, measure, arms)
    return arms.name_columns(stats_df.select(*keys, "n1", "n2", "u", effect))


def effect_estimates(
    df: DataFrame, keys: Sequence[str], measure: Measure | Measures, arms: Arms
) -> DataFrame:
    """Compute the arm sizes, effect `estimate` and tie-corrected `variance` per stratum with both arms."""
    stats_df = _u_statistics(df, keys, measure, arms).filter("u IS NOT NULL")
    estimate = expr("u / (double(n1) * n2) AS estimate")
    variance = expr(
        f"if(levels = 1, 0, {_U_VARIANCE_SQL} / pow(double(n1) * n2, 2)) AS variance"
    )
    return arms.name_columns(stats_df.select(*keys, "n1", "n2", estimate, variance))


def mann_whitney(
    df: DataFrame,
    keys: Sequence[str],
    measure: Measure | Measures,
    arms: Arms,
    allow_exact: bool = True,
) -> DataFrame:
    """Run a two-sided Mann-Whitney test per stratum, returning arm sizes, `u`, `method` and `p_value`.

    `method` is ``exact`` for a small arm without ties, otherwise ``normal``, with tie and continuity
    corrections. `p_value` is 1 if all values are tied, and null if an arm is empty.
    """
    exact_condition = (
        f"{allow_exact} AND least(n1, n2) <= {EXACT_ARM_LIMIT} AND ties = 0"
    )
    tests_df = _u_statistics(df, keys, measure, arms).selectExpr(
        "*",
        f"CASE WHEN u IS NULL THEN NULL WHEN {exact_condition} THEN 'exact' ELSE 'normal' END AS method",
        f"""CASE WHEN u IS NULL THEN NULL WHEN levels = 1 THEN 0
                 ELSE greatest(abs(u - {_U_MEAN_SQL}) - 0.5, 0) / sqrt({_U_VARIANCE_SQL}) END AS z""",
    )
    p_value = tails.normal_two_sided_p_value(col("z"))
    if allow_exact:
        exact_u = expr("if(method = 'exact', u, NULL)")
        exact_p = tails.exact_rank_sum_p_value_column(col("n1"), col("n2"), exact_u)
        p_value = coalesce(exact_p, p_value)
    return arms.name_columns(
        tests_df.select(*keys, "n1", "n2", "u", "method", p_value.alias("p_value"))
    )


def van_elteren(
    df: DataFrame, keys: Sequence[str], block_col: str, measure: Measure, arms: Arms
) -> DataFrame:
    """Run a van Elteren test per stratum, comparing the arms within each block and combining the results.

    Blocks with an empty arm or a constant value are uninformative and excluded from `n_blocks`.
    """
    block_stats_df = _u_statistics(df, [*keys, block_col], measure, arms).filter(
        "u IS NOT NULL AND levels > 1"
    )
    z = f"sum((u - {_U_MEAN_SQL}) / (n1 + n2 + 1)) / sqrt(sum({_U_VARIANCE_SQL} / pow(n1 + n2 + 1, 2)))"
    tests_df = block_stats_df.groupBy(*keys).agg(
        expr("count(*) AS n_blocks"), expr(f"{z} AS z")
    )
    return tests_df.withColumn("p_value", tails.normal_two_sided_p_value(col("z")))


def signed_rank(df: DataFrame, keys: Sequence[str], measure: Measure) -> DataFrame:
    """Run a two-sided Wilcoxon signed-rank test on differences, returning `n`, `w_plus` and `p_value`.

    Zeros are dropped. The p-value uses the normal approximation, with tie correction but no continuity
    correction. The rank sum is derived from U, comparing magnitudes of positive and negative differences.
    """
    magnitudes_df = (
        measure.of(df, *keys)
        .filter("_value <> 0")
        .selectExpr(
            "*", "abs(_value) AS _size", "if(_value > 0, 'up', 'down') AS _sign"
        )
    )
    stats_df = _u_statistics(
        magnitudes_df, keys, Measure("_size", "_weight"), Arms("_sign", "up", "down")
    ).selectExpr(
        "*", "n1 + n2 AS n", "coalesce(u, 0) + double(n1) * (n1 + 1) / 2 AS w_plus"
    )
    z = expr(
        "(w_plus - double(n) * (n + 1) / 4) / sqrt(double(n) * (n + 1) * (2 * n + 1) / 24 - ties / 48)"
    )
    return stats_df.select(
        *keys, "n", "w_plus", tails.normal_two_sided_p_value(z).alias("p_value")
    )


def kruskal_wallis(
    df: DataFrame, keys: Sequence[str], group_col: str, measure: Measure
) -> DataFrame:
    """Run a Kruskal-Wallis test across `group_col`, returning `n`, `n_groups`, `h` and `p_value`.

    H is the between-group fraction of the rank variance times n - 1, which already includes
    the tie correction. It is null if there are fewer than two groups or all values are tied.
    """
    group_stats_df = (
        _ranked_counts(df, keys, measure, [group_col])
        .groupBy(*keys, group_col)
        .agg(
            expr("sum(_weight) AS n"),
            expr("pow(sum(_weight * centred_rank), 2) / sum(_weight) AS _between"),
            expr("sum(_weight * centred_rank * centred_rank) AS _all"),
        )
    )
    tests_df = group_stats_df.groupBy(*keys).agg(
        expr("sum(n) AS n"),
        expr("count(*) AS n_groups"),
        expr(
            "if(count(*) > 1, (sum(n) - 1) * try_divide(sum(_between), sum(_all)), NULL) AS h"
        ),
    )
    return tests_df.withColumn(
        "p_value", tails.chi_square_p_value(col("h"), expr("n_groups - 1"))
    )


def spearman(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], weight_col: str
) -> DataFrame:
    """Compute Spearman's `rho` per group for each pair of `columns` (`column_a`, `column_b`).

    Rows with a null in any of `columns` are dropped and not counted in `n`. `rho` is null if
    either column is constant.
    """
    indexed_df = checkpoint(
        df.dropna(subset=list(columns)).select(
            *keys,
            *columns,
            col(weight_col).alias("_count"),
            monotonically_increasing_id().alias("_row"),
        )
    )
    long_df = indexed_df.unpivot(
        [*keys, "_row", "_count"], list(columns), "_column", "_cell"
    )
    ranks_df = (
        with_ranks(long_df, [*keys, "_column"], Measure("_cell", "_count"))
        .groupBy("_row", *keys, "_count")
        .agg(
            *[
                expr(f"max(if(_column = '{c}', centred_rank, NULL)) AS `{c}`")
                for c in columns
            ]
        )
    )
    sum_product_sql = "sum(_count * `{}` * `{}`)".format
    pairs_sql = ", ".join(
        f"struct('{a}' AS column_a, '{b}' AS column_b, sum(_count) AS n, "
        f"try_divide({sum_product_sql(a, b)}, sqrt({sum_product_sql(a, a)} * {sum_product_sql(b, b)})) AS rho)"
        for a, b in combinations(columns, 2)
    )
    return (
        ranks_df.groupBy(*keys)
        .agg(expr(f"array({pairs_sql}) AS _pairs"))
        .select(*keys, inline("_pairs"))
    )
