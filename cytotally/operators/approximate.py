"""Approximate summaries that use map-side aggregation, so they cost little more than a scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, inline, least, lit

from cytotally.operators.boxes import QUARTILES
from cytotally.operators.joins import skew_join
from cytotally.operators.measure import Arms, Measure
from cytotally.operators.ordered import cumulative_frame, unbounded_frame
from cytotally.operators.ranks import rank_effect
from cytotally.runtime import checkpoint_with_stats


def magnitude_bin(value: str, resolution: int) -> Column:
    """Assign a number to a logarithmic bin whose boundaries do not depend on the data.

    Each bin has a relative width of 1/`resolution`, regardless of scale or sign. Adding 750 makes
    the logarithm of every non-zero double positive, so the bins preserve the order of the values.
    """
    return expr(
        f"if({value} = 0, 0, "
        f"bigint(sign({value})) * floor(least(ln(abs({value})) + 750, 1500) * {resolution}))"
    )


def five_number_summaries(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    weight: str,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return exact `n`, minimum and maximum, and approximate quartiles per group and non-empty `column`.

    A quartile's rank is off by at most `rank_error` times n. Spark's quantile sketch does not support
    weights, so one sketch is built per distinct `weight`. Each is sampled at evenly spaced ranks, and
    the points are weighted and merged. Sampling uses half of the error budget and the sketch an eighth.
    """
    grid_size = round(1 / rank_error)
    midpoints = ",".join(f"{(i + 0.5) / grid_size:.9g}" for i in range(grid_size))
    quantiles_sql = f"cast(split('{midpoints}', ',') AS array<double>)"
    sketches_sql = ", ".join(
        f"struct('{c}' AS column, count(`{c}`) AS _rows, min(`{c}`) AS _min, max(`{c}`) AS _max, "
        f"percentile_approx(`{c}`, {quantiles_sql}, {8 * grid_size}) AS _grid)"
        for c in columns
    )
    sketches = df.groupBy(*keys, weight).agg(
        expr(f"array({sketches_sql}) AS _sketches")
    )
    sketches = sketches.select(*keys, weight, inline("_sketches")).filter("_rows > 0")
    # If there are fewer rows than grid points, each row is sampled exactly once.
    sample_sql = f"transform(sequence(0, _points - 1), at -> _grid[int((at + 0.5D) * {grid_size} / _points)])"
    points = sketches.withColumn("_points", least("_rows", lit(grid_size))).selectExpr(
        "*", f"_rows * {weight} AS _n", f"posexplode({sample_sql}) AS (_at, _value)"
    )
    window = Window.partitionBy(*keys, "column").orderBy("_value")
    weight_sum = expr("sum(_n / _points)")
    cdf = points.withColumn(
        "_share",
        weight_sum.over(cumulative_frame(window))
        / weight_sum.over(unbounded_frame(window)),
    )
    return cdf.groupBy(*keys, "column").agg(
        expr("sum(_n) FILTER (WHERE _at = 0) AS n"),
        expr("min(_min) AS min_value"),
        *[
            expr(f"min(_value) FILTER (WHERE _share >= {quantile}) AS {name}")
            for name, quantile in QUARTILES.items()
        ],
        expr("max(_max) AS max_value"),
    )


def distinct_counts_by_source(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Mapping[str, str],
    weight: str,
    together: str,
    precision: int = 14,
) -> DataFrame:
    """Return exact `n_rows` and approximate distinct id counts per group, by `source` and overall.

    The overall rows use `together` as their `source` label. `id_cols` maps output names to id columns.
    The per-source HyperLogLog sketches are merged, so the input is scanned once. The standard error
    is about ``2 ** (-precision / 2)``.
    """
    # Ids are hashed first, because the sketch would skip the empty string.
    sketch_sql = (
        f"hll_sketch_agg(if({{0}} IS NULL, NULL, xxhash64({{0}})), {precision})".format
    )
    sketches = df.groupBy("source", *keys).agg(
        F.sum(weight).alias("n_rows"),
        *[expr(f"{sketch_sql(column)} AS {name}") for name, column in id_cols.items()],
    )
    exploded = sketches.withColumn("source", explode(array("source", lit(together))))
    return exploded.groupBy("source", *keys).agg(
        expr("sum(n_rows) AS n_rows"),
        *[
            expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
            for name in id_cols
        ],
    )


def approximate_rank_effect(
    df: DataFrame,
    keys: Sequence[str],
    measure: Measure,
    arms: Arms,
    tolerance: float = 0.01,
) -> DataFrame:
    """Approximate `rank_effect` to within a guaranteed `tolerance` for strata that have both arms.

    A histogram orders all pairs except those in the same bin. Treating these as ties gives an error of
    at most half their proportion, which the histogram also provides. Only strata whose error bound is
    too large (small or heavily tied ones) fall back to exact ranking in a second scan.
    """
    histogram = (
        measure.present(df, *keys, arms.number())
        .groupBy(*keys, magnitude_bin("_value", 256).alias("_bin"))
        .agg(*[expr(f"sum(if(_arm = {arm}, _weight, 0)) AS _n{arm}") for arm in (1, 2)])
        .withColumn(
            "_through", F.sum("_n2").over(Window.partitionBy(*keys).orderBy("_bin"))
        )
    )
    n_pairs_sql = "double(sum(_n1)) * sum(_n2)"
    strata = histogram.groupBy(*keys).agg(
        expr("sum(_n1) AS n1"),
        expr("sum(_n2) AS n2"),
        expr(f"try_divide(sum(_n1 * (_through - _n2 / 2)), {n_pairs_sql}) AS effect"),
        expr(
            f"try_divide(sum(_n1 * (_n2 / 2)), {n_pairs_sql}) < {tolerance} AS _close"
        ),
    )
    strata = checkpoint_with_stats(strata.filter("effect IS NOT NULL"))
    approx_df = arms.name_columns(strata.filter("_close").drop("_close"))
    fallback_keys = strata.filter("NOT _close").select(*keys)
    if fallback_keys.isEmpty():
        return approx_df
    exact_df = rank_effect(
        skew_join(df, fallback_keys, keys, "left_semi", null_safe=True),
        keys,
        measure,
        arms,
    )
    return approx_df.unionByName(exact_df.drop("u"))
