"""One-to-one matching on a score, using a sort instead of comparing all candidate pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, lit, struct, to_json, xxhash64

from cytotally.operators.measure import Arms
from cytotally.operators.ordered import slice_by_range, with_running_aggregates


def match_pairs(
    units_df: DataFrame,
    id_col: str,
    exact_cols: Sequence[str],
    score_col: str,
    arms: Arms,
    caliper: float,
    seed: int = 0,
) -> DataFrame:
    """Return the units matched to a unit in the other arm, with a shared `pair` identifier.

    Units are bucketed by `exact_cols` and by score, in bins of width `caliper`. Within a bucket,
    each arm is randomly ordered and units with the same rank are paired. No unit is used twice,
    and matched scores differ by less than the caliper. Even a heavily skewed bucket is
    distributed across many tasks.
    """
    bucket_keys = [*exact_cols, "cell"]
    bucketed_df = units_df.select(
        "*",
        arms.number(),
        floor(col(score_col) / caliper).alias("cell"),
        xxhash64(id_col, lit(seed)).alias("_lot"),
    ).dropna(subset=["_arm", score_col])
    arm_indicators = {f"_place{arm}": expr(f"if(_arm = {arm}, 1, 0)") for arm in (1, 2)}
    ranked_df = with_running_aggregates(
        slice_by_range(bucketed_df, [*bucket_keys, "_lot"]),
        bucket_keys,
        ["_lot", id_col],
        "sum",
        arm_indicators,
    )
    return (
        ranked_df.withColumn("place", expr("if(_arm = 1, _place1, _place2)"))
        .filter("place <= least(_place1_total, _place2_total)")
        .select(*units_df.columns, to_json(struct(*bucket_keys, "place")).alias("pair"))
    )
