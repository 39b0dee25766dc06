"""Correct frequencies for day-to-day batch effects.

The laboratories measure control samples from one healthy donor alongside patient samples. The control
blood is constant, so any deviation from its baseline percentages is due to that day's staining or instrument.
Each result is scaled by the correction factor for its own day, or for the nearest day that has a control.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    date_from_unix_date,
    desc,
    expr,
    last,
    try_divide,
)

from cytotally.functions.dates import utc_epoch_day
from cytotally.operators import boxes
from cytotally.operators.changes import get_latest_per_key
from cytotally.operators.joins import skew_join
from cytotally.operators.measure import Measure
from cytotally.operators.ordered import cumulative_frame
from cytotally.plans.cohort import CELL_COMPOSITION
from cytotally.runtime import checkpoint_with_stats, scratch_scope
from cytotally.schemas import IS_RESULT, POPULATIONS, Dataset
from cytotally.sources.store import Store

CONTROL_DONOR = "sbj000"

DAILY_FACTORS = Dataset(
    "daily_factors",
    "sample_type string, measured_on date, control_on date, n_controls bigint, "
    + ", ".join(f"{population}_factor double" for population in POPULATIONS),
)
CORRECTED = Dataset(
    "corrected_frequencies",
    "sample string, population string, measured_on date, control_on date, "
    "percentage double, factor double, corrected double",
)

_BATCH_KEYS = ["sample_type", "measured_on"]


def get_usable_results(feed_df: DataFrame) -> DataFrame:
    """Return the percentages of each sample's latest result, with its UTC measurement date as `measured_on`.

    A usable result has a measurement time, a sample type, and five non-negative counts that are not all 0.
    """
    latest_df = get_latest_per_key(
        feed_df.filter("sample IS NOT NULL"), ["sample"], ["sent_at", "message_id"]
    )
    valid_df = latest_df.filter(f"{IS_RESULT} AND least({', '.join(POPULATIONS)}) >= 0")
    percentages_df = CELL_COMPOSITION.wide(
        CELL_COMPOSITION.complete(
            valid_df.dropna(subset=["measured_at", "sample_type"])
        )
    )
    measured_on = date_from_unix_date(utc_epoch_day("measured_at").cast("int")).alias(
        "measured_on"
    )
    return percentages_df.select(
        "sample", "subject", "sample_type", measured_on, *POPULATIONS
    )


def _aggregate_daily_controls(controls_df: DataFrame) -> DataFrame:
    """Build a `control` struct per sample type and day, holding the date, control count and factors."""
    # Duplicate each row with a null date so one aggregation yields both daily and overall medians.
    duplicated_df = controls_df.withColumn(
        "measured_on", expr("explode(array(measured_on, NULL))")
    )
    long_df = CELL_COMPOSITION.unpivot(duplicated_df, _BATCH_KEYS, "share")
    medians_df = boxes.compute_quartiles(
        long_df, [*_BATCH_KEYS, "population"], Measure("share")
    )
    population_window = Window.partitionBy("sample_type", "population")
    baseline_median = F.max(
        expr("if(measured_on IS NULL, nullif(median, 0), NULL)")
    ).over(population_window)
    factors_df = medians_df.withColumn(
        "factor", try_divide(baseline_median, "median")
    ).dropna(subset="measured_on")
    factors_sql = ", ".join(
        f"max(if(population = '{p}', factor, NULL)) AS {p}" for p in POPULATIONS
    )
    control_struct = expr(
        f"struct(measured_on AS day, max(n) AS n, {factors_sql}) AS control"
    )
    return factors_df.groupBy(_BATCH_KEYS).agg(control_struct)


def compute_daily_factors(
    results_df: DataFrame, donor: str = CONTROL_DONOR
) -> DataFrame:
    """Compute each population's correction factor per sample type and day, from `get_usable_results` output.

    `control_on` is the nearest day on which the donor has a result of that type; ties go to the earlier day.
    A factor is the donor's overall median percentage divided by the median of that day's `n_controls` results,
    or 1 if either is missing or 0. Window partitions stay small, with one row per calendar day.
    """
    controls_df = _aggregate_daily_controls(results_df.filter(col("subject") == donor))
    days_df = (
        results_df.select(_BATCH_KEYS).distinct().join(controls_df, _BATCH_KEYS, "left")
    )
    sample_type_window = Window.partitionBy("sample_type")
    adjacent_controls = {
        direction: last("control", ignorenulls=True).over(
            cumulative_frame(sample_type_window.orderBy(sort_order("measured_on")))
        )
        for direction, sort_order in {"earlier": asc, "later": desc}.items()
    }
    is_later_nearer = (
        "datediff(later.day, measured_on) < datediff(measured_on, earlier.day)"
    )
    nearest_control = expr(f"if(earlier IS NULL OR {is_later_nearer}, later, earlier)")
    return (
        days_df.withColumns(adjacent_controls)
        .withColumn("control", nearest_control)
        .selectExpr(
            *_BATCH_KEYS,
            "control.day AS control_on",
            "coalesce(control.n, 0) AS n_controls",
            *[
                f"coalesce(control.{population}, 1) AS {population}_factor"
                for population in POPULATIONS
            ],
        )
    )


def apply_correction_factors(results_df: DataFrame, factors_df: DataFrame) -> DataFrame:
    """Return one row per result and population, with `corrected` as percentage times factor, normalised to sum to 100."""
    scaled_total = expr(
        " + ".join(f"{population} * {population}_factor" for population in POPULATIONS)
    )
    return CELL_COMPOSITION.stack(
        skew_join(results_df, factors_df, _BATCH_KEYS).withColumn(
            "_total", scaled_total
        ),
        ["sample", "measured_on", "control_on"],
        percentage="{}",
        factor="{}_factor",
        corrected="{} * {}_factor * 100 / _total",
    )


def save_corrected_frequencies(
    store: Store, feed_df: DataFrame, donor: str = CONTROL_DONOR
) -> DataFrame:
    """Save the feed's `DAILY_FACTORS`, then save and return its corrected frequencies. Raw counts are unchanged."""
    with scratch_scope(store.spark):
        results_df = checkpoint_with_stats(get_usable_results(feed_df))
        factors_df = store.replace(
            DAILY_FACTORS, compute_daily_factors(results_df, donor)
        )
        return store.replace(
            CORRECTED, apply_correction_factors(results_df, factors_df)
        )
