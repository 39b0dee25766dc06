"""Compare subjects with their own baseline, their own recent results, and the healthy controls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, expr

from cytotally.operators import fdr, ranks
from cytotally.operators.counting import find_duplicate_keys
from cytotally.operators.joins import skew_join
from cytotally.operators.measure import Measure
from cytotally.operators.temporal import trailing_moments
from cytotally.plans.cohort import (
    CELL_COMPOSITION,
    CONTROL_CONDITION,
    RESPONSE_ARMS,
    STRATUM_KEYS,
    Cohort,
    visit_profiles,
    join_subject_attributes,
)
from cytotally.runtime import checkpoint, checkpoint_with_stats
from cytotally.schemas import BASELINE_DAY, DAY, IS_RESULT, POPULATIONS

SERIES_KEYS = ("subject", "sample_type")
_CHANGE_MEASURE = Measure("change", "weight")


def _follow_ups_with_baseline(
    samples: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Return each pooled post-baseline visit with the ``<population>_baseline`` columns of its series."""
    visits = visit_profiles(
        samples.filter(f"{DAY} >= {BASELINE_DAY}"), [*series_keys, DAY]
    )
    # Pooling leaves one row per day however many samples a subject has, so window partitions stay small.
    series_window = Window.partitionBy(*series_keys)
    baseline_columns = {
        f"{p}_baseline": expr(f"max(if({DAY} = {BASELINE_DAY}, {p}, NULL))").over(
            series_window
        )
        for p in POPULATIONS
    }
    return visits.withColumns(baseline_columns).filter(f"{DAY} > {BASELINE_DAY}")


def change_from_baseline(samples: DataFrame) -> DataFrame:
    """Compare each follow-up visit's percentages with the baseline for the same subject and sample type."""
    return CELL_COMPOSITION.stack(
        _follow_ups_with_baseline(samples, SERIES_KEYS),
        [*SERIES_KEYS, DAY],
        percentage="{}",
        baseline="{}_baseline",
        change="{} - {}_baseline",
        fold_change="try_divide({}, {}_baseline)",
    )


def _arm_changes(samples: DataFrame, subjects: DataFrame, cohort: Cohort) -> DataFrame:
    """Return each assessed patient's change from baseline, one row per population and follow-up day."""
    series_keys = ["subject", "response", "weight"]
    labelled_samples = join_subject_attributes(
        cohort.samples(samples), cohort.assessed(subjects), ["response"]
    )
    changes = CELL_COMPOSITION.stack(
        _follow_ups_with_baseline(labelled_samples, series_keys),
        [*series_keys, DAY],
        change="{} - {}_baseline",
    )
    return changes.dropna(subset="change")


def compare_changes(
    samples: DataFrame, subjects: DataFrame, cohort: Cohort = Cohort()
) -> DataFrame:
    """Test whether the change in frequency from baseline differs between responders and non-responders."""
    test_results = ranks.mann_whitney(
        _arm_changes(samples, subjects, cohort),
        STRATUM_KEYS,
        _CHANGE_MEASURE,
        RESPONSE_ARMS,
    )
    return fdr.benjamini_hochberg(test_results.drop("u", "method"))


def compare_to_baseline(
    samples: DataFrame, subjects: DataFrame, cohort: Cohort = Cohort()
) -> DataFrame:
    """Run a signed-rank test within each arm for a change in frequency from the subjects' own baseline."""
    return ranks.signed_rank(
        _arm_changes(samples, subjects, cohort),
        [*STRATUM_KEYS, "response"],
        _CHANGE_MEASURE,
    )


def healthy_percentiles(
    samples: DataFrame, subjects: DataFrame, control_condition: str = CONTROL_CONDITION
) -> DataFrame:
    """Compute the percentile rank of each patient's baseline percentages among the controls, per sample type."""
    control_flags = subjects.groupBy("subject").agg(
        bool_or(col("condition").eqNullSafe(control_condition))
        .cast("int")
        .alias("_control")
    )
    profiles = visit_profiles(samples.filter(f"{DAY} = {BASELINE_DAY}"), SERIES_KEYS)
    profiles = checkpoint(skew_join(profiles, control_flags, ["subject"]))
    points = CELL_COMPOSITION.unpivot(
        profiles, [*SERIES_KEYS, "_control"], "percentage"
    )
    # Patients have weight 0, so they are ranked against the controls but not against each other.
    ranked_points = ranks.with_ranks(
        points, ["sample_type", "population"], Measure("percentage", "_control")
    )
    return ranked_points.filter("_control = 0").selectExpr(
        *SERIES_KEYS,
        "population",
        "percentage",
        "n AS n_controls",
        "try_divide(100 * (centred_rank + n / 2), n) AS percentile",
    )


def detect_measurement_drift(
    feed: DataFrame, window_size: int = 20, sd_threshold: float = 3.0
) -> DataFrame:
    """Build a control chart comparing each result with the previous `window_size` results in its series.

    A result is `out_of_control` if it is more than `sd_threshold` standard deviations from the trailing mean.
    """
    order_columns = ["measured_at", "message_id"]
    results = CELL_COMPOSITION.complete(
        feed.filter(IS_RESULT).dropna(subset=[*SERIES_KEYS, "measured_at"])
    )
    # Few series are long enough to produce output, so filter to those before sorting.
    long_series = checkpoint_with_stats(
        find_duplicate_keys(results, SERIES_KEYS, more_than=window_size)
    )
    profiles = CELL_COMPOSITION.wide(
        skew_join(results, long_series, SERIES_KEYS, "left_semi")
    )
    messages = profiles.select(*SERIES_KEYS, *order_columns, *POPULATIONS).distinct()
    control_chart = CELL_COMPOSITION.stack(
        trailing_moments(
            messages, SERIES_KEYS, order_columns, POPULATIONS, window_size
        ),
        ["message_id", *SERIES_KEYS],
        percentage="{}",
        trailing_mean="{}_mean",
        trailing_sd="{}_sd",
    )
    out_of_control_sql = f"trailing_sd > 0 AND abs(percentage - trailing_mean) > {sd_threshold}D * trailing_sd"
    output_columns = [
        "message_id",
        "population",
        *SERIES_KEYS,
        "percentage",
        "trailing_mean",
        "trailing_sd",
    ]
    return control_chart.selectExpr(
        *output_columns, f"{out_of_control_sql} AS out_of_control"
    )
