"""Operators on time-ordered events per key, with no limit on the number of events per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lag, lead, stddev_samp, struct

from cytotally.operators.joins import union_all
from cytotally.operators.ordered import (
    SLICE_COLUMN,
    with_bounded_window_columns,
    slice_by_range,
    with_running_aggregates,
)


def as_of_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    event_order: Sequence[str],
    version_order: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Join each event to its key's latest version at or before the event time, as the struct `output_col`.

    `event_order` and `version_order` each name a time column and a numeric tie-breaker id. The struct is
    null if no version matches, or the event's key or time is null. Both sides are unioned in time order
    and the current version is forward-filled, so an event is never paired with multiple versions.
    """
    (event_time, event_id), (version_time, version_id) = event_order, version_order
    payload_cols = [
        column for column in versions_df.columns if column not in (key, *version_order)
    ]
    timeline_df = union_all(
        [
            events_df.selectExpr(
                "*", f"{event_time} AS _time", "true AS _event", f"{event_id} AS _id"
            ),
            versions_df.dropna(subset=[key, version_time]).selectExpr(
                key,
                f"{version_time} AS _time",
                "false AS _event",
                f"{version_id} AS _id",
                f"struct({', '.join([*version_order, *payload_cols])}) AS _version",
            ),
        ]
    )
    order_cols = ["_time", "_event", "_id"]
    sliced_df = slice_by_range(timeline_df, [key, *order_cols])
    filled_df = with_running_aggregates(
        sliced_df, [key], order_cols, "max", {output_col: col("_version")}
    )
    return filled_df.filter("_event").select(*events_df.columns, output_col)


def validity_periods(
    states_df: DataFrame, key: str, time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Merge consecutive equal states into periods from `valid_from` (inclusive) to `valid_to` (exclusive).

    `states_df` has one row per key and time. Comparison is null-safe, and each key's last period is open-ended.
    """
    sliced_df = slice_by_range(
        states_df.select(key, time_col, struct(*state_cols).alias("_state")),
        [key, time_col],
    )
    lagged_df = with_bounded_window_columns(
        sliced_df, [key], [time_col], 1, lambda w: {"_previous": lag("_state").over(w)}
    )
    changes_df = lagged_df.filter("NOT _state <=> _previous").drop("_previous")
    periods_df = with_bounded_window_columns(
        changes_df, [key], [time_col], 1, lambda w: {"valid_to": lead(time_col).over(w)}
    )
    return periods_df.select(
        key, col(time_col).alias("valid_from"), "valid_to", "_state.*"
    )


def trailing_moments(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str],
    window_size: int,
) -> DataFrame:
    """Compute rolling statistics over the preceding `window_size` rows, dropping rows without a full window.

    Adds ``<column>_mean`` and the sample standard deviation ``<column>_sd`` for each column.
    """

    def build_moment_exprs(window):
        trailing_window = window.rowsBetween(-window_size, -1)
        exprs = {"_predecessors": count("*").over(trailing_window)}
        for column in columns:
            exprs[f"{column}_mean"] = avg(column).over(trailing_window)
            exprs[f"{column}_sd"] = stddev_samp(column).over(trailing_window)
        return exprs

    moments_df = with_bounded_window_columns(
        slice_by_range(df, [*keys, *order_cols]),
        keys,
        order_cols,
        window_size,
        build_moment_exprs,
    )
    return moments_df.filter(f"_predecessors = {window_size}").drop(
        "_predecessors", SLICE_COLUMN
    )
