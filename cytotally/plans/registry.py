"""Subject attribute history and point-in-time lookups, derived from registry amendments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cytotally.operators.changes import get_latest_per_key
from cytotally.operators.temporal import as_of_join, validity_periods
from cytotally.schemas import (
    ATTRIBUTE_FIELDS,
    IS_RESULT,
    IS_WITHDRAWAL,
    SUBJECTS,
    Dataset,
)

SUBJECT_HISTORY = Dataset(
    "subject_history",
    f"subject string, valid_from timestamp, valid_to timestamp, project string, {ATTRIBUTE_FIELDS}",
)


def build_subject_history(amendments: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each subject's attributes. A withdrawal leaves a gap.

    If several amendments share a timestamp, the one with the highest id is used.
    """
    attributes = SUBJECTS.columns[1:]
    states = get_latest_per_key(
        amendments, ["subject", "amended_at"], ["amendment_id"]
    ).selectExpr(
        "subject",
        "amended_at",
        f"{IS_WITHDRAWAL} AS withdrawn",
        *[f"if({IS_WITHDRAWAL}, NULL, {column}) AS {column}" for column in attributes],
    )
    periods = validity_periods(
        states, "subject", "amended_at", ["withdrawn", *attributes]
    )
    return periods.filter("NOT withdrawn").select(SUBJECT_HISTORY.columns)


def response_as_of_measurement(feed: DataFrame, amendments: DataFrame) -> DataFrame:
    """Join each result message to the subject's treatment and response as of the measurement time.

    `state` is ``recorded``, ``withdrawn``, or ``none`` if no amendment was in effect yet.
    """
    results = (
        feed.filter(IS_RESULT)
        .select("message_id", "sample", "subject", "measured_at")
        .distinct()
    )
    order_cols = ["amended_at", "amendment_id"]
    versions = amendments.select(
        "subject", *order_cols, "amendment_kind", "treatment", "response"
    ).distinct()
    joined = as_of_join(
        results,
        versions,
        "subject",
        ["measured_at", "message_id"],
        order_cols,
        "_in_force",
    )
    return joined.select("message_id", "sample", "subject", "_in_force.*").selectExpr(
        "message_id",
        "sample",
        "subject",
        f"""CASE WHEN amendment_id IS NULL THEN 'none' WHEN {IS_WITHDRAWAL} THEN 'withdrawn'
                 ELSE 'recorded' END AS state""",
        "amendment_id",
        *[
            f"if({IS_WITHDRAWAL}, NULL, {column}) AS {column}"
            for column in ("treatment", "response")
        ],
    )
