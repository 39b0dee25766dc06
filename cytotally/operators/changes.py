"""Operators for incremental updates: latest record per key, deduplication, new rows and table diffs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct, xxhash64

from cytotally.operators.counting import find_duplicate_keys
from cytotally.operators.joins import (
    bloom_filter_size,
    skew_join,
    prefilter_for_join,
    anti_join,
)
from cytotally.runtime import checkpoint_with_size


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key.

    Uses an aggregate rather than a window, so hot keys are reduced before the shuffle and the
    same code works as a stateful streaming aggregation.
    """
    payload_cols = [
        column for column in rows.columns if column not in (*keys, *order_by)
    ]
    latest = F.max(struct(*order_by, *payload_cols)).alias("_latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def without_repeats(rows: DataFrame) -> DataFrame:
    """Deduplicate a table that has few duplicate rows, using null-safe equality.

    Only row hashes are shuffled at first. Rows with a unique hash are never shuffled, and the
    rest are compared in full. The trade-off is that the input is scanned several times.
    """
    hashed = rows.withColumn("_fingerprint", xxhash64(*rows.columns))
    join_keys = ["_fingerprint"]
    duplicates = checkpoint_with_size(find_duplicate_keys(hashed, join_keys))
    if not duplicates.count:
        return rows
    candidates = skew_join(
        prefilter_for_join(
            hashed, duplicates, join_keys, bloom_filter_size(duplicates)
        ),
        duplicates.rows,
        join_keys,
        "left_semi",
    )
    return (
        anti_join(hashed, duplicates, join_keys)
        .select(rows.columns)
        .union(candidates.select(rows.columns).distinct())
    )


def _flag_row_presence(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows of both tables, flagged with `_in_old` and `_in_new`."""
    combined = old_df.withColumn("_new", lit(False)).unionByName(
        new_df.withColumn("_new", lit(True))
    )
    return combined.groupBy(old_df.columns).agg(
        expr("bool_or(NOT _new) AS _in_old"), expr("bool_or(_new) AS _in_new")
    )


def find_new_rows(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of `batch_df` that are not in `existing_df`, using null-safe equality.

    A plain set difference would shuffle all of `existing_df`, so it is first semi-joined to the batch's
    row hashes. That needs only a scan when the batch is small enough to broadcast.
    """
    columns = batch_df.columns
    fingerprint = xxhash64(*columns).alias("_fingerprint")
    candidates = existing_df.select(*columns, fingerprint).join(
        batch_df.select(fingerprint).distinct(), "_fingerprint", "left_semi"
    )
    return (
        _flag_row_presence(candidates.select(columns), batch_df)
        .filter("NOT _in_old")
        .select(columns)
    )


def diff_by_key(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the keys whose distinct rows differ between two tables, with `change`, `old_rows` and `new_rows`.

    `change` is ``added``, ``removed`` or ``changed``. Null is treated as a single key.
    """
    per_key = (
        _flag_row_presence(old_df, new_df)
        .groupBy(key)
        .agg(
            expr("count_if(_in_old) AS old_rows"),
            expr("count_if(_in_new) AS new_rows"),
            expr("bool_or(_in_old <> _in_new) AS _differs"),
        )
    )
    change_sql = "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END"
    return per_key.filter("_differs").select(
        key, expr(f"{change_sql} AS change"), "old_rows", "new_rows"
    )
