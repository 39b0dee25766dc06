"""Column profiling for inferring and validating table constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, length, levenshtein, lit
from pyspark.sql.types import IntegralType

from cytotally.functions.text import normalize_text
from cytotally.operators.joins import reindex_summary, skew_join


def _unpivot_cells(df: DataFrame, columns: Sequence[str], *id_cols: str) -> DataFrame:
    """Unpivot to one row per cell, with the column index in `_at` and the value in `_number` or `_text`."""
    stack_args = []
    for i, column in enumerate(columns):
        is_integral = isinstance(df.schema[column].dataType, IntegralType)
        number_sql, text_sql = (
            (f"`{column}`", "NULL") if is_integral else ("NULL", f"`{column}`")
        )
        stack_args.append(f"{i}, bigint({number_sql}), string({text_sql})")
    stack_sql = (
        f"stack({len(columns)}, {', '.join(stack_args)}) AS (_at, _number, _text)"
    )
    return df.select(*id_cols, expr(stack_sql))


def _reindex_by_column(summary_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the index `_at` with `column_name`, adding a row of zero counts for each missing column."""
    named_df = summary_df.withColumn(
        "column_name", get(lit(list(columns)), "_at")
    ).drop("_at")
    return reindex_summary(named_df, "column_name", columns).fillna(0)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count, exact distinct count, min, max and most frequent value.

    Integer columns are ordered numerically and all others as strings. Ties for the most frequent
    value resolve to the smallest. All columns are profiled in a single scan.
    """
    counts_df = (
        _unpivot_cells(df, df.columns).groupBy("_at", "_number", "_text").count()
    )
    is_not_null = "coalesce(string(_number), _text) IS NOT NULL"
    summary_df = counts_df.groupBy("_at").agg(
        expr("sum(count) AS n_rows"),
        expr(f"sum(if({is_not_null}, 0, count)) AS n_null"),
        expr(f"count_if({is_not_null}) AS n_distinct"),
        expr("coalesce(string(min(_number)), min(_text)) AS min_value"),
        expr("coalesce(string(max(_number)), max(_text)) AS max_value"),
        expr(
            f"min(if({is_not_null}, struct(-count AS rarity, _number, _text), NULL)) AS _top"
        ),
    )
    top_exprs = (
        "coalesce(string(_top._number), _top._text) AS top_value",
        "-_top.rarity AS top_count",
    )
    return _reindex_by_column(
        summary_df.selectExpr("*", *top_exprs).drop("_top"), df.columns
    )


def profile_functional_dependencies(df: DataFrame, key: str) -> DataFrame:
    """Count each non-key column's distinct values per non-null `key`, treating null as a value.

    Returns `n_keys`, `n_pairs` (distinct key-value pairs), `varying_keys` and `max_values`.
    A column is functionally dependent on the key if and only if `n_pairs` equals `n_keys`.
    """
    columns = [column for column in df.columns if column != key]
    pairs_df = _unpivot_cells(df.dropna(subset=key), columns, key).distinct()
    summary_df = (
        pairs_df.groupBy("_at", key)
        .count()
        .groupBy("_at")
        .agg(
            expr("count(*) AS n_keys"),
            expr("sum(count) AS n_pairs"),
            expr("count_if(count > 1) AS varying_keys"),
            expr("max(count) AS max_values"),
        )
    )
    return _reindex_by_column(summary_df, columns)


def fuzzy_match_names(
    values_df: DataFrame,
    names_df: DataFrame,
    keys: Sequence[str],
    max_distance: int = 2,
) -> DataFrame:
    """For each distinct row of `values_df`, suggest the `name` closest to its `value` with the same `keys`.

    `distance` is the Levenshtein distance between the normalized strings, and ties resolve to the
    name that sorts first. `suggestion` and `distance` are null if no name is within `max_distance`.
    Only names whose length differs by at most `max_distance` are compared.
    """
    normalized_df = values_df.withColumn("_text", normalize_text("value")).withColumn(
        "_length", length("_text")
    )
    lengths_sql = (
        f"sequence(length(_name) - {max_distance}, length(_name) + {max_distance})"
    )
    candidates_df = names_df.select(
        *keys, "name", normalize_text("name").alias("_name")
    ).selectExpr("*", f"explode({lengths_sql}) AS _length")
    distances_df = skew_join(
        normalized_df, candidates_df, [*keys, "_length"], "left"
    ).withColumn("distance", levenshtein("_text", "_name", max_distance))
    best_match = expr("min(if(distance >= 0, struct(distance, name), NULL)) AS _best")
    return (
        distances_df.groupBy(values_df.columns)
        .agg(best_match)
        .select(
            *values_df.columns,
            expr("_best.name AS suggestion"),
            expr("bigint(_best.distance) AS distance"),
        )
    )
