"""Operators for filtering, counting and replicating rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def filter_by_values(rows: DataFrame, **criteria) -> DataFrame:
    """Return the rows in which every given column equals its value exactly. Nulls never match."""
    for column, value in criteria.items():
        rows = rows.filter(rows[column] == value)
    return rows


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], more_than: int = 1
) -> DataFrame:
    """Return the distinct keys whose row count exceeds `more_than`."""
    return (
        rows.groupBy(*keys)
        .agg(expr("count(*) AS _rows"))
        .filter(f"_rows > {more_than}")
        .drop("_rows")
    )


def count_distinct_by(rows: DataFrame, entity_col: str, group_col: str) -> DataFrame:
    """Count the distinct entities per group, sorted by group with nulls first.

    Unlike SQL's ``count(DISTINCT ...)``, this counts null as one distinct entity.
    """
    return (
        rows.select(group_col, entity_col)
        .distinct()
        .groupBy(group_col)
        .count()
        .orderBy(group_col)
    )


def replicate_rows(rows: DataFrame, weight: str, chunk: int = 4096) -> DataFrame:
    """Replicate each row `weight` times, numbering the copies from 0 in `copy`.

    Copies are generated in chunks, so a very large weight never materialises a single huge array.
    """
    chunk_starts = rows.selectExpr(
        "*", f"explode(sequence(0L, {weight} - 1, {chunk})) AS _start"
    )
    copies_sql = (
        f"explode(sequence(_start, least(_start + {chunk}, {weight}) - 1)) AS copy"
    )
    return chunk_starts.selectExpr("*", copies_sql).drop("_start", weight)
