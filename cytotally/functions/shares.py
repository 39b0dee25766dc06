"""Row totals and percentages of a total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def row_total(columns: Sequence[str]) -> Column:
    """Return the row-wise sum of the columns, treating nulls as 0."""
    return expr(" + ".join(f"coalesce(`{column}`, 0)" for column in columns))


def percent_of_total(count_col: str, total_col: str) -> Column:
    """Return ``count_col * 100 / total_col`` as a double, or null if the total is 0.

    Multiplying first makes equal ratios bitwise identical, so rank tests treat them as ties.
    """
    return expr(f"try_divide(double(`{count_col}`) * 100, `{total_col}`)")
