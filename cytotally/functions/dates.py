"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

MICROS_PER_HOUR = 3_600_000_000


def utc_epoch_day(timestamp_col: str) -> Column:
    """Return a timestamp's UTC date as the number of days since 1970-01-01."""
    micros = f"unix_micros({timestamp_col})"
    micros_per_day = 24 * MICROS_PER_HOUR
    return expr(f"({micros} - pmod({micros}, {micros_per_day})) DIV {micros_per_day}")
