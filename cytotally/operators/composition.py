"""Totals and percentages for compositional count data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cytotally.functions.shares import percent_of_total, row_total


class Composition:
    """Operators on tables that have one count column for each of `parts`."""

    def __init__(self, parts: Sequence[str]):
        self.parts = list(parts)

    def with_total(self, df: DataFrame) -> DataFrame:
        """Add `total_count`, the sum of the row's non-null counts."""
        return df.withColumn("total_count", row_total(self.parts))

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows with a positive total, for which percentages are defined."""
        return self.with_total(df).filter("total_count > 0")

    def failing(self, df: DataFrame) -> DataFrame:
        return self.with_total(df).filter("total_count <= 0")

    def complete(self, df: DataFrame) -> DataFrame:
        """Return the rows with a positive total and no null counts."""
        return self.passing(
            df.filter(" AND ".join(f"`{p}` IS NOT NULL" for p in self.parts))
        )

    def pooled(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Sum the counts and totals of the complete rows for each key.

        The sums are doubles, which are exact up to 2^53 and cannot overflow on a hot key.
        """
        sums = [
            expr(f"sum(double(`{c}`)) AS `{c}`") for c in (*self.parts, "total_count")
        ]
        return self.complete(df).groupBy(*keys).agg(*sums)

    def wide(self, df: DataFrame) -> DataFrame:
        """Replace each count with its percentage of `total_count`."""
        return df.withColumns(
            {p: percent_of_total(p, "total_count") for p in self.parts}
        )

    def unpivot(
        self, df: DataFrame, id_cols: Sequence[str], value_col: str = "count"
    ) -> DataFrame:
        """Unpivot to one row per part, named in `population`. Rows with null values are kept."""
        return df.unpivot(list(id_cols), self.parts, "population", value_col)

    def long(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Return one row per part with `id_cols`, `total_count`, `population`, `count` and `percentage`."""
        counts = self.unpivot(df, [*id_cols, "total_count"])
        return counts.withColumn("percentage", percent_of_total("count", "total_count"))

    def stack(self, df: DataFrame, id_cols: Sequence[str], **columns: str) -> DataFrame:
        """Unpivot several values at once. Each is a SQL template with ``{}`` as the placeholder for the part."""
        structs = [
            f"struct('{part}' AS population, "
            + ", ".join(
                f"{sql.replace('{}', part)} AS {name}" for name, sql in columns.items()
            )
            + ")"
            for part in self.parts
        ]
        return df.select(*id_cols, expr(f"inline(array({', '.join(structs)}))"))
