"""Specifications of the value columns and comparison groups used by statistical operators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when


@dataclass(frozen=True)
class Measure:
    """The column to analyse and an optional frequency weight column.

    Weights let callers pre-aggregate duplicate rows instead of fanning them out in a join.
    """

    value: str
    weight: str | None = None

    def of(self, df: DataFrame, *columns: str | Column) -> DataFrame:
        """Select `columns` plus the measure as `_value` and `_weight`, converting NaN to null."""
        return df.select(
            *columns,
            expr(f"nanvl(double(`{self.value}`), NULL) AS _value"),
            expr(
                f"bigint(`{self.weight}`) AS _weight"
                if self.weight
                else "1L AS _weight"
            ),
        )

    def present(self, df: DataFrame, *columns: str | Column) -> DataFrame:
        """Like `of`, but drop rows whose value is null or NaN."""
        return self.of(df, *columns).filter("_value IS NOT NULL")


@dataclass(frozen=True)
class Measures:
    """Several columns to analyse separately, as if unpivoted with their names in the `key` column.

    Nulls and NaNs are treated as missing. `weight` works as in `Measure` and applies to all values in a row.
    """

    values: tuple[str, ...]
    key: str
    weight: str | None = None

    def of(self, df: DataFrame, *columns: str | Column) -> DataFrame:
        """Select `columns`, the measures as `_value0`, `_value1` and so on, and `_weight`."""
        return df.select(
            *columns,
            *[
                expr(f"double(`{value_col}`) AS _value{i}")
                for i, value_col in enumerate(self.values)
            ],
            expr(
                f"bigint(`{self.weight}`) AS _weight"
                if self.weight
                else "1L AS _weight"
            ),
        )


@dataclass(frozen=True)
class Arms:
    """Two values of a column that define the groups to compare. Other rows belong to neither arm."""

    column: str
    first: str
    second: str

    def number(self) -> Column:
        """Return the `_arm` column: 1 for the first arm, 2 for the second, otherwise null."""
        label = col(self.column)
        return when(label == self.first, 1).when(label == self.second, 2).alias("_arm")

    def name_columns(
        self, df: DataFrame, prefixes: Sequence[str] = ("n",)
    ) -> DataFrame:
        """Rename per-arm columns using the arm labels, such as `n1` and `n2` to `n_no` and `n_yes`."""
        labels = {1: self.first, 2: self.second}
        return df.withColumnsRenamed(
            {
                f"{prefix}{arm}": f"{prefix}_{label}"
                for prefix in prefixes
                for arm, label in labels.items()
            }
        )
