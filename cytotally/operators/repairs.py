"""Repair the string columns of a table and produce an audit log of every change."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, create_map, expr, lit, try_element_at

from cytotally.functions.text import normalize_text
from cytotally.operators.joins import skew_join


def normalize_code(text: Column | str, codes: Sequence[str]) -> Column:
    """Return the entry of `codes` matching `text`, ignoring surrounding spaces and ASCII case, or null."""
    code_lookup = create_map(
        *[item for code in map(lit, codes) for item in (normalize_text(code), code)]
    )
    return try_element_at(code_lookup, normalize_text(text))


@dataclass(frozen=True)
class RepairPlan:
    """A table with proposed replacement values stored alongside each of `columns`.

    The repaired table and the audit log are both derived from these values, so they are always consistent.
    """

    rows: DataFrame
    columns: tuple[str, ...] = ()

    def by_rule(self, column: str, repair_expr: Column) -> RepairPlan:
        """Propose replacements from an expression, keeping the original value where it is null."""
        proposed_df = self.rows.withColumn(
            f"_new_{column}", coalesce(repair_expr, column)
        )
        return RepairPlan(proposed_df, (*self.columns, column))

    def by_table(self, column: str, replacements_df: DataFrame) -> RepairPlan:
        """Propose replacements from a lookup table, of any size, that maps distinct old values to new ones."""
        joined_df = skew_join(
            self.rows, replacements_df.toDF(column, "_replacement"), [column], "left"
        )
        new_value = coalesce("_replacement", column).alias(f"_new_{column}")
        return RepairPlan(
            joined_df.select(*self.rows.columns, new_value), (*self.columns, column)
        )

    def applied(self) -> DataFrame:
        """Return all rows with the proposed replacements applied."""
        new_values = {column: col(f"_new_{column}") for column in self.columns}
        return self.rows.withColumns(new_values).drop(*new_values.values())

    def log(self) -> DataFrame:
        """Return each distinct change as `column_name`, `old_value`, `new_value` and its row count `n_rows`."""
        stack_args = ", ".join(
            f"'{column}', `{column}`, `_new_{column}`" for column in self.columns
        )
        stack_sql = f"stack({len(self.columns)}, {stack_args}) AS (column_name, old_value, new_value)"
        long_df = self.rows.selectExpr(stack_sql)
        return (
            long_df.filter("old_value <> new_value")
            .groupBy(long_df.columns)
            .agg(expr("count(*) AS n_rows"))
        )
