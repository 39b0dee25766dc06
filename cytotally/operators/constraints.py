"""Operators that check table constraints and return the violations.

Every operator returns `table_name`, `constraint`, `rule`, `key`, `value` and `n_rows`: one row
per key and invalid value, with the number of rows in which it occurs.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cytotally.operators.joins import skew_join
from cytotally.schemas import Dataset


@dataclass(frozen=True)
class Rule:
    """A row-level SQL predicate, reported under `column`. As with a CHECK constraint, null is not a violation."""

    constraint: str
    column: str
    holds: str

    @property
    def fails(self) -> str:
        return f"(NOT ({self.holds}))"


def not_null(column: str) -> Rule:
    return Rule("not_null", column, f"{column} IS NOT NULL")


def non_negative(column: str) -> Rule:
    return Rule("non_negative", column, f"{column} >= 0")


def has_prefix(column: str, prefix: str) -> Rule:
    """Require a prefix, ignoring ASCII case. Unlike `ilike`, this applies no Unicode case folding."""
    return Rule(
        "id_pattern",
        column,
        f"{column} RLIKE {_quote_sql_string('(?i)^' + re.escape(prefix))}",
    )


def one_of(column: str, values: Sequence[str]) -> Rule:
    return Rule(
        "allowed_values",
        column,
        f"{column} IN ({', '.join(map(_quote_sql_string, values))})",
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def any_violation_sql(rules: Sequence[Rule]) -> str:
    """Return a SQL predicate that is true if a row violates any rule, and false or null otherwise."""
    return "(" + " OR ".join(rule.fails for rule in rules) + ")"


def _count_violations(violations: DataFrame, table: Dataset) -> DataFrame:
    return violations.groupBy(
        lit(table.name).alias("table_name"), "constraint", "rule", "key", "value"
    ).agg(expr("count(*) AS n_rows"))


def find_row_violations(
    df: DataFrame, table: Dataset, rules: Sequence[Rule], value_type: str = "string"
) -> DataFrame:
    """Check all rules in a single scan. A row is counted once for each rule it violates."""
    (key,) = table.key
    checks_sql = ", ".join(
        f"struct('{rule.constraint}' AS constraint, '{rule.column}' AS rule, "
        f"CAST({rule.column} AS {value_type}) AS value, {rule.fails} AS _fails)"
        for rule in rules
    )
    invalid_df = df.filter(any_violation_sql(rules))
    violations = invalid_df.selectExpr(
        f"{key} AS key", f"inline(array({checks_sql}))"
    ).filter("_fails")
    return _count_violations(violations, table)


def find_primary_key_violations(df: DataFrame, table: Dataset) -> DataFrame:
    """Return primary keys that are null (rule ``null``) or duplicated (rule ``duplicate``)."""
    (key,) = table.key
    counts = df.groupBy(key).agg(expr("count(*) AS n_rows"))
    return counts.filter(f"{key} IS NULL OR n_rows > 1").selectExpr(
        f"'{table.name}' AS table_name",
        "'primary_key' AS constraint",
        f"if({key} IS NULL, 'null', 'duplicate') AS rule",
        f"{key} AS key",
        "string(NULL) AS value",
        "n_rows",
    )


def find_foreign_key_violations(
    df: DataFrame, table: Dataset, column: str, parent_keys: DataFrame
) -> DataFrame:
    """Return the non-null values of `column` that are missing from the single-column table `parent_keys`."""
    (key,) = table.key
    child_df = df.filter(f"{column} IS NOT NULL").selectExpr(
        f"{key} AS key", f"{column} AS value"
    )
    unmatched_df = skew_join(
        child_df, parent_keys.toDF("value"), ["value"], "left_anti"
    )
    return _count_violations(
        unmatched_df.selectExpr(
            "*", "'foreign_key' AS constraint", f"'{column}' AS rule"
        ),
        table,
    )
