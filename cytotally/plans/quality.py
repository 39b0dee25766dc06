"""Constraints on the stored tables and data quality reports for deliveries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cytotally.operators import constraints, profiling
from cytotally.operators.constraints import (
    Rule,
    any_violation_sql,
    has_prefix,
    non_negative,
    not_null,
    one_of,
)
from cytotally.operators.counting import find_duplicate_keys
from cytotally.operators.joins import skew_join, union_all, with_membership_flag
from cytotally.plans.cohort import CELL_COMPOSITION
from cytotally.runtime import checkpoint
from cytotally.schemas import DAY, POPULATIONS, SAMPLES, SUBJECTS, Dataset

SEX_CODES = ("M", "F", "unknown")

RULES = {
    SUBJECTS: [
        *map(not_null, ("project", "condition", "age", "sex", "treatment")),
        has_prefix("subject", "sbj"),
        has_prefix("project", "prj"),
        non_negative("age"),
        one_of("sex", SEX_CODES),
        # Only treated subjects have a response, and it is null until they are assessed.
        Rule(
            "conditional",
            "response",
            "response IS NULL OR (response IN ('yes', 'no') AND treatment <> 'none')",
        ),
    ],
    SAMPLES: [
        *map(not_null, ("subject", "sample_type", DAY, *POPULATIONS)),
        has_prefix("sample", "sample"),
        *map(non_negative, (DAY, *POPULATIONS)),
    ],
}


class ValidationError(ValueError):
    """Raised when a strict job finds invalid rows and aborts before writing."""


@dataclass(frozen=True)
class CheckResult:
    """The violations found by a data quality check, which can be enforced before writing."""

    problem: str
    violations: DataFrame

    def passed(self) -> bool:
        return self.violations.isEmpty()

    def enforce(self) -> None:
        if examples := self.violations.take(3):
            raise ValidationError(
                f"{self.problem}, for example: {[row.asDict() for row in examples]}"
            )


def get_rules(table: Dataset, *constraint_types: str) -> list[Rule]:
    return [rule for rule in RULES[table] if rule.constraint in constraint_types]


def rule_violations(
    tables: Mapping[Dataset, DataFrame],
    constraint_type: str,
    value_type: str = "string",
) -> DataFrame:
    """Return the row-level violations of one constraint type, such as ``not_null``, in the given tables."""
    return union_all(
        constraints.find_row_violations(
            df, table, get_rules(table, constraint_type), value_type
        )
        for table, df in tables.items()
    )


def key_violations(tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    return union_all(
        constraints.find_primary_key_violations(df, table)
        for table, df in tables.items()
    )


def foreign_key_violations(
    subjects: DataFrame, samples: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Find samples with no matching subject, and values missing from their column's lookup table."""
    subject_keys = subjects.select("subject").distinct()
    violations = [
        constraints.find_foreign_key_violations(
            samples, SAMPLES, "subject", subject_keys
        )
    ]
    for column, lookup in lookups.items():
        table, df = (
            (SUBJECTS, subjects) if column in SUBJECTS.columns else (SAMPLES, samples)
        )
        violations.append(
            constraints.find_foreign_key_violations(df, table, column, lookup)
        )
    return union_all(violations)


def table_violations(subjects: DataFrame, samples: DataFrame) -> DataFrame:
    """Return row-level and primary key violations, with the violation type in `constraint`."""
    tables = {SUBJECTS: subjects, SAMPLES: samples}
    row_violations = [
        constraints.find_row_violations(df, table, RULES[table])
        for table, df in tables.items()
    ]
    return union_all([*row_violations, key_violations(tables)])


def constraint_summary(
    subjects: DataFrame, samples: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per violated constraint of any type, with its row count and smallest violating key."""
    fk_violations = foreign_key_violations(subjects, samples, lookups)
    violations = table_violations(subjects, samples).unionByName(fk_violations)
    return violations.groupBy("table_name", "constraint", "rule").agg(
        expr("sum(n_rows) AS n_rows"), expr("min(key) AS first_key")
    )


def check_totals(samples: DataFrame) -> CheckResult:
    """Check that every sample has a positive total, which is required to compute frequencies."""
    rule = Rule("positive_total", "total_count", "total_count > 0")
    violations = constraints.find_row_violations(
        CELL_COMPOSITION.with_total(samples), SAMPLES, [rule], "bigint"
    )
    return CheckResult("Some samples have a total of 0 or less", violations)


def summarize_project_quality(
    delivery: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each project's total rows, distinct rows, and distinct rows with each type of quality issue."""
    deduplicated = checkpoint(
        delivery.groupBy(delivery.columns).agg(expr("count(*) AS _copies"))
    )
    flagged = with_membership_flag(
        CELL_COMPOSITION.with_total(deduplicated),
        find_duplicate_keys(deduplicated, ["sample"]),
        ["sample"],
        "_contested",
    )
    for column, lookup in lookups.items():
        flagged = with_membership_flag(
            flagged, lookup.toDF(column), [column], f"_listed_{column}"
        )

    def get_rules_by_type(constraint_type: str) -> list[Rule]:
        return get_rules(SUBJECTS, constraint_type) + get_rules(
            SAMPLES, constraint_type
        )

    issue_predicates = {
        "missing": any_violation_sql(
            [not_null("sample"), *get_rules_by_type("not_null")]
        ),
        "negative": any_violation_sql(get_rules_by_type("non_negative")),
        "bad_total": "total_count <= 0",
        "unlisted": " OR ".join(
            f"({c} IS NOT NULL AND NOT _listed_{c})" for c in lookups
        ),
        "contested": "_contested",
    }
    return flagged.groupBy("project").agg(
        expr("sum(_copies) AS n_rows"),
        expr("count(*) AS distinct_rows"),
        *[
            expr(f"count_if({predicate}) AS {issue}")
            for issue, predicate in issue_predicates.items()
        ],
        expr(
            f"count_if(({' OR '.join(issue_predicates.values())}) IS NOT TRUE) AS clean"
        ),
    )


def profile_attribute_dependencies(delivery: DataFrame) -> DataFrame:
    """Report which columns are functionally dependent on `subject`, as normalizing into a subjects table assumes."""
    dependencies = profiling.profile_functional_dependencies(delivery, "subject")
    return dependencies.withColumn(
        "subject_level", expr("n_pairs = n_keys")
    ).withColumnsRenamed({"n_keys": "n_subjects", "varying_keys": "varying_subjects"})


def find_typo_candidates(
    delivery: DataFrame, lookups: Mapping[str, DataFrame], max_distance: int = 2
) -> DataFrame:
    """Find delivered values missing from their lookup table, each with its closest fuzzy match."""
    valid_names = union_all(
        lookup.withColumn("column_name", lit(column))
        for column, lookup in lookups.items()
    )
    keys = ["column_name", "value"]
    unmatched = (
        delivery.unpivot([], list(lookups), *keys)
        .dropna()
        .groupBy(keys)
        .agg(expr("count(*) AS n_rows"))
        .join(valid_names.withColumnRenamed("name", "value"), keys, "left_anti")
    )
    return profiling.fuzzy_match_names(
        unmatched, valid_names, ["column_name"], max_distance
    )


def find_duplicate_measurements(samples: DataFrame) -> DataFrame:
    """Find complete sets of counts that are stored under more than one sample id."""
    complete_samples = CELL_COMPOSITION.complete(
        samples.dropna(subset="sample")
    ).select("sample", "subject", *POPULATIONS)
    # Nearly all sets are unique, so filter to duplicates before running the exact distinct counts.
    candidates = skew_join(
        complete_samples,
        find_duplicate_keys(complete_samples, POPULATIONS),
        POPULATIONS,
        "left_semi",
    )
    duplicate_counts = candidates.groupBy(*POPULATIONS).agg(
        expr("count(DISTINCT sample) AS n_samples"),
        expr("count(DISTINCT subject) AS n_subjects"),
        expr("min(sample) AS first_sample"),
    )
    return duplicate_counts.filter("n_samples > 1")


def replicate_precision(samples: DataFrame) -> DataFrame:
    """Estimate the repeatability of replicate samples from the same visit, per sample type and population.

    `repeatability_sd` is the pooled standard deviation of the percentages within visits that have
    multiple complete samples. Smaller changes are within assay noise.
    """
    visit_keys = ["subject", "sample_type", DAY]
    visit_stats = (
        CELL_COMPOSITION.wide(
            CELL_COMPOSITION.complete(samples.dropna(subset=visit_keys))
        )
        .groupBy(visit_keys)
        .agg(
            expr("count(*) AS tubes"),
            *[expr(f"var_samp({p}) AS {p}") for p in POPULATIONS],
        )
    )
    variances = CELL_COMPOSITION.unpivot(
        visit_stats.filter("tubes > 1"), ["sample_type", "tubes"], "variance"
    )
    return variances.groupBy("sample_type", "population").agg(
        expr("count(*) AS n_visits"),
        expr("sum(tubes) AS n_tubes"),
        expr("sqrt(sum((tubes - 1) * variance) / sum(tubes - 1)) AS repeatability_sd"),
    )
