"""Enrolment reports: head counts, attrition, visit completeness, baseline balance and linked subject ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    inline,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from cytotally.operators import approximate, components, moments
from cytotally.operators.counting import find_duplicate_keys
from cytotally.operators.joins import skew_join, union_all
from cytotally.operators.measure import Measure
from cytotally.plans.cohort import (
    COHORT_COLUMNS,
    IS_ASSESSED,
    RESPONSE_ARMS,
    Cohort,
    exclusion_counts,
    join_subject_attributes,
    with_exclusion_reason,
)
from cytotally.runtime import run_concurrently, checkpoint_with_stats
from cytotally.schemas import BASELINE_DAY, DAY, SCHEDULED_DAYS

ATTRITION_STEPS = (
    "all",
    "known_subject",
    "condition",
    "treatment",
    "sample_type",
    "baseline",
    "assessed",
)


def head_counts(
    samples: DataFrame,
    subjects: DataFrame,
    breakdowns: Sequence[str] = ("project", "response", "sex"),
) -> DataFrame:
    """Count distinct samples and subjects exactly for every cohort and day, overall (``all``) and per breakdown.

    Nearly all ids appear on a single row and cannot be double-counted. Unique samples are therefore
    pre-aggregated per visit, and unique subjects are joined before the breakdowns multiply the rows.
    Only duplicate ids go through a distinct count.
    """
    visit_keys = ["subject", "sample_type", DAY]
    sample_keys = ["sample", "sample_type", DAY]
    samples = samples.dropna(subset="subject").select("sample", *visit_keys)
    duplicate_sample_keys, duplicate_subject_ids = run_concurrently(
        samples.sparkSession,
        lambda: checkpoint_with_stats(
            find_duplicate_keys(samples, sample_keys).withColumn(
                "_recurring", struct("sample")
            )
        ),
        lambda: checkpoint_with_stats(find_duplicate_keys(subjects, ["subject"])),
    )
    flagged_samples = skew_join(
        samples, duplicate_sample_keys, sample_keys, "left", null_safe=True
    )
    visit_counts = union_all(
        [
            flagged_samples.groupBy(visit_keys).agg(
                expr("count_if(_recurring IS NULL) AS _single")
            ),
            flagged_samples.filter("_recurring IS NOT NULL")
            .select(*visit_keys, "_recurring")
            .distinct(),
        ]
    )

    stack_args = ", ".join(
        ["'all', string(NULL)", *[f"'{column}', {column}" for column in breakdowns]]
    )
    breakdown_expr = expr(
        f"stack({len(breakdowns) + 1}, {stack_args}) AS (breakdown, value)"
    )
    unique_subjects = skew_join(
        subjects, duplicate_subject_ids, ["subject"], "left_anti"
    )
    duplicate_subjects = skew_join(
        subjects, duplicate_subject_ids, ["subject"], "left_semi"
    )
    memberships = duplicate_subjects.select(
        "subject", "condition", "treatment", breakdown_expr
    ).distinct()
    return (
        union_all(
            [
                skew_join(visit_counts, unique_subjects, ["subject"]).select(
                    "*", breakdown_expr
                ),
                skew_join(visit_counts, memberships, ["subject"]),
            ]
        )
        .groupBy(*COHORT_COLUMNS, DAY, "breakdown", "value")
        .agg(
            expr("sum(_single) + count(DISTINCT _recurring) AS n_samples"),
            expr("count(_single) AS n_subjects"),
        )
    )


def approximate_head_counts(
    samples: DataFrame, subjects: DataFrame, delivery: DataFrame
) -> DataFrame:
    """Estimate distinct subjects and samples per condition and treatment: stored, delivered and combined."""
    group_keys = ["condition", "treatment"]
    stored_df = join_subject_attributes(
        samples.select("subject", "sample"), subjects, group_keys
    )
    delivered_df = delivery.select(
        "subject", "sample", *group_keys, expr("1L AS weight")
    )
    combined_df = union_all(
        df.withColumn("source", lit(source))
        for source, df in {"stored": stored_df, "delivery": delivered_df}.items()
    )
    id_columns = {"n_subjects": "subject", "n_samples": "sample"}
    return approximate.distinct_counts_by_source(
        combined_df, group_keys, id_columns, "weight", together="combined"
    )


def attrition(
    samples: DataFrame,
    subjects: DataFrame,
    cohort: Cohort = Cohort(),
    day: int = BASELINE_DAY,
) -> DataFrame:
    """Count the distinct samples and subjects remaining after each of `ATTRITION_STEPS`.

    The filters are cumulative, so a single pass reduces each id to the last step it reaches.
    """
    subject_last_step = (
        when(~col("condition").eqNullSafe(cohort.condition), 2)
        .when(~col("treatment").eqNullSafe(cohort.treatment), 3)
        .when(expr(IS_ASSESSED), 7)
        .otherwise(6)
    )
    sample_last_step = (
        when(~col("sample_type").eqNullSafe(cohort.sample_type), 4)
        .when(~col(DAY).eqNullSafe(day), 5)
        .otherwise(7)
    )
    max_step_by_subject = subjects.groupBy("subject").agg(
        F.max(subject_last_step).alias("_limit")
    )
    last_step = least(expr("coalesce(_limit, 1)"), sample_last_step).alias("_depth")
    last_step_by_id = (
        skew_join(samples, max_step_by_subject, ["subject"], "left")
        .select(
            last_step,
            expr("stack(2, true, sample, false, subject) AS (_is_sample, _id)"),
        )
        .dropna(subset="_id")
        .groupBy("_is_sample", "_id")
        .agg(expr("max(_depth) AS _depth"))
    )
    step_counts_sql = ", ".join(
        f"struct({step}L AS step, '{criterion}' AS criterion, "
        f"count_if(_is_sample AND _depth >= {step}) AS n_samples, "
        f"count_if(NOT _is_sample AND _depth >= {step}) AS n_subjects)"
        for step, criterion in enumerate(ATTRITION_STEPS, start=1)
    )
    return last_step_by_id.selectExpr(f"array({step_counts_sql}) AS _steps").select(
        inline("_steps")
    )


def visit_completeness(
    samples: DataFrame, subjects: DataFrame, days: Sequence[int] = SCHEDULED_DAYS
) -> DataFrame:
    """Count the subjects in each project by the combination of scheduled days on which they gave samples."""
    day_flags = {f"has_day_{day}": bool_or(col(DAY) == day) for day in days}
    attendance = (
        samples.filter(col(DAY).isin(*days))
        .groupBy("subject")
        .agg(*[flag.alias(name) for name, flag in day_flags.items()])
    )
    project_subjects = (
        subjects.select("project", "subject").dropna(subset="subject").distinct()
    )
    pattern_counts = (
        skew_join(project_subjects, attendance, ["subject"], "left")
        .fillna(False)
        .groupBy("project", *day_flags)
        .agg(expr("count(*) AS n_subjects"))
    )
    project_total = F.sum("n_subjects").over(Window.partitionBy("project"))
    return pattern_counts.withColumn("share", col("n_subjects") / project_total)


def baseline_balance(
    samples: DataFrame, subjects: DataFrame, cohort: Cohort = Cohort()
) -> DataFrame:
    """Compute the standardised difference in age and sex between responders and non-responders per project."""
    baseline_subject_ids = (
        cohort.samples(samples, BASELINE_DAY).select("subject").distinct()
    )
    baseline_subjects = skew_join(
        cohort.assessed(subjects), baseline_subject_ids, ["subject"], "left_semi"
    )
    covariates_sql = """stack(2, 'age', CASE WHEN age >= 0 THEN age END,
                            'female', CASE sex WHEN 'F' THEN 1L WHEN 'M' THEN 0L END)"""
    covariates = baseline_subjects.selectExpr(
        "project", "response", f"{covariates_sql} AS (variable, value)"
    )
    return moments.standardized_difference(
        covariates, ["project", "variable"], Measure("value"), RESPONSE_ARMS
    )


def response_rates(subjects: DataFrame, z: float = 1.96) -> DataFrame:
    """Compute the response rate of assessed subjects per condition and treatment, with a Wilson score interval.

    `n_in_doubt` counts the subjects excluded for conflicting condition, treatment or response values,
    and `n_unnamed` counts the rows with a null id. The rate is null if no subjects remain.
    """
    assessed_subjects = with_exclusion_reason(
        subjects, ["condition", "treatment", "response"]
    ).filter(IS_ASSESSED)
    arm_counts = assessed_subjects.groupBy("condition", "treatment").agg(
        expr("count_if(left_out IS NULL) AS n_assessed"),
        expr("count_if(left_out IS NULL AND response = 'yes') AS n_responders"),
        *exclusion_counts(),
    )
    n = expr("nullif(n_assessed, 0)")
    responders = col("n_responders")
    centre = responders + z * z / 2
    margin = z * sqrt(responders * (1 - responders / n) + z * z / 4)
    return arm_counts.withColumns(
        {
            "rate": responders / n,
            "ci_low": (centre - margin) / (n + z * z),
            "ci_high": (centre + margin) / (n + z * z),
        }
    )


def find_linked_subjects(samples: DataFrame) -> DataFrame:
    """Find connected components of subjects linked, directly or transitively, by shared sample ids."""
    edges = components.build_shared_value_edges(samples, "subject", "sample")
    return components.connected_components(edges).withColumnRenamed("node", "subject")
