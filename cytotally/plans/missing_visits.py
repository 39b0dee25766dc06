"""Responder comparison with multiple imputation of missed visits and missing counts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cytotally.models import imputation
from cytotally.operators import fdr, ranks
from cytotally.operators.joins import skew_join
from cytotally.operators.measure import Measures
from cytotally.plans.cohort import (
    CELL_COMPOSITION,
    RESPONSE_ARMS,
    STRATUM_KEYS,
    Cohort,
    exclusion_counts,
    with_exclusion_reason,
)
from cytotally.runtime import checkpoint
from cytotally.schemas import DAY, POPULATIONS, SCHEDULED_DAYS


def _sum_over_populations_sql(template: str) -> str:
    """Build SQL that sums `template` over all populations, substituting each name for ``{}``."""
    return (
        "("
        + " + ".join(template.replace("{}", population) for population in POPULATIONS)
        + ")"
    )


def aggregate_scheduled_visits(
    samples: DataFrame,
    subjects: DataFrame,
    cohort: Cohort = Cohort(),
    days: Sequence[int] = SCHEDULED_DAYS,
) -> DataFrame:
    """Return the cohort's assessed patients with the mean valid count ``<population>_<visit>`` at each of `days`.

    `days` must be ascending. Each dated sample is assigned to the nearest scheduled day, the earlier
    on a tie. If several sampling days map to one visit, the nearest is used and reported as
    ``day_<visit>``. `left_out` holds the reason from `with_exclusion_reason`, or ``unsampled`` if the
    patient has no dated sample with a valid total.
    """
    when_clauses = " ".join(
        f"WHEN {DAY} <= {(day + next_day) / 2} THEN {day}"
        for day, next_day in pairwise(days)
    )
    scheduled_day = expr(f"CASE {when_clauses} WHEN true THEN {days[-1]} END")
    valid_samples = CELL_COMPOSITION.passing(
        cohort.samples(samples).dropna(subset=["subject", DAY])
    )
    mean_exprs = [expr(f"avg(if({p} >= 0, {p}, NULL)) AS {p}") for p in POPULATIONS]
    daily_means = (
        valid_samples.groupBy("subject", DAY)
        .agg(*mean_exprs)
        .withColumn("_scheduled", scheduled_day)
    )
    visit_struct = f"struct(abs(double({DAY}) - _scheduled), {DAY} AS day, {', '.join(POPULATIONS)})"
    visits = daily_means.groupBy("subject").agg(
        *[
            expr(f"min({visit_struct}) FILTER (WHERE _scheduled = {day}) AS _{i}")
            for i, day in enumerate(days)
        ]
    )
    patients = cohort.assessed(
        with_exclusion_reason(subjects, ["condition", "treatment", "response"])
    )
    has_no_visits = " AND ".join(f"_{i} IS NULL" for i in range(len(days)))
    return skew_join(patients, visits, ["subject"], "left").selectExpr(
        "subject",
        "response",
        f"coalesce(left_out, if({has_no_visits}, 'unsampled', NULL)) AS left_out",
        *[
            f"_{i}.{field} AS {field}_{i}"
            for i in range(len(days))
            for field in ("day", *POPULATIONS)
        ],
    )


def impute_missing_visits(
    scheduled_visits: DataFrame,
    days: Sequence[int] = SCHEDULED_DAYS,
    imputations: int = 10,
    seed: int = 0,
    by_visit: bool = False,
) -> DataFrame:
    """Return percentages for each scheduled day and `imputation`, given checkpointed `aggregate_scheduled_visits` output.

    A visit is flagged as `imputed` if it was missed or lacks a valid count. Its percentages are then
    drawn conditional on the patient's other visits and arm, on the square-root scale to limit the
    influence of zeros and outliers. Ratios between the observed populations are preserved.

    Returns one row per visit and population or, with `by_visit`, one per visit with a column per population.
    """
    sqrt_columns, visit_structs = {}, []
    for visit, day in enumerate(days):
        total_sql = _sum_over_populations_sql(f"{{}}_{visit}")
        sqrt_columns |= {
            f"{p}_root{visit}": expr(f"sqrt({p}_{visit} * 100 / {total_sql})")
            for p in POPULATIONS
        }
        fields = ", ".join(
            f"{p}_{visit} AS {p}, {p}_root{visit} AS {p}_root" for p in POPULATIONS
        )
        visit_structs.append(
            f"struct({day}L AS {DAY}, {total_sql} IS NULL AS imputed, {fields})"
        )
    count_cols = [
        f"{population}_{visit}"
        for visit in range(len(days))
        for population in POPULATIONS
    ]
    wide = (
        scheduled_visits.filter("left_out IS NULL")
        .select("subject", "response", *count_cols)
        .withColumns(sqrt_columns)
    )
    imputed = imputation.impute(
        wide, ["subject"], "response", list(sqrt_columns), imputations, seed
    )

    id_cols = ["imputation", "subject", "response"]
    share_template = "{}_root * {}_root"
    per_visit = CELL_COMPOSITION.with_total(
        imputed.selectExpr(*id_cols, f"inline(array({', '.join(visit_structs)}))")
    ).selectExpr(
        "*",
        f"{_sum_over_populations_sql(share_template)} AS _all",
        f"{_sum_over_populations_sql(f'if({{}} IS NULL, 0, {share_template})')} AS _counted",
    )
    percentage_template = f"if({{}} IS NULL, {share_template} * 100 / _all, {{}} * 100 / total_count * (_counted / _all))"
    if by_visit:
        percentage_exprs = [
            f"{percentage_template.replace('{}', population)} AS {population}"
            for population in POPULATIONS
        ]
        return per_visit.selectExpr(*id_cols, DAY, "imputed", *percentage_exprs)
    return CELL_COMPOSITION.stack(
        per_visit, [*id_cols, DAY, "imputed"], percentage=percentage_template
    )


def compare_with_imputation(
    samples: DataFrame,
    subjects: DataFrame,
    cohort: Cohort = Cohort(),
    imputations: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Run the responder comparison on the output of `impute_missing_visits` and pool by Rubin's rules.

    `effect` is the probability that a non-responder's frequency exceeds a responder's; it is tested
    against 0.5 using the exact U. `missing_information` is the fraction of its variance due to missing
    data. `n_off_schedule` counts the patients sampled on a day other than the scheduled one. The other
    counts, identical in every row, are of the patients excluded by `aggregate_scheduled_visits`.
    """
    scheduled_visits = checkpoint(aggregate_scheduled_visits(samples, subjects, cohort))
    imputed_visits = impute_missing_visits(
        scheduled_visits, imputations=imputations, seed=seed, by_visit=True
    )
    percentages = Measures(POPULATIONS, "population")
    estimates = ranks.effect_estimates(
        imputed_visits, ["imputation", *STRATUM_KEYS], percentages, RESPONSE_ARMS
    )
    pooled = imputation.pool(
        estimates, [*STRATUM_KEYS, "n_no", "n_yes"], null_value=0.5
    )
    test_results = fdr.benjamini_hochberg(
        pooled.withColumnRenamed("estimate", "effect")
    )

    visit_days = ", ".join(f"{day}L, day_{i}" for i, day in enumerate(SCHEDULED_DAYS))
    visit_days = scheduled_visits.selectExpr(
        "subject",
        "left_out",
        f"stack({len(SCHEDULED_DAYS)}, {visit_days}) AS ({DAY}, _day)",
    )
    off_schedule_count = expr(
        f"count_if(left_out IS NULL AND _day <> {DAY}) AS n_off_schedule"
    )
    counts = visit_days.groupBy(DAY).agg(
        off_schedule_count, *exclusion_counts("unsampled")
    )
    return test_results.join(counts, DAY).select(
        *test_results.columns, *counts.columns[1:]
    )
