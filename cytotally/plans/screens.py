"""Extend the responder comparison to all cohorts and projects, and cross-check it with other methods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_divide

from cytotally.operators import (
    approximate,
    boxes,
    cutoffs,
    fdr,
    moments,
    ranks,
    resampling,
    shift,
)
from cytotally.operators.counting import filter_by_values
from cytotally.operators.joins import reindex_summary, skew_join
from cytotally.operators.measure import Measure, Measures
from cytotally.plans.cohort import (
    CELL_COMPOSITION,
    COHORT_COLUMNS,
    CONTROL_CONDITION,
    IS_ASSESSED,
    PERCENTAGE_MEASURE,
    RESPONSE_ARMS,
    STRATUM_KEYS,
    Cohort,
    arm_points,
    arm_samples,
    baseline_profiles,
    visit_profiles,
    join_subject_attributes,
)
from cytotally.schemas import DAY, POPULATIONS

_COHORT_STRATUM_KEYS = (*COHORT_COLUMNS, *STRATUM_KEYS)


def _all_cohort_samples(samples: DataFrame, subjects: DataFrame) -> DataFrame:
    valid_samples = CELL_COMPOSITION.passing(
        samples.dropna(subset=["sample_type", DAY])
    )
    assessed_subjects = subjects.filter(IS_ASSESSED).dropna(
        subset=["condition", "treatment"]
    )
    return join_subject_attributes(
        valid_samples, assessed_subjects, ["condition", "treatment", "response"]
    )


def _all_cohort_points(samples: DataFrame, subjects: DataFrame) -> DataFrame:
    labelled_df = _all_cohort_samples(samples, subjects)
    return CELL_COMPOSITION.long(
        labelled_df, [*COHORT_COLUMNS, DAY, "response", "weight"]
    ).filter("count IS NOT NULL")


def screen_cohorts(samples: DataFrame, subjects: DataFrame) -> DataFrame:
    """Run the responder comparison for all cohorts at once, applying FDR correction within each cohort."""
    profiles = CELL_COMPOSITION.wide(_all_cohort_samples(samples, subjects))
    percentage_measures = Measures(POPULATIONS, "population", "weight")
    test_results = ranks.mann_whitney(
        profiles, _COHORT_STRATUM_KEYS, percentage_measures, RESPONSE_ARMS
    )
    return fdr.benjamini_hochberg(test_results.drop("u", "method"), COHORT_COLUMNS)


def screen_effects(
    samples: DataFrame, subjects: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Approximate the rank effect size in every cohort to within `tolerance`, at about the cost of a scan."""
    points = _all_cohort_points(samples, subjects)
    return approximate.approximate_rank_effect(
        points, _COHORT_STRATUM_KEYS, PERCENTAGE_MEASURE, RESPONSE_ARMS, tolerance
    )


def screen_boxes(samples: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute approximate quartiles per cohort, population, day and response. Null keys form their own group."""
    labelled_df = join_subject_attributes(
        CELL_COMPOSITION.wide(CELL_COMPOSITION.passing(samples)),
        subjects,
        ["condition", "treatment", "response"],
    )
    approx_summary = approximate.five_number_summaries(
        labelled_df, [*COHORT_COLUMNS, DAY, "response"], POPULATIONS, "weight"
    )
    summary = approx_summary.withColumnRenamed("column", "population")
    group_keys = [*_COHORT_STRATUM_KEYS, "response"]
    return summary.select(*group_keys, "n", "min_value", *boxes.QUARTILES, "max_value")


def _project_points(
    samples: DataFrame, subjects: DataFrame, cohort: Cohort
) -> DataFrame:
    return arm_points(samples, subjects.dropna(subset="project"), cohort, ["project"])


def run_project_tests(
    samples: DataFrame, subjects: DataFrame, cohort: Cohort = Cohort()
) -> DataFrame:
    """Run an unadjusted Mann-Whitney U test for each project, population and day that has both arms."""
    points = _project_points(samples, subjects, cohort)
    return ranks.mann_whitney(
        points, ["project", *STRATUM_KEYS], PERCENTAGE_MEASURE, RESPONSE_ARMS
    ).dropna(subset="u")


def screen_projects(
    samples: DataFrame, subjects: DataFrame, cohort: Cohort = Cohort()
) -> DataFrame:
    """Apply FDR correction to `run_project_tests` as one family, which grows with the number of projects."""
    return fdr.benjamini_hochberg_sliced(
        run_project_tests(samples, subjects, cohort).drop("u")
    )


def compare_stratified_by_project(
    samples: DataFrame, subjects: DataFrame, cohort: Cohort = Cohort()
) -> DataFrame:
    """Run a van Elteren test per population and day, stratified by project to control for confounding."""
    points = _project_points(samples, subjects, cohort)
    test_results = ranks.van_elteren(
        points, STRATUM_KEYS, "project", PERCENTAGE_MEASURE, RESPONSE_ARMS
    )
    return test_results.withColumnRenamed("n_blocks", "n_projects")


def compare_means(
    samples: DataFrame, subjects: DataFrame, cohort: Cohort = Cohort()
) -> DataFrame:
    """Compute arm means and Student's t-test per population and day."""
    return moments.student_t(
        arm_points(samples, subjects, cohort),
        STRATUM_KEYS,
        PERCENTAGE_MEASURE,
        RESPONSE_ARMS,
    )


def estimate_shifts(
    samples: DataFrame, subjects: DataFrame, cohort: Cohort = Cohort()
) -> DataFrame:
    """Estimate the Hodges-Lehmann shift (responders minus non-responders) in percentage points, with a 95% CI."""
    return shift.hodges_lehmann(
        arm_points(samples, subjects, cohort),
        STRATUM_KEYS,
        PERCENTAGE_MEASURE,
        RESPONSE_ARMS,
    )


def find_response_cutoffs(
    samples: DataFrame, subjects: DataFrame, cohort: Cohort = Cohort()
) -> DataFrame:
    """Find the frequency cutoff that best separates responders from non-responders per population and day."""
    return cutoffs.find_optimal_cutoffs(
        arm_points(samples, subjects, cohort),
        STRATUM_KEYS,
        PERCENTAGE_MEASURE,
        RESPONSE_ARMS,
    )


def compare_groups(
    samples: DataFrame,
    subjects: DataFrame,
    group_column: str,
    sample_type: str = Cohort.sample_type,
) -> DataFrame:
    """Run a Kruskal-Wallis test per population on baseline frequencies, grouping subjects by `group_column`."""
    subject_groups = subjects.select("subject", group_column).dropna().distinct()
    labelled_df = skew_join(
        baseline_profiles(samples, sample_type), subject_groups, ["subject"]
    )
    points = CELL_COMPOSITION.unpivot(labelled_df, [group_column], "percentage")
    test_results = ranks.kruskal_wallis(
        points, ["population"], group_column, Measure("percentage")
    )
    return reindex_summary(test_results, "population", POPULATIONS).fillna(
        {"n": 0, "n_groups": 0}
    )


def compare_conditions(
    samples: DataFrame, subjects: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Run `compare_groups` across the conditions in the lookup table, including healthy controls."""
    eligible_subjects = skew_join(
        subjects, conditions.toDF("condition"), ["condition"], "left_semi"
    )
    return compare_groups(samples, eligible_subjects, "condition")


def project_effects(
    samples: DataFrame, subjects: DataFrame, control_condition: str = CONTROL_CONDITION
) -> DataFrame:
    """Detect batch effects by running `compare_groups` across projects on controls, who should not differ.

    `rank_share` is the proportion of rank variance explained by project, corrected for chance.
    """
    test_results = compare_groups(
        samples, filter_by_values(subjects, condition=control_condition), "project"
    )
    return test_results.withColumn(
        "rank_share", expr("try_divide(h - n_groups + 1, n - n_groups)")
    )


def compare_ratio(
    samples: DataFrame,
    subjects: DataFrame,
    cohort: Cohort = Cohort(),
    numerator: str = "cd4_t_cell",
    denominator: str = "cd8_t_cell",
) -> DataFrame:
    """Compare response arms per day on the ratio of two counts, which is unaffected by other populations."""
    valid_samples = arm_samples(samples, subjects, cohort).filter(
        f"{numerator} >= 0 AND {denominator} > 0"
    )
    ratios = valid_samples.withColumn("ratio", try_divide(numerator, denominator))
    return fdr.benjamini_hochberg(
        ranks.mann_whitney(ratios, [DAY], Measure("ratio", "weight"), RESPONSE_ARMS)
    )


def correlate_populations(
    samples: DataFrame, subjects: DataFrame, cohort: Cohort = Cohort()
) -> DataFrame:
    """Compute the Spearman correlation of each pair of populations, per day and arm."""
    profiles = CELL_COMPOSITION.wide(arm_samples(samples, subjects, cohort))
    correlations = ranks.spearman(profiles, [DAY, "response"], POPULATIONS, "weight")
    return correlations.withColumnsRenamed(
        {"column_a": "population_a", "column_b": "population_b"}
    )


def bootstrap_differences(
    samples: DataFrame,
    subjects: DataFrame,
    cohort: Cohort = Cohort(),
    num_resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Compute responder minus non-responder mean frequency, with a subject-level bootstrap 95% CI."""
    visits = visit_profiles(cohort.samples(samples), ["subject", DAY])
    assessed_visits = skew_join(cohort.assessed(subjects), visits, ["subject"])
    intervals = resampling.bootstrap_mean_difference(
        assessed_visits, [DAY], POPULATIONS, RESPONSE_ARMS, num_resamples, seed
    )
    return intervals.withColumnRenamed("column", "population").select(
        *STRATUM_KEYS, "n_no", "n_yes", "difference", "ci_low", "ci_high"
    )


def permutation_test(
    samples: DataFrame,
    subjects: DataFrame,
    cohort: Cohort = Cohort(),
    num_permutations: int = 999,
    seed: int = 0,
) -> DataFrame:
    """Compute family-wise adjusted p-values by permuting response labels across subjects.

    Each permutation keeps a subject's visits and populations together, so the adjustment accounts
    for correlation between the tests.
    """
    visits = visit_profiles(cohort.samples(samples), ["subject", DAY])
    test_results = resampling.max_rank_permutation_test(
        cohort.assessed(subjects),
        visits,
        "subject",
        [DAY],
        POPULATIONS,
        RESPONSE_ARMS,
        num_permutations,
        seed,
    )
    return test_results.withColumnRenamed("column", "population").select(
        *STRATUM_KEYS, "statistic", "p_family"
    )
