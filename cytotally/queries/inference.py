"""Responder comparisons across cohorts and projects, and alternative statistical tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytotally.plans import screens
from cytotally.queries.sql_parts import (
    IN_COHORT,
    IS_COMPLETE,
    SAMPLES_WITH_SUBJECTS,
    TOTAL_COUNT_EXPR,
    with_adjusted_p_values,
    unpivot_with_percentages,
    pooled,
    rank_tests,
    with_average_rank,
    u_statistics,
    with_normal_tail,
)
from cytotally.queries.tables import read_table, read_samples_and_subjects
from cytotally.schemas import DAY, LOOKUPS, POPULATIONS

_ASSESSED_SQL = (
    f"{SAMPLES_WITH_SUBJECTS} WHERE response IN ('no', 'yes') AND {DAY} IS NOT NULL"
)
_ASSESSED_POINTS_SQL = (
    f"{unpivot_with_percentages(_ASSESSED_SQL)} AND count IS NOT NULL"
)
ARM_POINTS_SQL = f"{_ASSESSED_POINTS_SQL} AND {IN_COHORT}"
ALL_COHORT_POINTS_SQL = (
    f"{_ASSESSED_POINTS_SQL} AND condition || treatment || sample_type IS NOT NULL"
)
_PROJECT_POINTS_SQL = f"{ARM_POINTS_SQL} AND project IS NOT NULL"
_COHORT_KEYS_SQL = "condition, treatment, sample_type"


def all_cohorts_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The responder comparison for every condition, treatment and sample type."""
    return screens.screen_cohorts(*read_samples_and_subjects(spark, data_dir))


COHORT_SCREEN_SQL = f"""
SELECT {_COHORT_KEYS_SQL}, population, {DAY}, n_no, n_yes, p_value, p_adj
FROM ({with_adjusted_p_values(rank_tests(ALL_COHORT_POINTS_SQL, f"{_COHORT_KEYS_SQL}, population, {DAY}"), _COHORT_KEYS_SQL)})"""


def project_screen_fdr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare responders with non-responders per project, with FDR correction across all projects."""
    return screens.screen_projects(*read_samples_and_subjects(spark, data_dir))


PROJECT_TESTS_SQL = f"""
SELECT project, population, {DAY}, n_no, n_yes, u, method, p_value
FROM ({rank_tests(_PROJECT_POINTS_SQL, f"project, population, {DAY}")}) WHERE u IS NOT NULL"""
PROJECT_SCREEN_SQL = (
    f"SELECT * EXCLUDE (u, scaled) FROM ({with_adjusted_p_values(PROJECT_TESTS_SQL)})"
)


def project_stratified_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the response groups per population and day with a rank-sum test stratified by project."""
    return screens.compare_stratified_by_project(
        *read_samples_and_subjects(spark, data_dir)
    )


_COMBINED_PROJECTS_SQL = f"""
SELECT population, {DAY}, count(*) AS n_projects,
       sum((u - n_no * n_yes / 2) / (n_no + n_yes + 1)) / sqrt(sum(v / (n_no + n_yes + 1) ** 2)) AS z
FROM ({u_statistics(_PROJECT_POINTS_SQL, f"project, population, {DAY}")})
WHERE u IS NOT NULL AND NOT all_tie GROUP BY ALL"""
STRATIFIED_TEST_SQL = f"""
SELECT * EXCLUDE (tail), tail AS p_value FROM ({with_normal_tail(_COMBINED_PROJECTS_SQL)})"""


def responder_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response group means and Student's t-test per population and day."""
    return screens.compare_means(*read_samples_and_subjects(spark, data_dir))


def condition_kruskal_wallis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kruskal-Wallis test of baseline frequencies across the conditions in the lookup table."""
    conditions = read_table(spark, data_dir, LOOKUPS["condition"])
    return screens.compare_conditions(
        *read_samples_and_subjects(spark, data_dir), conditions
    )


def _kruskal_wallis_sql(group_column: str, subject_filter: str) -> str:
    baseline_sql = f"""
SELECT * FROM ({pooled(f"FROM samples WHERE sample_type = 'PBMC' AND {DAY} = 0", "subject")})
JOIN (SELECT DISTINCT subject, {group_column} FROM subjects WHERE {subject_filter}) USING (subject)"""
    statistics_sql = f"""
SELECT population, sum(size)::BIGINT AS n, count(*) AS n_groups,
       if(n_groups > 1, greatest(12 / (n * (n + 1)) * sum(ranks * ranks / size) - 3 * (n + 1), 0)
                        / nullif(1 - sum(ties) / (n ** 3 - n), 0), NULL) AS h, sqrt(h) AS z
FROM (SELECT population, count(*) AS size, sum(rank) AS ranks, sum(tied * tied - 1) AS ties
      FROM ({with_average_rank(baseline_sql, "population", "percentage")}) GROUP BY population, {group_column})
GROUP BY population"""
    return f"""
SELECT population, coalesce(n, 0) AS n, coalesce(n_groups, 0) AS n_groups, h,
       (1 - n_groups % 2) * tail + coalesce(list_sum(list_transform(range(n_groups - 3, -1, -2),
           lambda k: exp(k / 2 * ln(greatest(h / 2, 1e-300)) - h / 2 - lgamma(k / 2 + 1)))), 0) AS p_value
FROM (SELECT unnest({list(POPULATIONS)}) AS population)
LEFT JOIN ({with_normal_tail(statistics_sql)}) USING (population)"""


CONDITION_TEST_SQL = _kruskal_wallis_sql(
    "condition", "condition IN (FROM condition_ref)"
)


def project_batch_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for batch effects by comparing healthy controls' baseline frequencies across projects."""
    return screens.project_effects(*read_samples_and_subjects(spark, data_dir))


PROJECT_EFFECTS_SQL = f"""
SELECT *, (h - n_groups + 1) / nullif(n - n_groups, 0) AS rank_share
FROM ({_kruskal_wallis_sql("project", "condition = 'healthy' AND project IS NOT NULL")})"""


def cd4_cd8_ratio_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the CD4/CD8 T-cell ratio between responders and non-responders per day."""
    return screens.compare_ratio(*read_samples_and_subjects(spark, data_dir))


_RATIOS_SQL = f"""
SELECT *, cd4_t_cell / cd8_t_cell AS ratio FROM ({_ASSESSED_SQL})
WHERE {IN_COHORT} AND {TOTAL_COUNT_EXPR} > 0 AND cd4_t_cell >= 0 AND cd8_t_cell > 0"""
RATIO_COMPARISON_SQL = f"""
SELECT {DAY}, n_no, n_yes, u, method, p_value, p_adj
FROM ({with_adjusted_p_values(rank_tests(_RATIOS_SQL, DAY, "ratio"))})"""


def responder_shift_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Hodges-Lehmann shift of responders in percentage points, with a 95% confidence interval."""
    return screens.estimate_shifts(*read_samples_and_subjects(spark, data_dir))


def population_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman's correlation for each pair of populations, per day and response."""
    return screens.correlate_populations(*read_samples_and_subjects(spark, data_dir))


_NUMBERED_SAMPLES_SQL = f"""
SELECT *, row_number() OVER () AS id FROM ({_ASSESSED_SQL} AND {IN_COHORT} AND {IS_COMPLETE})"""
RANK_CORRELATION_SQL = f"""
WITH ranks AS MATERIALIZED (
    {with_average_rank(unpivot_with_percentages(_NUMBERED_SAMPLES_SQL), f"population, {DAY}, response", "percentage")})
SELECT {DAY}, response, a.population AS population_a, b.population AS population_b, count(*) AS n,
       if(min(a.rank) < max(a.rank) AND min(b.rank) < max(b.rank), corr(a.rank, b.rank), NULL) AS rho
FROM ranks a JOIN ranks b USING (id, {DAY}, response)
WHERE list_position({list(POPULATIONS)}, a.population) < list_position({list(POPULATIONS)}, b.population)
GROUP BY ALL"""


def approx_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for every cohort, population, day and response."""
    return screens.screen_boxes(*read_samples_and_subjects(spark, data_dir))


def approx_responder_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the rank-based effect size of response in every cohort, to within 0.01."""
    return screens.screen_effects(*read_samples_and_subjects(spark, data_dir))


def bootstrap_mean_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean frequency difference between response groups, with a bootstrap 95% confidence interval."""
    return screens.bootstrap_differences(*read_samples_and_subjects(spark, data_dir))


def permutation_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the responder tests for multiple comparisons by permuting response labels across subjects."""
    return screens.permutation_test(*read_samples_and_subjects(spark, data_dir))


def biomarker_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frequency cutoff that best separates the response groups, with its sensitivity and specificity."""
    return screens.find_response_cutoffs(*read_samples_and_subjects(spark, data_dir))


BEST_CUTOFFS_SQL = f"""
WITH counted AS (
    SELECT population, {DAY}, count(*) FILTER (response = 'no') OVER stratum AS n_no,
           count(*) FILTER (response = 'yes') OVER stratum AS n_yes, percentage AS cutoff,
           count(*) FILTER (response = 'no') OVER (stratum ORDER BY percentage) AS low_no,
           count(*) FILTER (response = 'yes') OVER (stratum ORDER BY percentage) AS low_yes
    FROM ({ARM_POINTS_SQL}) WINDOW stratum AS (PARTITION BY population, {DAY})),
called AS (
    SELECT *, 'high' AS direction, n_yes - low_yes AS hits, low_no AS passes FROM counted
    UNION ALL SELECT *, 'low', low_yes, n_no - low_no FROM counted)
SELECT population, {DAY}, n_no, n_yes, cutoff, direction, hits / n_yes AS sensitivity,
       passes / n_no AS specificity
FROM called WHERE n_no > 0 AND n_yes > 0
QUALIFY row_number() OVER (
    PARTITION BY population, {DAY} ORDER BY hits * n_no + passes * n_yes DESC, cutoff, direction) = 1"""
