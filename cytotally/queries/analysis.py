"""Core analysis queries: frequencies, the responder comparison, the baseline subset and the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cytotally.operators.ordered import VALUE_COUNT_MEASURE
from cytotally.plans import comparison, dashboard, frequencies, subset
from cytotally.plans.cohort import Cohort
from cytotally.queries.sql_parts import (
    COUNT_COLUMNS,
    DELIVERED_SAMPLES,
    IN_COHORT,
    SAMPLES_WITH_SUBJECTS,
    POPULATION_LABEL_EXPR,
    SUBJECT_COLUMNS,
    with_adjusted_p_values,
    unpivot_with_percentages,
    rank_tests,
    u_statistics,
)
from cytotally.queries.tables import (
    create_scratch_store,
    read_table,
    read_samples_and_subjects,
)
from cytotally.schemas import BASELINE_DAY, DAY, DELIVERY, SAMPLES, SUBJECTS


def _points(spark: SparkSession, data_dir: str, reused: bool = False) -> DataFrame:
    return comparison.cohort_points(
        *read_samples_and_subjects(spark, data_dir), reused=reused
    )


def _frequencies_sql(rows: str) -> str:
    return f"""SELECT sample, total_count, population, count, percentage
               FROM ({unpivot_with_percentages(rows)}) WHERE sample IS NOT NULL"""


def relative_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each population's percentage of its sample. Samples with an invalid total are quarantined."""
    return frequencies.save_frequencies(create_scratch_store(spark, data_dir, SAMPLES))


FREQUENCIES_SQL = _frequencies_sql("FROM samples")


def frequencies_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved frequencies after an incremental refresh of only the delivered samples."""
    store = create_scratch_store(spark, data_dir, SAMPLES)
    frequencies.save_frequencies(store)
    return frequencies.refresh_frequencies(store, read_table(spark, data_dir, DELIVERY))


REFRESHED_FREQUENCIES_SQL = f"""
SELECT *, false AS refreshed FROM ({FREQUENCIES_SQL}) ANTI JOIN cell_counts USING (sample)
UNION ALL SELECT *, true FROM ({_frequencies_sql(DELIVERED_SAMPLES)})"""


def cohort_frequencies(
    spark: SparkSession, data_dir: str, cohort: Cohort = Cohort()
) -> DataFrame:
    """Return the cohort's saved frequencies, labelled with response and day."""
    store = create_scratch_store(spark, data_dir, SUBJECTS, SAMPLES)
    return comparison.explode_weighted_points(
        comparison.save_frequencies_and_points(store, cohort)
    )


COHORT_SAMPLES_SQL = (
    f"SELECT sample, response, {DAY} FROM ({SAMPLES_WITH_SUBJECTS}) WHERE {IN_COHORT}"
)
COHORT_POINTS_SQL = f"""
SELECT sample, population, percentage, response, {DAY}
FROM ({FREQUENCIES_SQL}) JOIN ({COHORT_SAMPLES_SQL}) USING (sample)"""
_DATED_POINTS_SQL = f"{COHORT_POINTS_SQL} WHERE {DAY} IS NOT NULL"


def responder_comparison(
    spark: SparkSession, data_dir: str, cohort: Cohort = Cohort()
) -> DataFrame:
    """Compare responders with non-responders per population and day, and save all reports."""
    store = create_scratch_store(spark, data_dir, SUBJECTS, SAMPLES)
    return comparison.save_statistics(
        store, comparison.save_frequencies_and_points(store, cohort)
    )


RESPONDER_TESTS_SQL = with_adjusted_p_values(
    rank_tests(_DATED_POINTS_SQL, f"population, {DAY}")
)
RESPONDER_COMPARISON_SQL = (
    f"SELECT population, {DAY}, p_value, p_adj FROM ({RESPONDER_TESTS_SQL})"
)


def significant_results(
    spark: SparkSession, data_dir: str, alpha: float = comparison.ALPHA
) -> DataFrame:
    """Save and return the significant tests, flagging those that pass the dashboard's `p_adj < alpha` filter."""
    test_results = comparison.compare_responders(_points(spark, data_dir))
    significant_df = comparison.save_significant(
        create_scratch_store(spark, data_dir), test_results, alpha
    )
    return significant_df.withColumn("strictly_below", col("p_adj") < alpha)


SIGNIFICANT_RESULTS_SQL = f"""
SELECT *, p_adj < 0.05 AS strictly_below FROM ({RESPONDER_COMPARISON_SQL}) WHERE p_adj <= 0.05"""


def mann_whitney_u(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arm sizes, U statistic and effect size for each test in the responder comparison."""
    return comparison.responder_effects(_points(spark, data_dir))


RESPONDER_EFFECTS_SQL = f"""
SELECT population, {DAY}, n_no, n_yes, u, u / (n_no * n_yes) AS effect
FROM ({u_statistics(_DATED_POINTS_SQL, f"population, {DAY}")})"""


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the box plot statistics as one JSON output per population and read them back."""
    box_stats = comparison.compute_box_summary(
        comparison.point_counts(_points(spark, data_dir)), VALUE_COUNT_MEASURE
    )
    return create_scratch_store(spark, data_dir).replace(
        comparison.BOX_SUMMARY, box_stats
    )


def _quartile_sql(quantile: float) -> str:
    position = f"least(greatest(n * {quantile}::DOUBLE + 0.5, 1), n)"
    lower_value = f"sorted[floor({position})::BIGINT]"
    upper_value = f"sorted[ceil({position})::BIGINT]"
    return f"{lower_value} + ({position} - floor({position})) * ({upper_value} - {lower_value})"


_BOX_FENCES_SQL = f"""
SELECT *, {_quartile_sql(0.25)} AS q1, {_quartile_sql(0.5)} AS median, {_quartile_sql(0.75)} AS q3,
       1.5 * (q3 - q1) AS w
FROM (SELECT population, {DAY}, response, count(*) AS n, list_sort(list(percentage)) AS sorted
      FROM ({_DATED_POINTS_SQL}) WHERE percentage IS NOT NULL AND response IS NOT NULL GROUP BY ALL)"""
BOX_SUMMARY_SQL = f"""
SELECT population, {DAY}, response, replace(population, '_', '-') AS slug, {POPULATION_LABEL_EXPR} AS label, n,
       least(q1, list_min(list_filter(sorted, lambda x: x >= q1 - w))) AS lower_whisker, q1, median, q3,
       greatest(q3, list_max(list_filter(sorted, lambda x: x <= q3 + w))) AS upper_whisker
FROM ({_BOX_FENCES_SQL})"""


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's data points that fall outside their box plot's whiskers."""
    return comparison.find_outliers(_points(spark, data_dir, reused=True))


BOX_OUTLIERS_SQL = f"""
WITH points AS MATERIALIZED ({COHORT_POINTS_SQL})
SELECT points.* FROM points JOIN ({_BOX_FENCES_SQL}) USING (population, {DAY}, response)
WHERE percentage < q1 - w OR percentage > q3 + w"""


def plot_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased sample of at most 500 points per box for plotting."""
    return comparison.sample_plot_points(*read_samples_and_subjects(spark, data_dir))


def dashboard_population_view(
    spark: SparkSession,
    data_dir: str,
    label: str = "B Cell",
    significant_only: bool = False,
) -> DataFrame:
    """Return one population's box plot summary and adjusted p-values from the saved statistics."""
    store = create_scratch_store(spark, data_dir)
    comparison.save_statistics(store, _points(spark, data_dir))
    return dashboard.population_view(store, label, significant_only)


B_CELL_VIEW_SQL = f"""
SELECT {DAY}, response, label, population, n, q1, median, q3, p_adj,
       coalesce(p_adj < 0.05, false) AS significant
FROM ({BOX_SUMMARY_SQL}) LEFT JOIN ({RESPONDER_COMPARISON_SQL}) USING (population, {DAY})
WHERE label = 'B Cell'"""


def baseline_subset(
    spark: SparkSession,
    data_dir: str,
    cohort: Cohort = Cohort(),
    day: int = BASELINE_DAY,
) -> DataFrame:
    """Return the cohort's baseline samples with all columns, and save them with their head count reports."""
    return subset.save_subset(
        create_scratch_store(spark, data_dir, SUBJECTS, SAMPLES), cohort, day
    )


BASELINE_SUBSET_SQL = f"""
SELECT {SUBJECT_COLUMNS}, sample, sample_type, {DAY}, {COUNT_COLUMNS}
FROM ({SAMPLES_WITH_SUBJECTS}) WHERE {IN_COHORT} AND {DAY} = 0"""


def _run_head_count(
    spark: SparkSession, data_dir: str, report: subset.HeadCountReport
) -> DataFrame:
    return subset.save_head_count(
        create_scratch_store(spark, data_dir, SUBJECTS, SAMPLES), report
    )


def _head_count_sql(entity_column: str, group_column: str) -> str:
    distinct_sql = (
        f"SELECT DISTINCT {entity_column}, {group_column} FROM ({BASELINE_SUBSET_SQL})"
    )
    return f"SELECT {group_column}, count(*) AS count FROM ({distinct_sql}) GROUP BY {group_column}"


def samples_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the count of distinct baseline samples per project."""
    return _run_head_count(spark, data_dir, subset.SAMPLES_PER_PROJECT)


def subjects_by_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the count of distinct baseline subjects by response."""
    return _run_head_count(spark, data_dir, subset.SUBJECTS_BY_RESPONSE)


def subjects_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the count of distinct baseline subjects by sex."""
    return _run_head_count(spark, data_dir, subset.SUBJECTS_BY_SEX)


SAMPLES_PER_PROJECT_SQL = _head_count_sql("sample", "project")
SUBJECTS_BY_RESPONSE_SQL = _head_count_sql("subject", "response")
SUBJECTS_BY_SEX_SQL = _head_count_sql("subject", "sex")
HEAD_COUNT_REPORTS_SQL = f"""
SELECT 'samples_per_project' AS report, project AS label, count FROM ({SAMPLES_PER_PROJECT_SQL})
UNION ALL SELECT 'subjects_by_response', * FROM ({SUBJECTS_BY_RESPONSE_SQL})
UNION ALL SELECT 'subjects_by_sex', * FROM ({SUBJECTS_BY_SEX_SQL})"""
