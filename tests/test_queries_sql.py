"""Tests that every query with a SQL equivalent matches DuckDB's results on dirty data."""

import pytest

from cytotally.queries import (
    analysis,
    checks,
    inference,
    loading,
    modelling,
    over_time,
    participants,
    reporting,
    steps,
    streams,
)
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    analysis.relative_frequencies: analysis.FREQUENCIES_SQL,
    analysis.frequencies_refresh: analysis.REFRESHED_FREQUENCIES_SQL,
    analysis.cohort_frequencies: analysis.COHORT_POINTS_SQL,
    analysis.responder_comparison: analysis.RESPONDER_COMPARISON_SQL,
    analysis.significant_results: analysis.SIGNIFICANT_RESULTS_SQL,
    analysis.mann_whitney_u: analysis.RESPONDER_EFFECTS_SQL,
    analysis.box_summary: analysis.BOX_SUMMARY_SQL,
    analysis.box_outliers: analysis.BOX_OUTLIERS_SQL,
    analysis.dashboard_population_view: analysis.B_CELL_VIEW_SQL,
    analysis.baseline_subset: analysis.BASELINE_SUBSET_SQL,
    analysis.samples_per_project: analysis.SAMPLES_PER_PROJECT_SQL,
    analysis.subjects_by_response: analysis.SUBJECTS_BY_RESPONSE_SQL,
    analysis.subjects_by_sex: analysis.SUBJECTS_BY_SEX_SQL,
    reporting.trial_update_run: reporting.CHANGED_FINDINGS_SQL,
    reporting.trial_cleaning_run: reporting.CLEANED_FINDINGS_SQL,
    reporting.deidentified_release: reporting.RELEASED_ROWS_SQL,
    reporting.reports_publish: reporting.PUBLISHED_REPORTS_SQL,
    loading.csv_scan: loading.ACCEPTED_LINES_SQL,
    loading.csv_file_audit: loading.FILE_AUDIT_SQL,
    loading.validated_load: loading.LOAD_STATUSES_SQL,
    loading.lookup_upsert: loading.EXTENDED_LOOKUPS_SQL,
    loading.samples_append: loading.APPENDED_SAMPLES_SQL,
    loading.samples_reload_diff: loading.RELOAD_CHANGES_SQL,
    loading.samples_merge_feed: loading.MERGED_SAMPLES_SQL,
    loading.subjects_merge_amendments: loading.MERGED_SUBJECTS_SQL,
    loading.flat_export: loading.FLAT_ROWS_SQL,
    checks.check_not_null: checks.NULL_VALUES_SQL,
    checks.check_primary_key: checks.BAD_KEYS_SQL,
    checks.check_foreign_key: checks.UNMATCHED_VALUES_SQL,
    checks.check_id_pattern: checks.BAD_PREFIXES_SQL,
    checks.check_non_negative: checks.NEGATIVE_NUMBERS_SQL,
    checks.check_allowed_values: checks.BAD_SEX_CODES_SQL,
    checks.check_conditional: checks.BAD_RESPONSES_SQL,
    checks.check_positive_total: checks.FAILED_TOTALS_SQL,
    checks.project_quality_report: checks.PROJECT_QUALITY_SQL,
    checks.attribute_level_check: checks.ATTRIBUTE_LEVELS_SQL,
    checks.column_profile: checks.COLUMN_PROFILE_SQL,
    checks.duplicate_measurements: checks.DUPLICATE_MEASUREMENTS_SQL,
    participants.head_counts_all_cohorts: participants.ALL_COHORT_COUNTS_SQL,
    participants.cohort_attrition: participants.ATTRITION_SQL,
    participants.visit_completeness: participants.VISIT_COMPLETENESS_SQL,
    participants.baseline_balance: participants.BASELINE_BALANCE_SQL,
    participants.linked_subjects: participants.LINKED_SUBJECTS_SQL,
    participants.subject_history: participants.SUBJECT_HISTORY_SQL,
    participants.response_as_of_measurement: participants.RESPONSE_AS_OF_SQL,
    over_time.change_from_baseline: over_time.CHANGE_FROM_BASELINE_SQL,
    over_time.change_responder_comparison: over_time.CHANGE_COMPARISON_SQL,
    over_time.paired_signed_rank: over_time.SIGNED_RANK_SQL,
    over_time.healthy_reference_percentile: over_time.HEALTHY_PERCENTILES_SQL,
    over_time.repeat_measurement_drift: over_time.MEASUREMENT_DRIFT_SQL,
    over_time.control_batch_correction: over_time.CORRECTED_FREQUENCIES_SQL,
    inference.all_cohorts_screen: inference.COHORT_SCREEN_SQL,
    inference.project_screen_fdr: inference.PROJECT_SCREEN_SQL,
    inference.project_stratified_rank_test: inference.STRATIFIED_TEST_SQL,
    inference.condition_kruskal_wallis: inference.CONDITION_TEST_SQL,
    inference.population_rank_correlation: inference.RANK_CORRELATION_SQL,
    inference.biomarker_cutoffs: inference.BEST_CUTOFFS_SQL,
    streams.stream_frequencies: streams.CURRENT_FREQUENCIES_SQL,
    streams.stream_baseline_changes: streams.CURRENT_CHANGES_SQL,
    streams.stream_daily_intake: streams.DAILY_INTAKE_SQL,
    streams.stream_baseline_head_counts: streams.CURRENT_COHORT_COUNTS_SQL,
    streams.stream_responder_monitor: streams.CURRENT_COMPARISON_SQL,
    checks.constraint_summary: checks.CONSTRAINT_SUMMARY_SQL,
    checks.replicate_precision: checks.REPLICATE_PRECISION_SQL,
    participants.response_rates: participants.RESPONSE_RATES_SQL,
    inference.project_batch_effects: inference.PROJECT_EFFECTS_SQL,
    inference.cd4_cd8_ratio_comparison: inference.RATIO_COMPARISON_SQL,
    steps.table_scan: steps.SAMPLE_COUNTS_SQL,
    steps.parquet_scan: steps.SAMPLE_VISITS_SQL,
    steps.table_replace: steps.DELIVERED_SAMPLES_SQL,
    steps.table_append: steps.APPENDED_SUBJECTS_SQL,
    steps.parquet_sink: analysis.FREQUENCIES_SQL,
    steps.csv_sink: steps.SUBJECTS_SQL,
    steps.json_scan_group: steps.CD4_BOXES_SQL,
    steps.project_rename: steps.DELIVERED_TYPES_SQL,
    steps.cohort_filter: steps.COHORT_SUBJECTS_SQL,
    steps.significant_inclusive: steps.SIGNIFICANT_INCLUSIVE_SQL,
    steps.significant_strict: steps.SIGNIFICANT_STRICT_SQL,
    steps.unpivot_counts: steps.LONG_COUNTS_SQL,
    steps.sort_rows: steps.SORTED_SAMPLES_SQL,
    steps.join_samples_subjects: analysis.COHORT_SAMPLES_SQL,
    steps.join_composite_key: steps.ALIGNED_COUNTS_SQL,
    steps.join_frequencies_cohort: analysis.COHORT_POINTS_SQL,
    steps.join_filtered_tables: analysis.BASELINE_SUBSET_SQL,
    steps.distinct_rows: steps.DELIVERED_SUBJECTS_SQL,
    steps.distinct_values: steps.DELIVERED_VALUES_SQL,
    steps.count_distinct_by_group: steps.SUBJECTS_PER_PROJECT_SQL,
    steps.strata_grid: steps.ARM_SIZES_SQL,
    steps.mann_whitney_asymptotic: steps.NORMAL_TESTS_SQL,
    steps.mann_whitney_exact: steps.EXACT_TESTS_SQL,
    steps.benjamini_hochberg: steps.ADJUSTED_PER_PROJECT_SQL,
    steps.row_total: steps.TOTALS_SQL,
    steps.percent_of_total: steps.WIDE_PERCENTAGES_SQL,
    steps.population_label: steps.LABELLED_CELLS_SQL,
    steps.population_slug: steps.SLUGGED_CELLS_SQL,
    steps.label_lookup: steps.SELECTABLE_CELLS_SQL,
}
# The dirty data has no significant effects, so these queries are also tested on the full trial dataset.
SIGNIFICANT_ONLY_QUERIES = [
    analysis.significant_results,
    steps.significant_inclusive,
    steps.significant_strict,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, odd_dir, query):
    assert_matches_sql(
        query(spark, odd_dir),
        odd_dir,
        SQL_BY_QUERY[query],
        empty=query in SIGNIFICANT_ONLY_QUERIES,
    )


@pytest.mark.parametrize(
    "query",
    [
        analysis.responder_comparison,
        analysis.box_summary,
        loading.csv_scan,
        over_time.control_batch_correction,
        reporting.deidentified_release,
        *SIGNIFICANT_ONLY_QUERIES,
    ],
    ids=lambda query: query.__name__,
)
def test_core_query_matches_sql_on_full_trial(spark, trial_dir, query):
    assert_matches_sql(query(spark, trial_dir), trial_dir, SQL_BY_QUERY[query])


@pytest.mark.parametrize(
    "query, rows",
    [
        (analysis.responder_comparison, 0),
        (checks.column_profile, 15),
        (checks.attribute_level_check, 14),
        (participants.cohort_attrition, 7),
        (inference.condition_kruskal_wallis, 5),
        (modelling.response_logistic_fit, 0),
        (modelling.immune_profile_clusters, 0),
    ],
)
def test_query_returns_only_fixed_report_rows_on_empty_input(
    spark, empty_dir, query, rows
):
    assert len(query(spark, empty_dir).collect()) == rows
