"""Streaming queries that process all available data in the data directory's laboratory feed, then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytotally.queries.analysis import HEAD_COUNT_REPORTS_SQL, RESPONDER_TESTS_SQL
from cytotally.queries.sql_parts import (
    CURRENT_RESULTS,
    IS_COMPLETE,
    TOTAL_COUNT_EXPR,
    unpivot_with_percentages,
    pooled,
)
from cytotally.queries.tables import create_scratch_store, read_table, table_path
from cytotally.schemas import DAY, FEED, SUBJECTS
from cytotally.streaming import monitors, tables

_FEED_AS_SAMPLES_SQL = f"WITH samples AS ({CURRENT_RESULTS})"


def stream_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the frequency table incrementally from results, corrections and retractions."""
    return tables.stream_frequencies(
        create_scratch_store(spark, data_dir), table_path(data_dir, FEED)
    )


CURRENT_FREQUENCIES_SQL = f"""
SELECT sample, total_count, population, count, percentage, message_id FROM ({unpivot_with_percentages(CURRENT_RESULTS)})"""


def stream_baseline_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each streamed follow-up result with its subject's current baseline."""
    return tables.stream_baseline_changes(
        create_scratch_store(spark, data_dir), table_path(data_dir, FEED)
    )


CURRENT_CHANGES_SQL = f"""{_FEED_AS_SAMPLES_SQL}
SELECT sample, population, subject, sample_type, {DAY}, later.percentage, base.percentage AS baseline,
       later.percentage - base.percentage AS change
FROM ({unpivot_with_percentages(f"FROM samples WHERE {DAY} > 0 AND {IS_COMPLETE}")}) later
JOIN ({pooled(f"FROM samples WHERE {DAY} = 0", "subject, sample_type")}) base
     USING (subject, sample_type, population)"""


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feed volume, late messages and non-positive totals by measurement date and sample type."""
    return monitors.stream_daily_intake(
        create_scratch_store(spark, data_dir), table_path(data_dir, FEED)
    )


DAILY_INTAKE_SQL = f"""
SELECT make_timestamp(epoch_us(measured_at))::DATE AS measured_on, sample_type, count(*) AS n_messages,
       count(*) FILTER (epoch_us(sent_at) - epoch_us(measured_at) > 86400000000) AS n_late,
       count(*) FILTER ({TOTAL_COUNT_EXPR} <= 0) AS n_failed, sum(if({TOTAL_COUNT_EXPR} > 0, {TOTAL_COUNT_EXPR}, 0))::BIGINT AS total_cells
FROM (SELECT DISTINCT * FROM sample_feed) WHERE message_kind <> 'retract' AND measured_at IS NOT NULL
GROUP BY ALL"""


def stream_baseline_head_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the baseline cohort's counts by project, response and sex as results arrive."""
    subjects_df = read_table(spark, data_dir, SUBJECTS)
    return monitors.stream_head_counts(
        create_scratch_store(spark, data_dir), table_path(data_dir, FEED), subjects_df
    )


CURRENT_COHORT_COUNTS_SQL = (
    f"{_FEED_AS_SAMPLES_SQL} SELECT * FROM ({HEAD_COUNT_REPORTS_SQL})"
)


def stream_responder_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the responder comparison on the feed's current results, as an interim analysis of the trial."""
    store = create_scratch_store(spark, data_dir)
    subjects_df = read_table(spark, data_dir, SUBJECTS)
    return monitors.stream_responder_monitor(
        store, table_path(data_dir, FEED), subjects_df
    )


CURRENT_COMPARISON_SQL = f"""{_FEED_AS_SAMPLES_SQL}
SELECT population, {DAY}, n_no, n_yes, p_value, p_adj FROM ({RESPONDER_TESTS_SQL})"""
