"""Longitudinal queries comparing frequencies with a subject's baseline and history, and with healthy controls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytotally.plans import calibration, longitudinal
from cytotally.queries.sql_parts import (
    COUNT_COLUMNS,
    CURRENT_RESULTS,
    IN_COHORT,
    IS_COMPLETE,
    with_adjusted_p_values,
    unpivot_with_percentages,
    pooled,
    rank_tests,
    with_average_rank,
    with_normal_tail,
)
from cytotally.queries.tables import (
    create_scratch_store,
    read_table,
    read_samples_and_subjects,
)
from cytotally.schemas import DAY, FEED, SAMPLES

_VISITS_SQL = pooled(
    "FROM samples WHERE subject IS NOT NULL AND sample_type IS NOT NULL",
    f"subject, sample_type, {DAY}",
)


def change_from_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in frequencies from the subject's day 0 baseline at each later visit."""
    return longitudinal.change_from_baseline(read_table(spark, data_dir, SAMPLES))


CHANGE_FROM_BASELINE_SQL = f"""
WITH visits AS ({_VISITS_SQL})
SELECT subject, sample_type, {DAY}, population, percentage, baseline, percentage - baseline AS change,
       percentage / nullif(baseline, 0) AS fold_change
FROM visits
LEFT JOIN (SELECT subject, sample_type, population, percentage AS baseline FROM visits WHERE {DAY} = 0)
     USING (subject, sample_type, population)
WHERE {DAY} > 0"""

_ARM_CHANGES_SQL = f"""
SELECT * FROM ({CHANGE_FROM_BASELINE_SQL}) JOIN subjects USING (subject)
WHERE {IN_COHORT} AND response IN ('no', 'yes') AND change IS NOT NULL"""


def change_responder_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the change from baseline differs between responders and non-responders."""
    return longitudinal.compare_changes(*read_samples_and_subjects(spark, data_dir))


CHANGE_COMPARISON_SQL = f"""
SELECT population, {DAY}, n_no, n_yes, p_value, p_adj
FROM ({with_adjusted_p_values(rank_tests(_ARM_CHANGES_SQL, f"population, {DAY}", "change"))})"""


def paired_signed_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Wilcoxon signed-rank test on the change from baseline within each response group."""
    return longitudinal.compare_to_baseline(*read_samples_and_subjects(spark, data_dir))


_SIGNED_RANK_SUMS_SQL = f"""
SELECT population, {DAY}, response, count(*) AS n, sum(if(change > 0, rank, 0)) AS w_plus,
       (w_plus - sum(rank) / 2) / sqrt(sum(rank * rank) / 4) AS z
FROM ({with_average_rank(f"{_ARM_CHANGES_SQL} AND change <> 0", f"population, {DAY}, response", "abs(change)")})
GROUP BY population, {DAY}, response"""
SIGNED_RANK_SQL = f"""
SELECT * EXCLUDE (z, tail), tail AS p_value FROM ({with_normal_tail(_SIGNED_RANK_SUMS_SQL)})"""


def healthy_reference_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile rank of each patient's baseline frequencies among healthy controls."""
    return longitudinal.healthy_percentiles(*read_samples_and_subjects(spark, data_dir))


HEALTHY_PERCENTILES_SQL = f"""
WITH roles AS (SELECT subject, max(if(condition = 'healthy', 1, 0)) AS control FROM subjects GROUP BY subject)
SELECT subject, sample_type, population, percentage,
       (sum(control) OVER (PARTITION BY sample_type, population))::BIGINT AS n_controls,
       100 * (sum(control) OVER (PARTITION BY sample_type, population ORDER BY percentage)
              - sum(control) OVER (PARTITION BY sample_type, population, percentage) / 2)
           / nullif(n_controls, 0) AS percentile
FROM ({_VISITS_SQL}) JOIN roles USING (subject) WHERE {DAY} = 0 QUALIFY control = 0"""


def repeat_measurement_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a control chart for frequently measured subjects, using a rolling window of their previous 20 results."""
    return longitudinal.detect_measurement_drift(read_table(spark, data_dir, FEED))


_FEED_MEASUREMENTS_SQL = f"""
SELECT DISTINCT * FROM sample_feed WHERE message_kind <> 'retract' AND {IS_COMPLETE}
   AND subject IS NOT NULL AND sample_type IS NOT NULL AND measured_at IS NOT NULL"""
MEASUREMENT_DRIFT_SQL = f"""
SELECT message_id, population, subject, sample_type, percentage,
       avg(percentage) OVER recent AS trailing_mean, stddev_samp(percentage) OVER recent AS trailing_sd,
       min(percentage) OVER recent < max(percentage) OVER recent
           AND abs(percentage - trailing_mean) > 3 * trailing_sd AS out_of_control
FROM ({unpivot_with_percentages(_FEED_MEASUREMENTS_SQL)})
WINDOW recent AS (PARTITION BY subject, sample_type, population ORDER BY measured_at, message_id
                  ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 20"""


def control_batch_correction(
    spark: SparkSession, data_dir: str, donor: str = calibration.CONTROL_DONOR
) -> DataFrame:
    """Correct the feed's current frequencies for daily batch effects using the control donor's samples."""
    return calibration.save_corrected_frequencies(
        create_scratch_store(spark, data_dir), read_table(spark, data_dir, FEED), donor
    )


CORRECTED_FREQUENCIES_SQL = f"""
WITH used AS (
    SELECT *, make_timestamp(epoch_us(measured_at))::DATE AS measured_on FROM ({unpivot_with_percentages(CURRENT_RESULTS)})
    WHERE measured_at IS NOT NULL AND sample_type IS NOT NULL AND {IS_COMPLETE} AND least({COUNT_COLUMNS}) >= 0),
controls AS (FROM used WHERE subject = 'sbj000'),
usual AS (SELECT sample_type, population, median(percentage) AS overall FROM controls GROUP BY ALL),
daily AS (
    SELECT sample_type, population, measured_on AS control_on, median(percentage) AS that_day
    FROM controls GROUP BY ALL),
nearest AS (
    SELECT sample_type, measured_on, first(control_on ORDER BY abs(control_on - measured_on), control_on)
               AS control_on
    FROM (SELECT DISTINCT sample_type, measured_on FROM used) JOIN daily USING (sample_type) GROUP BY ALL),
scaled AS (
    SELECT sample, population, measured_on, control_on, percentage,
           coalesce(nullif(overall, 0) / nullif(that_day, 0), 1) AS factor
    FROM used LEFT JOIN nearest USING (sample_type, measured_on)
    LEFT JOIN daily USING (sample_type, population, control_on)
    LEFT JOIN usual USING (sample_type, population))
SELECT *, percentage * factor * 100 / sum(percentage * factor) OVER (PARTITION BY sample) AS corrected
FROM scaled"""
