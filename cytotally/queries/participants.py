"""Enrolment summaries and point-in-time queries on the subject registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytotally.plans import enrolment, registry
from cytotally.queries.sql_parts import SAMPLES_WITH_SUBJECTS, union
from cytotally.queries.tables import (
    create_scratch_store,
    read_table,
    read_samples_and_subjects,
)
from cytotally.schemas import (
    AMENDMENTS,
    DAY,
    DELIVERY,
    FEED,
    SAMPLES,
    SCHEDULED_DAYS,
    SUBJECTS,
)


def head_counts_all_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct samples and subjects by project, response and sex, for every cohort and day."""
    return enrolment.head_counts(*read_samples_and_subjects(spark, data_dir))


ALL_COHORT_COUNTS_SQL = union(
    f"""SELECT condition, treatment, sample_type, {DAY}, '{breakdown}' AS breakdown, {value} AS value,
               count(DISTINCT [sample]) AS n_samples, count(DISTINCT subject) AS n_subjects
        FROM ({SAMPLES_WITH_SUBJECTS}) GROUP BY ALL"""
    for breakdown, value in [
        ("all", "NULL"),
        *[(name, name) for name in ("project", "response", "sex")],
    ]
)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct subject and sample counts in the store, in a delivery, and in both."""
    delivery = read_table(spark, data_dir, DELIVERY)
    return enrolment.approximate_head_counts(
        *read_samples_and_subjects(spark, data_dir), delivery
    )


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples and subjects remaining after each inclusion criterion of the baseline cohort."""
    return enrolment.attrition(*read_samples_and_subjects(spark, data_dir))


_CRITERIA_SQL = (
    "true",
    "subjects.subject IS NOT NULL",
    "condition = 'melanoma'",
    "treatment = 'miraclib'",
    "sample_type = 'PBMC'",
    f"{DAY} = 0",
    "response IN ('yes', 'no')",
)
ATTRITION_SQL = union(
    f"""SELECT {step}::BIGINT AS step, '{criterion}' AS criterion, count(DISTINCT sample) AS n_samples,
               count(DISTINCT samples.subject) AS n_subjects
        FROM samples LEFT JOIN subjects ON samples.subject = subjects.subject
        WHERE {" AND ".join(_CRITERIA_SQL[:step])}"""
    for step, criterion in enumerate(enrolment.ATTRITION_STEPS, start=1)
)


def visit_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subjects per project for each combination of completed visits on days 0, 7 and 14."""
    return enrolment.visit_completeness(*read_samples_and_subjects(spark, data_dir))


_VISIT_FLAGS_SQL = ", ".join(
    f"coalesce(subject IN (SELECT subject FROM samples WHERE {DAY} = {day}), false) AS has_day_{day}"
    for day in SCHEDULED_DAYS
)
VISIT_COMPLETENESS_SQL = f"""
SELECT *, n_subjects / sum(n_subjects) OVER (PARTITION BY project) AS share
FROM (SELECT * EXCLUDE (subject), count(*) AS n_subjects
      FROM (SELECT DISTINCT project, subject, {_VISIT_FLAGS_SQL} FROM subjects WHERE subject IS NOT NULL)
      GROUP BY ALL)"""


def baseline_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standardized mean differences in age and sex between response groups, per project."""
    return enrolment.baseline_balance(*read_samples_and_subjects(spark, data_dir))


BASELINE_BALANCE_SQL = f"""
WITH members AS (
    SELECT project, response, unnest(['age', 'female']) AS variable,
           unnest([if(age >= 0, age, NULL), CASE sex WHEN 'F' THEN 1 WHEN 'M' THEN 0 END]) AS x
    FROM subjects
    WHERE condition = 'melanoma' AND treatment = 'miraclib' AND response IN ('no', 'yes')
      AND subject IN (SELECT subject FROM samples WHERE sample_type = 'PBMC' AND {DAY} = 0))
SELECT project, variable, count(a) AS n_no, count(b) AS n_yes, avg(a) AS mean_no, avg(b) AS mean_yes,
       (mean_yes - mean_no) / nullif(sqrt((var_samp(a) + var_samp(b)) / 2), 0) AS std_difference
FROM (SELECT *, if(response = 'no', x, NULL) AS a, if(response = 'yes', x, NULL) AS b FROM members)
GROUP BY project, variable"""


def response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response rate per condition and treatment, with a 95% Wilson confidence interval."""
    return enrolment.response_rates(read_table(spark, data_dir, SUBJECTS))


RESPONSE_RATES_SQL = """
WITH marked AS (
    SELECT *, subject IS NOT NULL
              AND count(DISTINCT (condition, treatment, response)) OVER (PARTITION BY subject) = 1 AS sound
    FROM subjects),
rates AS (
    SELECT condition, treatment, count(DISTINCT subject) FILTER (sound) AS n_assessed,
           count(DISTINCT subject) FILTER (sound AND response = 'yes') AS n_responders,
           count(DISTINCT subject) - n_assessed AS n_in_doubt, count(*) - count(subject) AS n_unnamed,
           n_responders / nullif(n_assessed, 0) AS rate, 1.96 * 1.96 / nullif(n_assessed, 0) AS k,
           sqrt(k * rate * (1 - rate) + k * k / 4) AS margin
    FROM marked WHERE response IN ('no', 'yes') GROUP BY condition, treatment)
SELECT * EXCLUDE (k, margin), (rate + k / 2 - margin) / (1 + k) AS ci_low,
       (rate + k / 2 + margin) / (1 + k) AS ci_high
FROM rates"""


def linked_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of subjects that share sample IDs, directly or transitively."""
    return enrolment.find_linked_subjects(read_table(spark, data_dir, SAMPLES))


LINKED_SUBJECTS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.subject, b.subject AS other
    FROM samples a JOIN samples b ON a.sample = b.sample AND a.subject <> b.subject),
reach AS (
    SELECT subject, subject AS other FROM links
    UNION SELECT reach.subject, links.other FROM reach JOIN links ON reach.other = links.subject)
SELECT subject, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY subject"""


def subject_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save and return the SCD Type 2 history of each subject's attributes."""
    history_df = registry.build_subject_history(read_table(spark, data_dir, AMENDMENTS))
    return create_scratch_store(spark, data_dir).replace(
        registry.SUBJECT_HISTORY, history_df
    )


SUBJECT_HISTORY_SQL = """
WITH states AS (
    SELECT *,
           if(amendment_kind = 'withdraw', NULL, (project, condition, age, sex, treatment, response)) AS state
    FROM subject_amendments
    QUALIFY row_number() OVER (PARTITION BY subject, amended_at ORDER BY amendment_id DESC) = 1),
starts AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY subject ORDER BY amended_at))
SELECT subject, amended_at AS valid_from,
       lead(amended_at) OVER (PARTITION BY subject ORDER BY amended_at) AS valid_to,
       project, condition, age, sex, treatment, response
FROM starts QUALIFY amendment_kind <> 'withdraw'"""


def response_as_of_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lab result to the subject's treatment and response as of its measurement time."""
    feed = read_table(spark, data_dir, FEED)
    amendments = read_table(spark, data_dir, AMENDMENTS)
    return registry.response_as_of_measurement(feed, amendments)


RESPONSE_AS_OF_SQL = """
SELECT message_id, sample, m.subject,
       CASE WHEN amendment_id IS NULL THEN 'none' WHEN amendment_kind = 'withdraw' THEN 'withdrawn'
            ELSE 'recorded' END AS state,
       amendment_id, if(state = 'recorded', a.treatment, NULL) AS treatment,
       if(state = 'recorded', a.response, NULL) AS response
FROM sample_feed m LEFT JOIN subject_amendments a ON m.subject = a.subject AND amended_at <= measured_at
WHERE message_kind <> 'retract'
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY amended_at DESC, amendment_id DESC) = 1"""
