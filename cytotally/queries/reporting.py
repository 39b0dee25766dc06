"""End-to-end queries on the stored tables: report publishing, updates, cleaning and de-identified release."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cytotally.operators.anonymity import derive_hmac_keys
from cytotally.plans import cleaning, publishing, release, run, update
from cytotally.queries import analysis, checks, loading
from cytotally.queries.sql_parts import (
    COUNT_COLUMNS,
    SAMPLE_COLUMNS,
    SUBJECT_COLUMNS,
    with_adjusted_p_values,
    union,
)
from cytotally.queries.tables import (
    create_scratch_store,
    read_lookups,
    read_table,
    read_samples_and_subjects,
)
from cytotally.runtime import get_session_scratch
from cytotally.schemas import (
    AMENDMENTS,
    DAY,
    FEED,
    LOOKUPS,
    POPULATIONS,
    SAMPLES,
    SUBJECTS,
)

LYMPHOCYTES = POPULATIONS[:4]
# This secret is public, so use it only to preview a release. The `release` command requires a real one.
PREVIEW_SECRET = b"preview only"


def reports_publish(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    populations: Sequence[str] = LYMPHOCYTES,
) -> DataFrame:
    """Publish the reports (lymphocytes by default) under fixed names, then read them back and count their rows."""
    store = create_scratch_store(spark, data_dir, SUBJECTS, SAMPLES)
    settings = run.Settings(populations=tuple(populations))
    return publishing.publish(
        store, folder or get_session_scratch(spark).new_path(), settings
    )


_SELECTED_TESTS_SQL = with_adjusted_p_values(
    f"SELECT * EXCLUDE (p_adj) FROM ({analysis.RESPONDER_COMPARISON_SQL}) WHERE population IN {LYMPHOCYTES}"
)
_PUBLISHED_ROWS_SQL = {
    "2-initial-analysis-results.parquet": analysis.FREQUENCIES_SQL,
    **{
        f"3-boxplot-{p.replace('_', '-')}.json": f"FROM boxes WHERE population = '{p}'"
        for p in LYMPHOCYTES
    },
    "3-stats.csv": "FROM chosen",
    "3-sig-stats.csv": "FROM chosen WHERE p_adj <= 0.05",
    "4-baseline-pbmc-miraclib-melanoma.csv": analysis.BASELINE_SUBSET_SQL,
    "4-samples-per-project.csv": analysis.SAMPLES_PER_PROJECT_SQL,
    "4-subjects-by-resp.csv": analysis.SUBJECTS_BY_RESPONSE_SQL,
    "4-subjects-by-sex.csv": analysis.SUBJECTS_BY_SEX_SQL,
}
PUBLISHED_REPORTS_SQL = f"""
WITH chosen AS MATERIALIZED ({_SELECTED_TESTS_SQL}), boxes AS MATERIALIZED ({analysis.BOX_SUMMARY_SQL})
SELECT '3-stats.csv' AS output, population, {DAY}, NULL::BIGINT AS row_count, p_value, p_adj FROM chosen
UNION ALL BY NAME """ + union(
    f"SELECT '{name}' AS output, count(*) AS row_count FROM ({query})"
    for name, query in _PUBLISHED_ROWS_SQL.items()
)


def trial_update_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test results and cohort counts before and after merging the laboratory and registry feeds."""
    feed_df = read_table(spark, data_dir, FEED)
    amendments_df = read_table(spark, data_dir, AMENDMENTS)
    return update.update_trial(
        create_scratch_store(spark, data_dir, SUBJECTS, SAMPLES), feed_df, amendments_df
    )


_FINDINGS_SQL = f"""
SELECT 'responder_comparison' AS report, population AS label, {DAY}, p_adj
FROM ({analysis.RESPONDER_COMPARISON_SQL})
UNION ALL BY NAME SELECT * FROM ({analysis.HEAD_COUNT_REPORTS_SQL})"""
_FINDINGS_COMPARISON_SQL = f"""
WITH earlier AS ({_FINDINGS_SQL}),
later AS (WITH samples AS (FROM new_samples), subjects AS (FROM new_subjects) {_FINDINGS_SQL})
SELECT report, coalesce(a.label, b.label) AS label, coalesce(a.{DAY}, b.{DAY}) AS {DAY},
       if(report = 'responder_comparison', NULL, coalesce(a.count, 0)) AS count_before,
       if(report = 'responder_comparison', NULL, coalesce(b.count, 0)) AS count_after,
       a.p_adj AS p_adj_before, b.p_adj AS p_adj_after,
       CASE WHEN report <> 'responder_comparison' THEN NULL
            WHEN a.p_adj <= 0.05 AND b.p_adj <= 0.05 THEN 'kept'
            WHEN a.p_adj <= 0.05 THEN 'lost' WHEN b.p_adj <= 0.05 THEN 'gained' ELSE 'none' END AS finding
FROM (SELECT *, to_json((label, {DAY})) AS key FROM earlier) a
FULL JOIN (SELECT *, to_json((label, {DAY})) AS key FROM later) b USING (report, key)"""
CHANGED_FINDINGS_SQL = f"""
WITH amended AS MATERIALIZED ({loading.MERGED_SUBJECTS_SQL}),
new_subjects AS (SELECT {SUBJECT_COLUMNS} FROM amended WHERE outcome <> 'withdrawn'),
new_samples AS MATERIALIZED (
    SELECT {SAMPLE_COLUMNS} FROM ({loading.MERGED_SAMPLES_SQL})
    ANTI JOIN (FROM amended WHERE outcome = 'withdrawn') USING (subject))
FROM ({_FINDINGS_COMPARISON_SQL})"""


def trial_cleaning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare findings, row counts and unmatched keys before and after cleaning names, codes and IDs."""
    samples_df, subjects_df = read_samples_and_subjects(spark, data_dir)
    return cleaning.clean_trial(
        create_scratch_store(spark, data_dir),
        samples_df,
        subjects_df,
        read_lookups(spark, data_dir),
    )


def _normalize_text_sql(text: str) -> str:
    return f"translate(trim({text}, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _match_lookup_name_sql(column: str) -> str:
    # DuckDB measures edit distance in bytes. With ASCII lookup names, a one-byte placeholder can replace non-ASCII characters.
    distance_expr = rf"levenshtein(regexp_replace({_normalize_text_sql(column)}, '[^\x00-\x7F]', chr(1), 'g'), listed)"
    return f"""coalesce((
        SELECT if(distance <= 2 AND 2 * distance <= length(name), name, NULL)
        FROM (SELECT name, {_normalize_text_sql("name")} AS listed, {distance_expr} AS distance FROM {column}_ref)
        ORDER BY name <> {column}, distance, name LIMIT 1), {column}) AS {column}"""


_DATA_QUALITY_SQL = f"""
SELECT 'rows' AS report, 'subjects' AS label, count(*) AS count FROM subjects
UNION ALL SELECT 'rows', 'samples', count(*) FROM samples
UNION ALL SELECT 'unmatched', rule, coalesce(sum(n_rows), 0)::BIGINT
FROM (SELECT unnest({["subject", *LOOKUPS]}) AS rule) LEFT JOIN ({checks.UNMATCHED_VALUES_SQL}) USING (rule)
GROUP BY rule"""
CLEANED_FINDINGS_SQL = f"""
WITH new_subjects AS MATERIALIZED (
    SELECT DISTINCT * REPLACE (
        {_normalize_text_sql("subject")} AS subject, {_normalize_text_sql("project")} AS project,
        {_match_lookup_name_sql("condition")}, {_match_lookup_name_sql("treatment")},
        CASE {_normalize_text_sql("sex")} WHEN 'm' THEN 'M' WHEN 'f' THEN 'F' WHEN 'unknown' THEN 'unknown'
             ELSE sex END AS sex,
        CASE {_normalize_text_sql("response")} WHEN 'yes' THEN 'yes' WHEN 'no' THEN 'no'
             ELSE response END AS response)
    FROM subjects),
new_samples AS MATERIALIZED (
    SELECT DISTINCT * REPLACE (
        {_normalize_text_sql("sample")} AS sample, {_normalize_text_sql("subject")} AS subject,
        {_match_lookup_name_sql("sample_type")})
    FROM samples)
FROM ({_FINDINGS_COMPARISON_SQL})
UNION ALL BY NAME
SELECT report, label, a.count AS count_before, b.count AS count_after
FROM ({_DATA_QUALITY_SQL}) a
JOIN (WITH samples AS (FROM new_samples), subjects AS (FROM new_subjects) {_DATA_QUALITY_SQL}) b
     USING (report, label)"""


def deidentified_release(
    spark: SparkSession,
    data_dir: str,
    secret: bytes = PREVIEW_SECRET,
    k: int = release.MIN_GROUP_SIZE,
) -> DataFrame:
    """Preview the de-identified counts released to external researchers. The default secret is public."""
    return release.save_release(
        create_scratch_store(spark, data_dir, SUBJECTS, SAMPLES), secret, k
    )


_INNER_KEY, _OUTER_KEY = (
    f"unhex('{key.hex()}')" for key in derive_hmac_keys(PREVIEW_SECRET)
)
RELEASED_ROWS_SQL = f"""
WITH candidates AS (
    SELECT *, if(age >= 0, least(age // 10 * 10, 90), NULL) AS age_band
    FROM subjects SEMI JOIN samples USING (subject) QUALIFY count(*) OVER (PARTITION BY subject) = 1),
finest AS (
    SELECT *, 0 AS level, count(*) OVER (PARTITION BY project, condition, treatment, sex, age_band) AS n
    FROM candidates),
coarser AS (
    SELECT * REPLACE (NULL AS project, 1 AS level,
                      count(*) OVER (PARTITION BY condition, treatment, sex, age_band) AS n)
    FROM finest WHERE n < 5),
coarsest AS (
    SELECT * REPLACE (NULL AS sex, NULL AS age_band, 2 AS level,
                      count(*) OVER (PARTITION BY condition, treatment) AS n)
    FROM coarser WHERE n < 5)
SELECT sha256({_OUTER_KEY} || unhex(sha256({_INNER_KEY} || encode(subject)))) AS pseudonym,
       level::BIGINT AS level, project, condition, treatment, sex, age_band, n AS group_size, response,
       sample_type, {DAY}, {COUNT_COLUMNS}
FROM (FROM finest UNION ALL FROM coarser UNION ALL FROM coarsest) JOIN samples USING (subject) WHERE n >= 5"""
