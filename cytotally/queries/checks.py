"""Constraint checks on the stored tables, and data quality reports on a delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytotally.operators import profiling
from cytotally.plans import quality
from cytotally.queries.sql_parts import (
    COUNT_COLUMNS,
    IS_COMPLETE,
    TOTAL_COUNT_EXPR,
    unpivot_with_percentages,
    union,
)
from cytotally.queries.tables import read_lookups, read_table, read_samples_and_subjects
from cytotally.schemas import (
    DAY,
    DELIVERY,
    LOOKUPS,
    POPULATIONS,
    SAMPLES,
    SUBJECTS,
    Dataset,
)


def _read_tables(
    spark: SparkSession, data_dir: str, *tables: Dataset
) -> dict[Dataset, DataFrame]:
    return {table: read_table(spark, data_dir, table) for table in tables}


def _violations_sql(
    table: Dataset, column: str, violation_predicate: str, value: str | None = None
) -> str:
    return f"""SELECT '{table.name}' AS table_name, '{column}' AS rule, {table.key[0]} AS key,
                      {value or column} AS value, count(*) AS n_rows
               FROM {table.name} WHERE {violation_predicate} GROUP BY ALL"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored subjects and samples with a null in a required column."""
    tables = _read_tables(spark, data_dir, SUBJECTS, SAMPLES)
    return quality.rule_violations(tables, "not_null").drop("constraint", "value")


NULL_VALUES_SQL = "SELECT * EXCLUDE (value) FROM ({})".format(
    union(
        _violations_sql(table, column, f"{column} IS NULL", "NULL")
        for table in (SUBJECTS, SAMPLES)
        for column in table.columns[1:]
        if column != "response"
    )
)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate primary keys in the subjects and samples tables."""
    tables = _read_tables(spark, data_dir, SUBJECTS, SAMPLES)
    return quality.key_violations(tables).drop("constraint", "value")


BAD_KEYS_SQL = union(
    f"""SELECT '{table}' AS table_name, if({key} IS NULL, 'null', 'duplicate') AS rule,
               {key} AS key, count(*) AS n_rows
        FROM {table} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""
    for table, key in (("subjects", "subject"), ("samples", "sample"))
)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values missing from their lookup table, and samples that reference an unknown subject."""
    samples, subjects = read_samples_and_subjects(spark, data_dir)
    lookups = read_lookups(spark, data_dir)
    return quality.foreign_key_violations(subjects, samples, lookups).drop("constraint")


UNMATCHED_VALUES_SQL = union(
    _violations_sql(
        table, column, f"{column} IS NOT NULL AND {column} NOT IN ({parent_keys_sql})"
    )
    for table, column, parent_keys_sql in (
        (SUBJECTS, "condition", "SELECT name FROM condition_ref"),
        (SUBJECTS, "treatment", "SELECT name FROM treatment_ref"),
        (SAMPLES, "sample_type", "SELECT name FROM sample_type_ref"),
        (SAMPLES, "subject", "SELECT subject FROM subjects WHERE subject IS NOT NULL"),
    )
)


def check_id_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subject, project and sample IDs that lack the expected prefix."""
    tables = _read_tables(spark, data_dir, SUBJECTS, SAMPLES)
    return quality.rule_violations(tables, "id_pattern").drop("constraint")


BAD_PREFIXES_SQL = union(
    _violations_sql(table, column, f"NOT regexp_matches({column}, '^{prefix}')")
    for table, column, prefix in (
        (SUBJECTS, "subject", "[sS][bB][jJ]"),
        (SUBJECTS, "project", "[pP][rR][jJ]"),
        (SAMPLES, "sample", "[sS][aA][mM][pP][lL][eE]"),
    )
)


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative ages, days and cell counts."""
    tables = _read_tables(spark, data_dir, SUBJECTS, SAMPLES)
    return quality.rule_violations(tables, "non_negative", "bigint").drop("constraint")


NEGATIVE_NUMBERS_SQL = union(
    _violations_sql(table, column, f"{column} < 0")
    for table, columns in ((SUBJECTS, ["age"]), (SAMPLES, [DAY, *POPULATIONS]))
    for column in columns
)


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subjects with an invalid sex code."""
    tables = _read_tables(spark, data_dir, SUBJECTS)
    return quality.rule_violations(tables, "allowed_values").drop("constraint")


BAD_SEX_CODES_SQL = _violations_sql(SUBJECTS, "sex", "sex NOT IN ('M', 'F', 'unknown')")


def check_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subjects with an invalid response code, or with a response but no treatment."""
    tables = _read_tables(spark, data_dir, SUBJECTS)
    return quality.rule_violations(tables, "conditional").drop("constraint")


BAD_RESPONSES_SQL = _violations_sql(
    SUBJECTS,
    "response",
    "response IS NOT NULL AND (treatment = 'none' OR response NOT IN ('yes', 'no'))",
)


def constraint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize constraint violations in the stored tables, with a row count per violated rule."""
    samples, subjects = read_samples_and_subjects(spark, data_dir)
    return quality.constraint_summary(subjects, samples, read_lookups(spark, data_dir))


CONSTRAINT_SUMMARY_SQL = union(
    f"""SELECT table_name, '{constraint}' AS "constraint", rule, sum(n_rows)::BIGINT AS n_rows,
               min(key) AS first_key
        FROM ({violations_sql}) GROUP BY ALL"""
    for constraint, violations_sql in {
        "not_null": NULL_VALUES_SQL,
        "primary_key": BAD_KEYS_SQL,
        "foreign_key": UNMATCHED_VALUES_SQL,
        "id_pattern": BAD_PREFIXES_SQL,
        "non_negative": NEGATIVE_NUMBERS_SQL,
        "allowed_values": BAD_SEX_CODES_SQL,
        "conditional": BAD_RESPONSES_SQL,
    }.items()
)


def check_positive_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples with a non-positive total count. `quality.check_totals` also returns a pass/fail result."""
    return quality.check_totals(read_table(spark, data_dir, SAMPLES)).violations.drop(
        "constraint"
    )


FAILED_TOTALS_SQL = _violations_sql(
    SAMPLES, "total_count", f"{TOTAL_COUNT_EXPR} <= 0", TOTAL_COUNT_EXPR
)


def project_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and invalid rows per project, to assess a delivery before loading it."""
    return quality.summarize_project_quality(
        read_table(spark, data_dir, DELIVERY), read_lookups(spark, data_dir)
    )


PROJECT_QUALITY_SQL = f"""
WITH faults AS (
    SELECT project, copies,
           {" OR ".join(f"{c} IS NULL" for c in DELIVERY.columns if c != "response")} AS m,
           coalesce(least(age, {DAY}, {COUNT_COLUMNS}) < 0, false) AS n,
           {TOTAL_COUNT_EXPR} <= 0 AS b,
           {" OR ".join(f"({c} IS NOT NULL AND {c} NOT IN (FROM {c}_ref))" for c in LOOKUPS)} AS u,
           count(sample) OVER (PARTITION BY sample) > 1 AS c
    FROM (SELECT *, count(*) AS copies FROM cell_counts GROUP BY ALL))
SELECT project, sum(copies)::BIGINT AS n_rows, count(*) AS distinct_rows, count(*) FILTER (m) AS missing,
       count(*) FILTER (n) AS negative, count(*) FILTER (b) AS bad_total, count(*) FILTER (u) AS unlisted,
       count(*) FILTER (c) AS contested, count(*) FILTER (NOT (m OR n OR b OR u OR c)) AS clean
FROM faults GROUP BY project"""


def attribute_level_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which delivery columns are functionally dependent on the subject rather than varying by sample."""
    return quality.profile_attribute_dependencies(read_table(spark, data_dir, DELIVERY))


ATTRIBUTE_LEVELS_SQL = union(
    f"""SELECT '{column}' AS column_name, count(*) AS n_subjects, coalesce(sum(n), 0)::BIGINT AS n_pairs,
               count(*) FILTER (n > 1) AS varying_subjects, coalesce(max(n), 0) AS max_values,
               n_pairs = n_subjects AS subject_level
        FROM (SELECT count(*) AS n FROM (SELECT DISTINCT subject, {column} FROM cell_counts)
              WHERE subject IS NOT NULL GROUP BY subject)"""
    for column in DELIVERY.columns
    if column != "subject"
)


def lookup_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivery values missing from the lookup tables and suggest the likely correct spelling."""
    return quality.find_typo_candidates(
        read_table(spark, data_dir, DELIVERY), read_lookups(spark, data_dir)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each delivery column: null count, distinct count, min, max and most frequent value."""
    return profiling.profile_columns(read_table(spark, data_dir, DELIVERY))


COLUMN_PROFILE_SQL = union(
    f"""WITH top AS (SELECT {column} AS v, count(*) AS n FROM cell_counts WHERE v IS NOT NULL
                     GROUP BY v ORDER BY n DESC, v LIMIT 1)
        SELECT '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null,
               count(DISTINCT {column}) AS n_distinct, min({column})::VARCHAR AS min_value,
               max({column})::VARCHAR AS max_value, (SELECT v::VARCHAR FROM top) AS top_value,
               coalesce((SELECT n FROM top), 0) AS top_count
        FROM cell_counts"""
    for column in DELIVERY.columns
)


def duplicate_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical sets of five cell counts stored under different sample IDs."""
    return quality.find_duplicate_measurements(read_table(spark, data_dir, SAMPLES))


DUPLICATE_MEASUREMENTS_SQL = f"""
SELECT {COUNT_COLUMNS}, count(DISTINCT sample) AS n_samples, count(DISTINCT subject) AS n_subjects,
       min(sample) AS first_sample
FROM samples WHERE sample IS NOT NULL AND {IS_COMPLETE} GROUP BY ALL HAVING n_samples > 1"""


def replicate_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate assay repeatability (pooled standard deviation) from visits with replicate samples."""
    return quality.replicate_precision(read_table(spark, data_dir, SAMPLES))


REPLICATE_PRECISION_SQL = f"""
WITH replicates AS (
    SELECT *, percentage - avg(percentage) OVER visit AS deviation
    FROM ({unpivot_with_percentages(f"FROM samples WHERE {IS_COMPLETE}")})
    WHERE subject IS NOT NULL AND sample_type IS NOT NULL AND {DAY} IS NOT NULL
    WINDOW visit AS (PARTITION BY subject, sample_type, {DAY}, population) QUALIFY count(*) OVER visit > 1)
SELECT sample_type, population, count(DISTINCT (subject, {DAY})) AS n_visits, count(*) AS n_tubes,
       sqrt(sum(deviation * deviation) / (n_tubes - n_visits)) AS repeatability_sd
FROM replicates GROUP BY sample_type, population"""
