"""Queries that ingest deliveries and update the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytotally.plans import load, maintenance
from cytotally.queries.sql_parts import (
    COUNT_COLUMNS,
    CURRENT_RESULTS,
    DELIVERED_SAMPLES,
    SAMPLE_COLUMNS,
    SUBJECT_COLUMNS,
    union,
)
from cytotally.queries.tables import create_scratch_store, read_table
from cytotally.schemas import (
    AMENDMENTS,
    DAY,
    DELIVERY,
    DELIVERY_LINES,
    FEED,
    LOOKUPS,
    SAMPLES,
    SUBJECTS,
)
from cytotally.sources import csv_lines


def _split_csv_line_sql(line: str) -> str:
    field_pattern = '("([^"]|"")*"|[^",]*)'
    return f"""CASE WHEN regexp_full_match({line}, '{field_pattern}(,{field_pattern})*') THEN list_transform(
        regexp_extract_all({line} || ',', '{field_pattern},', 1),
        lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)) END"""


_BAD_NUMBER_SQL = " OR ".join(
    f"NOT regexp_full_match({column}, '-?[0-9]{{1,18}}')"
    for column, dtype in DELIVERY.types.items()
    if dtype == "bigint"
)
_PARSED_LINES_SQL = f"""
WITH headers AS (
    SELECT *, {_split_csv_line_sql("header")} AS names
    FROM (SELECT file_name, min(line_no) AS first_line,
                 regexp_replace(arg_min(line_text, line_no), '^' || chr(65279), '') AS header
          FROM count_file_lines GROUP BY file_name)),
records AS (
    SELECT *, {", ".join(f"nullif(fields[list_position(names, '{c}')], '') AS {c}" for c in DELIVERY.columns)}
    FROM (SELECT *, {_split_csv_line_sql("line_text")} AS fields FROM count_file_lines JOIN headers USING (file_name)
          WHERE line_no > first_line AND line_text <> '' AND line_text <> header)),
parsed AS (
    SELECT *, CASE
        WHEN list_sort(list_filter(names, lambda n: n IN {DELIVERY.columns}))
             IS DISTINCT FROM {sorted(DELIVERY.columns)} THEN 'bad_header'
        WHEN len(fields) IS DISTINCT FROM len(names) THEN 'bad_shape'
        WHEN {_BAD_NUMBER_SQL} THEN 'bad_number' ELSE 'accepted' END AS outcome
    FROM records)"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV deliveries into typed rows using each file's column order, quarantining malformed lines."""
    return load.parse_raw_lines(
        create_scratch_store(spark, data_dir),
        read_table(spark, data_dir, DELIVERY_LINES),
    )


ACCEPTED_LINES_SQL = f"""{_PARSED_LINES_SQL}
SELECT file_name, line_no,
       {", ".join(f"TRY_CAST({column} AS {dtype}) AS {column}" for column, dtype in DELIVERY.types.items())}
FROM parsed WHERE outcome = 'accepted'"""


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header mismatches and line counts by parse outcome for each delivered file."""
    return csv_lines.audit_files(read_table(spark, data_dir, DELIVERY_LINES), DELIVERY)


FILE_AUDIT_SQL = f"""{_PARSED_LINES_SQL}
SELECT file_name,
       len(list_filter({DELIVERY.columns}, lambda c: c NOT IN coalesce(headers.names, [])))
           AS missing_columns,
       coalesce(len(list_filter(headers.names, lambda n: n NOT IN {DELIVERY.columns})), 0) AS extra_columns,
       count(outcome) AS data_lines,
       {", ".join(f"count(*) FILTER (outcome = '{o}') AS {o}" for o in (*csv_lines.REJECTION_REASONS, "accepted"))}
FROM headers LEFT JOIN parsed USING (file_name) GROUP BY file_name, headers.names"""


def validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a delivery with the constraints enforced, and count its rows per key and status."""
    return load.validated_load(
        create_scratch_store(spark, data_dir), read_table(spark, data_dir, DELIVERY)
    )


LOAD_STATUSES_SQL = f"""
WITH people AS (
    SELECT subject AS key, CASE
        WHEN {" OR ".join(f"{column} IS NULL" for column in SUBJECTS.columns[:-1])} THEN 'missing'
        WHEN NOT regexp_matches(subject, '^[sS][bB][jJ]') OR NOT regexp_matches(project, '^[pP][rR][jJ]')
             OR age < 0 OR sex NOT IN ('M', 'F', 'unknown') OR response NOT IN ('yes', 'no')
             OR (response IS NOT NULL AND treatment = 'none') THEN 'invalid'
        WHEN count(*) OVER (PARTITION BY subject) > 1 THEN 'conflict' ELSE 'loaded' END AS status
    FROM (SELECT DISTINCT {SUBJECT_COLUMNS} FROM cell_counts)),
tubes AS (
    SELECT sample AS key, CASE
        WHEN {" OR ".join(f"{column} IS NULL" for column in SAMPLES.columns)} THEN 'missing'
        WHEN NOT regexp_matches(sample, '^[sS][aA][mM][pP][lL][eE]') OR least({DAY}, {COUNT_COLUMNS}) < 0
             THEN 'invalid'
        WHEN count(*) OVER (PARTITION BY sample) > 1 THEN 'conflict'
        WHEN subject NOT IN (SELECT key FROM people WHERE people.status = 'loaded') THEN 'orphan'
        ELSE 'loaded' END AS status
    FROM ({DELIVERED_SAMPLES}))
SELECT 'subjects' AS table_name, key, status, count(*) AS n_rows FROM people GROUP BY ALL
UNION ALL SELECT 'samples', key, status, count(*) FROM tubes GROUP BY ALL"""


def lookup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert a delivery's new values into the lookup tables and return the updated lookups."""
    store = create_scratch_store(spark, data_dir, *LOOKUPS.values())
    return load.extend_lookups(store, read_table(spark, data_dir, DELIVERY))


EXTENDED_LOOKUPS_SQL = union(
    f"""SELECT '{column}_ref' AS table_name, name, name NOT IN (FROM {column}_ref) AS added
        FROM (FROM {column}_ref UNION SELECT {column} FROM cell_counts WHERE {column} <> '')"""
    for column in LOOKUPS
)


def samples_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a delivery's new rows to the samples table and return the updated table."""
    store = create_scratch_store(spark, data_dir, SAMPLES)
    return maintenance.append_samples(store, read_table(spark, data_dir, DELIVERY))


APPENDED_SAMPLES_SQL = f"""
SELECT *, false AS appended FROM samples
UNION ALL SELECT *, true FROM ({DELIVERED_SAMPLES} EXCEPT SELECT * FROM samples)"""


def samples_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the samples table from a delivery and return the added, removed and changed sample IDs."""
    store = create_scratch_store(spark, data_dir, SAMPLES)
    return maintenance.reload_samples(store, read_table(spark, data_dir, DELIVERY))


RELOAD_CHANGES_SQL = f"""
WITH stored AS (SELECT sample, list_sort(list(({SAMPLE_COLUMNS}))) AS content FROM samples GROUP BY sample),
fresh AS (
    SELECT sample, list_sort(list(({SAMPLE_COLUMNS}))) AS content FROM ({DELIVERED_SAMPLES}) GROUP BY sample)
SELECT coalesce(stored.sample, fresh.sample) AS sample,
       CASE WHEN stored.content IS NULL THEN 'added' WHEN fresh.content IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       coalesce(len(stored.content), 0) AS old_rows, coalesce(len(fresh.content), 0) AS new_rows
FROM stored FULL JOIN fresh ON stored.sample IS NOT DISTINCT FROM fresh.sample
WHERE stored.content IS DISTINCT FROM fresh.content"""


def samples_merge_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the lab feed's results, corrections and retractions into samples and return the updated table."""
    return maintenance.merge_feed(
        create_scratch_store(spark, data_dir, SAMPLES),
        read_table(spark, data_dir, FEED),
    )


MERGED_SAMPLES_SQL = f"""
SELECT *, 'kept' AS origin FROM samples ANTI JOIN sample_feed USING (sample)
UNION ALL
SELECT {SAMPLE_COLUMNS}, if(sample IN (SELECT sample FROM samples), 'updated', 'inserted')
FROM ({CURRENT_RESULTS})"""


def subjects_merge_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge registry amendments into subjects and return the result. Withdrawals cascade to samples."""
    store = create_scratch_store(spark, data_dir, SUBJECTS, SAMPLES)
    return maintenance.merge_amendments(store, read_table(spark, data_dir, AMENDMENTS))


MERGED_SUBJECTS_SQL = f"""
WITH decided AS (
    SELECT * FROM subject_amendments
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY amended_at DESC, amendment_id DESC) = 1),
merged AS (
    SELECT *, 'kept' AS outcome FROM subjects ANTI JOIN decided USING (subject)
    UNION ALL BY NAME
    SELECT {SUBJECT_COLUMNS}, if(subject IN (SELECT subject FROM subjects), 'updated', 'inserted') AS outcome
    FROM decided WHERE amendment_kind <> 'withdraw'
    UNION ALL BY NAME
    SELECT subject, 'withdrawn' AS outcome FROM decided WHERE amendment_kind = 'withdraw')
SELECT *, (SELECT count(*) FROM samples WHERE samples.subject = merged.subject) AS sample_rows FROM merged"""


def flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored tables as one denormalized CSV delivery and read it back."""
    return maintenance.export_flat(
        create_scratch_store(spark, data_dir, SUBJECTS, SAMPLES)
    )


EMPTY_AS_NULL_SQL = ", ".join(
    f"nullif({column}, '') AS {column}" if dtype == "string" else column
    for column, dtype in DELIVERY.types.items()
)
FLAT_ROWS_SQL = (
    f"SELECT {EMPTY_AS_NULL_SQL} FROM samples LEFT JOIN subjects USING (subject)"
)
