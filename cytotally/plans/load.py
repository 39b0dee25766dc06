"""Load a denormalised delivery into the subjects, samples and lookup tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from cytotally.operators.changes import find_new_rows
from cytotally.operators.constraints import any_violation_sql, not_null
from cytotally.operators.counting import find_duplicate_keys
from cytotally.operators.joins import union_all, with_membership_flag
from cytotally.plans import quality
from cytotally.runtime import (
    checkpoint,
    run_concurrently,
    checkpoint_with_stats,
    scratch_scope,
)
from cytotally.schemas import DELIVERY, LOOKUPS, SAMPLES, SUBJECTS, Dataset
from cytotally.sources import csv_lines
from cytotally.sources.csv_files import read_csv
from cytotally.sources.store import Store

DATA_TABLES = (SUBJECTS, SAMPLES)
STORED_TABLES = (*DATA_TABLES, *LOOKUPS.values())

VIOLATIONS = Dataset(
    "violations",
    "table_name string, constraint string, rule string, key string, value string, n_rows bigint",
)
QUARANTINE_TABLES = {
    t: t.renamed(f"quarantined_{t.name}").extended("status string") for t in DATA_TABLES
}
REJECTED_LINES = Dataset(
    "rejected_lines",
    "file_name string, line_no bigint, reason string, line_text string",
)


def split(delivery: DataFrame, table: Dataset) -> DataFrame:
    """Select the table's columns from a delivery and deduplicate. Rows that share a key but differ are all kept."""
    return delivery.select(table.columns).distinct()


def _append_with_flag(
    store: Store, table: Dataset, rows: DataFrame, flag_column: str
) -> DataFrame:
    """Append `rows` and return the full table, with `flag_column` true for the appended rows."""
    if store.append(table, checkpoint(rows)):
        return store.read_marked(table, flag_column)
    return store.read(table).withColumn(flag_column, lit(False))


def extend_lookup(store: Store, column: str, rows: DataFrame) -> DataFrame:
    """Append the column's new, non-empty values to its lookup table, creating the table if needed.

    Returns the stored lookup with `table_name`, `name` and an `added` flag for the new values.
    """
    lookup = LOOKUPS[column]
    names = rows.select(col(column).alias("name")).filter("name <> ''").distinct()
    new_names = names.join(store.read(lookup, missing_ok=True), "name", "left_anti")
    return _append_with_flag(store, lookup, new_names, "added").select(
        lit(lookup.name).alias("table_name"), "*"
    )


def extend_lookups(store: Store, delivery: DataFrame) -> DataFrame:
    """Run `extend_lookup` for every lookup table and union the results."""
    return union_all(
        run_concurrently(
            store.spark, *[partial(extend_lookup, store, c, delivery) for c in LOOKUPS]
        )
    )


def append_new_rows(store: Store, table: Dataset, delivery: DataFrame) -> DataFrame:
    """Append the delivered rows that are not already in the table. Retries are idempotent.

    Returns the full table, with the new rows flagged as `appended`.
    """
    existing_df = store.read(table, missing_ok=True)
    return _append_with_flag(
        store,
        table,
        find_new_rows(delivery.select(table.columns), existing_df),
        "appended",
    )


def load_delivery(
    store: Store,
    csv_path: str,
    strict: bool = False,
    single_line: bool = False,
    before_write: Callable[[], object] = lambda: None,
) -> None:
    """Overwrite subjects and samples with a CSV delivery, and extend the lookups.

    Rows that violate a constraint are still loaded and are listed in `VIOLATIONS`. If `strict`, they fail
    the job before anything is written. Foreign keys need no check: every sample row includes its
    subject, and all new names are added to the lookups. For `single_line`, see `read_csv`.

    `before_write` is called after the delivery is accepted and before any table is modified.
    """
    spark = store.spark
    with scratch_scope(spark):
        delivery = checkpoint_with_stats(
            read_csv(spark, csv_path, DELIVERY, single_line)
        )
        tables = {
            table: split(delivery, table).sortWithinPartitions(*table.sorted_by)
            for table in DATA_TABLES
        }
        if strict:
            violations = quality.table_violations(tables[SUBJECTS], tables[SAMPLES])
            quality.CheckResult("The delivery breaks constraints", violations).enforce()
        before_write()
        subjects, samples = run_concurrently(
            spark, *[partial(store.replace, table, df) for table, df in tables.items()]
        )
    run_concurrently(
        spark,
        lambda: store.replace(VIOLATIONS, quality.table_violations(subjects, samples)),
        *[
            partial(
                extend_lookup,
                store,
                column,
                subjects if column in SUBJECTS.columns else samples,
            )
            for column in LOOKUPS
        ],
    )


def read_stored_rows(store: Store) -> DataFrame:
    """Union the five stored tables, tagging rows with `table_name` and filling missing columns with null."""
    return union_all(
        store.read(table, missing_ok=True).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in STORED_TABLES
    )


def _with_load_status(rows: DataFrame, table: Dataset) -> DataFrame:
    """Add a `status` column to deduplicated rows: the first failed check, or ``loaded`` if all pass."""
    not_null_rules = [*map(not_null, table.key), *quality.get_rules(table, "not_null")]
    other_rules = [rule for rule in quality.RULES[table] if rule not in not_null_rules]
    # A null-safe join filters neither side, so both can reuse the shuffle that deduplicated `rows`.
    flagged_df = with_membership_flag(
        rows,
        find_duplicate_keys(rows, table.key),
        table.key,
        "_contested",
        null_safe=True,
    )
    status_sql = f"""CASE WHEN {any_violation_sql(not_null_rules)} THEN 'missing' WHEN {any_violation_sql(other_rules)} THEN 'invalid'
                      WHEN _contested THEN 'conflict' ELSE 'loaded' END AS status"""
    return flagged_df.selectExpr(*table.columns, status_sql)


def validated_load(
    store: Store, delivery: DataFrame, strict: bool = False
) -> DataFrame:
    """Store only the rows that satisfy all constraints, and quarantine the rest with a status.

    The status is ``missing`` (a required value is null), ``invalid``, ``conflict`` (another row has the
    same key), ``orphan`` (the sample's subject was not loaded) or ``loaded``. If `strict`, any violation
    fails the job before anything is written. Returns row counts per table, key and status.
    """
    subjects = checkpoint(_with_load_status(split(delivery, SUBJECTS), SUBJECTS))
    samples = _with_load_status(split(delivery, SAMPLES), SAMPLES)
    samples = with_membership_flag(
        samples, subjects.filter("status = 'loaded'"), ["subject"], "_known"
    )
    orphan_status_sql = (
        "if(status = 'loaded' AND NOT _known, 'orphan', status) AS status"
    )
    tables_with_status = {
        SUBJECTS: subjects,
        SAMPLES: checkpoint(samples.selectExpr(*SAMPLES.columns, orphan_status_sql)),
    }

    statuses = union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name", f"{table.key[0]} AS key", "status"
        )
        for table, df in tables_with_status.items()
    )
    if strict:
        quality.CheckResult(
            "The delivery breaks constraints", statuses.filter("status <> 'loaded'")
        ).enforce()
    run_concurrently(
        store.spark,
        *[
            partial(store.replace, target, df.filter(f"status {operator} 'loaded'"))
            for table, df in tables_with_status.items()
            for target, operator in ((table, "="), (QUARANTINE_TABLES[table], "<>"))
        ],
    )
    return statuses.groupBy(statuses.columns).agg(expr("count(*) AS n_rows"))


def parse_raw_lines(store: Store, lines: DataFrame) -> DataFrame:
    """Parse raw delivery lines into typed rows. Malformed lines are written to `REJECTED_LINES` with a reason."""
    parsed_df = csv_lines.parse_lines(
        lines, csv_lines.infer_file_layouts(lines, DELIVERY), DELIVERY
    )
    parsed_df = checkpoint(
        parsed_df.withColumn("line_text", expr("if(reason IS NULL, NULL, line_text)"))
    )
    store.replace(REJECTED_LINES, parsed_df.filter("reason IS NOT NULL"))
    return parsed_df.filter("reason IS NULL").drop("line_text", "reason")
