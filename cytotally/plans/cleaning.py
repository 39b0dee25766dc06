"""Repair misspelt names, codes and ids, and report the effect on the trial's findings.

Analyses match strings exactly, so a patient with ``Melanoma`` or a sample from ``SBJ7`` is silently
excluded. Cleaning recovers these rows. Output goes to a separate store, so the input tables remain
unchanged for auditing and an interrupted run is safe to retry.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from cytotally.functions.text import normalize_text
from cytotally.operators.changes import without_repeats
from cytotally.operators.joins import reindex_summary, union_all
from cytotally.operators.repairs import RepairPlan, normalize_code
from cytotally.plans import quality, run, update
from cytotally.plans.cohort import RESPONSE_ARMS
from cytotally.runtime import run_concurrently, checkpoint_with_stats, scratch_scope
from cytotally.schemas import DAY, LOOKUPS, SAMPLES, SUBJECTS, Dataset
from cytotally.sources.store import Store

ID_COLUMNS = ("subject", "project", "sample")
VALID_CODES = {
    "sex": quality.SEX_CODES,
    "response": (RESPONSE_ARMS.first, RESPONSE_ARMS.second),
}

REPAIR_LOG = Dataset(
    "repair_log",
    "table_name string, column_name string, old_value string, new_value string, n_rows bigint",
)
CLEANING_REPORT = update.CHANGED_FINDINGS.renamed("cleaning_report")


def propose_repairs(rows: DataFrame, lookups: Mapping[str, DataFrame]) -> RepairPlan:
    """Build a repair plan for the id, code and name columns in `rows`. Nulls and other columns are unchanged.

    Ids are trimmed and their ASCII letters lowercased. A code that matches a valid code after the same
    normalisation is replaced with that code. A name missing from its lookup is replaced with the closest
    entry, provided the edit distance is at most two and at most half the length of that entry.
    """
    plan = RepairPlan(rows)
    for column in rows.columns:
        if column in ID_COLUMNS:
            plan = plan.by_rule(column, normalize_text(column))
        elif column in VALID_CODES:
            plan = plan.by_rule(column, normalize_code(column, VALID_CODES[column]))
    if table_lookups := {
        column: lookup_df
        for column, lookup_df in lookups.items()
        if column in rows.columns
    }:
        typos = checkpoint_with_stats(
            quality.find_typo_candidates(rows, table_lookups).filter(
                "2 * distance <= length(suggestion)"
            )
        )
        for column in table_lookups:
            suggestions = typos.filter(col("column_name") == column).select(
                "value", "suggestion"
            )
            plan = plan.by_table(column, suggestions)
    return plan


def save_cleaned_tables(
    store: Store, tables: Mapping[Dataset, DataFrame], lookups: Mapping[str, DataFrame]
) -> None:
    """Write the repaired tables, the `REPAIR_LOG` and a copy of the lookups.

    Rows that are identical after repair are deduplicated. Rows that share an id but still differ are all kept.
    """
    planning_tasks = [
        partial(propose_repairs, df.select(t.columns), lookups)
        for t, df in tables.items()
    ]
    plans = dict(zip(tables, run_concurrently(store.spark, *planning_tasks)))
    repair_log = union_all(
        plan.log().withColumn("table_name", lit(table.name))
        for table, plan in plans.items()
    )
    cleaned_dfs = run_concurrently(
        store.spark,
        *[partial(without_repeats, plan.applied()) for plan in plans.values()],
    )
    outputs = {
        t: df.sortWithinPartitions(*t.sorted_by) for t, df in zip(plans, cleaned_dfs)
    }
    outputs |= {REPAIR_LOG: repair_log} | {
        LOOKUPS[column]: lookup_df for column, lookup_df in lookups.items()
    }
    run_concurrently(
        store.spark,
        *[partial(store.replace, dataset, df) for dataset, df in outputs.items()],
    )


def summarize_table_health(
    tables: Mapping[Dataset, DataFrame], lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the union of two count reports: ``rows`` per table and ``unmatched`` rows per foreign key."""
    violations = quality.foreign_key_violations(
        tables[SUBJECTS], tables[SAMPLES], lookups
    )
    unmatched_counts = violations.groupBy(col("rule").alias("label")).agg(
        expr("sum(n_rows) AS count")
    )
    unmatched_counts = reindex_summary(
        unmatched_counts, "label", ["subject", *lookups]
    ).fillna(0)
    row_counts = [
        df.selectExpr(
            "'rows' AS report", f"'{table.name}' AS label", "count(*) AS count"
        )
        for table, df in tables.items()
    ]
    return union_all(
        [*row_counts, unmatched_counts.withColumn("report", lit("unmatched"))]
    )


def clean_trial(
    store: Store,
    samples: DataFrame,
    subjects: DataFrame,
    lookups: Mapping[str, DataFrame],
    settings: run.Settings = run.Settings(),
) -> DataFrame:
    """Write cleaned tables to `store`, run all reports on them, and save and return the differences.

    The result compares the findings and the `summarize_table_health` counts before and after cleaning,
    in the format of `update.compare_findings`. Cleaning is idempotent.
    """
    input_tables = {SUBJECTS: subjects, SAMPLES: samples}

    def compute_original_findings() -> DataFrame:
        findings = update.compute_findings(samples, subjects, settings)
        return checkpoint_with_stats(
            union_all([findings, summarize_table_health(input_tables, lookups)])
        )

    def clean_and_run_reports() -> DataFrame:
        save_cleaned_tables(store, input_tables, lookups)
        run.run_trial(store, settings, run.REPORT_STAGES)
        cleaned_tables = {table: store.read(table) for table in input_tables}
        return union_all(
            [
                run.read_saved_reports(store),
                summarize_table_health(cleaned_tables, lookups),
            ]
        )

    with scratch_scope(store.spark):
        changes = update.compare_findings(
            *run_concurrently(
                store.spark, compute_original_findings, clean_and_run_reports
            ),
            settings.alpha,
        )
        return store.replace(CLEANING_REPORT, changes.orderBy("report", "label", DAY))
