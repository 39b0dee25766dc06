"""Apply laboratory results and registry amendments to an ongoing trial and refresh its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from cytotally.operators.joins import union_all
from cytotally.plans import comparison, maintenance, run, subset
from cytotally.runtime import checkpoint_with_stats, scratch_scope
from cytotally.schemas import DAY, SAMPLES, SUBJECTS, Dataset
from cytotally.sources.store import Store

FINDINGS_BEFORE = Dataset(
    "findings_before_update",
    f"report string, label string, {DAY} bigint, count bigint, p_adj double",
)
CHANGED_FINDINGS = Dataset(
    "changed_findings",
    f"report string, label string, {DAY} bigint, count_before bigint, count_after bigint, "
    "p_adj_before double, p_adj_after double, finding string",
    "csv",
)


def compute_findings(
    samples: DataFrame, subjects: DataFrame, settings: run.Settings
) -> DataFrame:
    """Compute the reports that `read_saved_reports` would return for these tables, without saving them."""
    points = comparison.cohort_points(samples, subjects, settings.cohort)
    test_results = comparison.compare_responders(
        points.filter(col("population").isin(*settings.populations))
    )
    baseline = subset.baseline_subset(
        samples, subjects, settings.cohort, settings.baseline_day
    )
    required_columns = {
        column
        for report in subset.HEAD_COUNT_REPORTS
        for column in (report.entity, report.group)
    }
    baseline = checkpoint_with_stats(baseline.select(sorted(required_columns)))
    return run.union_reports(
        {comparison.TEST_RESULTS: test_results}
        | {r.dataset: r.of(baseline) for r in subset.HEAD_COUNT_REPORTS}
    )


def compare_findings(before: DataFrame, after: DataFrame, alpha: float) -> DataFrame:
    """Diff two `union_reports` results. `finding` marks each test's significance as gained, lost, kept or none."""
    snapshots = {"before": before, "after": after}
    combined_df = union_all(
        df.withColumn("_side", lit(side)) for side, df in snapshots.items()
    )
    pivoted_df = combined_df.groupBy("report", "label", DAY).agg(
        *[
            expr(f"max({metric}) FILTER (WHERE _side = '{side}') AS {metric}_{side}")
            for metric in ("count", "p_adj")
            for side in snapshots
        ]
    )
    is_test = col("report") == comparison.TEST_RESULTS.name
    was_significant, is_significant = (
        col(f"p_adj_{side}") <= alpha for side in snapshots
    )
    finding = (
        when(was_significant & is_significant, "kept")
        .when(was_significant, "lost")
        .when(is_significant, "gained")
        .otherwise("none")
    )
    count_columns = {
        f"count_{side}": when(~is_test, expr(f"coalesce(count_{side}, 0)"))
        for side in snapshots
    }
    return pivoted_df.withColumns(count_columns | {"finding": when(is_test, finding)})


def update_trial(
    store: Store,
    feed: DataFrame,
    amendments: DataFrame,
    settings: run.Settings = run.Settings(),
) -> DataFrame:
    """Merge both feeds, refresh all reports, and save and return the changes in the findings.

    Amendments are applied last, so withdrawing a subject also deletes their newly merged results.
    The merges are idempotent: replaying the same feeds leaves the table rows unchanged. Findings are
    snapshotted before any change, so retrying an interrupted run still compares against that snapshot.
    """
    run.require_complete_load(store)
    # This idempotency key stays the same until a comparison is saved or another delivery is loaded.
    update_id = (
        f"update-{store.version(CHANGED_FINDINGS)}-{run.get_last_load_attempt(store)}"
    )
    with scratch_scope(store.spark):
        if not store.has_written(FINDINGS_BEFORE, update_id):
            before = compute_findings(
                store.read(SAMPLES), store.read(SUBJECTS), settings
            )
            store.replace(FINDINGS_BEFORE, before, update_id)
        maintenance.merge_feed(store, feed)
        maintenance.merge_amendments(store, amendments)
    run.run_trial(store, settings, run.REPORT_STAGES)
    changes = compare_findings(
        store.read(FINDINGS_BEFORE), run.read_saved_reports(store), settings.alpha
    )
    return store.replace(CHANGED_FINDINGS, changes.orderBy("report", "label", DAY))
