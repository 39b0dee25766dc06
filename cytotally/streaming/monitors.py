"""Streaming jobs that publish a small report after each micro-batch of the laboratory feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, unix_micros

from cytotally.functions.dates import MICROS_PER_HOUR, utc_epoch_day
from cytotally.operators.joins import skew_join
from cytotally.plans import comparison
from cytotally.plans.cohort import CELL_COMPOSITION, Cohort, join_subject_attributes
from cytotally.plans.maintenance import get_latest_messages
from cytotally.plans.subset import HEAD_COUNT_REPORTS
from cytotally.runtime import run_concurrently, checkpoint_with_stats
from cytotally.schemas import (
    BASELINE_DAY,
    COUNT_FIELDS,
    DAY,
    IS_RESULT,
    SUBJECTS,
    Dataset,
)
from cytotally.sources.store import Store
from cytotally.streaming.runner import (
    MicroBatch,
    Pace,
    StreamStep,
    update_running_sums,
    read_feed,
    run_steps,
    deduplicate_with_new_flag,
)

DAILY_INTAKE = Dataset(
    "daily_intake",
    "measured_on date, sample_type string, "
    "n_messages bigint, n_late bigint, n_failed bigint, total_cells bigint",
)
COHORT_MEMBERS = SUBJECTS.renamed("live_cohort_members")
BASELINE_SAMPLES = Dataset(
    "live_baseline_tubes", "sample string, subject string", key=("sample",)
)
SAMPLES_PER_SUBJECT = Dataset(
    "live_baseline_tube_counts", "subject string, tubes bigint", key=("subject",)
)
LIVE_COHORT_COUNTS = Dataset(
    "live_head_counts",
    "report string, label string, count bigint",
    "csv",
    partition_by=("report",),
)
COHORT_SAMPLES = Dataset(
    "live_cohort_tubes",
    f"sample string, response string, {DAY} bigint, weight bigint, {COUNT_FIELDS}",
    key=("sample",),
)
LIVE_TESTS = Dataset(
    "live_responder_comparison",
    f"population string, {DAY} bigint, n_no bigint, n_yes bigint, p_value double, p_adj double",
    "csv",
)


def _apply_report_deltas(
    store: Store, report: Dataset, keys: list[str], deltas: DataFrame, batch: MicroBatch
) -> DataFrame:
    """Add the batch's deltas to the report's pre-batch snapshot, so that replays are idempotent."""
    previous = store.read(report, missing_ok=True, before=batch.label)
    sums = [
        F.sum(column).alias(column) for column in report.columns if column not in keys
    ]
    return previous.unionByName(deltas).groupBy(keys).agg(*sums)


def stream_daily_intake(
    store: Store, feed_path: str, late_after_hours: int = 24, pace: Pace = Pace()
) -> DataFrame:
    """Maintain message counts (total, late, failed) and cell totals by UTC measurement date and sample type."""
    keys = ["measured_on", "sample_type"]
    results = read_feed(store.spark, feed_path, pace).filter(
        f"{IS_RESULT} AND measured_at IS NOT NULL"
    )
    delay = unix_micros("sent_at") - unix_micros("measured_at")
    messages = CELL_COMPOSITION.with_total(results).select(
        "message_id",
        date_from_unix_date(utc_epoch_day("measured_at").cast("int")).alias(
            "measured_on"
        ),
        "sample_type",
        (delay > late_after_hours * MICROS_PER_HOUR).alias("late"),
        "total_count",
    )

    def process_batch(batch: MicroBatch) -> None:
        deltas = batch.rows.filter("is_new").selectExpr(
            *keys,
            "1L AS n_messages",
            "bigint(late) AS n_late",
            "bigint(total_count <= 0) AS n_failed",
            "greatest(total_count, 0) AS total_cells",
        )
        store.replace(
            DAILY_INTAKE,
            _apply_report_deltas(store, DAILY_INTAKE, keys, deltas, batch),
            batch.label,
        )

    run_steps(
        store,
        pace,
        StreamStep(
            "intake", deduplicate_with_new_flag(messages), process_batch, [DAILY_INTAKE]
        ),
    )
    return store.read(DAILY_INTAKE, missing_ok=True)


def _compute_cohort_count_deltas(
    sample_counts: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute report deltas from per-subject baseline sample counts (`tubes`) and their deltas (`tubes_gain`).

    Each current sample belongs to one subject, so even the distinct counts are additive across subjects.
    """
    delta_exprs = {
        "sample": "tubes_gain",
        "subject": "bigint(sign(tubes) - sign(tubes - tubes_gain))",
    }
    stack_args = ", ".join(
        f"'{r.name}', {r.group}, {delta_exprs[r.entity]}" for r in HEAD_COUNT_REPORTS
    )
    return (
        skew_join(members, sample_counts, ["subject"])
        .selectExpr(
            "subject",
            f"stack({len(HEAD_COUNT_REPORTS)}, {stack_args}) AS (report, label, count)",
        )
        .distinct()
        .drop("subject")
    )


def stream_head_counts(
    store: Store,
    feed_path: str,
    subjects: DataFrame,
    cohort: Cohort = Cohort(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally maintain the baseline cohort's three count reports from each batch's deltas.

    The cohort's `subjects` are stored in a bucketed table on first start and stay fixed for the stream's lifetime.
    """
    keys = ["report", "label"]
    store.merge(
        COHORT_MEMBERS, cohort.subjects(subjects), subjects.limit(0), once="start"
    )

    def process_batch(batch: MicroBatch) -> None:
        sample_ids = batch.rows.select("sample")
        new_samples = cohort.samples(batch.rows.filter(IS_RESULT), BASELINE_DAY).dropna(
            subset="subject"
        )
        replaced = checkpoint_with_stats(
            store.read(
                BASELINE_SAMPLES, missing_ok=True, before=batch.label, among=sample_ids
            )
        )
        sample_deltas = new_samples.selectExpr("subject", "1 AS tubes").union(
            replaced.selectExpr("subject", "-1 AS tubes")
        )
        sample_counts = update_running_sums(
            store, SAMPLES_PER_SUBJECT, sample_deltas, batch
        ).filter("changed")
        report_deltas = _compute_cohort_count_deltas(
            sample_counts,
            store.read(COHORT_MEMBERS, among=sample_counts.select("subject")),
        )
        updated_counts = _apply_report_deltas(
            store, LIVE_COHORT_COUNTS, keys, report_deltas, batch
        ).filter("count > 0")
        run_concurrently(
            store.spark,
            lambda: store.merge(BASELINE_SAMPLES, new_samples, replaced, batch.label),
            lambda: store.replace(
                LIVE_COHORT_COUNTS,
                updated_counts.sortWithinPartitions(keys),
                batch.label,
            ),
        )

    latest_messages = get_latest_messages(read_feed(store.spark, feed_path, pace))
    outputs = [BASELINE_SAMPLES, SAMPLES_PER_SUBJECT, LIVE_COHORT_COUNTS]
    run_steps(
        store, pace, StreamStep("head_counts", latest_messages, process_batch, outputs)
    )
    return store.read(LIVE_COHORT_COUNTS, missing_ok=True)


def stream_responder_monitor(
    store: Store,
    feed_path: str,
    subjects: DataFrame,
    cohort: Cohort = Cohort(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Publish the responder comparison on the current results, without correcting for sequential testing.

    Only the current batch's results are joined to `subjects`. A single new value can shift all ranks, so
    the statistical tests are recomputed over all of the cohort's stored results.
    """

    def process_batch(batch: MicroBatch) -> None:
        samples = CELL_COMPOSITION.passing(cohort.samples(batch.rows.filter(IS_RESULT)))
        with_response = join_subject_attributes(
            samples, cohort.subjects(subjects), ["response"]
        )
        store.merge(COHORT_SAMPLES, with_response, batch.rows, batch.label)
        observations = CELL_COMPOSITION.long(
            CELL_COMPOSITION.with_total(store.read(COHORT_SAMPLES)),
            ["response", DAY, "weight"],
        )
        test_results = comparison.compare_responders(observations)
        store.replace(LIVE_TESTS, comparison.sort_for_report(test_results), batch.label)

    latest_messages = get_latest_messages(read_feed(store.spark, feed_path, pace))
    run_steps(
        store,
        pace,
        StreamStep(
            "responders", latest_messages, process_batch, [COHORT_SAMPLES, LIVE_TESTS]
        ),
    )
    return store.read(LIVE_TESTS, missing_ok=True)
