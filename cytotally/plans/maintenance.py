"""Maintenance jobs that update the stored tables after the initial load. Each is safe to retry if interrupted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cytotally.operators.changes import diff_by_key, get_latest_per_key
from cytotally.operators.joins import (
    bloom_filter_size,
    skew_join,
    prefilter_for_join,
    union_all,
    with_membership_flag,
    anti_join,
)
from cytotally.plans.load import append_new_rows, split
from cytotally.runtime import run_concurrently, checkpoint_with_size
from cytotally.schemas import (
    DELIVERY,
    IS_RESULT,
    IS_WITHDRAWAL,
    SAMPLES,
    SUBJECTS,
    Dataset,
)
from cytotally.sources import files
from cytotally.sources.csv_files import READ_OPTIONS
from cytotally.sources.store import Store

RELOAD_REPORT = Dataset(
    "reload_report", "sample string, change string, old_rows bigint, new_rows bigint"
)
AMENDMENT_REPORT = SUBJECTS.renamed("amendment_report").extended(
    "outcome string, sample_rows bigint"
)
FLAT_EXPORT = DELIVERY.renamed("flat_export", format="csv")


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message per sample, ordered by `sent_at` then `message_id`. Supports streaming input."""
    messages = feed.filter("sample IS NOT NULL").drop("measured_at")
    return get_latest_per_key(messages, ["sample"], ["sent_at", "message_id"])


def _with_upsert_outcome(
    changes: DataFrame, target: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Label each change as ``updated`` if its key exists in `target`, otherwise as ``inserted``."""
    existing_keys = skew_join(
        target.select(key), changes.select(key), [key], "left_semi"
    ).distinct()
    outcome = expr("if(_known, 'updated', 'inserted')")
    return (
        with_membership_flag(changes, existing_keys, [key], "_known")
        .withColumn(output_col, outcome)
        .drop("_known")
    )


def append_samples(store: Store, delivery: DataFrame) -> DataFrame:
    """Append a delivery's new sample rows and return the table with those rows flagged as `appended`."""
    return append_new_rows(store, SAMPLES, delivery)


def reload_samples(store: Store, delivery: DataFrame) -> DataFrame:
    """Overwrite the samples table from a delivery and report the added, removed and changed ids.

    The report is saved first because a retry could not recompute it once the table is overwritten.
    """
    changes = diff_by_key(
        store.read(SAMPLES, missing_ok=True), delivery.select(SAMPLES.columns), "sample"
    )
    report = store.replace(RELOAD_REPORT, changes)
    store.replace(SAMPLES, split(delivery, SAMPLES))
    return report


def merge_feed(store: Store, feed: DataFrame) -> DataFrame:
    """Merge the latest message per sample: a result upserts its rows and a retraction deletes them.

    Rewrites the affected buckets, or the whole table for a large feed. Returns the merged
    table with each row's `origin`: ``kept``, ``updated`` or ``inserted``.
    """
    messages = checkpoint_with_size(get_latest_messages(feed))
    existing = prefilter_for_join(
        store.read(SAMPLES, missing_ok=True),
        messages,
        ["sample"],
        bloom_filter_size(messages),
    )
    upserts = _with_upsert_outcome(
        messages.rows.filter(IS_RESULT), existing, "sample", "origin"
    )
    dataset_with_origin = SAMPLES.extended("origin string")
    store.merge_batch(dataset_with_origin, upserts, messages)
    merged = store.read_marked(dataset_with_origin, "_merged")
    return merged.selectExpr(*SAMPLES.columns, "if(_merged, origin, 'kept') AS origin")


def merge_amendments(store: Store, amendments: DataFrame) -> DataFrame:
    """Merge the latest amendment per subject and rewrite both tables without withdrawn subjects.

    Returns the saved report of merged and withdrawn subjects, each with its `outcome` and its
    pre-merge `sample_rows` count. Writes carry an idempotency key derived from the amendments and
    the input table versions, so a retry performs only the writes that did not complete.
    """
    subjects = store.read(SUBJECTS)
    samples = store.read(SAMPLES)
    latest = checkpoint_with_size(
        get_latest_per_key(amendments, ["subject"], ["amended_at", "amendment_id"])
    )
    latest_df = latest.rows
    withdrawn = checkpoint_with_size(latest_df.filter(IS_WITHDRAWAL).select("subject"))
    upserts = latest_df.filter(f"NOT {IS_WITHDRAWAL}").select(SUBJECTS.columns)
    unchanged = anti_join(subjects, latest, ["subject"])
    candidate_matches = prefilter_for_join(
        subjects, latest, ["subject"], bloom_filter_size(latest)
    )
    outcomes = union_all(
        [
            unchanged.withColumn("outcome", lit("kept")),
            _with_upsert_outcome(upserts, candidate_matches, "subject", "outcome"),
            withdrawn.rows.withColumn("outcome", lit("withdrawn")),
        ]
    )
    sample_counts = samples.groupBy("subject").agg(expr("count(*) AS sample_rows"))
    outcomes_with_counts = skew_join(
        outcomes, sample_counts, ["subject"], "left"
    ).fillna({"sample_rows": 0})

    digest = latest_df.selectExpr("hex(bit_xor(xxhash64(to_json(struct(*)))))").first()[
        0
    ]
    job_prefix = f"amended-{digest or 0}-"
    idempotency_key = job_prefix + "-".join(
        str(store.version(table, ignoring=job_prefix)) for table in (SUBJECTS, SAMPLES)
    )
    report = store.replace(AMENDMENT_REPORT, outcomes_with_counts, idempotency_key)
    run_concurrently(
        store.spark,
        lambda: store.replace(
            SUBJECTS, report.filter("outcome <> 'withdrawn'"), idempotency_key
        ),
        lambda: store.replace(
            SAMPLES, anti_join(samples, withdrawn, ["subject"]), idempotency_key
        ),
    )
    return report


def export_flat(store: Store) -> DataFrame:
    """Export the samples joined to their subject attributes as a flat CSV delivery, and read it back.

    The files are in ``store.paths(FLAT_EXPORT)``. Samples with no matching subject have null attributes.
    As with any delivery, empty strings are read back as null.
    """
    store.replace(
        FLAT_EXPORT,
        skew_join(store.read(SAMPLES), store.read(SUBJECTS), ["subject"], "left"),
    )
    (export_dir,) = store.paths(FLAT_EXPORT)
    return (
        store.spark.read.schema(FLAT_EXPORT.schema)
        .options(**READ_OPTIONS)
        .csv(files.escape_glob(export_dir))
    )
