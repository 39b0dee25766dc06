"""Streaming jobs that maintain tables. Each micro-batch reads and writes only the buckets of affected keys.

Jobs that consume the laboratory feed keep each sample's latest message in Spark's state store. Each
micro-batch receives the affected samples, each with its latest message.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cytotally.operators.joins import skew_join, union_all
from cytotally.plans import load
from cytotally.plans.cohort import CELL_COMPOSITION
from cytotally.plans.frequencies import FAILED_TOTALS, FREQUENCIES, relative_frequencies
from cytotally.plans.longitudinal import SERIES_KEYS
from cytotally.plans.maintenance import get_latest_messages
from cytotally.runtime import run_concurrently, checkpoint_with_stats
from cytotally.schemas import (
    BASELINE_DAY,
    DAY,
    DELIVERY,
    IS_RESULT,
    LOOKUPS,
    POPULATIONS,
    SAMPLES,
    Dataset,
)
from cytotally.sources import csv_files, csv_records, files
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

LIVE_FREQUENCIES = FREQUENCIES.renamed("live_frequencies").extended("message_id bigint")
LIVE_FAILED_TOTALS = FAILED_TOTALS.renamed("live_failed_totals").extended(
    "message_id bigint"
)
LIVE_RESULTS = SAMPLES.renamed("live_complete_results")
LIVE_FOLLOW_UPS = SAMPLES.renamed("live_follow_ups", key=(*SERIES_KEYS, "sample"))
LIVE_BASELINES = Dataset(
    "live_baseline_sums",
    "subject string, sample_type string, "
    + ", ".join(f"{p} decimal(38)" for p in POPULATIONS),
    key=tuple(SERIES_KEYS),
)
LIVE_CHANGES = Dataset(
    "live_baseline_changes",
    f"sample string, population string, subject string, sample_type string, {DAY} bigint, "
    "percentage double, baseline double, change double",
    key=LIVE_FOLLOW_UPS.key,
)

# Subject and sample rows staged for deduplication. `stored` flags rows already in the target table.
_STAGED_DELIVERY = DELIVERY.extended("table_name string, stored boolean")
_UNSEEN_ROWS = "unseen_rows"


def stream_deliveries(
    store: Store, folder: str, pace: Pace = Pace(), single_line: bool = False
) -> DataFrame:
    """Append new rows from incoming CSV files to the five stored tables and return the stored rows.

    The first step parses new files like `read_csv` and stages their rows as Parquet. The second
    deduplicates them against Spark's state store, which holds every distinct row, so no micro-batch
    reads the stored subjects or samples. The state is seeded at startup with rows written by other
    jobs. A previously seen row is never appended again, even if it has since been withdrawn.
    """
    spark = store.spark
    staging_dir = f"{store.root}/_streams/landed"

    def stage_tables(tables: dict[Dataset, DataFrame], stored: bool) -> None:
        tagged_dfs = (
            df.withColumn("table_name", lit(table.name)) for table, df in tables.items()
        )
        union_all(tagged_dfs).withColumn("stored", lit(stored)).write.parquet(
            staging_dir, mode="append"
        )

    def stage_csv_batch(batch: MicroBatch) -> None:
        if (parsed_df := csv_files.parse_typed_rows(batch.rows, DELIVERY)) is not None:
            parsed_df = checkpoint_with_stats(parsed_df)
            stage_tables(
                {table: parsed_df.select(table.columns) for table in load.DATA_TABLES},
                stored=False,
            )

    def append_new_rows(batch: MicroBatch) -> None:
        new_df = batch.rows.filter("is_new")
        run_concurrently(
            spark,
            *[
                partial(
                    store.append,
                    t,
                    new_df.filter(new_df.table_name == t.name),
                    batch.label,
                )
                for t in load.DATA_TABLES
            ],
            *[partial(load.extend_lookup, store, column, new_df) for column in LOOKUPS],
        )

    files.make_dir(spark, staging_dir)
    staging_reader = spark.readStream.schema(_STAGED_DELIVERY.schema).options(
        **pace.source_options()
    )
    deduplicated_df = deduplicate_with_new_flag(
        staging_reader.parquet(files.escape_glob(staging_dir)), known="stored"
    )
    append_step = StreamStep(
        _UNSEEN_ROWS, deduplicated_df, append_new_rows, load.STORED_TABLES
    )

    versions = [
        store.version(table, ignoring=_UNSEEN_ROWS) for table in load.DATA_TABLES
    ]
    seed_marker = f"{staging_dir}/_knows-{'-'.join(map(str, versions))}"
    if any(versions) and not files.exists(spark, seed_marker):
        stage_tables(
            {table: store.read(table, missing_ok=True) for table in load.DATA_TABLES},
            stored=True,
        )
        run_steps(store, Pace(), append_step)
        files.write_text(spark, seed_marker, "")
    lines_df = csv_records.scan_lines(
        spark.readStream.options(**pace.source_options()), folder, single_line
    )
    run_steps(
        store,
        pace,
        StreamStep("delivered_files", lines_df, stage_csv_batch),
        append_step,
    )
    return load.read_stored_rows(store)


def stream_frequencies(store: Store, feed_path: str, pace: Pace = Pace()) -> DataFrame:
    """Maintain frequencies for each sample's latest result and quarantine results that fail validation."""
    outputs = {
        LIVE_FREQUENCIES: partial(relative_frequencies, keep=["message_id"]),
        LIVE_FAILED_TOTALS: CELL_COMPOSITION.failing,
    }

    def process_batch(batch: MicroBatch) -> None:
        results_df = batch.rows.filter(IS_RESULT)
        run_concurrently(
            store.spark,
            *[
                partial(
                    store.merge, dataset, transform(results_df), batch.rows, batch.label
                )
                for dataset, transform in outputs.items()
            ],
        )

    latest_df = get_latest_messages(read_feed(store.spark, feed_path, pace))
    run_steps(
        store, pace, StreamStep("frequencies", latest_df, process_batch, list(outputs))
    )
    return store.read(LIVE_FREQUENCIES, missing_ok=True)


def _compute_baseline_changes(
    follow_ups_df: DataFrame, baseline_sums_df: DataFrame
) -> DataFrame:
    counts_df = baseline_sums_df.select(
        *SERIES_KEYS, *[col(p).cast("double") for p in POPULATIONS]
    )
    baselines_df = CELL_COMPOSITION.wide(CELL_COMPOSITION.passing(counts_df)).select(
        *SERIES_KEYS,
        *[
            col(population).alias(f"{population}_baseline")
            for population in POPULATIONS
        ],
    )
    return CELL_COMPOSITION.stack(
        skew_join(
            CELL_COMPOSITION.wide(CELL_COMPOSITION.with_total(follow_ups_df)),
            baselines_df,
            SERIES_KEYS,
        ),
        ["sample", *SERIES_KEYS, DAY],
        percentage="{}",
        baseline="{}_baseline",
        change="{} - {}_baseline",
    )


def stream_baseline_changes(
    store: Store, feed_path: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each follow-up's change from its series' pooled baseline, regardless of arrival order.

    Baselines are stored as running sums per series. Each micro-batch updates the sums, then recomputes
    its own follow-ups and those of any series whose sums changed.
    """
    is_follow_up = f"{DAY} > {BASELINE_DAY}"

    def get_signed_baseline_counts(df: DataFrame, sign: int) -> DataFrame:
        return df.selectExpr(
            *SERIES_KEYS,
            *[f"if({is_follow_up}, 0, {sign} * {p}) AS {p}" for p in POPULATIONS],
        )

    def process_batch(batch: MicroBatch) -> None:
        read_snapshot = partial(store.read, missing_ok=True, before=batch.label)
        batch_keys_df = batch.rows.select("sample")
        eligible_df = batch.rows.filter(
            f"{IS_RESULT} AND {DAY} >= {BASELINE_DAY}"
        ).dropna(subset=list(SERIES_KEYS))
        new_df = CELL_COMPOSITION.complete(eligible_df).select(LIVE_RESULTS.columns)
        old_df = checkpoint_with_stats(read_snapshot(LIVE_RESULTS, among=batch_keys_df))
        deltas_df = union_all(
            [
                get_signed_baseline_counts(new_df, 1),
                get_signed_baseline_counts(old_df, -1),
            ]
        )
        sums_df = update_running_sums(store, LIVE_BASELINES, deltas_df, batch)

        dependent_df = read_snapshot(
            LIVE_FOLLOW_UPS, among=sums_df.filter("changed").select(*SERIES_KEYS)
        )
        recompute_df = checkpoint_with_stats(
            union_all(
                [
                    new_df.filter(is_follow_up),
                    dependent_df.join(batch_keys_df, "sample", "anti"),
                ]
            )
        )
        invalidated_df = union_all([old_df.filter(is_follow_up), recompute_df])
        run_concurrently(
            store.spark,
            partial(store.merge, LIVE_RESULTS, new_df, old_df, batch.label),
            partial(
                store.merge,
                LIVE_FOLLOW_UPS,
                new_df.filter(is_follow_up),
                old_df.filter(is_follow_up),
                batch.label,
            ),
            partial(
                store.merge,
                LIVE_CHANGES,
                _compute_baseline_changes(recompute_df, sums_df),
                invalidated_df,
                batch.label,
            ),
        )

    latest_df = get_latest_messages(read_feed(store.spark, feed_path, pace))
    outputs = [LIVE_RESULTS, LIVE_BASELINES, LIVE_FOLLOW_UPS, LIVE_CHANGES]
    run_steps(store, pace, StreamStep("changes", latest_df, process_batch, outputs))
    return store.read(LIVE_CHANGES, missing_ok=True)
