"""Streaming sources and the runner that applies each micro-batch to a store.

A job's offsets and state are checkpointed under ``<store>/_streams``, so restarting it on the same
store resumes it. Spark then replays the in-flight batch. Writes use their batch's label as an
idempotency key, so the store skips those that were already committed.

No job sets a watermark: corrections can arrive arbitrarily late and must still be applied.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from cytotally.runtime import checkpoint_with_stats, scratch_scope, session_defaults
from cytotally.schemas import FEED, Dataset
from cytotally.sources import files
from cytotally.sources.store import Store

# State grows with the number of samples, so keep it on disk rather than on the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings and the per-batch input limit: `max_files` if set, otherwise `max_bytes`.

    Without an `interval`, such as ``"5 minutes"``, a job processes all available data and returns.
    """

    max_bytes: int = 16 << 30
    max_files: int | None = None
    interval: str | None = None

    def source_options(self) -> dict:
        if self.max_files:
            return {"maxFilesPerTrigger": self.max_files}
        return {"maxBytesPerTrigger": self.max_bytes}

    def trigger(self) -> dict:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows and the label that makes its writes idempotent."""

    rows: DataFrame
    label: str


@dataclass(frozen=True)
class StreamStep:
    """A stream, its micro-batch handler (`apply`) and the datasets that the handler writes."""

    name: str
    stream: DataFrame
    apply: Callable[[MicroBatch], object]
    outputs: Sequence[Dataset] = ()


def read_feed(spark: SparkSession, path: str, trigger_config: Pace) -> DataFrame:
    """Stream laboratory messages from a Parquet directory or a single Parquet file."""
    files.require_exists(spark, files.escape_glob(path))
    # Spark can stream from a single file only if the path is a glob pattern.
    parent_dir, slash, name = files.escape_glob(path.rstrip("/")).rpartition("/")
    reader = spark.readStream.schema(FEED.schema).options(
        **trigger_config.source_options()
    )
    return reader.parquet(f"{parent_dir}{slash}{{{name}}}")


def deduplicate_with_new_flag(stream: DataFrame, known: str | None = None) -> DataFrame:
    """Deduplicate each batch and set `is_new` for rows not seen in any earlier batch.

    Rows where the column named by `known` is true are treated as already seen.

    `dropDuplicates` would send all copies of a row to one task, whereas partial aggregation combines them
    before the shuffle. In a stream, `current_timestamp()` is the batch timestamp, even on replay.
    """
    timestamped = stream.withColumn(
        "_batch", expr(f"if({known or False}, 0, unix_micros(current_timestamp()))")
    )
    is_new = expr("min(_batch) = max(_batch) AND min(_batch) > 0 AS is_new")
    return timestamped.groupBy(
        [column for column in stream.columns if column != known]
    ).agg(is_new)


def update_running_sums(
    store: Store, dataset: Dataset, deltas: DataFrame, batch: MicroBatch
) -> DataFrame:
    """Add a batch's deltas to the stored sums per key, and delete keys whose sums are all 0.

    Return one row per key in `deltas` with each sum, its delta (``<name>_gain``) and whether any has `changed`.
    """
    sum_types = {
        name: dtype for name, dtype in dataset.types.items() if name not in dataset.key
    }
    net_deltas = deltas.groupBy(*dataset.key).agg(
        *[
            F.sum(col(name).cast(dtype)).alias(f"{name}_gain")
            for name, dtype in sum_types.items()
        ]
    )
    previous = store.read(
        dataset, missing_ok=True, before=batch.label, among=deltas.select(*dataset.key)
    )
    totals = {name: expr(f"coalesce({name}, 0) + {name}_gain") for name in sum_types}
    has_changed = expr(" OR ".join(f"{name}_gain <> 0" for name in sum_types))
    updated = checkpoint_with_stats(
        net_deltas.join(previous, list(dataset.key), "left").withColumns(
            totals | {"changed": has_changed}
        )
    )
    changed = updated.filter("changed")
    store.merge(
        dataset,
        changed.filter(" OR ".join(f"{name} <> 0" for name in sum_types)),
        changed,
        batch.label,
    )
    return updated


def _start_query(
    store: Store, trigger_config: Pace, step: StreamStep
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID has the same lifetime as the checkpoint, and therefore as the batch ID sequence.
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Materializing the batch runs the stateful operator exactly once. It also moves the rows to the
        # store's session, which has adaptive query execution, and gives the planner size statistics.
        with scratch_scope(store.spark) as scratch:
            step.apply(
                MicroBatch(
                    scratch.spill(batch_df), f"{step.name}-{query_id}-{batch_id}"
                )
            )
        for dataset in step.outputs:
            store.prune(dataset)

    with session_defaults(store.spark, _STATE_STORE_DEFAULTS):
        return (
            step.stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{store.root}/_streams/{step.name}")
            .trigger(**trigger_config.trigger())
            .foreachBatch(process_batch)
            .start()
        )


def run_steps(store: Store, trigger_config: Pace, *steps: StreamStep) -> None:
    """Run steps until they finish or one is stopped, propagating failures. Each step may feed the next.

    With a trigger interval they run concurrently. Otherwise each processes its backlog before the next starts.
    """
    with ExitStack() as exit_stack:
        queries = []
        for step in steps:
            queries.append(_start_query(store, trigger_config, step))
            exit_stack.callback(queries[-1].stop)
            if not trigger_config.interval:
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(1) for query in queries):
            pass
