"""Spark session setup and helpers for materializing intermediate results.

Anything that truncates lineage is written to the shared directory set by ``spark.checkpoint.dir``,
so a job survives the loss of any executor.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass

from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from cytotally.sources import files

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Neither helps a batch application, and both slow down the planning of every stage.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # A run generates several hundred classes, and streaming queries reuse them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Every sort and aggregate first zeroes a whole memory page, which can be 64 MiB by default.
    "spark.buffer.pageSize": "4m",
    # Arrow buffers grow by doubling, so cap batches sent to Python just below a power of two.
    ARROW_BATCH_BYTES_KEY: str(7 << 18),
}

_PROCESS_ID = uuid.uuid4()


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("cytotally")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder, which goes when the process ends.
    A cluster must name one, since its executors cannot see each other's disks.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        if not checkpoint_dir:
            checkpoint_dir = tempfile.mkdtemp(prefix="cytotally-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


@contextmanager
def session_defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any that the user has already set."""
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)


class ScratchDir:
    """A temporary subdirectory of the shared directory. Closing it removes only its own files and broadcasts."""

    def __init__(self, spark: SparkSession, scratch_id: uuid.UUID | None = None):
        self.spark = spark
        self._root = (
            f"{get_shared_dir(spark)}/cytotally-{(scratch_id or uuid.uuid4()).hex}"
        )
        self._broadcasts: list[Broadcast] = []

    def new_path(self) -> str:
        return f"{self._root}/{uuid.uuid4().hex}"

    def spill(self, df: DataFrame, path: str | None = None) -> DataFrame:
        """Write `df` as Parquet to `path` (default: `new_path()`) and read it back in this instance's session."""
        path = path or self.new_path()
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def broadcast(self, value) -> Broadcast:
        self._broadcasts.append(
            broadcast_var := self.spark.sparkContext.broadcast(value)
        )
        return broadcast_var

    def close(self) -> None:
        while self._broadcasts:
            self._broadcasts.pop().destroy()
        files.remove(self.spark, self._root)


class _ThreadLocalScopes:
    """Track each thread's `innermost` scope. Pickles as empty, since task closures may reference it."""

    def __init__(self):
        self.innermost: ContextVar[ScratchDir | None] = ContextVar(
            "scratch", default=None
        )

    def __reduce__(self):
        return _ThreadLocalScopes, ()


_SCOPES = _ThreadLocalScopes()


def get_session_scratch(spark: SparkSession) -> ScratchDir:
    """Return the scratch directory that backs lazy results. Close it once they have all been read."""
    return ScratchDir(spark, _PROCESS_ID)


def get_current_scratch(spark: SparkSession) -> ScratchDir:
    """Return the scratch directory of the innermost `scratch_scope`, falling back to the session's."""
    return _SCOPES.innermost.get() or get_session_scratch(spark)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[ScratchDir]:
    """Clean up the block's scratch files and broadcasts on exit. Save any results before the block ends."""
    with closing(ScratchDir(spark)) as scratch:
        token = _SCOPES.innermost.set(scratch)
        try:
            yield scratch
        finally:
            _SCOPES.innermost.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` with a reliable checkpoint, for plans that read it several times."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_stats(df: DataFrame) -> DataFrame:
    """Like `checkpoint`, but also give the planner accurate size statistics.

    Use it on an aggregate that is joined back to a large table. Spark then broadcasts the aggregate
    if it is below the session's broadcast threshold, and shuffles otherwise.
    """
    return get_current_scratch(df.sparkSession).spill(df)


@dataclass(frozen=True)
class SizedCheckpoint:
    """A materialized DataFrame, its row count, and whether Spark will broadcast it in a join."""

    rows: DataFrame
    count: int
    is_small: bool


def checkpoint_with_size(df: DataFrame) -> SizedCheckpoint:
    """Like `checkpoint_with_stats`, but also return the size. Rows are counted during the write."""
    spark = df.sparkSession
    observation = Observation()
    scratch = get_current_scratch(spark)
    path = scratch.new_path()
    df = scratch.spill(df.observe(observation, expr("count(*) AS n_rows")), path)
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return SizedCheckpoint(
        df, observation.get["n_rows"], files.size(spark, path) <= threshold
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast join threshold. Reads no data."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently. Wait for all of them, then raise the first failure, if any."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
