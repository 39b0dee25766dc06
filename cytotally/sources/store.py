"""Versioned storage for tables and reports under one root directory, with atomic commits.

Each write is an ordinary Spark write to a new numbered directory, and is committed only once Spark
has created its ``_SUCCESS`` marker::

    <root>/samples/000001-replace/
    <root>/samples/000002-merge4/_bucket=0/ ... _bucket=3/
    <root>/samples/000003-merge4/_bucket=2/
    <root>/samples/000004-append/

A merge hash-partitions the table by key and rewrites the affected buckets in full (copy-on-write).
A dataset is therefore always a list of directories of plain rows, readable in one scan: here, bucket 2
of the third commit, the other buckets of the second, and all of the fourth. Nothing is overwritten, so
a job can read a table while writing its next version. Each dataset supports one writer at a time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, isnull, lit, pmod, xxhash64

from cytotally.operators.joins import skew_join, union_all, anti_join
from cytotally.runtime import SizedCheckpoint
from cytotally.schemas import HIGH_CARDINALITY_COLUMNS, Dataset
from cytotally.sources import csv_files, files

MAX_BUCKETS = 4096
# A batch with this many keys is expected to affect every bucket, regardless of the bucket count.
BULK_KEY_THRESHOLD = 16 * MAX_BUCKETS

_READ_OPTIONS = {"csv": csv_files.LOSSLESS_READ_OPTIONS, "json": {"mode": "FAILFAST"}}
# Snappy, the default, barely compresses IDs and counts, and dictionary encoding them costs more than it saves.
_HIGH_CARDINALITY_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    **{
        f"parquet.enable.dictionary#{column}": "false"
        for column in HIGH_CARDINALITY_COLUMNS
    },
}
_WRITE_OPTIONS = {"csv": csv_files.WRITE_OPTIONS}
_BUCKET_COLUMN = "_bucket"


@dataclass(frozen=True)
class _Commit:
    number: int
    mode: str
    label: str
    path: str
    n_buckets: int = 0

    @classmethod
    def at(cls, path: str) -> _Commit:
        number, mode, n_buckets, label = re.search(
            r"/(\d+)-([a-z]+)(\d*)-?([^/]*)$", path
        ).groups()
        return cls(int(number), mode, label, path, int(n_buckets or 0))


@dataclass
class _VersionLayout:
    """The directories of a dataset version: one per bucket in `buckets`, and unbucketed ones in `loose`."""

    buckets: dict[int, str] = field(default_factory=dict)
    loose: list[str] = field(default_factory=list)

    def holding(self, buckets: Iterable[int] | None = None) -> list[str]:
        return [
            self.buckets[bucket]
            for bucket in sorted(self.buckets if buckets is None else buckets)
        ] + self.loose


def load(spark: SparkSession, dataset: Dataset, *paths: str) -> DataFrame:
    """Read files in the dataset's format with its declared schema."""
    if not paths:
        null_columns = [
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in dataset.types.items()
        ]
        return spark.range(1).limit(0).selectExpr(*null_columns)
    reader = spark.read.schema(dataset.schema).options(
        **_READ_OPTIONS.get(dataset.format, {})
    )
    df = reader.load([files.escape_glob(path) for path in paths], dataset.format)
    return df.select(dataset.columns) if dataset.partition_by else df


def save(
    dataset: Dataset, rows: DataFrame, path: str, mode: str = "errorifexists"
) -> None:
    """Write rows in the dataset's format to a new directory, adding a ``_SUCCESS`` marker on completion."""
    high_cardinality = dataset.format == "parquet" and not set(
        dataset.columns
    ).isdisjoint(HIGH_CARDINALITY_COLUMNS)
    (
        rows.write.format(dataset.format)
        .options(
            **(
                _HIGH_CARDINALITY_PARQUET_OPTIONS
                if high_cardinality
                else _WRITE_OPTIONS.get(dataset.format, {})
            )
        )
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .save(path, mode=mode, partitionBy=list(dataset.partition_by) or None)
    )


def _bucket_id(dataset: Dataset, n_buckets: int) -> Column:
    return pmod(xxhash64(dataset.key[0]), lit(n_buckets))


def _get_candidate_buckets(
    dataset: Dataset, n_buckets: int, *dfs: DataFrame
) -> Sequence[int]:
    """Return the IDs of the buckets that rows of the given DataFrames can hash to."""
    if n_buckets <= 1:
        return range(n_buckets)
    keys = union_all(df.select(dataset.key[0]) for df in dfs)
    return keys.agg(collect_set(_bucket_id(dataset, n_buckets))).first()[0]


class Store:
    """Versioned datasets stored under `root`.

    `adopted` maps dataset names to existing files that are used, in place and read-only, as their
    initial version. A merged table has at least `min_buckets` buckets. The count doubles as the table
    grows, up to `MAX_BUCKETS`, to keep the average bucket size below `bucket_bytes`.

    A write can pass a label in `once` as an idempotency key. The write is skipped if the dataset
    already has a commit with that label, which makes replaying a streaming batch safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        adopted: Mapping[str, str] | None = None,
        min_buckets: int = 1,
        bucket_bytes: int = 64 << 20,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.min_buckets = min_buckets
        self.bucket_bytes = bucket_bytes
        self._adopted = dict(adopted or {})
        self._own: set[tuple[str, int]] = set()

    def paths(self, dataset: Dataset) -> list[str]:
        """Return the dataset's current directories for any reader of its format, or [] if it does not exist."""
        return self._folders(dataset, self._finished(dataset)).holding()

    def version(self, dataset: Dataset, ignoring: str | tuple[str, ...] = ()) -> int:
        """Return the number of the latest commit whose label does not start with `ignoring`, or 0 if none.

        Adopted files are version -1.
        """
        commits = [
            commit
            for commit in self._finished(dataset)
            if not commit.label.startswith(ignoring)
        ]
        return (commits[-1].number or -1) if commits else 0

    def has_written(self, dataset: Dataset, label: str | None) -> bool:
        return label is not None and any(
            commit.label == label for commit in self._finished(dataset)
        )

    def read(
        self,
        dataset: Dataset,
        missing_ok: bool = False,
        before: str | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read a snapshot of the dataset, unaffected by later writes.

        `before` time-travels to the version preceding the commit with that label. `among` filters by the
        first key column and optionally further ones. Only the buckets of those keys are scanned.
        """
        commits = list(
            takewhile(lambda commit: commit.label != before, self._finished(dataset))
        )
        if not commits and not missing_ok:
            raise FileNotFoundError(f"{self.root} holds no finished {dataset.name}")
        layout = self._folders(dataset, commits)
        if among is None:
            return load(self.spark, dataset, *layout.holding())
        df = load(
            self.spark,
            dataset,
            *layout.holding(
                _get_candidate_buckets(dataset, len(layout.buckets), among)
            ),
        )
        return skew_join(df, among, among.columns, "left_semi").select(dataset.columns)

    def read_marked(self, dataset: Dataset, flag_column: str) -> DataFrame:
        """Read a Parquet table with `flag_column` set to true for rows added by the latest commit."""
        df = self.read(dataset.extended("_kept boolean"))
        in_latest_commit = col("_metadata.file_path").contains(
            f"/{dataset.name}/{self.version(dataset):06d}-"
        )
        return df.select(
            *dataset.columns, (in_latest_commit & isnull("_kept")).alias(flag_column)
        )

    def sql(self, statement: str, *datasets: Dataset, **parameters) -> DataFrame:
        """Run SQL in which ``{name}`` refers to one of `datasets` and ``:name`` to a named parameter."""
        tables = {dataset.name: self.read(dataset) for dataset in datasets}
        return self.spark.sql(statement, args=parameters, **tables)

    def replace(
        self, dataset: Dataset, rows: DataFrame, once: str | None = None
    ) -> DataFrame:
        """Replace the dataset's contents with `rows` and return the result read back from storage."""
        if not self.has_written(dataset, once):
            save(
                dataset,
                rows.select(dataset.columns),
                self._new_path(dataset, "replace", once),
            )
        return self.read(dataset)

    def append(
        self, dataset: Dataset, rows: DataFrame, once: str | None = None
    ) -> bool:
        """Append rows without rewriting any, creating the dataset if needed. Return whether `rows` is non-empty.

        Empty input leaves an existing dataset unchanged. Checkpoint `rows` first if it is expensive to compute.
        """
        has_rows = not rows.isEmpty()
        if (has_rows or not self.version(dataset)) and not self.has_written(
            dataset, once
        ):
            save(
                dataset,
                rows.select(dataset.columns),
                self._new_path(dataset, "append", once),
            )
        return has_rows

    def merge(
        self,
        dataset: Dataset,
        rows: DataFrame,
        keys: DataFrame,
        once: str | None = None,
    ) -> None:
        """Upsert by deleting all rows whose `dataset.key` matches the non-null `keys`, then inserting `rows`.

        Only the buckets of those keys and rows are read and rewritten, along with those of any rows appended
        since the last merge. A table that is unbucketed or has too few buckets is rewritten in full.
        """
        if self.has_written(dataset, once):
            return
        layout = self._folders(dataset, self._finished(dataset))
        n_buckets = self._buckets_needed(layout)
        affected_buckets = range(n_buckets)
        input_paths = layout.holding()
        if n_buckets == len(layout.buckets):
            affected_buckets = _get_candidate_buckets(
                dataset, n_buckets, keys, rows, load(self.spark, dataset, *layout.loose)
            )
            input_paths = layout.holding(affected_buckets)
        retained = skew_join(
            load(self.spark, dataset, *input_paths),
            keys.select(*dataset.key),
            dataset.key,
            "anti",
        )
        merged = union_all(
            [rows.select(dataset.columns), retained.withColumn("_kept", lit(True))]
        )
        # Rebalancing writes one file per small bucket and spreads a hot key's bucket across many tasks.
        bucketed = merged.withColumn(
            _BUCKET_COLUMN, _bucket_id(dataset, n_buckets)
        ).hint("rebalance", _BUCKET_COLUMN)
        bucketed = bucketed.sortWithinPartitions(
            _BUCKET_COLUMN, *dataset.sorted_by or dataset.key
        )

        path = self._new_path(dataset, f"merge{n_buckets}", once)
        # A bucket that becomes empty still needs a directory to supersede its previous version.
        for bucket in affected_buckets:
            files.make_dir(self.spark, f"{path}/{_BUCKET_COLUMN}={bucket}")
        save(
            dataset.renamed(dataset.name, partition_by=(_BUCKET_COLUMN,)),
            bucketed,
            path,
            "append",
        )

    def merge_batch(
        self, dataset: Dataset, rows: DataFrame, keys: SizedCheckpoint
    ) -> None:
        """Upsert like `merge`, for a batch that may cover a large part of the table.

        Bucketing saves nothing once a batch affects every bucket. At `BULK_KEY_THRESHOLD` keys or more,
        retained rows are therefore copied in their stored order, and a later small merge rebuckets them.
        """
        if keys.count < BULK_KEY_THRESHOLD:
            return self.merge(dataset, rows, keys.rows)
        retained = anti_join(
            self.read(dataset, missing_ok=True), keys, dataset.key
        ).withColumn("_kept", lit(True))
        inserted = (
            rows.sortWithinPartitions(*dataset.sorted_by) if dataset.sorted_by else rows
        )
        self.replace(
            dataset.extended("_kept boolean"),
            union_all([inserted.select(dataset.columns), retained]),
        )

    def superseded(self, dataset: Dataset) -> list[str]:
        """List the dataset's superseded and uncommitted directories.

        The owner of the store may delete them while no job is running.
        """
        return self._unused(dataset, self._started(dataset), self.paths(dataset))

    def prune(self, dataset: Dataset) -> None:
        """Delete superseded directories written by this instance, as required for long-running streams.

        The previous version is retained for active readers and for batch replay.
        """
        commits = self._finished(dataset)
        owned_commits = [
            commit for commit in commits if (dataset.name, commit.number) in self._own
        ]
        live_paths = [
            path
            for history in (commits[:-1], commits)
            for path in self._folders(dataset, history).holding()
        ]
        for stale_dir in self._unused(dataset, owned_commits, live_paths):
            files.remove(self.spark, stale_dir)

    def _pattern(self, dataset: Dataset) -> str:
        return f"{files.escape_glob(self.root)}/{dataset.name}/[0-9]*-*"

    def _started(self, dataset: Dataset) -> list[_Commit]:
        return [
            _Commit.at(path) for path in files.glob(self.spark, self._pattern(dataset))
        ]

    def _finished(self, dataset: Dataset) -> list[_Commit]:
        markers = files.glob(self.spark, f"{self._pattern(dataset)}/_SUCCESS")
        commits = [_Commit.at(marker.removesuffix("/_SUCCESS")) for marker in markers]
        if dataset.name in self._adopted:
            commits.append(_Commit(0, "replace", "", self._adopted[dataset.name]))
        return sorted(commits, key=lambda commit: commit.number)

    def _buckets_written(
        self, dataset: Dataset, commits: list[_Commit]
    ) -> dict[str, dict[int, str]]:
        """Return bucket directories keyed by commit path, then by bucket ID."""
        bucket_dirs = defaultdict(dict)
        if any(commit.n_buckets for commit in commits):
            for bucket_dir in files.glob(
                self.spark, f"{self._pattern(dataset)}/{_BUCKET_COLUMN}=*"
            ):
                path, bucket = bucket_dir.rsplit(f"/{_BUCKET_COLUMN}=", 1)
                bucket_dirs[path][int(bucket)] = bucket_dir
        return bucket_dirs

    def _folders(self, dataset: Dataset, commits: list[_Commit]) -> _VersionLayout:
        layout, bucket_dirs = _VersionLayout(), self._buckets_written(dataset, commits)
        for commit in commits:
            if commit.mode == "append":
                layout.loose.append(commit.path)
            elif commit.mode == "replace":
                layout = _VersionLayout(loose=[commit.path])
            elif commit.mode == "merge":
                previous = {
                    bucket: path
                    for bucket, path in layout.buckets.items()
                    if bucket < commit.n_buckets
                }
                layout = _VersionLayout(previous | bucket_dirs[commit.path])
            else:
                raise ValueError(
                    f"{commit.path} is not a replacement, an append or a merge."
                )
        return layout

    def _buckets_needed(self, layout: _VersionLayout) -> int:
        n_buckets = max(len(layout.buckets), self.min_buckets)
        total_bytes = sum(files.size(self.spark, path) for path in layout.holding())
        while (
            total_bytes > n_buckets * self.bucket_bytes and 2 * n_buckets <= MAX_BUCKETS
        ):
            n_buckets *= 2
        return n_buckets

    def _unused(
        self, dataset: Dataset, commits: list[_Commit], live_paths: Iterable[str]
    ) -> list[str]:
        """Return the commit or bucket directories of `commits` that contain none of `live_paths`.

        The latest commit's directory is retained because a replay checks for its label.
        """
        bucket_dirs = self._buckets_written(dataset, commits)
        live_paths = set(live_paths)
        latest = self.version(dataset)
        unused = []
        for commit in commits:
            subdirs = set(bucket_dirs[commit.path].values())
            if (
                commit.number == latest
                or commit.path in live_paths
                or subdirs & live_paths
            ):
                unused += sorted(subdirs - live_paths)
            else:
                unused.append(commit.path)
        return unused

    def _new_path(self, dataset: Dataset, mode: str, label: str | None) -> str:
        next_version = 1 + max(
            (commit.number for commit in self._started(dataset)), default=0
        )
        self._own.add((dataset.name, next_version))
        return f"{self.root}/{dataset.name}/{next_version:06d}-{mode}" + (
            f"-{label}" if label else ""
        )
