"""Aggregates over the sorted values of two arms, packing many values into each shuffled row.

A *level* is a distinct value in a stratum together with its weight in each arm. Each task sorts its
rows into short *runs* of levels and encodes each run as one binary value. Stratum keys are therefore
stored and shuffled once per run, and a frequent value once per `_SORTED_ROWS` rows. Large strata are
range-partitioned into slices at randomly sampled levels, so no task processes an entire large stratum.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from cytotally.operators.joins import skew_join
from cytotally.operators.ordered import SLICE_COLUMN
from cytotally.runtime import checkpoint_with_stats

_LEVEL_DTYPE = np.dtype([("value", "f8"), ("n1", "i8"), ("n2", "i8")])
_SORTED_ROWS = 1 << 18
_RUN_LEVELS = 1 << 10
_SLICE_LEVELS = 1 << 16
# One in this many sampled levels becomes a slice boundary.
_SAMPLES_PER_SLICE = 16


def _starts(group_ids: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(group_ids, prepend=-1))


def _merged(
    group_sizes: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each contiguous group by value and sum the weights of equal values. Return group IDs and levels."""
    group_ids = np.repeat(
        np.arange(len(group_sizes), dtype=np.min_scalar_type(len(group_sizes))),
        group_sizes,
    )
    order = np.argsort(levels["value"])
    levels = levels.take(order[np.argsort(group_ids[order], kind="stable")])
    current = levels["value"][1:]
    previous = levels["value"][:-1]
    # NaN sorts last, so within a group it can only be followed by another NaN.
    starts = np.flatnonzero(
        np.append(
            True,
            (group_ids[1:] != group_ids[:-1])
            | (current != previous) & ~np.isnan(previous),
        )
    )
    merged = levels.take(starts)
    for arm in ("n1", "n2"):
        merged[arm] = np.add.reduceat(levels[arm], starts)
    return group_ids[starts].astype(np.int64), merged


def _encode_runs(levels: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode the levels between each pair of adjacent `bounds` as one binary value, without copying."""
    offsets = pa.py_buffer((bounds * _LEVEL_DTYPE.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(levels.view("u1"))]
    )


def _decode_runs(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary runs into levels and run bounds. Inverse of `_encode_runs`."""
    _, offsets, data = runs.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(runs.type) else np.int32
    bounds = np.frombuffer(offsets, offset_dtype)[
        runs.offset : runs.offset + len(runs) + 1
    ]
    return (
        np.frombuffer(data[bounds[0] : bounds[-1]], _LEVEL_DTYPE),
        (bounds - bounds[0]) // _LEVEL_DTYPE.itemsize,
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least `size` rows. The last table may be smaller."""
    buffered, n_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        n_rows += len(batch)
        if n_rows >= size:
            yield pa.Table.from_batches(buffered)
            buffered, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffered)


def _runs(
    rows: DataFrame, keys: list[str], fields: str, columns: Sequence[str]
) -> DataFrame:
    """Pack each stratum's levels into sorted runs (`_run`), with values sampled from each run (`_marks`).

    If `columns` is given, the last key is not an input column: it is the index of each value's source column.
    """
    sort_buffer_rows = _SORTED_ROWS
    levels_per_run = _RUN_LEVELS
    sample_rate = _SAMPLES_PER_SLICE / _SLICE_LEVELS
    row_keys = keys[:-1] if columns else keys

    def group_by_stratum(
        table: pa.Table,
    ) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
        """For each value column, yield the stratum keys, the row count per stratum, and the rows as levels."""
        indexed = table.select(row_keys).append_column(
            "_row", pa.array(np.arange(len(table)))
        )
        grouped = indexed.group_by(row_keys, use_threads=False).aggregate(
            [("_row", "list")]
        )
        strata = grouped.select(row_keys)
        row_indices = grouped["_row_list"].combine_chunks()
        sizes = row_indices.value_lengths().to_numpy()
        order = row_indices.flatten().to_numpy()
        levels = np.empty(len(table), _LEVEL_DTYPE)
        for arm in ("n1", "n2"):
            levels[arm] = table[f"_{arm}"].to_numpy()[order]
        for i, column in enumerate(columns or ["_value"]):
            levels["value"] = table[column].to_numpy()[order]
            if not columns:
                yield strata, sizes, levels
            elif (has_value := ~np.isnan(levels["value"])).any():
                column_strata = strata.append_column(
                    keys[-1], pa.array(np.full(len(strata), i, np.int32))
                )
                counts = np.add.reduceat(
                    has_value, np.cumsum(sizes) - sizes, dtype=np.int64
                )
                yield column_strata, counts, levels.take(np.flatnonzero(has_value))

    def pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for strata, sizes, levels in chain.from_iterable(
            map(group_by_stratum, _coalesce_batches(batches, sort_buffer_rows))
        ):
            group_ids, levels = _merged(sizes, levels)
            bounds = np.union1d(
                _starts(group_ids),
                np.append(np.arange(0, len(levels), levels_per_run), len(levels)),
            )
            sample_indices = np.flatnonzero(
                (rng.random(len(levels)) < sample_rate) & ~np.isnan(levels["value"])
            )
            samples = pa.ListArray.from_arrays(
                np.searchsorted(sample_indices, bounds).astype(np.int32),
                levels["value"][sample_indices],
            )
            runs = strata.take(group_ids[bounds[:-1]]).append_column(
                "_run", _encode_runs(levels, bounds)
            )
            yield from runs.append_column("_marks", samples).to_batches()

    return checkpoint_with_stats(
        rows.mapInArrow(pack_runs, f"{fields}, _run binary, _marks array<double>")
    )


def _split_runs_by_slice(runs_df: DataFrame, keys: list[str], fields: str) -> DataFrame:
    """Split runs into segments that each lie within one slice of their stratum. Equal values share a slice."""

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            (levels, run_bounds), splits = _decode_runs(batch["_run"]), batch["_cuts"]
            split_values = splits.values.to_numpy()
            split_offsets = splits.offsets.to_numpy()
            slice_ids = np.empty(len(levels), np.int32)
            for (start, end), (split_start, split_end) in zip(
                pairwise(run_bounds.tolist()), pairwise(split_offsets.tolist())
            ):
                slice_ids[start:end] = split_values[split_start:split_end].searchsorted(
                    levels["value"][start:end]
                )
            bounds = np.union1d(_starts(slice_ids), run_bounds)
            segments = batch.select(keys).take(
                np.searchsorted(run_bounds, bounds[:-1], "right") - 1
            )
            segments = segments.append_column(
                SLICE_COLUMN, pa.array(slice_ids[bounds[:-1]], pa.int64())
            )
            yield segments.append_column("_run", _encode_runs(levels, bounds))

    samples_df = runs_df.select(*keys, explode("_marks").alias("_mark"))
    splits_sql = f"filter(sort_array(collect_list(_mark)), (mark, at) -> (at + 1) % {_SAMPLES_PER_SLICE} = 0)"
    splits_df = checkpoint_with_stats(
        samples_df.groupBy(*keys)
        .agg(expr(f"{splits_sql} AS _cuts"))
        .filter("size(_cuts) > 0")
    )
    unsplit_df = runs_df.select(
        *keys, lit(0).cast("bigint").alias(SLICE_COLUMN), "_run"
    )
    if splits_df.isEmpty():
        return unsplit_df
    large_strata_df = skew_join(runs_df.drop("_marks"), splits_df, keys, null_safe=True)
    segments_df = large_strata_df.mapInArrow(
        split_runs, f"{fields}, {SLICE_COLUMN} bigint, _run binary"
    )
    return segments_df.union(
        skew_join(
            unsplit_df, splits_df.select(*keys), keys, "left_anti", null_safe=True
        )
    )


def _aggregate_slice_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = batch["_runs"]
        chunk_ids = np.cumsum(batch["_bytes"].to_numpy()) // (
            _LEVEL_DTYPE.itemsize * _SLICE_LEVELS
        )
        for start, end in pairwise([*_starts(chunk_ids).tolist(), len(batch)]):
            levels, _ = _decode_runs(runs[start:end].flatten())
            group_ids, levels = _merged(
                batch["_bytes"][start:end].to_numpy() // _LEVEL_DTYPE.itemsize, levels
            )
            group_starts = _starts(group_ids)
            n1 = levels["n1"]
            n2 = levels["n2"]
            n2_below = np.cumsum(n2) - n2
            tie_counts = (n1 + n2).astype(float)
            terms = {
                "n1": n1,
                "n2": n2,
                "u": n1 * (n2_below - n2_below[group_starts][group_ids] + n2 / 2),
                "ties": tie_counts * (tie_counts - 1) * (tie_counts + 1),
                "levels": (~np.isnan(levels["value"])).astype(np.int64),
            }
            sums = batch[start:end].drop_columns(["_runs", "_bytes"])
            for name, term in terms.items():
                sums = sums.append_column(
                    name, pa.array(np.add.reduceat(term, group_starts))
                )
            yield sums


def slice_statistics(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Compute `n1`, `n2`, `u`, the tie term `ties` and the distinct count `levels` per stratum and slice.

    The input has a `_value` with weights `_n1` and `_n2`, and is scanned once. A row with a null value and
    zero weights keeps its stratum in the output but does not count as a level. Slice IDs increase with value.

    The input may have several value `columns` instead of `_value`. Each forms a separate stratum,
    identified by a 0-based index in `_column`, and its nulls are skipped. Keys are then processed once
    per row rather than once per value.
    """
    key_cols, value_cols = [f"_key{i}" for i in range(len(keys) or 1)], [
        *(columns or ["_value"]),
        "_n1",
        "_n2",
    ]
    rows = rows.select(*keys or [lit(0)], *value_cols).toDF(*key_cols, *value_cols)
    fields = ", ".join(
        f"{name} {dtype}" for name, dtype in rows.select(key_cols).dtypes
    )
    original_names = dict(zip(key_cols, keys))
    dummy_keys = key_cols[len(keys) :]
    if columns:
        key_cols, fields = [*key_cols, "_column"], f"{fields}, _column int"
    segments_df = _split_runs_by_slice(
        _runs(rows, key_cols, fields, columns), key_cols, fields
    )
    slices_df = (
        segments_df.repartition(*key_cols, SLICE_COLUMN)
        .groupBy(*key_cols, SLICE_COLUMN)
        .agg(expr("collect_list(_run) AS _runs"), expr("sum(length(_run)) AS _bytes"))
    )
    stats_schema = "n1 bigint, n2 bigint, u double, ties double, levels bigint"
    stats_df = slices_df.mapInArrow(
        _aggregate_slice_batches, f"{fields}, {SLICE_COLUMN} bigint, {stats_schema}"
    )
    return stats_df.drop(*dummy_keys).withColumnsRenamed(original_names)
