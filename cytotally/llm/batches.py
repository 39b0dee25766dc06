"""Helpers for size-bounded Arrow batches and ragged arrays (flat values with a count per row)."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from cytotally.runtime import SESSION_DEFAULTS, ARROW_BATCH_BYTES_KEY

BATCH_BYTES = 1 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to under 2 MiB, unless the user has already configured a size.

    Several copies of each batch are held off-heap, and a batch can otherwise reach 64 MiB.
    Sessions created by `build_session` already have this limit.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, SESSION_DEFAULTS[ARROW_BATCH_BYTES_KEY])


def release_memory() -> None:
    """Return this process's freed memory to the OS. Call this at the end of a task.

    Spark reuses Python workers, whose allocators would otherwise retain the peak memory of any task.
    """
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def trigger_executor_gc(spark: SparkSession) -> None:
    """Request JVM garbage collection on the executors before a memory-intensive Python step.

    Heap grown by joins and sorts is only returned to the OS after a full GC. This launches one trivial
    task per core. It is best-effort: results do not depend on it reaching every executor.
    """
    n_cores = spark.sparkContext.defaultParallelism
    spark.range(n_cores, numPartitions=n_cores).selectExpr(
        "reflect('java.lang.System', 'gc')"
    ).collect()


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def balanced_slices(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split a sequence into slices of similar total size, each exceeding `target_size` by at most one item."""
    offsets = counts_to_offsets(sizes + 1)
    n_slices = -(-int(offsets[-1]) // target_size)
    boundaries = np.unique(
        np.searchsorted(offsets, np.linspace(0, offsets[-1], n_slices + 1))
    )
    return [slice(start, stop) for start, stop in pairwise(boundaries.tolist())]


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield the row slice and texts of each size-balanced batch of a `to_utf8_bytes` column."""
    for row_slice in balanced_slices(pc.binary_length(texts).to_numpy(), batch_bytes):
        yield row_slice, texts[row_slice].to_numpy(zero_copy_only=False).tolist()


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches into batches of at least `min_bytes`. The last one may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def map_texts(
    text: Column | str,
    func: Callable[[list[bytes]], pa.Array],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `func` to batches of texts in an Arrow UDF, returning a column with one value per text."""

    def apply(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrow_batches:
            yield pa.concat_arrays(
                [func(batch) for _, batch in iter_text_batches(texts, batch_bytes)]
            )
        release_memory()

    return arrow_udf(apply, result_type)(to_utf8_bytes(text))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each row's start offset in a flat array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a flat array."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that begin at `starts[i]` and have length `counts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the sum of each row's values, or 0 for an empty row."""
    is_nonempty = counts > 0
    nonempty_sums = np.add.reduceat(values, counts_to_offsets(counts)[:-1][is_nonempty])
    sums = np.zeros(len(counts), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flat(list_array: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and per-row counts of a list column, which must not contain nulls."""
    return pc.list_flatten(list_array).to_numpy(), pc.list_value_length(
        list_array
    ).to_numpy().astype(np.int64)


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of numeric lists of length `width` to a float64 matrix."""
    return (
        pc.list_flatten(list_array)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(list_array), width)
    )
