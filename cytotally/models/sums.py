"""Fixed-size sums over all rows, used for each iteration of a model fit."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def sum_over_batches(
    df: DataFrame, summarise: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply `summarise` to each Arrow batch, passed as a matrix, and sum the resulting arrays of `shape`."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (np.column_stack(batch.columns).astype(float) for batch in batches)
        total = sum(summarise(matrix) for matrix in matrices)
        if np.ndim(total):
            yield pa.record_batch({"at": np.arange(total.size), "part": total.ravel()})

    renamed_df = df.toDF(*[f"_{index}" for index in range(len(df.columns))])
    totals = (
        renamed_df.mapInArrow(sum_partition, "at bigint, part double")
        .groupBy("at")
        .sum("part")
    )
    result = np.zeros(shape)
    for index, total in totals.collect():
        result.flat[index] = total
    return result
