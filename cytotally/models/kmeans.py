"""k-means clustering that is deterministic for a given seed, regardless of partitioning.

A single initialisation often converges to a poor local optimum. Several restarts are therefore seeded
with k-means++ (Arthur and Vassilvitskii, 2007) and run for a few Lloyd iterations, sharing each pass
over the data. The restart with the lowest cost on the full dataset is then run to convergence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    expr,
    get,
    lit,
    sqrt,
    struct,
    xxhash64,
)

from cytotally.models.sums import sum_over_batches

_TRIAL_PASSES, _MAX_PASSES = 6, 200
# The low bits of floating-point sums depend on row order, so round centre updates to stay deterministic.
_DECIMALS = 6
# A squared distance below this is floating-point noise.
_ZERO_DISTANCE_TOLERANCE = 1e-24


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distances to all points, one row per centre."""
    return np.stack(
        [np.einsum("ij,ij->i", diff, diff) for diff in (points - c for c in centres)]
    )


def _distance_array(columns: Sequence[str], centres: np.ndarray) -> Column:
    distance_exprs = (
        " + ".join(f"({c} - {x!r}D) * ({c} - {x!r}D)" for c, x in zip(columns, centre))
        for centre in centres.tolist()
    )
    return expr(f"array({', '.join(distance_exprs)})")


@dataclass(frozen=True)
class KMeansFit:
    """A fitted model. Rows are assigned to the nearest of `centres`; `means` and `sizes` describe those clusters."""

    columns: Sequence[str]
    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add `cluster` and the Euclidean `distance` to that cluster's mean."""
        centre_distances = _distance_array(self.columns, self.centres).cast(
            "array<double>"
        )
        mean_distances = _distance_array(self.columns, self.means).cast("array<double>")
        assigned = rows.withColumn(
            "cluster", array_position(centre_distances, array_min(centre_distances)) - 1
        )
        return assigned.withColumn(
            "distance", sqrt(get(mean_distances, col("cluster").cast("int")))
        )


def _sample_next_centres(hashed_points_df: DataFrame, starts: np.ndarray) -> np.ndarray:
    """Sample one row per restart, weighted by its squared distance to that restart's nearest centre.

    Each row's hash seeds an exponential variate with that weight as its rate, and the row with the
    smallest variate is selected. Returns an empty array if every row is already a centre.
    """

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_hashes = batch[0].to_numpy().view(np.uint64)
            points = np.column_stack(batch.columns[1:]).astype(float)
            for restart, centres in enumerate(starts):
                uniforms = (
                    (
                        pd.util.hash_array(row_hashes + (len(centres) << 32) + restart)
                        >> 12
                    )
                    + 0.5
                ) / 2.0**52
                priorities = (
                    _squared_distances(points, centres).min(axis=0)
                    if len(centres)
                    else 1
                ) / -np.log(uniforms)
                best_idx = priorities.argmax()
                yield pa.record_batch(
                    {
                        "start": [restart],
                        "speed": [priorities[best_idx]],
                        "point": [points[best_idx]],
                    }
                )

    candidates_df = hashed_points_df.mapInArrow(
        sample_candidates, "start long, speed double, point array<double>"
    )
    sampled_df = (
        candidates_df.where("speed > 0")
        .groupBy("start")
        .agg(expr("max(struct(speed, point)).point"))
    )
    return np.array([point for _, point in sorted(sampled_df.collect())])


def _init_centres(
    rows: DataFrame,
    id_column: str,
    columns: Sequence[str],
    k: int,
    restarts: int,
    seed: int,
) -> np.ndarray:
    """Return k initial centres per restart, or fewer if there are fewer than k distinct points."""
    hashed_points_df = rows.select(
        xxhash64(id_column, lit(seed)).alias("_lot"), *columns
    )
    starts = np.empty((restarts, 0, len(columns)))
    while (
        starts.shape[1] < k
        and len(next_centres := _sample_next_centres(hashed_points_df, starts))
        == restarts
    ):
        starts = np.concatenate([starts, next_centres[:, None]], axis=1)
    return starts


def _select_best_restart(points_df: DataFrame, starts: np.ndarray) -> np.ndarray:
    """Run a few Lloyd iterations on all restarts at once and return the sorted centres with the lowest cost."""

    def summarise_batch(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
        sums = []
        for centres in starts:
            distances = _squared_distances(points, centres)
            membership = distances.argmin(axis=0) == np.arange(len(centres))[:, None]
            sums.append(
                membership
                @ np.column_stack([np.ones(len(points)), points, distances.min(axis=0)])
            )
        return np.array(sums)

    for _ in range(_TRIAL_PASSES):
        sums = sum_over_batches(
            points_df,
            partial(summarise_batch, starts=starts),
            (*starts.shape[:2], starts.shape[2] + 2),
        )
        sizes = sums[..., :1]
        costs = sums[..., -1].sum(axis=1)
        means = np.divide(sums[..., 1:-1], sizes, out=starts.copy(), where=sizes > 0)
        starts = starts + np.round(means - starts, _DECIMALS)
    best_idx = np.isclose(
        costs, costs.min(), rtol=1e-9, atol=_ZERO_DISTANCE_TOLERANCE
    ).argmax()
    return np.array(sorted(starts[best_idx].tolist()))


def _run_lloyd_iteration(
    points_df: DataFrame, centres: np.ndarray, previous_centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each cluster's size and coordinate sums, and the number of rows reassigned since `previous_centres`."""

    def summarise_batch(points: np.ndarray) -> np.ndarray:
        nearest = _squared_distances(points, centres).argmin(axis=0)
        is_reassigned = nearest != _squared_distances(points, previous_centres).argmin(
            axis=0
        )
        membership = nearest == np.arange(len(centres))[:, None]
        return membership @ np.column_stack(
            [np.ones(len(points)), points, is_reassigned]
        )

    sums = sum_over_batches(
        points_df, summarise_batch, (len(centres), centres.shape[1] + 2)
    )
    return sums[:, 0], sums[:, 1:-1], sums[:, -1].sum()


def fit_kmeans(
    rows: DataFrame,
    id_column: str,
    columns: Sequence[str],
    k: int,
    seed: int = 0,
    tolerance: float = 0.005,
    restarts: int = 16,
) -> KMeansFit:
    """Cluster rows, identified by `id_column`, until at most a `tolerance` fraction would be reassigned.

    All k clusters are non-empty given at least k distinct points. The input is read once per pass, so checkpoint it.
    """
    starts = _init_centres(rows, id_column, columns, k, restarts, seed)
    if not starts.size:
        return KMeansFit(columns, starts[0], starts[0], np.empty(0))
    points_df = rows.select(*columns)
    centres = _select_best_restart(points_df, starts)
    candidate = None
    for _ in range(_MAX_PASSES):
        sizes, sums, n_reassigned = _run_lloyd_iteration(
            points_df, centres, candidate.centres if candidate else centres
        )
        if candidate and n_reassigned <= tolerance * sizes.sum():
            return candidate
        centres, sizes, sums = centres[sizes > 0], sizes[sizes > 0], sums[sizes > 0]
        if len(centres) < k:
            # Reseed an empty cluster at the point farthest from its nearest centre, unless all points are centres.
            min_distance = array_min(_distance_array(columns, centres))
            distance, *farthest_point = points_df.agg(
                F.max(struct(min_distance, *columns))
            ).first()[0]
            if distance > _ZERO_DISTANCE_TOLERANCE:
                centres = np.vstack([centres, farthest_point])
                candidate = None
                continue
        means = centres + np.round(sums / sizes[:, None] - centres, _DECIMALS)
        candidate = KMeansFit(columns, centres, means, sizes)
        centres = means
    raise ArithmeticError(f"k-means did not settle in {_MAX_PASSES} passes.")
