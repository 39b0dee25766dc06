"""Centroid clustering of embeddings in exact integers, filtered in a PCA-rotated space.

Each vector is stored with a *sketch*: its leading coordinates after a rotation onto the principal axes, and
the norm of the residual. The squared distance of two sketches, which is the projected distance plus the
squared difference of the residual norms, is never more than that of their vectors. So a centroid whose sketch
is further away than some centroid really is cannot be the nearest. The survivors are verified in integers,
which makes the result the same on any cluster and for any partitioning.

Vectors are never shuffled. A round scans them once, and each task sends on one table of sums.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    col,
    concat,
    expr,
    lit,
    sha2,
)

from cytotally.llm.batches import to_list_array, balanced_slices, flat, to_matrix
from cytotally.runtime import checkpoint_with_stats

_MAX_DIFFERENCES_PER_BATCH = 1 << 21
# Sketches are stored in single precision. Bounds are lowered by this share of the squared norms, which is
# far more than that rounding can add.
_BOUND_TOLERANCE = 1e-5


def quantise_vectors(rows: DataFrame, width: int, scale: int = 256) -> DataFrame:
    """Each row's `vec_id` and `point`, the floors of `scale` times the components of its `embedding`.

    Vectors that are null, have another `width`, or hold a null or a number that is not finite are left out.
    """
    finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    kept = rows.select("vec_id", "embedding").filter(
        f"size(embedding) = {width} AND {finite}"
    )
    return kept.selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS point"
    )


@dataclass(frozen=True)
class PcaProjection:
    """The `mean` of some points, and their leading principal `axes` as columns."""

    mean: np.ndarray
    axes: np.ndarray

    @classmethod
    def of(cls, moments: np.ndarray, variance_share: float) -> PcaProjection:
        """The fewest axes that hold `variance_share`, from the summed outer products of (1, point)."""
        mean = moments[0, 1:] / moments[0, 0]
        variances, axes = np.linalg.eigh(
            moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
        )
        explained = np.cumsum(np.maximum(variances[::-1], 0))
        return cls(
            mean,
            axes[:, ::-1][
                :, : explained.searchsorted(variance_share * explained[-1]) + 1
            ],
        )

    def sketches(self, points: np.ndarray) -> np.ndarray:
        centred = points - self.mean
        leading = centred @ self.axes
        return np.column_stack(
            [leading, np.linalg.norm(centred - leading @ self.axes.T, axis=1)]
        )


def distance_lower_bounds(
    sketches: np.ndarray, centroid_sketches: np.ndarray
) -> np.ndarray:
    """For each point and centroid, a number that their squared distance is not below."""
    norms = (sketches**2).sum(axis=1)[:, None] + (centroid_sketches**2).sum(axis=1)
    return (
        norms * (1 - _BOUND_TOLERANCE)
        - 2 * sketches @ centroid_sketches.T
        - _BOUND_TOLERANCE
    )


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid, the first on a tie, and its exact squared distance.

    The centroid with the lowest bound is measured first, and then those whose `bounds` do not exceed that.
    """
    distances = np.full(bounds.shape, np.iinfo(np.int64).max)
    every = np.arange(len(points))

    def verify(point: np.ndarray, centroid: np.ndarray) -> None:
        differences = points[point] - centroids[centroid]
        distances[point, centroid] = np.einsum("ij,ij->i", differences, differences)

    likeliest = bounds.argmin(axis=1)
    verify(every, likeliest)
    survivors = bounds <= distances[every, likeliest, None]
    survivors[every, likeliest] = False
    verify(*np.nonzero(survivors))
    return distances.argmin(axis=1), distances.min(axis=1)


def _batch_to_points(batch: pa.RecordBatch | pa.Table, width: int) -> np.ndarray:
    return flat(batch["point"])[0].reshape(len(batch), width)


def _sum_over_batches(
    rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], kind: str
) -> np.ndarray:
    """The sum over all batches of an array of fixed size, flattened. Executors add up the tasks' sums."""

    def task_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if np.ndim(total := sum(map(part, batches))):
            yield pa.record_batch({"at": np.arange(total.size), "value": total.ravel()})

    sums = (
        rows.mapInArrow(task_sum, f"at long, value {kind}")
        .groupBy("at")
        .agg(F.sum("value"))
    )
    return sums.toArrow().sort_by("at")[1].to_numpy()


def _fit_pca(vectors: DataFrame, width: int, variance_share: float) -> PcaProjection:
    def moments(batch: pa.RecordBatch) -> np.ndarray:
        extended = np.column_stack(
            [np.ones(len(batch)), _batch_to_points(batch, width)]
        )
        return extended.T @ extended

    sums = _sum_over_batches(vectors.select("point"), moments, "double")
    return PcaProjection.of(sums.reshape(width + 1, -1), variance_share)


def _assign_clusters(
    batch: pa.RecordBatch, centroids: np.ndarray, rotation: PcaProjection
) -> list[np.ndarray]:
    """`nearest` for a batch of stored vectors, a bounded number at a time."""
    targets = rotation.sketches(centroids)
    points = _batch_to_points(batch, centroids.shape[1])
    sketches = to_matrix(batch["sketch"], targets.shape[1])
    runs = balanced_slices(
        np.full(len(batch), centroids.size), _MAX_DIFFERENCES_PER_BATCH
    )
    found = [
        find_nearest_centroids(
            points[run], centroids, distance_lower_bounds(sketches[run], targets)
        )
        for run in runs
    ]
    return [np.concatenate(column) for column in zip(*found)]


def _update_centroids(
    stored: DataFrame, centroids: np.ndarray, rotation: PcaProjection
) -> np.ndarray:
    """The centroids after one round."""

    def counts_and_sums(batch: pa.RecordBatch) -> np.ndarray:
        totals = np.zeros((len(centroids), 1 + centroids.shape[1]), np.int64)
        clusters, _ = _assign_clusters(batch, centroids, rotation)
        np.add.at(
            totals,
            clusters,
            np.insert(_batch_to_points(batch, centroids.shape[1]), 0, 1, axis=1),
        )
        return totals

    totals = _sum_over_batches(stored.drop("vec_id"), counts_and_sums, "long").reshape(
        len(centroids), -1
    )
    counts, sums = totals[:, :1], totals[:, 1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)


@dataclass(frozen=True)
class Clustering:
    """`members` has each vector's `vec_id`, its `cluster` among `centroids`, and its squared `distance`."""

    members: DataFrame
    centroids: np.ndarray

    def summary(self) -> DataFrame:
        """Each `cluster` that has members, with its `centroid`, its `size` and its `inertia`."""
        centroids = self.members.sparkSession.createDataFrame(
            list(enumerate(self.centroids.tolist())),
            "cluster int, centroid array<long>",
        )
        sums = expr("count(*) AS size"), expr("sum(distance) AS inertia")
        return (
            self.members.groupBy("cluster")
            .agg(*sums)
            .join(broadcast(centroids), "cluster")
        )


def cluster(
    vectors: DataFrame,
    k: int,
    rounds: int = 5,
    seed: int = 0,
    variance_share: float = 0.9,
) -> Clustering:
    """Cluster `quantised` vectors. `variance_share` sets the length of the sketches and changes no result.

    The centroids start as the `k` vectors with the least SHA-256 of ``<seed>:<vec_id>``, or as all if there
    are fewer. A round assigns each vector to its nearest centroid, the first on a tie, and moves centroids
    to the floor of their vectors' mean. One without vectors stays. At the end all are assigned once more.

    Every row counts, also if it is repeated or has no id. As starts, rows with one id go by their points, and
    those without come last. Other columns are ignored, and an empty table gives no members. Points so large
    that a squared distance would not fit 64 bits are an error.
    """
    if k < 1:
        raise ValueError("A clustering needs at least one centroid.")
    vectors = checkpoint_with_stats(vectors.select("vec_id", "point"))
    schema = f"vec_id {vectors.dtypes[0][1]}, cluster int, distance long"
    lot = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    starts = vectors.orderBy(lot.asc_nulls_last(), "point").limit(k).toArrow()
    if not len(starts):
        return Clustering(
            vectors.sparkSession.createDataFrame([], schema), np.empty((0, 0), np.int64)
        )
    width = len(starts["point"][0])
    low, high = vectors.agg(
        F.min(array_min("point")), F.max(array_max("point"))
    ).first()
    if max(high, 0) - min(low, 0) > math.isqrt(np.iinfo(np.int64).max // width):
        raise ValueError(
            f"Components from {low} to {high} are too large for exact distances."
        )
    centroids, rotation = _batch_to_points(starts, width), _fit_pca(
        vectors, width, variance_share
    )

    def sketch(points: pa.Array) -> pa.Array:
        sketches = rotation.sketches(to_matrix(points, width)).astype(np.float32)
        return to_list_array(
            sketches.ravel(), np.full(len(sketches), sketches.shape[1])
        )

    stored = checkpoint_with_stats(
        vectors.withColumn("sketch", arrow_udf(sketch, "array<float>")("point"))
    )
    for _ in range(rounds):
        centroids = _update_centroids(stored, centroids, rotation)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clusters, distances = _assign_clusters(batch, centroids, rotation)
            columns = batch["vec_id"], clusters.astype(np.int32), distances
            yield pa.record_batch(list(columns), ["vec_id", "cluster", "distance"])

    return Clustering(
        checkpoint_with_stats(stored.mapInArrow(assign, schema)), centroids
    )
