import hashlib
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from cytotally.llm import clustering, queries
from tests.llm.corpus import make_df, sort_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(
    rows: list[tuple], k: int, rounds: int, seed: int
) -> tuple[list[tuple], list[list[int]]]:
    """Run brute-force k-means and return the (ID, cluster, squared distance) rows and the centroids."""
    rows = [(vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows]
    shuffled = sorted(
        rows, key=lambda row: (row[0] is None, sha256(f"{seed}:{row[0]}"), row[1])
    )
    points = np.array([point for _, point in rows])
    centroids = np.array([point for _, point in shuffled[:k]])
    for iteration in range(rounds + 1):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for cluster in set(nearest) if iteration < rounds else ():
            centroids[cluster] = (
                points[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
            )
    assignments = zip(
        [vec_id for vec_id, _ in rows], nearest.tolist(), distances.min(axis=1).tolist()
    )
    return sort_rows(assignments), centroids.tolist()


def fit_rotation(points: np.ndarray, variance_share: float) -> clustering.PcaProjection:
    augmented = np.column_stack([np.ones(len(points)), points])
    return clustering.PcaProjection.of(augmented.T @ augmented, variance_share)


@pytest.mark.parametrize("variance_share", [0, 0.5, 1])
@pytest.mark.parametrize("spread, offset", [(2, 0), (2, 10**8), (10**8, 0)])
def test_float32_sketches_lower_bound_distances_and_preserve_ties(
    variance_share, spread, offset
):
    points = offset + np.random.default_rng(0).integers(-spread, spread, (500, 6))
    centroids = points[[*range(20), 3, 3]]
    projection = fit_rotation(points, variance_share)
    stored_sketches = projection.sketches(points).astype(np.float32).astype(float)
    bounds = clustering.distance_lower_bounds(
        stored_sketches, projection.sketches(centroids)
    )
    exact = ((points[:, None] - centroids) ** 2).sum(axis=2)
    clusters, distances = clustering.find_nearest_centroids(points, centroids, bounds)
    assert (bounds <= exact).all()
    assert (clusters == exact.argmin(axis=1)).all() and (
        distances == exact.min(axis=1)
    ).all()


def test_few_principal_components_prune_most_centroids_on_clustered_data():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-20, 20, (40, 8)) @ rng.integers(-3, 4, (8, 64))
    points = centroids[rng.integers(0, 40, 2000)] + rng.integers(-9, 10, (2000, 64))
    projection = fit_rotation(points, 0.9)
    bounds = clustering.distance_lower_bounds(
        projection.sketches(points), projection.sketches(centroids)
    )
    _, distances = clustering.find_nearest_centroids(points, centroids, bounds)
    assert (
        projection.axes.shape[1] <= 8 and (bounds <= distances[:, None]).mean() < 0.03
    )


@pytest.mark.parametrize("k", [7, 500])
def test_handles_edge_case_vectors_ties_and_empty_clusters(spark, k):
    grid = (np.random.default_rng(2).integers(-2, 2, (120, 3)) / 200).tolist()
    valid_rows = [
        *enumerate(grid),
        (5, grid[5]),
        (6, [1.0, 0.0, -0.0]),
        (None, [0.0, 0.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        [1.0] * 4,
        [1.0, None, 1.0],
        [math.nan, 0.0, 0.0],
        [-math.inf, 0.0, 0.0],
    ]
    vectors_df = make_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 900)], VECTORS_SCHEMA
    )
    result = clustering.cluster(
        clustering.quantise_vectors(vectors_df, 3),
        k,
        rounds=3,
        seed=4,
        variance_share=0.5,
    )
    assert (
        sort_rows(result.members.collect()),
        result.centroids.tolist(),
    ) == reference_kmeans(valid_rows, k, 3, 4)


def test_report_matches_brute_force(spark, data_root):
    table = pq.read_table(data_root / "sf0.01" / "embeddings.parquet").to_pydict()
    assignments, centroids = reference_kmeans(
        list(zip(table["vec_id"], table["embedding"])), 40, 5, 2
    )
    inertias = [
        sum(distance for _, cluster, distance in assignments if cluster == i)
        for i in range(40)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    report_df = queries.centroid_clusters(spark, data_root / "sf0.01")
    assert [dtype for _, dtype in report_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert sort_rows(report_df.collect()) == [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]


def test_returns_no_rows_without_valid_vectors_and_rejects_huge_values(spark, tmp_path):
    make_df(spark, [(1, None)], VECTORS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert queries.centroid_clusters(spark, tmp_path).collect() == []
    with pytest.raises(ValueError, match="too large"):
        clustering.cluster(
            clustering.quantise_vectors(
                make_df(spark, [(1, [1e30])], VECTORS_SCHEMA), 1
            ),
            1,
        )
