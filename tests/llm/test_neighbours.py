import numpy as np
import pytest

from cytotally.llm import neighbours, queries
from tests.llm.corpus import make_df, sort_rows
from tests.tasks import logged_tasks

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(rows: list[tuple], query_ids, k: int) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    results = []
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[ids == query_id], axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        results += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return results


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_traverses_cells_in_order_of_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = neighbours.Codebooks(rng.normal(size=(7, 2)), rng.normal(size=(5, 3)))
    query = rng.normal(size=5)
    sizes = rng.integers(0, 4, 35)
    order = np.argsort(
        -np.add.outer(codebooks.front @ query[:2], codebooks.back @ query[2:]).ravel()
    )
    order = order[sizes[order] > 0]
    assert codebooks.traverse(query, sizes, 10**6).tolist() == order.tolist()
    assert (
        codebooks.traverse(query, sizes, 9).tolist()
        == order[: np.searchsorted(sizes[order].cumsum(), 9) + 1].tolist()
    )


def test_exhaustive_search_is_exact_with_ties_skewed_cells_and_invalid_rows(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 5)) * rng.uniform(0.5, 2, (300, 1))).tolist()
    rows = [
        (n, vectors[0] if n % 3 == 0 else vector) for n, vector in enumerate(vectors)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 5,
        [1.0, None, 1.0, 1.0, 1.0],
        [float("nan")] * 5,
        [float("-inf")] * 5,
    ]
    df = make_df(
        spark,
        [
            *rows,
            *rows[:30],
            *zip(range(400, 999, 10), invalid_vectors),
            (None, [9.0] * 5),
        ],
        VECTORS_SCHEMA,
    )
    index = neighbours.build_index(df, cell_rows=8)
    actual = neighbours.search(
        index, df.filter("vec_id % 10 = 0"), 7, 300, shard_rows=40, lane_queries=12
    )
    assert sort_rows(actual.collect()) == brute_force_knn(rows, range(0, 300, 10), 7)


def test_searches_vectors_of_different_dimensions_separately(spark):
    rows_2d = [(n, [1.0, n / 2]) for n in range(3)]
    rows_3d = [(n, [1.0, -n / 2, 2.0]) for n in range(3, 7)]
    df = make_df(spark, rows_2d + rows_3d, VECTORS_SCHEMA)
    expected = brute_force_knn(rows_2d, range(3), 3) + brute_force_knn(
        rows_3d, range(3, 7), 3
    )
    assert (
        sort_rows(neighbours.find_nearest_neighbours(df, df, 3).collect()) == expected
    )
    with pytest.raises(ValueError, match="one length"):
        neighbours.build_index(df)


def test_clustered_vectors_need_only_a_small_part_of_the_index(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40, 16))[rng.integers(0, 40, 4000)] + 0.2 * rng.normal(
        size=(4000, 16)
    )
    rows = list(
        enumerate((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist())
    )
    df = make_df(spark, rows, VECTORS_SCHEMA)
    index = neighbours.build_index(df, cell_rows=2)
    queries_df = df.filter("vec_id % 20 = 0")
    budget = neighbours.estimate_search_budget(index, queries_df, 10, sample_queries=60)
    with logged_tasks(spark, tmp_path / "log") as tasks:
        actual = neighbours.search(
            index, queries_df, 10, budget, shard_rows=50, lane_queries=10
        ).collect()
    # Replicating the full index for each batch of ten queries would shuffle it twenty times.
    assert sum(task.shuffled for task in tasks) < 5 * len(rows)
    assert (
        budget < 400
        and recall(actual, brute_force_knn(rows, range(0, 4000, 20), 10)) >= 0.9
    )


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_fewer_than_k_rows(spark, n_rows):
    rows = [(n, [1.0 + n]) for n in range(n_rows)]
    df = make_df(spark, rows, VECTORS_SCHEMA)
    index = neighbours.build_index(df)
    actual = neighbours.search(
        index, df, 5, neighbours.estimate_search_budget(index, df, 5)
    )
    assert sort_rows(actual.collect()) == brute_force_knn(rows, range(n_rows), 5)


def test_recall_on_embeddings_table(spark, trial_dir):
    rows = (
        queries.read(spark, trial_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force_knn(
        rows, [row.vec_id for row in rows if row.vec_id % 20 == 0], 20
    )
    actual = queries.nearest_neighbours(spark, trial_dir).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
