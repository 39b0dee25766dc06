"""Maximum inner product search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, and the pair of codes identifies a cell. A
query probes cells in order of the summed distances of its two halves until the search budget (a row
count) is reached, and the candidates are reranked exactly. The budget is calibrated against brute force.

The index is partitioned into equal-sized shards, so a large cell can span several. Queries are routed
to the shards containing their cells, and a shard is replicated only if it receives more queries than
one task should handle. Only the codebooks and cell sizes are broadcast.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    desc,
    expr,
    row_number,
    xxhash64,
)

from cytotally.llm.batches import (
    to_list_array,
    balanced_slices,
    counts_to_offsets,
    flat,
    to_matrix,
    counts_to_row_indices,
    concat_ranges,
)
from cytotally.operators.joins import skew_join, repartition_by_keys, union_all
from cytotally.runtime import checkpoint_with_stats

_MAX_SCORES_PER_BATCH = 1 << 21
_RESULT_SCHEMA = "query_id long, vec_id long, score double, cell long"


def get_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one valid `embedding` per `vec_id`, keeping the smallest if there are several.

    Drops rows with a null id, null or all-zero vectors, and vectors containing a null or
    non-finite value.
    """
    all_finite_sql = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid_rows = df.filter(
        f"vec_id IS NOT NULL AND {all_finite_sql} AND exists(embedding, x -> x != 0)"
    )
    return valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = balanced_slices(
        np.full(len(points), len(centroids)), _MAX_SCORES_PER_BATCH
    )
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    return np.concatenate(
        [
            (points[chunk] @ centroids.T - half_sq_norms).argmax(axis=1)
            for chunk in chunks
        ]
    )


def _fit_kmeans(points: np.ndarray, k: int, iterations: int = 12) -> np.ndarray:
    unique_points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(unique_points)[:k]
    for _ in range(iterations):
        codes = _nearest_centroid(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(codes, minlength=len(centroids))
        np.add.at(sums, codes, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first (`front`) and second (`back`) half of a vector.

    The centroid pair (i, j) has cell id `i * len(back) + j`.
    """

    front: np.ndarray
    back: np.ndarray

    @property
    def width(self) -> int:
        return self.front.shape[1] + self.back.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        front, back = np.hsplit(vectors, [self.front.shape[1]])
        return _nearest_centroid(front, self.front) * len(
            self.back
        ) + _nearest_centroid(back, self.back)

    def traverse(
        self, query: np.ndarray, cell_sizes: np.ndarray, budget: int
    ) -> np.ndarray:
        """Return non-empty cells, nearest first, until they contain at least `budget` rows.

        The distance for each half is its negative inner product with the centroid. With both distance
        lists sorted, the next pair of ranks is always adjacent to one already visited, so the heap
        only needs to hold the frontier.
        """
        front, back = np.split(query, [self.front.shape[1]])
        distances = -self.front @ front, -self.back @ back
        front_order, back_order = (
            np.argsort(dists, kind="stable").tolist() for dists in distances
        )
        front_dists, back_dists = (np.sort(dists).tolist() for dists in distances)
        heap = [(front_dists[0] + back_dists[0], 0, 0)]
        cells = []
        while heap and budget > 0:
            _, i, j = heapq.heappop(heap)
            if size := cell_sizes.item(
                cell := front_order[i] * len(back_order) + back_order[j]
            ):
                cells.append(cell)
                budget -= size
            if j + 1 < len(back_order):
                heapq.heappush(heap, (front_dists[i] + back_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(front_order):
                heapq.heappush(heap, (front_dists[i + 1] + back_dists[0], i + 1, 0))
        return np.array(cells, np.int64)


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index. `entries` holds the `vec_id`, `embedding` and `cell` of every indexed row."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray


def build_index(
    df: DataFrame,
    cell_rows: int = 32,
    sample_rows: int = 20_000,
    max_centroids: int = 1024,
) -> MultiIndex:
    """Build an index over the rows returned by `get_valid_vectors`.

    All vectors must have the same dimension; use `find_nearest_neighbours` for mixed dimensions.
    The codebooks are fitted on at most `sample_rows` vectors and sized for about `cell_rows` rows
    per cell, with up to `max_centroids` centroids per half.
    """
    vectors = checkpoint_with_stats(get_valid_vectors(df))
    dim_counts = vectors.groupBy(F.size("embedding")).count().take(2)
    if len(dim_counts) > 1:
        raise ValueError(
            f"An index holds vectors of one length, not of {dim_counts[0][0]} and {dim_counts[1][0]}."
        )
    dim, n_rows = dim_counts[0] if dim_counts else (2, 0)
    sample = (
        vectors.orderBy(xxhash64("vec_id")).limit(sample_rows).toArrow()["embedding"]
    )
    sample = to_matrix(sample, dim) if n_rows else np.zeros((1, dim))
    k = min(math.isqrt(n_rows // cell_rows) + 1, max_centroids)
    codebooks = Codebooks(
        *(_fit_kmeans(half, k) for half in np.hsplit(sample, [dim // 2]))
    )

    def assign_cells(embeddings: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells(to_matrix(embeddings, dim)))

    entries = checkpoint_with_stats(
        vectors.withColumn("cell", arrow_udf(assign_cells, "long")("embedding"))
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(len(codebooks.front) * len(codebooks.back), np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(entries, codebooks, cell_sizes)


def _compute_inner_products(
    query_vectors: np.ndarray,
    probed_cells: pa.ChunkedArray,
    vectors: np.ndarray,
    cells: np.ndarray,
) -> np.ndarray:
    """Compute each query's inner products with the vectors in its `probed_cells`, and -inf elsewhere.

    `cells` must be sorted.
    """
    cells, sizes = np.unique(cells, return_counts=True)
    probes, probe_counts = flat(probed_cells)
    is_local = np.isin(probes, cells)
    probe_mask = np.zeros((len(cells), len(query_vectors)), bool)
    probe_mask[
        np.searchsorted(cells, probes[is_local]),
        counts_to_row_indices(probe_counts)[is_local],
    ] = True
    products = np.full((len(query_vectors), len(vectors)), -np.inf)
    for query_mask, (start, end) in zip(probe_mask, pairwise(counts_to_offsets(sizes))):
        products[query_mask, start:end] = (
            query_vectors[query_mask] @ vectors[start:end].T
        )
    return products


def _rerank(queries: pa.Table, entries: pa.Table, dim: int, k: int) -> pa.Table:
    """Return each query's top `k` entries from its `cells`, or from all entries if that column is absent.

    Candidates are shortlisted by matrix multiplication, then rescored with a fixed summation order so
    that identical vectors get identical scores regardless of their position or partition.
    """
    entries = entries.sort_by("cell")
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = to_matrix(entries["embedding"], dim)
    tolerance = 1e-12 * np.abs(vectors).max(axis=0, initial=0)
    results = [(ids[:0], ids[:0], np.empty(0), cells[:0])]
    for chunk in balanced_slices(
        np.full(len(queries), len(ids)), _MAX_SCORES_PER_BATCH
    ):
        query_vectors = to_matrix(queries["embedding"][chunk], dim)
        if "cells" in queries.column_names:
            products = _compute_inner_products(
                query_vectors, queries["cells"][chunk], vectors, cells
            )
        else:
            products = query_vectors @ vectors.T
        for query_id, query, scores in zip(
            queries["vec_id"][chunk].to_pylist(), query_vectors, products
        ):
            candidates = np.flatnonzero((scores > -np.inf) & (ids != query_id))
            if len(candidates) > k:
                candidates = candidates[
                    scores[candidates]
                    >= np.partition(scores[candidates], -k)[-k]
                    - np.abs(query) @ tolerance
                ]
            exact_scores = np.cumsum(vectors[candidates] * query, axis=1)[:, -1]
            top_k = np.lexsort((ids[candidates], -exact_scores))[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    ids[candidates[top_k]],
                    exact_scores[top_k],
                    cells[candidates[top_k]],
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score", "cell"],
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _validate_queries(index: MultiIndex, queries: DataFrame) -> DataFrame:
    if not index.cell_sizes.any():
        return get_valid_vectors(queries).limit(0)
    dim = index.codebooks.width
    raise_error_sql = f"raise_error('The index holds vectors of length {dim}, and a query has another.') IS NULL"
    return get_valid_vectors(queries).filter(
        f"if(size(embedding) = {dim}, true, {raise_error_sql})"
    )


def estimate_search_budget(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    sample_queries: int = 256,
) -> int:
    """Estimate how many rows each query must scan to reach the target `recall`.

    Ground truth comes from a brute-force search of the whole index for at most `sample_queries` queries.
    """
    sample = (
        _validate_queries(index, queries)
        .orderBy(xxhash64("vec_id"))
        .limit(sample_queries)
        .toArrow()
    )
    codebooks = index.codebooks
    n_rows = int(index.cell_sizes.sum())

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(
                sample, pa.Table.from_batches([batch]), codebooks.width, k
            ).to_batches()

    cell_sizes_bc = queries.sparkSession.sparkContext.broadcast(index.cell_sizes)
    query_vectors = dict(
        zip(
            sample["vec_id"].to_pylist(),
            to_matrix(sample["embedding"], codebooks.width),
        )
    )

    def count_preceding_rows(neighbours: pa.Table) -> pa.Table:
        probe_order = codebooks.traverse(
            query_vectors[neighbours["query_id"][0].as_py()],
            cell_sizes_bc.value,
            n_rows,
        )
        preceding_rows = np.zeros_like(cell_sizes_bc.value)
        preceding_rows[probe_order] = counts_to_offsets(
            cell_sizes_bc.value[probe_order]
        )[:-1]
        return pa.table({"before": preceding_rows[neighbours["cell"].to_numpy()]})

    ground_truth = _select_top_k(
        index.entries.mapInArrow(brute_force_search, _RESULT_SCHEMA), k
    )
    preceding_rows = (
        ground_truth.groupBy("query_id")
        .applyInArrow(count_preceding_rows, "before long")
        .toArrow()["before"]
        .to_numpy()
    )
    return (
        max(
            (
                int(np.quantile(preceding_rows, recall, method="higher"))
                if len(preceding_rows)
                else 0
            ),
            k,
        )
        + 1
    )


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    budget: int,
    shard_rows: int = 8192,
    lane_queries: int = 20_000,
) -> DataFrame:
    """Return each query's top `k` rows by inner product, probing cells until `budget` rows are scanned.

    `queries` must have `vec_id` and `embedding`, and is cleaned with `get_valid_vectors`. Returns
    `query_id`, `rank` (1-based), `vec_id` and the exact double-precision `score`. Ties are broken by the
    smaller id, and a query never matches its own id. An empty index or query set returns no rows. A
    query whose dimension differs from the index raises an error.

    Each task holds at most about `shard_rows` entries and `lane_queries` queries; shards with more
    queries are salted by `lane`. Neither setting affects the result.
    """
    codebooks = index.codebooks
    n_rows = int(index.cell_sizes.sum())
    shard_size = n_rows // (n_rows // shard_rows + 1) + 1
    cell_layout_bc = queries.sparkSession.sparkContext.broadcast(
        (index.cell_sizes, counts_to_offsets(index.cell_sizes))
    )
    queries = _validate_queries(index, queries)

    def assign_shards(cells: pa.Array, id_hashes: pa.Array) -> pa.Array:
        (sizes, offsets), cells = cell_layout_bc.value, cells.to_numpy()
        return pa.array(
            (offsets[cells] + id_hashes.to_numpy() % sizes[cells]) // shard_size
        )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, offsets = cell_layout_bc.value
        for batch in batches:
            for row, query in enumerate(to_matrix(batch["embedding"], codebooks.width)):
                cells = np.sort(codebooks.traverse(query, sizes, budget))
                first_shards = offsets[cells] // shard_size
                shards_per_cell = (
                    (offsets[cells + 1] - 1) // shard_size - first_shards + 1
                )
                shards, counts = np.unique(
                    concat_ranges(first_shards, shards_per_cell), return_counts=True
                )
                probes = batch.take(np.full(len(shards), row)).append_column(
                    "shard", pa.array(shards)
                )
                yield probes.append_column(
                    "cells",
                    to_list_array(
                        np.repeat(cells, shards_per_cell).astype(np.int32), counts
                    ),
                )

    def search_shard(probes: pa.Table, entries: pa.Table) -> pa.Table:
        return _rerank(probes, entries, codebooks.width, k)

    keys = ["shard", "lane"]
    probes = repartition_by_keys(queries, ["vec_id"]).mapInArrow(
        route_queries, f"{queries.schema.toDDL()}, shard long, cells array<int>"
    )
    probes = checkpoint_with_stats(probes)
    salt_counts = checkpoint_with_stats(
        probes.groupBy("shard").agg(expr(f"ceil(count(*) / {lane_queries}) AS lanes"))
    )
    salt_sql = "pmod(xxhash64(vec_id), lanes) AS lane"
    all_salts_sql = "explode(sequence(0, lanes - 1)) AS lane"
    probes = skew_join(probes, salt_counts, ["shard"]).selectExpr(
        *probes.columns, salt_sql
    )
    entries = index.entries.withColumn(
        "shard", arrow_udf(assign_shards, "long")("cell", xxhash64("vec_id"))
    )
    entries = skew_join(entries, salt_counts, ["shard"]).selectExpr(
        *entries.columns, all_salts_sql
    )
    cogrouped = (
        repartition_by_keys(probes, keys)
        .groupBy(*keys)
        .cogroup(repartition_by_keys(entries, keys).groupBy(*keys))
    )
    return _select_top_k(
        cogrouped.applyInArrow(search_shard, _RESULT_SCHEMA), k
    ).select("query_id", "rank", "vec_id", "score")


def find_nearest_neighbours(
    corpus: DataFrame, queries: DataFrame, k: int, recall: float = 0.95
) -> DataFrame:
    """Run `search` with a budget calibrated to `recall`, supporting vectors of mixed dimensions.

    Inner products require equal dimensions, so a separate index is built for each query dimension.
    """
    corpus = get_valid_vectors(corpus)
    queries = get_valid_vectors(queries)
    results = []
    for dim in queries.agg(collect_set(F.size("embedding"))).first()[0] or [0]:
        index = build_index(corpus.filter(F.size("embedding") == dim))
        dim_queries = queries.filter(F.size("embedding") == dim)
        results.append(
            search(
                index,
                dim_queries,
                k,
                estimate_search_budget(index, dim_queries, k, recall),
            )
        )
    return union_all(results)
