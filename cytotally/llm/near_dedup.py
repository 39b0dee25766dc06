"""Near-duplicate detection using SuperMinHash LSH, exact Jaccard verification and union-find.

1. Documents with identical shingle sets are deduplicated into one `member`, so exact duplicates add
   no further work.
2. The smallest member id in an LSH bucket is the bucket's `hub`. Buckets with the same hub are merged
   into one candidate set (a *star*), so a cluster of similar texts is shuffled a few times rather
   than once per band.
3. Stars are partitioned into blocks of bounded size, with the hub replicated to each. A task compares
   a block's full shingle sets and unions the similar ones, skipping pairs that are already connected.
   It returns a spanning forest rather than all matching pairs.
4. In a multi-block star, members that may still have an edge to another block are compared against
   every block. A large cluster of near-duplicates has few such members, so this step stays cheap.
5. The forests are merged into connected components.

Bucket sizes are not capped: every pair that shares a band is either compared or provably safe to skip.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, first

from cytotally.llm.batches import counts_to_offsets, flat, concat_ranges, row_sums
from cytotally.llm.frames import (
    broadcast_if_small,
    with_unique_id,
    document_key,
    unwrap_rows,
    wrap_rows,
)
from cytotally.llm.minhash import LshBanding, shingle_hashes, minhash_sketch
from cytotally.operators.components import connected_components
from cytotally.operators.joins import skew_join, repartition_by_keys
from cytotally.runtime import checkpoint_with_stats

# A member's contribution to the block size. The constant overhead limits the number of short texts per block.
_WEIGHT_SQL = "n_shingles + 256"


def union_similar_sets(
    roots: np.ndarray, shingles: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Union all pairs in a block with Jaccard similarity >= `threshold` and return each set's smallest root.

    Shingles that occur in only one set cannot be in an intersection, so they are dropped first. The
    remaining count is an upper bound on any overlap, which prunes texts that only share a passage.
    """

    def meets_threshold(overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (total_size - overlap) * threshold.numerator
        )

    _, codes, doc_freqs = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = doc_freqs[codes] > 1
    codes = codes[is_shared]
    n_shared = row_sums(is_shared, sizes)
    offsets = counts_to_offsets(n_shared)
    roots = roots.copy()
    candidates = np.flatnonzero(meets_threshold(n_shared, sizes + n_shared))
    last_seen_in = np.full(len(doc_freqs), -1)
    for start, current in enumerate(candidates[:-1], 1):
        others = candidates[start:][roots[candidates[start:]] != roots[current]]
        others = others[
            meets_threshold(
                np.minimum(n_shared[others], n_shared[current]),
                sizes[others] + sizes[current],
            )
        ]
        if len(others):
            last_seen_in[codes[offsets[current] : offsets[current + 1]]] = current
            overlap = row_sums(
                last_seen_in[codes[concat_ranges(offsets[others], n_shared[others])]]
                == current,
                n_shared[others],
            )
            roots_to_merge = np.append(
                roots[others[meets_threshold(overlap, sizes[others] + sizes[current])]],
                roots[current],
            )
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots


def _verified_links(
    places: DataFrame, keys: list[str], shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return verified (`member`, `root`) edges within each block identified by `keys`.

    `places` assigns members to blocks and gives each its initial `root`.
    """

    def verify_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch[0].flatten()
            hashes, sizes = flat(members.field("shingles"))
            old_roots = members.field("root").to_numpy()
            offsets = counts_to_offsets(sizes)
            splits = counts_to_offsets(batch[0].value_lengths())[1:-1]
            blocks = zip(
                np.split(old_roots, splits),
                np.split(hashes, offsets[splits]),
                np.split(sizes, splits),
            )
            new_roots = np.concatenate(
                [union_similar_sets(*block, threshold) for block in blocks]
            )
            yield pa.record_batch(
                {"member": members.field("member"), "root": new_roots}
            ).filter(new_roots != old_roots)

    with_shingles = repartition_by_keys(
        skew_join(places.select(*keys, "member", "root"), shingles, ["member"]), keys
    )
    blocks = with_shingles.groupBy(*keys).agg(
        expr("collect_list(struct(member, root, shingles)) AS members")
    )
    return checkpoint_with_stats(
        blocks.select("members").mapInArrow(verify_blocks, "member long, root long")
    )


def _build_candidate_stars(members: DataFrame, block_shingles: int) -> DataFrame:
    """Pair each `hub` with every `member` of its buckets, adding the `blocks` count and the member's `block`."""
    buckets = members.selectExpr("member", "n_shingles", "explode(bands) AS band")
    hubs = buckets.groupBy("band").agg(
        expr("min(member) AS hub"), expr("count(*) AS size")
    )
    stars = skew_join(buckets, hubs.filter("size > 1"), ["band"]).select(
        "hub", "member", "n_shingles"
    )
    stars = checkpoint_with_stats(stars.distinct())
    block_counts = stars.groupBy("hub").agg(
        expr(f"ceil(sum({_WEIGHT_SQL}) / {block_shingles}) AS blocks")
    )
    return skew_join(stars, block_counts, ["hub"]).withColumn(
        "block", expr("pmod(xxhash64(member), blocks)")
    )


def _load_shingle_sets(
    docs: DataFrame, members: DataFrame, stars: DataFrame, width: int
) -> DataFrame:
    """Rescan the texts to compute the full shingle sets of the members that appear in `stars`."""
    candidates = members.select("member", "origin").join(
        stars.select("member").distinct(), "member"
    )
    texts = skew_join(
        docs.select(document_key(), "text"), broadcast_if_small(candidates), ["origin"]
    )
    return texts.dropDuplicates(["member"]).select(
        "member", shingle_hashes("text", width).alias("shingles")
    )


def _assign_tiles(
    multi_block_stars: DataFrame,
    edges: DataFrame,
    shingles: DataFrame,
    threshold: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Assign members to (`hub`, `chunk`, `block`) tiles so every pair that could add an edge shares a tile.

    An edge to another root requires enough shingles that also occur under some other root, and the
    required count grows with the size of the other set. Members with too few to match even the star's
    smallest candidate are pruned. Of the rest, those under the star's highest-weight root are already
    connected and need not be compared with each other.
    """
    roots = edges.groupBy("member").agg(F.min("root").alias("root"))
    with_roots = (
        multi_block_stars.select("member", "n_shingles")
        .distinct()
        .join(roots, "member", "left")
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "member")).join(
        shingles, "member"
    )
    postings = checkpoint_with_stats(with_roots).selectExpr(
        "member", "n_shingles", "root", "explode(shingles) AS shingle"
    )
    cross_root_shingles = (
        postings.groupBy("shingle")
        .agg(expr("min(root) < max(root) AS crosses"))
        .filter("crosses")
    )
    candidates = (
        skew_join(postings, cross_root_shingles, ["shingle"])
        .groupBy("member", "n_shingles", "root")
        .count()
    )
    threshold_sql = (
        f"count * {threshold.denominator} >= ({{}}) * {threshold.numerator}".format
    )
    candidates = checkpoint_with_stats(
        skew_join(
            multi_block_stars,
            candidates.filter(threshold_sql("n_shingles")).drop("n_shingles"),
            ["member"],
        )
    )
    min_sizes = candidates.groupBy("hub").agg(expr("min(n_shingles) AS smallest"))
    unresolved = skew_join(candidates, min_sizes, ["hub"]).filter(
        threshold_sql("n_shingles + smallest - count")
    )

    weights = unresolved.groupBy("hub", "root").agg(
        expr(f"sum({_WEIGHT_SQL}) AS weight")
    )
    star_stats = weights.groupBy("hub").agg(
        expr("max(struct(weight, root)).root AS heaviest"),
        expr(f"ceil((sum(weight) - max(weight)) / {block_shingles}) AS chunks"),
    )
    block_tiles_sql = (
        "transform(sequence(0, chunks - 1), chunk -> struct(chunk, block))"
    )
    chunk_sql = "pmod(hash(member), chunks) AS chunk"
    chunk_tiles_sql = (
        f"transform(sequence(0, blocks - 1), block -> struct({chunk_sql}, block))"
    )
    tiles_sql = f"inline(if(root = heaviest, {block_tiles_sql}, array_union({block_tiles_sql}, {chunk_tiles_sql})))"
    return skew_join(unresolved, star_stats.filter("chunks > 0"), ["hub"]).selectExpr(
        "hub", "member", "root", tiles_sql
    )


def _assign_groups(
    docs: DataFrame, width: int, threshold: float, miss_rate: float, block_shingles: int
) -> DataFrame:
    """Return each row's document key (`origin`), `n_shingles`, and its group's canonical key (`first`).

    `first` is null for rows without words.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and a threshold above 0 and at most 1."
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    sketch = minhash_sketch(
        "text", width, LshBanding.reaching(threshold, miss_rate)
    ).alias("sketch")
    sketches = checkpoint_with_stats(
        docs.select(document_key(), sketch).select("origin", "sketch.*")
    )
    min_key = expr("min(struct(origin.doc_id IS NULL, origin)).origin")
    by_fingerprint = sketches.filter("n_shingles > 0").groupBy(
        "fingerprint", "n_shingles"
    )
    members = with_unique_id(
        by_fingerprint.agg(min_key.alias("origin"), first("bands").alias("bands")),
        "member",
    )

    stars = checkpoint_with_stats(_build_candidate_stars(members, block_shingles))
    shingles = checkpoint_with_stats(_load_shingle_sets(docs, members, stars, width))
    block_sql = (
        "explode(if(member = hub, sequence(0, blocks - 1), array(block))) AS block"
    )
    block_assignments = stars.selectExpr("hub", "member", "member AS root", block_sql)
    edges = _verified_links(
        block_assignments, ["hub", "block"], shingles, exact_threshold
    )
    multi_block_stars = stars.filter("blocks > 1")
    if multi_block_stars.count():
        tiles = _assign_tiles(
            multi_block_stars, edges, shingles, exact_threshold, block_shingles
        )
        edges = edges.union(
            _verified_links(tiles, ["hub", "chunk", "block"], shingles, exact_threshold)
        )

    components = connected_components(edges.toDF("a", "b")).selectExpr(
        "node AS member", "group_id"
    )
    member_groups = members.select("member", "fingerprint", "origin").join(
        components, "member", "left"
    )
    member_groups = checkpoint_with_stats(
        member_groups.selectExpr(
            "fingerprint", "origin", "coalesce(group_id, member) AS group_id"
        )
    )
    canonical_keys = member_groups.groupBy("group_id").agg(min_key.alias("first"))
    canonical_keys = skew_join(member_groups, canonical_keys, ["group_id"]).select(
        "fingerprint", "first"
    )
    return skew_join(sketches.drop("bands"), canonical_keys, ["fingerprint"], "left")


def find_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    block_shingles: int = 1 << 20,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. Each text is represented by
    its set of `width`-word shingles, or by a single shingle if it has fewer words. Two texts are
    connected if their Jaccard similarity is at least `threshold`. Matches are verified on the full sets
    of 64-bit shingle hashes. LSH misses a pair at the threshold with probability `miss_rate`, and a more
    similar pair far less often. `block_shingles` bounds task memory and does not affect the result.

    Null texts and texts without words match nothing. Each row is matched on its own text, even if its
    id is duplicated or null. A group in which all ids are null has a null `component_id`. Other
    columns are ignored, and empty input returns no rows.
    """
    groups = _assign_groups(docs, width, threshold, miss_rate, block_shingles)
    return groups.selectExpr(
        "origin.doc_id", "n_shingles", "coalesce(first, origin).doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    block_shingles: int = 1 << 20,
) -> DataFrame:
    """Keep one row per `find_groups` group, plus every row without words, preserving all columns.

    The row with the smallest id is kept. If that row is duplicated, only one copy is kept.
    """
    groups = _assign_groups(docs, width, threshold, miss_rate, block_shingles).filter(
        "first IS NOT NULL"
    )
    key_stats = groups.groupBy("origin").agg(
        expr("every(origin = first) AS stays"), expr("count(*) AS copies")
    )
    duplicate_keys = broadcast_if_small(
        key_stats.filter("NOT stays OR copies > 1").drop("copies")
    )
    rows = wrap_rows(docs, document_key())
    unique_rows = skew_join(rows, duplicate_keys, ["origin"], "left_anti")
    deduplicated_rows = skew_join(
        rows, duplicate_keys.filter("stays"), ["origin"], "left_semi"
    ).dropDuplicates(["origin"])
    return unwrap_rows(unique_rows.unionByName(deduplicated_rows))
