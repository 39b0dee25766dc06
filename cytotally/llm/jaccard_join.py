"""Exact Jaccard similarity join of documents on their word shingles, using T-occurrence search.

Spark groups documents that could reach the required overlap into blocks of bounded size, and each task
searches its block's inverted index with `divide_skip`. Unlike MinHash, this has no false negatives.

1. Documents with identical shingle sets are deduplicated to one representative *member*.
2. A prefix of each set (about the first quarter, in hash order) goes into a corpus-wide inverted index.
   Two linked sets share a known minimum number of posting lists. Members that share fewer have no links
   and are pruned, and the others can ignore their longest lists.
3. All members of a remaining list are assigned to one candidate *pool*, which combines many lists, so a
   cluster of near-duplicates is shuffled roughly once.
4. A pool larger than one block is first pruned of members that share too little with the rest. Its most
   central member is replicated to each of its blocks, which connects a cluster in linear time.
5. Only members not yet connected to that centre are then compared with all others, in tiles of bounded size.

Each task returns a spanning forest instead of all pairs, and the forests are merged into connected components.
`count_links` then searches each component again to count the links that the forests omit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, expr, lit, struct

from cytotally.llm.batches import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    flat,
    map_texts,
    counts_to_row_indices,
    concat_ranges,
)
from cytotally.llm.divide_skip import count_similar_sets, link_similar_sets
from cytotally.llm.frames import broadcast_if_small, with_unique_id, document_key
from cytotally.llm.minhash import compute_shingle_sets, shingle_hashes
from cytotally.operators.components import (
    connected_components,
    build_shared_value_edges,
)
from cytotally.operators.joins import skew_join, repartition_by_keys, prefilter_for_join
from cytotally.runtime import checkpoint_with_stats, checkpoint_with_size

# A member's weight is its shingle count plus a fixed overhead, which caps the number of short texts per block.
_MEMBER_WEIGHT = 4096
_WEIGHT_SQL = f"n_shingles + {_MEMBER_WEIGHT}"
# Prefixes are extended to cover this fraction of the minimum overlap.
_PREFIX_FRACTION = Fraction(1, 8)
_SET_SUMMARY_SCHEMA = (
    "struct<n_shingles: long, digest: binary, meetings: int, prefix: array<long>>"
)


def _summarise_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each row's `origin`, `n_shingles`, set `digest`, `prefix` and unique `member` ID.

    If two sets share o elements, their i-th common element is among the first n - o + i of a set of size n.
    The prefixes of two linked sets therefore overlap by at least either set's `meetings` value.
    """

    def summarise_batch(texts: list[bytes]) -> pa.Array:
        shingles, sizes = compute_shingle_sets(texts, width)
        min_overlaps = -(sizes * threshold.numerator // -threshold.denominator)
        prefix_overlaps = -(
            min_overlaps * _PREFIX_FRACTION.numerator // -_PREFIX_FRACTION.denominator
        )
        offsets = counts_to_offsets(sizes)
        prefix_lengths = sizes - min_overlaps + prefix_overlaps
        digests = [
            hashlib.blake2b(shingles[a:b], digest_size=16).digest()
            for a, b in pairwise(offsets)
        ]
        return to_struct_array(
            n_shingles=sizes,
            digest=pa.array(digests, mask=sizes == 0),
            meetings=prefix_overlaps.astype(np.int32),
            prefix=to_list_array(
                shingles[concat_ranges(offsets[:-1], prefix_lengths)].view(np.int64),
                prefix_lengths,
            ),
        )

    summaries = docs.select(
        document_key(),
        map_texts("text", summarise_batch, _SET_SUMMARY_SCHEMA).alias("outline"),
    )
    return with_unique_id(summaries.select("origin", "outline.*"), "member")


def _build_candidate_pools(members: DataFrame) -> DataFrame:
    """Return `pool`, `member` and `n_shingles` rows such that any two linked members share a pool.

    The shortest posting list that two linked members share is not among the `meetings` - 1 longest of either.
    Each list is keyed by its minimum member ID (`name`), and its pool is the minimum key of that member's lists.
    """
    postings = members.selectExpr(
        "member", "n_shingles", "meetings", "explode(prefix) AS shingle"
    )
    list_stats = postings.groupBy("shingle").agg(
        expr("count(*) AS length"), expr("min(member) AS name")
    )
    list_stats = checkpoint_with_size(list_stats.filter("length > 1"))
    shared_postings = skew_join(
        prefilter_for_join(postings, list_stats, ["shingle"]),
        list_stats.rows,
        ["shingle"],
    )
    ranked = shared_postings.groupBy("member", "n_shingles", "meetings").agg(
        expr("sort_array(collect_list(struct(length, shingle, name))).name AS names")
    )
    shortest_lists_sql = (
        "array_distinct(slice(names, 1, size(names) - meetings + 1)) AS names"
    )
    candidates = checkpoint_with_stats(
        ranked.filter("size(names) >= meetings").selectExpr(
            "member", "n_shingles", shortest_lists_sql
        )
    )
    member_lists = candidates.selectExpr(
        "member", "n_shingles", "explode(names) AS name"
    )
    pool_lookup = candidates.selectExpr("member AS name", "array_min(names) AS pool")
    assignments = skew_join(member_lists, pool_lookup, ["name"], "left")
    return checkpoint_with_stats(
        assignments.selectExpr(
            "coalesce(pool, name) AS pool", "member", "n_shingles"
        ).distinct()
    )


def _attach_shingle_sets(
    pools: DataFrame, docs: DataFrame, summaries: DataFrame, width: int
) -> DataFrame:
    """Return the pools with multiple members, adding the pool's `size` and `weight` and each member's `shingles`.

    Only these members' texts are read again, so shingle sets are never materialised for the whole corpus.
    """
    pool_totals = pools.groupBy("pool").agg(
        expr("count(*) AS size"), expr(f"sum({_WEIGHT_SQL}) AS weight")
    )
    assignments = skew_join(pools, pool_totals.filter("size > 1"), ["pool"])
    member_keys = summaries.select("origin", "member").join(
        pools, "member", "left_semi"
    )
    texts = skew_join(
        docs.select(document_key(), "text"), broadcast_if_small(member_keys), ["origin"]
    )
    shingle_sets = texts.dropDuplicates(["member"]).select(
        "member", shingle_hashes("text", width).alias("shingles")
    )
    return checkpoint_with_stats(skew_join(assignments, shingle_sets, ["member"]))


def _merge_posting_lists(
    group_ids: np.ndarray,
    shingles: np.ndarray,
    members: np.ndarray,
    lengths: np.ndarray,
) -> tuple:
    """Merge posting lists by group ID and shingle, keeping one member of each and summing the lengths."""
    order = np.lexsort((shingles, group_ids))
    group_ids = group_ids[order]
    shingles = shingles[order]
    starts = np.flatnonzero(
        np.append(
            True, (group_ids[1:] != group_ids[:-1]) | (shingles[1:] != shingles[:-1])
        )
    )
    return (
        group_ids[starts],
        shingles[starts],
        members[order[starts]],
        np.add.reduceat(lengths[order], starts),
    )


def _compute_pool_stats(oversized_pools: DataFrame, block_weight: int) -> DataFrame:
    """Return partial statistics per `pool`: the shingles found in most members (`usual`), and the number
    of shingles unique to a member (`unshared`) for each of the listed `members`.

    A pool's shingles are hash-partitioned into stripes of about `block_weight`. Each batch emits one row per
    stripe, and a single task aggregates each stripe. This avoids creating a row per posting list.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shingles, sizes = flat(batch["shingles"])
            _, first_idx, pool_idx = np.unique(
                batch["pool"].to_numpy(), return_index=True, return_inverse=True
            )
            row_idx = counts_to_row_indices(sizes)
            n_stripes = batch["stripes"].to_numpy()
            group_ids = (
                pool_idx[row_idx] * n_stripes.max() + shingles % n_stripes[row_idx]
            )
            group_ids, *postings = _merge_posting_lists(
                group_ids,
                shingles,
                batch["member"].to_numpy()[row_idx],
                np.ones_like(group_ids),
            )
            group_ids, counts = np.unique(group_ids, return_counts=True)
            pool_idx, stripe_ids = np.divmod(group_ids, n_stripes.max())
            pool_columns = (
                batch.select(["pool", "size"]).take(first_idx[pool_idx]).columns
            )
            list_columns = [to_list_array(column, counts) for column in postings]
            yield pa.record_batch(
                [*pool_columns, pa.array(stripe_ids), *list_columns], [*keys, *fields]
            )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (pool, size) in enumerate(
                zip(batch["pool"].to_pylist(), batch["size"].to_pylist())
            ):
                postings = [
                    column.flatten().to_numpy()
                    for column in batch["parts"][i].values.flatten()
                ]
                _, shingles, members, lengths = _merge_posting_lists(
                    np.zeros_like(postings[0]), *postings
                )
                majority_shingles = shingles[(lengths > 1) & (2 * lengths > size)]
                stats = majority_shingles, *np.unique(
                    members[lengths == 1], return_counts=True
                )
                list_columns = [
                    to_list_array(column, np.array([len(column)])) for column in stats
                ]
                yield pa.record_batch(
                    [pa.array([pool]), *list_columns],
                    ["pool", "usual", "members", "unshared"],
                )

    keys = ["pool", "size", "stripe"]
    fields = ["shingles", "members", "lengths"]
    n_stripes_sql = (
        f"ceil((weight - size * {_MEMBER_WEIGHT}) / {block_weight}) AS stripes"
    )
    partials = oversized_pools.selectExpr(
        "pool", "size", "member", "shingles", n_stripes_sql
    ).mapInArrow(
        aggregate_batches,
        ", ".join(
            [
                *(f"{key} long" for key in keys),
                *(f"{name} array<long>" for name in fields),
            ]
        ),
    )
    grouped = (
        repartition_by_keys(partials, keys)
        .groupBy(keys)
        .agg(collect_list(struct(*fields)).alias("parts"))
    )
    output_schema = (
        "pool long, usual array<long>, members array<long>, unshared array<long>"
    )
    return checkpoint_with_stats(grouped.mapInArrow(merge_partials, output_schema))


def _prune_candidates(
    oversized_pools: DataFrame, threshold: Fraction, block_weight: int
) -> DataFrame:
    """Return the members that could have a link in their oversized pool, with its `centre` and number of `blocks`.

    The shingles a member shares with its pool give an upper bound, `reach`, on the size of any set it can match.
    The smaller set of a linked pair must have a `reach` of at least its own size. The centre is the member that
    differs least from the pool's majority shingles.
    """
    stats = _compute_pool_stats(oversized_pools, block_weight)
    numerator = threshold.numerator
    denominator = threshold.denominator
    partial_counts = stats.selectExpr(
        "pool", "inline(arrays_zip(members, unshared)) AS (member, unshared)"
    )
    unshared_counts = partial_counts.groupBy("pool", "member").agg(
        expr("sum(unshared) AS unshared")
    )
    majority_shingles = stats.groupBy("pool").agg(
        expr("flatten(collect_list(usual)) AS usual")
    )
    member_stats = skew_join(
        oversized_pools, majority_shingles, ["pool"], "left"
    ).selectExpr(
        "pool",
        "member",
        "n_shingles",
        "2 * size(array_intersect(shingles, coalesce(usual, array()))) - n_shingles AS closeness",
    )
    max_match_size = expr(
        f"(n_shingles - coalesce(unshared, 0)) * {numerator + denominator} DIV {numerator} - n_shingles"
    )
    member_stats = member_stats.join(
        unshared_counts, ["pool", "member"], "left"
    ).withColumn("reach", max_match_size)
    member_stats = checkpoint_with_stats(
        member_stats.filter(f"reach * {denominator} >= n_shingles * {numerator}")
    )
    pools = member_stats.groupBy("pool").agg(
        expr("min(n_shingles) FILTER (WHERE reach >= n_shingles) AS smallest"),
        expr("max(struct(closeness, member)).member AS centre"),
        expr(f"ceil(sum({_WEIGHT_SQL}) / {block_weight}) AS blocks"),
    )
    candidates = skew_join(member_stats, pools, ["pool"]).filter("reach >= smallest")
    return checkpoint_with_stats(
        candidates.select("pool", "member", "n_shingles", "centre", "blocks")
    )


def _assign_tiles(
    candidates: DataFrame, links: DataFrame, chunk_weight: int
) -> DataFrame:
    """Assign members to two-chunk tiles so that every pair is compared unless both are connected to the centre."""
    roots = links.groupBy("pool", "member").agg(expr("min(root) AS root"))
    with_roots = candidates.join(roots, ["pool", "member"], "left").withColumn(
        "root", coalesce("root", "member")
    )
    chunk_counts = with_roots.groupBy("pool").agg(
        expr(f"ceil(sum(if(root < 0, 0, {_WEIGHT_SQL})) / {chunk_weight}) AS loose"),
        expr(f"ceil(sum(if(root < 0, {_WEIGHT_SQL}, 0)) / {chunk_weight}) AS tied"),
    )
    chunk_id = expr(
        "if(root < 0, loose + pmod(hash(member), tied), pmod(hash(member), loose))"
    )
    paired_chunks = expr("explode(sequence(0, loose + if(root < 0, 0, tied) - 1))")
    assignments = skew_join(
        with_roots, chunk_counts.filter("loose > 0"), ["pool"]
    ).withColumn("chunk", chunk_id)
    tile_sql = (
        "least(chunk, partner) * (loose + tied) + greatest(chunk, partner) AS block"
    )
    return assignments.withColumn("partner", paired_chunks).selectExpr(
        "pool", "member", "root", tile_sql
    )


def _search_blocks(assignments: DataFrame, threshold: Fraction) -> DataFrame:
    """Search each `block` in a single task and return links from each `member` to its `root` in the `pool`."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = pa.RecordBatch.from_struct_array(batch[0].flatten())
            shingles, sizes = flat(members["shingles"])
            roots = members["root"].to_numpy().copy()
            offsets = counts_to_offsets(sizes)
            for a, b in pairwise(counts_to_offsets(batch[0].value_lengths())):
                roots[a:b] = link_similar_sets(
                    roots[a:b], shingles[offsets[a] : offsets[b]], sizes[a:b], threshold
                )
            links = members.select(["pool", "member"]).append_column(
                "root", pa.array(roots)
            )
            yield links.filter(roots != members["member"].to_numpy())

    sorted_members = expr(
        "sort_array(collect_list(struct(root, member, pool, shingles))) AS seats"
    )
    blocks = (
        repartition_by_keys(assignments, ["pool", "block"])
        .groupBy("pool", "block")
        .agg(sorted_members)
    )
    return checkpoint_with_stats(
        blocks.select("seats").mapInArrow(
            search_partition, "pool long, member long, root long"
        )
    )


def _find_links(
    shingle_sets: DataFrame, threshold: Fraction, block_weight: int
) -> DataFrame:
    """Return a spanning forest that connects all linked members. A negative root denotes a pool's centre."""
    is_oversized = col("weight") > block_weight
    small_pools = shingle_sets.filter(~is_oversized).selectExpr(
        "pool", "member", "member AS root", "0L AS block", "shingles"
    )
    oversized_pools = shingle_sets.filter(is_oversized)
    if oversized_pools.isEmpty():
        return _search_blocks(small_pools, threshold)

    def with_shingles(assignments: DataFrame) -> DataFrame:
        return skew_join(
            assignments,
            oversized_pools.select("pool", "member", "shingles"),
            ["pool", "member"],
        )

    candidates = _prune_candidates(oversized_pools, threshold, block_weight)
    blocks_sql = "explode(if(member = centre, sequence(0, blocks - 1), array(pmod(xxhash64(member), blocks))))"
    root_sql = "if(member = centre, ~member, member) AS root"
    split_pools = candidates.selectExpr(
        "pool", "member", root_sql, f"{blocks_sql} AS block"
    )
    links = _search_blocks(
        small_pools.unionByName(with_shingles(split_pools)), threshold
    )
    return links.union(
        _search_blocks(
            with_shingles(_assign_tiles(candidates, links, 4 * block_weight)), threshold
        )
    )


def _validate_and_convert_threshold(width: int, threshold: float) -> Fraction:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and a threshold above 0 and at most 1."
        )
    return Fraction(threshold).limit_denominator(10**6)


def _find_components(
    docs: DataFrame,
    summaries: DataFrame,
    width: int,
    threshold: Fraction,
    block_weight: int,
) -> DataFrame:
    """Return the `group_id` of each `member` that has a link or an exact duplicate."""
    duplicate_edges = checkpoint_with_stats(
        build_shared_value_edges(summaries, "member", "digest")
    )
    members = summaries.join(
        broadcast_if_small(duplicate_edges.selectExpr("a AS member")),
        "member",
        "left_anti",
    )
    links = _find_links(
        _attach_shingle_sets(_build_candidate_pools(members), docs, summaries, width),
        threshold,
        block_weight,
    )
    return connected_components(
        duplicate_edges.union(links.drop("pool"))
    ).withColumnRenamed("node", "member")


def _assign_groups(summaries: DataFrame, components: DataFrame) -> DataFrame:
    """Return every `member` with the output columns of `find_groups`."""
    rows = summaries.select("member", "origin.doc_id", "n_shingles")
    base_columns = rows.columns
    rows = checkpoint_with_stats(rows.join(components, "member", "left"))
    linked = rows.filter("group_id IS NOT NULL")
    groups = linked.groupBy("group_id").agg(
        expr("min(doc_id) AS component_id"), expr("count(*) - 1 AS n_linked")
    )
    singletons = rows.filter("group_id IS NULL").select(*base_columns, "doc_id", lit(0))
    return (
        skew_join(linked, groups, ["group_id"])
        .select(*base_columns, "component_id", "n_linked")
        .union(singletons)
    )


def _count_partial_links(
    shingle_sets: DataFrame, threshold: Fraction, block_weight: int
) -> DataFrame:
    """Return partial `n_links` counts per `member`, weighting each linked member of its pool by `n_rows`.

    Each pool is split into chunks, and a tile holds one or two of them, so every pair is compared exactly once.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = pa.RecordBatch.from_struct_array(batch[0].flatten())
            shingles, sizes = flat(members["shingles"])
            sides, weights, offsets = (
                members["side"].to_numpy(),
                members["n_rows"].to_numpy(),
                counts_to_offsets(sizes),
            )
            counts = [
                count_similar_sets(
                    sides[a:b],
                    weights[a:b],
                    shingles[offsets[a] : offsets[b]],
                    sizes[a:b],
                    threshold,
                )
                for a, b in pairwise(counts_to_offsets(batch[0].value_lengths()))
            ]
            yield pa.record_batch(
                {"member": members["member"], "n_links": np.concatenate(counts)}
            )

    n_chunks_sql = f"least(size, ceil(weight / {block_weight}))"
    keys = ["pool", "tile"]
    chunk_sql = f"pmod(xxhash64(member), {n_chunks_sql}) AS chunk"
    paired_chunks_sql = f"explode(sequence(0, {n_chunks_sql} - 1))"
    assignments = shingle_sets.selectExpr(
        "*", chunk_sql, f"{paired_chunks_sql} AS partner"
    ).selectExpr(
        "pool",
        f"least(chunk, partner) * {n_chunks_sql} + greatest(chunk, partner) AS tile",
        "struct(member, if(chunk = partner, member, chunk) AS side, n_rows, shingles) AS seat",
    )
    tiles = (
        repartition_by_keys(assignments, keys)
        .groupBy(keys)
        .agg(expr("collect_list(seat) AS seats"))
    )
    return tiles.select("seats").mapInArrow(
        count_partition, "member long, n_links long"
    )


def find_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, block_weight: int = 1 << 19
) -> DataFrame:
    """Group near-duplicates, returning each row's `doc_id`, `n_shingles`, `component_id` and `n_linked`.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each full text becomes the set of 64-bit hashes
    of its `width`-word shingles, or of a single shingle if it is shorter. Two rows are linked if their Jaccard
    similarity is greater than or equal to `threshold`. `component_id` is the minimum `doc_id` in the row's
    connected component, and `n_linked` counts the other rows in it. `block_weight` limits the shingles per
    task and does not affect the result; a very long text gets its own block.

    Null texts and texts without words have no links. Every row is compared by its own text, even if the row is
    duplicated or its ID is duplicated or null. A group whose IDs are all null has a null `component_id`. Other
    columns are ignored, and an empty input produces no rows.
    """
    exact_threshold = _validate_and_convert_threshold(width, threshold)
    summaries = _summarise_sets(docs, width, exact_threshold)
    return _assign_groups(
        summaries,
        _find_components(docs, summaries, width, exact_threshold, block_weight),
    ).drop("member")


def count_links(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, block_weight: int = 1 << 19
) -> DataFrame:
    """Return the output of `find_groups` plus `n_links`, the exact number of other rows directly linked to each.

    This distinguishes a cluster's original from its peripheral variants, and a chain of edits from a set of
    near-duplicates. Rows with identical shingle sets are linked to each other and searched only once. Rows
    without words have no links, and other edge cases are handled as in `find_groups`.

    Pairs are never materialised and task size stays bounded, but every pair of distinct sets in a group is
    compared. The cost is quadratic in the size of the largest group, so prefer `find_groups` if you only need
    the groups.
    """
    exact_threshold = _validate_and_convert_threshold(width, threshold)
    summaries = _summarise_sets(docs, width, exact_threshold)
    components = checkpoint_with_stats(
        _find_components(docs, summaries, width, exact_threshold, block_weight)
    )
    linked = checkpoint_with_stats(
        summaries.select("member", "digest", "n_shingles").join(components, "member")
    )
    duplicate_groups = linked.groupBy(
        col("group_id").alias("pool"), "digest", "n_shingles"
    )
    members = checkpoint_with_stats(
        duplicate_groups.agg(expr("min(member) AS member"), expr("count(*) AS n_rows"))
    )

    partial_counts = _count_partial_links(
        _attach_shingle_sets(members.drop("digest"), docs, summaries, width),
        exact_threshold,
        block_weight,
    )
    partial_counts = partial_counts.union(members.selectExpr("member", "n_rows - 1"))
    totals = (
        partial_counts.groupBy("member")
        .agg(expr("sum(n_links) AS n_links"))
        .join(members, "member")
    )
    link_counts = skew_join(
        linked, totals.select("digest", "n_links"), ["digest"]
    ).select("member", "n_links")
    return (
        _assign_groups(summaries, components)
        .join(link_counts, "member", "left")
        .drop("member")
        .fillna({"n_links": 0})
    )
