import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st

from cytotally.llm import divide_skip, jaccard_join, queries
from cytotally.llm.batches import counts_to_offsets
from tests.compare import assert_tables_equal
from tests.llm.corpus import (
    NO_BROADCASTS,
    make_df,
    non_blank_words,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    run_sql,
)
from tests.tasks import logged_tasks

WEIGHTED_LISTS = st.lists(
    st.tuples(st.sets(st.integers(0, 15)), st.integers(1, 4)), max_size=9
)


def brute_force_components(sets: list[set], threshold: Fraction) -> list[int]:
    """Return the smallest index in each set's connected component, by comparing all pairs."""
    roots = list(range(len(sets)))
    for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2):
        if (
            roots[a] != roots[b]
            and set_a
            and len(set_a & set_b) >= threshold * len(set_a | set_b)
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return roots


def brute_force_neighbours(sets: list[set], threshold: Fraction) -> list[list[int]]:
    """Return the adjacency lists of sets that meet the Jaccard threshold, by comparing all pairs."""
    neighbours = [[] for _ in sets]
    for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2):
        if set_a and (overlap := len(set_a & set_b)) >= threshold * (
            len(set_a) + len(set_b) - overlap
        ):
            neighbours[a].append(b)
            neighbours[b].append(a)
    return neighbours


def groups(rows: list[tuple], shingle_size: int, threshold: Fraction) -> list[tuple]:
    """Return each row's ID, shingle count, component ID, count of other component members, and degree."""
    tokenised = [non_blank_words(text) for _, text in rows]
    sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenised
    ]
    roots = brute_force_components(sets, threshold)
    member_ids = [
        [doc_id for (doc_id, _), other_root in zip(rows, roots) if other_root == root]
        for root in roots
    ]
    min_ids = [
        min((doc_id for doc_id in ids if doc_id is not None), default=None)
        for ids in member_ids
    ]
    return sort_rows(
        (row[0], len(shingles), min_id, len(ids) - 1, len(neighbours))
        for row, shingles, min_id, ids, neighbours in zip(
            rows, sets, min_ids, member_ids, brute_force_neighbours(sets, threshold)
        )
    )


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = rng.choice(["", f"new{rng.randrange(10**9)}"])
    return " ".join(words)


@hypothesis.given(
    WEIGHTED_LISTS,
    st.dictionaries(st.integers(0, 15), st.integers(1, 12)),
    st.integers(1, 12),
)
def test_merge_skip_and_divide_skip_match_brute_force(
    weighted_lists, required_counts, min_count
):
    entries = [entry for postings, _ in weighted_lists for entry in sorted(postings)]
    offsets = counts_to_offsets(
        [len(postings) for postings, _ in weighted_lists]
    ).tolist()
    posting_lists = [
        (start, stop, weight)
        for start, stop, (_, weight) in zip(offsets, offsets[1:], weighted_lists)
    ]
    counts = sorted(
        Counter(
            entry
            for postings, weight in weighted_lists
            for entry in [*postings] * weight
        ).items()
    )
    assert list(divide_skip.merge_skip(entries, posting_lists, min_count)) == [
        pair for pair in counts if pair[1] >= min_count
    ]
    expected = [
        entry for entry, count in counts if count >= required_counts.get(entry, 99)
    ]
    assert (
        list(divide_skip.divide_skip(entries, posting_lists, required_counts))
        == expected
    )


def test_long_posting_lists_are_probed_without_full_scan():
    class ReadCountingList(list):
        reads = 0

        def __getitem__(self, index):
            ReadCountingList.reads += 1
            return super().__getitem__(index)

    entries = ReadCountingList([*range(10_000), *range(10_000), 77, 5000, 5000])
    posting_lists = [
        (0, 10_000, 1),
        (10_000, 20_000, 1),
        (20_000, 20_002, 1),
        (20_002, 20_003, 1),
    ]
    assert list(
        divide_skip.divide_skip(entries, posting_lists, dict.fromkeys(range(10_000), 4))
    ) == [5000]
    assert ReadCountingList.reads < 50


@pytest.mark.parametrize("seed", range(30))
def test_block_components_and_link_counts_match_brute_force(seed):
    rng = random.Random(seed)
    bases = [
        set(rng.sample(range(90), rng.randint(1, 60))) for _ in range(rng.randint(1, 2))
    ]
    edits = [
        set(rng.sample(range(90), rng.randint(2, 7)))
        for _ in range(rng.choice([1, 2, 20, 150]))
    ]
    sets = [rng.choice(bases) ^ edit or {0} for edit in edits]
    threshold = Fraction(rng.choice([16, 17, 19]), 20)
    sizes = np.array([len(shingles) for shingles in sets])
    block = np.fromiter(chain(*sets), np.int64), sizes, threshold
    assert divide_skip.link_similar_sets(
        np.arange(len(sets)), *block
    ).tolist() == brute_force_components(sets, threshold)
    sides, weights = np.array([(rng.randrange(3), rng.randint(1, 9)) for _ in sets]).T
    assert divide_skip.count_similar_sets(sides, weights, *block).tolist() == [
        sum(weights[neighbour] for neighbour in neighbours if sides[neighbour] != side)
        for side, neighbours in zip(sides, brute_force_neighbours(sets, threshold))
    ]


@pytest.mark.parametrize(
    "block_weight, changes", [(1 << 22, {}), (15_000, NO_BROADCASTS)]
)
def test_groups_match_brute_force_for_near_duplicates_around_threshold(
    spark, settings, block_weight, changes
):
    settings(changes)
    rng, texts = random.Random(2), []
    for cluster, size in enumerate([150, 30, 8, *[2] * 25]):
        base = generate_text(f"family {cluster}", rng.randint(90, 200))
        texts += [apply_random_edits(base, rng, rng.randint(1, 6)) for _ in range(size)]
    for _ in range(15):
        texts.append(apply_random_edits(texts[-1], rng, 2))
    texts += [
        f"{generate_text('passage', 100)} {generate_text(i, i // 2)}" for i in range(80)
    ]
    # 17 of 20 shingles in common is exactly the threshold, and 16 of 19 is just below it.
    texts += [
        " ".join(f"{prefix}{i}" for i in range(n + 3))
        for prefix, n in zip("aabb", (17, 20, 16, 19))
    ]
    texts += ["One", "ONE\n", "one two", "É", "é", *texts[:5]]
    rows = [
        *enumerate(rng.sample(texts, len(texts))),
        *make_edge_case_rows(),
        (None, generate_text("nameless", 30)),
    ]
    expected = groups(rows, 4, Fraction(17, 20))
    result_df = jaccard_join.find_groups(make_df(spark, rows), 4, 0.85, block_weight)
    assert sort_rows(result_df.collect()) == [row[:-1] for row in expected]
    assert any(0 < n_links < n_linked for *_, n_linked, n_links in expected)
    assert (
        sort_rows(
            jaccard_join.count_links(
                make_df(spark, rows), 4, 0.85, block_weight
            ).collect()
        )
        == expected
    )


def test_shuffle_stays_linear_for_star_shaped_component_and_shared_passage(
    spark, settings, tmp_path
):
    settings({"spark.sql.shuffle.partitions": "8"})
    words, size = [f"w{i}" for i in range(20)], 3000
    rows = [
        (n, " ".join([*words[: n % 20], f"own{n}", *words[n % 20 + 1 :]]))
        for n in range(size)
    ]
    rows += [(size, " ".join(words))] + [
        (-n, f"{generate_text('passage', 18)} own{n} more{n}") for n in range(1, size)
    ]
    with logged_tasks(spark, tmp_path / "log") as tasks:
        result = jaccard_join.find_groups(
            make_df(spark, rows), 1, 0.9, block_weight=10_000
        ).collect()
    assert all(row.component_id == min(row.doc_id, 0) for row in result)
    # An all-pairs join on tiles of 10 members would replicate each member 300 times.
    assert sum(task.shuffled for task in tasks) < 100 * len(rows)


def test_very_long_texts_are_compared_without_truncation(spark):
    words = [f"w{i}" for i in range(600_000)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[60_000:])),
        (3, " ".join(words[:400_000])),
        (4, "x" * 2**23),
    ]
    result_df = jaccard_join.find_groups(make_df(spark, rows))
    assert sort_rows(result_df.collect()) == [
        (1, 599_996, 1, 1),
        (2, 539_996, 1, 1),
        (3, 399_996, 3, 0),
        (4, 1, 4, 0),
    ]


def test_report_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_tables_equal(
        queries.jaccard_groups(spark, data_dir),
        run_sql(data_dir, queries.JACCARD_GROUPS_SQL),
    )


@pytest.mark.parametrize("join", [jaccard_join.find_groups, jaccard_join.count_links])
def test_empty_table(spark, join):
    assert join(make_df(spark, [])).collect() == []


def test_oversized_pool_posting_lists_are_not_shuffled_individually(spark, tmp_path):
    size = 300
    shared_shingles = list(range(-100, 100))
    rows = [
        (7, member, [*shared_shingles, *range(1000 + 50 * member, 1050 + 50 * member)])
        for member in range(size)
    ]
    weight = size * (250 + jaccard_join._MEMBER_WEIGHT)
    oversized_df = spark.createDataFrame(
        rows, "pool long, member long, shingles array<long>"
    ).selectExpr("*", "250L AS n_shingles", f"{size}L AS size", f"{weight}L AS weight")
    with logged_tasks(spark, tmp_path / "log") as tasks:
        pool_stats = jaccard_join._compute_pool_stats(oversized_df, 20_000).collect()
    unshared_counts = sum(
        (Counter(dict(zip(row.members, row.unshared))) for row in pool_stats), Counter()
    )
    assert (
        len(pool_stats) == 4
        and sorted(chain(*(row.usual for row in pool_stats))) == shared_shingles
    )
    assert unshared_counts == dict.fromkeys(range(size), 50)
    assert sum(task.shuffled for task in tasks) < size
