import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from cytotally.llm import minhash, near_dedup, queries
from cytotally.llm.words import random_at_index
from tests.compare import assert_tables_equal
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    NO_BROADCASTS,
    make_df,
    non_blank_words,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    run_sql,
)


def brute_force_near_duplicates(
    rows: list[tuple], shingle_size: int, threshold: str
) -> list[tuple]:
    tokenized = [non_blank_words(text) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    groups = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        n_common = len(shingle_sets[a] & shingle_sets[b])
        if n_common and n_common >= Fraction(threshold) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_common
        ):
            merged = groups[a] | groups[b]
            groups = [
                merged if n in merged else group for n, group in enumerate(groups)
            ]
    group_ids = [
        min({rows[n][0] for n in group} - {None}, default=None) for group in groups
    ]
    return [
        (row[0], len(shingles), group_id)
        for row, shingles, group_id in zip(rows, shingle_sets, group_ids)
    ]


@pytest.fixture(scope="module")
def rows():
    """Return near-threshold variants, a transitive chain, a shared passage, exact duplicates and very short texts."""
    rng, texts = random.Random(4), []
    for n in range(90):
        words = generate_text("family", 100).split()
        for _ in range(2 + n % 3):
            words[5 * rng.randrange(8)] = rng.choice(["this", "that"])
        texts.append(" ".join(words))
    chain = generate_text("chain", 300).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 7)]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(n, 15)}" for n in range(40)
    ]
    texts += [generate_text("copy", 20)] * 60 + ["one", "ONE  ", "one two", "two one"]
    # With 3-word shingles, these pairs have Jaccard similarity 17/20 (exactly the threshold) and 16/19 (just below).
    texts += [
        generate_text("edge", 22),
        generate_text("edge", 19),
        generate_text("under", 21),
        generate_text("under", 18),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, generate_text("copy", 20)),
        *make_edge_case_rows(3000),
    ]


def test_early_stopping_signatures_match_full_permutations():
    sizes, length = np.array([1, 0, 3, 40, 400]), 16
    elements = (
        np.random.default_rng(0).integers(0, 2**63, sizes.sum()).astype(np.uint64)
    )
    expected = np.full((len(sizes), length), 2**64 - 1, np.uint64)
    randoms = np.array(
        [random_at_index(elements, rank) for rank in range(length)]
    ).T.tolist()
    for signature, element_randoms in zip(
        (expected[n] for n in np.repeat(range(len(sizes)), sizes)), randoms
    ):
        permutation = list(range(length))
        for rank, bits in enumerate(element_randoms):
            swap_index = rank + (bits % 2**32 * (length - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], (rank << 32) + (bits >> 32)
            )
    assert (minhash.compute_signatures(elements, sizes, length) == expected).all()


def test_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    pool = np.random.default_rng(1).integers(0, 2**63, (1000, 40)).astype(np.uint64)
    left_signatures, right_signatures = (
        minhash.compute_signatures(subset.ravel(), np.full(1000, 30), 128)
        for subset in (pool[:, :30], pool[:, 10:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.25 / 128


@pytest.mark.parametrize("threshold", [0.1, 0.5, 0.8, 0.85, 1.0])
def test_banding_meets_target_false_negative_rate(threshold):
    banding = minhash.LshBanding.reaching(threshold, 1e-6)
    assert (1 - threshold**banding.rows) ** banding.bands <= 1e-6


@pytest.mark.parametrize(
    ("block_shingles", "changes"), [(1 << 20, {}), (1000, NO_BROADCASTS)]
)
def test_groups_match_brute_force(spark, settings, rows, block_shingles, changes):
    settings(changes)
    groups = near_dedup.find_groups(
        make_df(spark, rows), 3, 0.85, block_shingles=block_shingles
    )
    assert sort_rows(groups.collect()) == sort_rows(
        brute_force_near_duplicates(rows, 3, "0.85")
    )


def test_large_near_duplicate_group_needs_few_verification_rows_per_document(
    spark, monkeypatch
):
    words = generate_text("template", 150).split()
    row_counts = []
    original_verify = near_dedup._verified_links

    def verify_spy(assignments_df, *args):
        row_counts.append(assignments_df.count())
        return original_verify(assignments_df, *args)

    def make_variant(n: int) -> str:
        """Replace one template word, or four in every fifth variant to put it just below the similarity threshold."""
        edit_positions = {
            (n + 30 * step) % 130 + 10 for step in range(4 if n % 5 == 4 else 1)
        }
        return " ".join(
            f"edit{n}" if i in edit_positions else word for i, word in enumerate(words)
        )

    monkeypatch.setattr(near_dedup, "_verified_links", verify_spy)
    variants = [(n, make_variant(n)) for n in range(1500)]
    groups = near_dedup.find_groups(make_df(spark, variants), block_shingles=8000).drop(
        "n_shingles"
    )
    assert sort_rows(groups.collect()) == [
        (n, n if n % 5 == 4 else 0) for n in range(1500)
    ]
    n_block_rows, n_tile_rows = row_counts
    assert n_block_rows < 15 * len(variants) and n_tile_rows < 8 * len(variants)


def test_keeps_one_row_per_group(spark, rows):
    representatives = {
        row
        for row, (doc_id, _, group_id) in zip(
            rows, brute_force_near_duplicates(rows, 5, "0.8")
        )
        if doc_id == group_id
    }
    deduplicated_df = near_dedup.drop_near_duplicates(make_df(spark, rows))
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in representatives
    )


def test_empty_table(spark):
    assert near_dedup.find_groups(make_df(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, trial_dir):
    expected = run_sql(trial_dir, queries.NEAR_DUPLICATE_GROUPS_SQL)
    assert not all(expected["kept"].to_pylist())
    assert_tables_equal(queries.near_duplicate_groups(spark, trial_dir), expected)
