import math
import random

import pytest

from cytotally.llm import decontamination, queries
from tests.compare import assert_tables_equal
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    NO_BROADCASTS,
    alphanumeric_words,
    make_df,
    make_edge_case_rows,
    sort_rows,
    run_sql,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(
    text: str | None, items: list[tuple], window_words: int, containment: float
) -> tuple:
    words = alphanumeric_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = alphanumeric_words(item)
        window_size = min(len(item), window_words)
        ngram_size = min(window_size, 3)
        for window in (
            item[i : i + window_size]
            for i in range(len(item) - window_size + 1)
            if item
        ):
            for start in range(len(words) - window_size + 1):
                ngram_matches = [
                    window[i : i + ngram_size]
                    == words[start + i : start + i + ngram_size]
                    for i in range(window_size - ngram_size + 1)
                ]
                if sum(ngram_matches) >= math.ceil(containment * len(ngram_matches)):
                    matched_positions |= set(range(start, start + window_size))
                    matched_item_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(matched_item_ids - {None})


@pytest.fixture(scope="module")
def tables():
    """Return documents and benchmark items. A tiny vocabulary makes matches, near misses and repeats common."""
    rng = random.Random(3)

    def generate_random_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "cé"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(n_words)
        )

    items = [(n, generate_random_text(size)) for n, size in enumerate([5, 6, 7, 9, 14])]
    items += [
        (10, "ONE"),
        (11, "a one"),
        (12, None),
        (13, "?!"),
        (4, "x y z"),
        (None, "lost item"),
        (20, items[3][1]),
    ]
    rows = [(n, generate_random_text(n)) for n in range(60)] + [
        (60, "x y"),
        (61, "z a"),
        (62, "One: X-Y-Z, lost item"),
    ]
    return make_edge_case_rows(2000) + rows + [(63, items[4][1])] * 3, items + items[:1]


@pytest.mark.parametrize(
    ("window_words", "containment", "changes"), [(6, 1.0, {}), (10, 0.5, NO_BROADCASTS)]
)
def test_overlap_matches_brute_force(
    spark, settings, tables, window_words, containment, changes
):
    settings(changes)
    rows, items = tables
    overlap_df = decontamination.find_overlap(
        make_df(spark, rows),
        make_df(spark, items, ITEMS_SCHEMA),
        window_words,
        containment,
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, window_words, containment))
        for doc_id, text in rows
    ]
    assert 10 < sum(bool(row[2]) for row in expected) < len(rows) - 10
    assert sort_rows(overlap_df.collect()) == sort_rows(expected)


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch, tables):
    monkeypatch.setattr("cytotally.llm.bloom._MAX_SCREEN_WORDS", 1)
    rows, items = tables
    clean_df = decontamination.drop_contaminated(
        make_df(spark, rows), make_df(spark, items, ITEMS_SCHEMA)
    )
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for row in rows
        if not brute_force_contamination(row[1], items, 10, 1)[1]
    ]
    assert sort_rows(clean_df.collect()) == sort_rows(expected)


def test_empty_tables(spark):
    docs_df = make_df(spark, [(1, "a b")])
    items_df = make_df(spark, [(1, "a b")], ITEMS_SCHEMA)
    assert decontamination.find_overlap(docs_df, items_df.limit(0)).collect() == [
        (1, 2, [], [])
    ]
    assert decontamination.find_overlap(docs_df.limit(0), items_df).collect() == []


def test_report_matches_reference_sql(spark, trial_dir):
    expected = run_sql(trial_dir, queries.BENCHMARK_OVERLAP_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(queries.benchmark_overlap(spark, trial_dir), expected)
