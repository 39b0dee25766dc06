import random
from itertools import combinations, groupby, pairwise, product

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st

from cytotally.llm import line_dedup, queries
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    NO_BROADCASTS,
    make_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)

LINES = st.lists(st.integers(0, 6), max_size=14)
HEADING = "All the news that fits on one page, and more"


def make_text(*lines) -> str:
    """Join lines with newlines, expanding each integer into a distinct twelve-word line."""
    return "\n".join(
        generate_text(line, 12) if isinstance(line, int) else line for line in lines
    )


@hypothesis.given(LINES, LINES)
def test_alignment_is_common_subsequence_with_no_matches_in_gaps(left, right):
    aligned = line_dedup.patience_diff(left, right)
    assert all(left[i] == right[j] for i, j in aligned)
    for (a, b), (c, d) in pairwise([(-1, -1), *aligned, (len(left), len(right))]):
        assert a < c and b < d
        assert set(left[a + 1 : c]) & set(right[b + 1 : d]) <= {
            line_dedup.BLANK_LINE_HASH
        }


@hypothesis.given(st.permutations(range(1, 9)))
def test_unique_lines_align_as_longest_common_subsequence(lines):
    lcs_length = max(
        size
        for size in range(9)
        for subsequence in combinations(lines, size)
        if list(subsequence) == sorted(subsequence)
    )
    assert len(line_dedup.patience_diff(lines, sorted(lines))) == lcs_length


def test_unique_lines_anchor_before_repeated_ones():
    assert line_dedup.patience_diff([7, 7, 7, 1], [1, 7, 7, 7]) == [(3, 0)]
    assert line_dedup.find_common_blocks([1, 2, 9, 3, 4], [1, 2, 3, 8, 4]) == [
        [0, 1],
        [3],
        [4],
    ]


@pytest.mark.parametrize("changes", [{}, NO_BROADCASTS])
def test_removes_shared_blocks_from_later_document_only(spark, settings, changes):
    settings(changes)
    cases = [
        (1, make_text(1, 2, "", 3, "}", 4), []),
        (2, make_text(5, 2, "", 3, "}", 6), [1, 2, 3, 4]),
        (3, make_text(7, f"  {generate_text(1, 12)}\r", 8, 6, ""), [1, 3]),
        (4, make_text(9, "}", 10, ""), []),
        (5, make_text(11, 12, 11), []),
        *[(6, make_text(11, 12, 11), [0, 1, 2])] * 2,
        (6, make_text(13, 14), []),
        (6, make_text(14, 15), []),
        (None, make_text(1, 2), []),
        *[(doc_id, text, []) for doc_id, text in make_edge_case_rows()],
    ]
    cleaned = line_dedup.remove_shared_blocks(
        make_df(spark, [case[:2] for case in cases])
    )
    expected = [
        (
            doc_id,
            text
            and "\n".join(
                line
                for i, line in enumerate(text.split("\n"))
                if i not in removed_lines
            ),
            *CONFLICTING_COLUMNS,
            removed_lines,
        )
        for doc_id, text, removed_lines in cases
    ]
    assert cleaned.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "removed_lines"]
    assert sort_rows(cleaned.collect()) == sort_rows(expected)


@pytest.mark.parametrize("heading, stays", [(HEADING, False), (HEADING[:39], True)])
def test_removes_frequent_passages_and_keeps_only_short_frequent_headings(
    spark, heading, stays
):
    passage = [f"verse {n} of it" for n in range(15)]
    rows = [(0, make_text(*passage))] + [
        (n, make_text(heading, 1000 + n, *passage * (n % 2))) for n in range(1, 300)
    ]
    texts = dict(
        line_dedup.remove_shared_blocks(make_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    first_occurrences = {0: make_text(*passage), 1: make_text(heading, 1001)}
    assert texts == first_occurrences | {
        n: make_text(*[heading] * stays, 1000 + n) for n in range(2, 300)
    }


def test_removes_blocks_regardless_of_document_frequency(spark):
    rows, expected = [], {}
    for doc_frequency in (2, 50, 51, 300):
        line = f"{doc_frequency} pages hold this line".ljust(40, ".")
        base_id = 1000 * doc_frequency
        halves = [
            f"{half} half of {doc_frequency}".ljust(20, ".")
            for half in ("first", "last")
        ]
        first_occurrences = [*halves, make_text(line, base_id, *halves)]
        rows += enumerate(first_occurrences, base_id)
        expected.update(enumerate(first_occurrences, base_id))
        for n in range(base_id + 3, base_id + doc_frequency + 2):
            rows.append((n, make_text(line, n, *halves)))
            expected[n] = make_text(n)
    cleaned = line_dedup.remove_shared_blocks(make_df(spark, rows))
    assert dict(cleaned.select("doc_id", "text").collect()) == expected


def test_removes_every_block_seen_in_earlier_documents(spark):
    rng = random.Random(0)
    line_pool = ["", *(letter * size for letter in "abc" for size in (1, 9, 20, 31))]
    docs = [rng.choices(line_pool, k=rng.randint(1, 25)) for _ in range(200)]
    cleaned = line_dedup.remove_shared_blocks(
        make_df(spark, list(enumerate(map("\n".join, docs))))
    )
    removed = dict(cleaned.select("doc_id", "removed_lines").collect())
    seen = set()
    for n, lines in enumerate(docs):
        blocks = {
            (a, b): tuple(lines[a:b]) for a, b in combinations(range(len(lines) + 1), 2)
        }
        for span, block in blocks.items():
            if block in seen and block[0] and block[-1] and len("".join(block)) >= 40:
                assert set(range(*span)) <= set(removed[n])
        for _, run in groupby(
            enumerate(removed[n]), key=lambda pair: pair[1] - pair[0]
        ):
            removed_block = [lines[i] for _, i in run]
            assert len("".join(removed_block)) >= 40 and all(
                (line,) in seen for line in removed_block
            )
        seen.update(blocks.values())


def test_finds_blocks_across_pages_of_long_documents(spark):
    rows = [
        (1, make_text(*range(2000))),
        (2, make_text(*range(5000, 5300), *range(100, 1900), 7000)),
    ]
    texts = dict(
        line_dedup.remove_shared_blocks(make_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert texts == {1: rows[0][1], 2: make_text(*range(5000, 5300), 7000)}


def test_removes_blocks_at_any_offset_near_page_boundary(spark):
    rows, expected = [], {}
    for case, (offset, side, n_blanks) in enumerate(
        product(range(505, 516), (0, 1), (0, 600))
    ):
        block = [
            f"first half {case}".ljust(25, "."),
            *[""] * n_blanks,
            f"last half {case}".ljust(25, "."),
        ]
        for doc_id in (2 * case, 2 * case + 1):
            unique_lines = [f"line {n} of {doc_id}" for n in range(530)]
            insert_at = offset if doc_id % 2 == side else 3
            rows.append(
                (
                    doc_id,
                    "\n".join(
                        [*unique_lines[:insert_at], *block, *unique_lines[insert_at:]]
                    ),
                )
            )
            expected[doc_id] = (
                list(range(insert_at, insert_at + len(block))) if doc_id % 2 else []
            )
    cleaned = line_dedup.remove_shared_blocks(make_df(spark, rows))
    assert dict(cleaned.select("doc_id", "removed_lines").collect()) == expected


def test_removed_words_cover_duplicate_50_grams_and_lie_within_duplicate_25_grams(
    spark,
):
    rng = random.Random(3)
    source = [f"w{n}" for n in range(6000)]
    starts = [rng.sample(range(5900), rng.choice([1, 2, 3, 14])) for _ in range(120)]
    docs = [
        [word for i in doc_starts for word in source[i : i + rng.randint(10, 80)]]
        for doc_starts in starts
    ]
    cleaned = line_dedup.remove_shared_passages(
        make_df(spark, list(enumerate(map(" ".join, docs))))
    )
    removed_spans = dict(cleaned.select("doc_id", "removed_words").collect())
    seen = set()
    for n, words in enumerate(docs):
        spans = [
            (i, i + size) for size in (25, 50) for i in range(len(words) - size + 1)
        ]
        ngrams = {range(start, stop): tuple(words[start:stop]) for start, stop in spans}
        duplicates = [positions for positions, ngram in ngrams.items() if ngram in seen]
        may_remove, must_remove = (
            {i for positions in duplicates if len(positions) == size for i in positions}
            for size in (25, 50)
        )
        assert (
            must_remove
            <= {i for span in removed_spans[n] for i in range(*span)}
            <= may_remove
        )
        assert all(stop - start >= 50 for start, stop in removed_spans[n])
        seen.update(ngrams.values())


def test_report_also_removes_passages_within_lines(spark, tmp_path):
    def make_sentences(*seeds: int) -> str:
        return ". ".join(generate_text(seed, 12) for seed in seeds)

    rows = [
        (1, make_text(make_sentences(*range(8)), 50)),
        (2, make_text(50, make_sentences(20, *range(1, 6), 21))),
    ]
    rows += [(3, make_sentences(30, 2, 31)), *make_edge_case_rows()]
    make_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [(*row, [], [], False) for row in rows if row[0] != 2]
    expected.append((2, make_sentences(20, 21), [0], [(12, 72)], True))
    assert sort_rows(
        queries.deduplicated_lines(spark, tmp_path).collect()
    ) == sort_rows(expected)


def test_finds_all_moved_and_repeated_blocks():
    left = [4, 5, 6, 9, 1, 2, 8, 3]
    right = [1, 2, 3, 4, 5, 6]
    assert line_dedup.find_shared_spans(left, [1] * 8, right, 2) == [(0, 3), (4, 6)]
    assert line_dedup.find_shared_spans([7, 8, 7, 7], [2] * 4, [7], 2) == [
        (0, 1),
        (2, 4),
    ]
    assert line_dedup.find_shared_spans([1, 9, 2, 3], [1, 1, 1, 5], [3, 1, 2], 5) == [
        (3, 4)
    ]


@hypothesis.given(LINES, st.integers(1, 9))
def test_winnowing_selects_leftmost_minimum_of_each_window(values, window):
    min_indices = {
        i + np.argmin(values[i : i + window]) for i in range(len(values) - window + 1)
    }
    assert line_dedup.winnow(
        np.array(values, np.uint64) << 32, window
    ).tolist() == sorted(min_indices)


def test_collapses_runs_that_align_as_a_unit():
    left = np.array([1, 2, 3, 4, 5, 6, 6])
    right = np.array([3, 4, 5, 6, 7, 8])
    assert line_dedup.collapse_runs(left, right) == (
        [1, 3, 6, 6],
        [2, 3, 1, 1],
        [3, 6, 7],
    )


@pytest.mark.parametrize(
    "spans, text, stretches",
    [
        ([(1, 3)], b"a\nd e f", [(1, 3)]),
        ([(0, 2), (4, 6)], b"c\nd", [(0, 2), (4, 6)]),
        ([(0, 1), (3, 4), (4, 5)], b"a b c\nf", [(3, 5)]),
        ([(0, 6), (1, 2)], b"", [(0, 6)]),
    ],
)
def test_remove_passages_merges_spans_and_preserves_line_breaks(spans, text, stretches):
    assert line_dedup.remove_passages(b"a b c\nd e f", spans, 2) == (text, stretches)


@pytest.mark.parametrize("changes", [{}, NO_BROADCASTS])
def test_removes_exact_spans_of_50_or_more_words_and_keeps_shorter_passages(
    spark, settings, changes
):
    settings(changes)
    rng = random.Random(0)
    source = [f"é{n}" for n in range(3000)]
    cases = [(0, " ".join(source), " ".join(source), [])]
    for doc_id in range(1, 400):
        size, unique_words = rng.choice([49, 50, 50, 51, 700]), [
            f"{doc_id}x{n}" for n in range(600)
        ]
        insert_at, start = rng.choice([0, 600, rng.randrange(440, 540)]), rng.randrange(
            len(source) - size
        )
        passage = "".join(
            word + rng.choice("   \n") for word in source[start : start + size]
        ).strip()
        text = " ".join([*unique_words[:insert_at], passage, *unique_words[insert_at:]])
        cases.append(
            (
                doc_id,
                text,
                *(
                    (text, [])
                    if size < 50
                    else (" ".join(unique_words), [(insert_at, insert_at + size)])
                ),
            )
        )
    cases += [cases[-1], (None, cases[0][1], cases[0][1], [])]
    cases += [
        (400, "la " * 60, "la " * 60, []),
        (401, "oh " + "LA " * 900, "oh", [(1, 901)]),
    ]
    cases += [(doc_id, text, text, []) for doc_id, text in make_edge_case_rows()]
    cleaned = line_dedup.remove_shared_passages(
        make_df(spark, [case[:2] for case in cases])
    )
    assert cleaned.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "removed_words"]
    assert sort_rows(cleaned.collect()) == sort_rows(
        (n, text, *CONFLICTING_COLUMNS, removed_spans)
        for n, _, text, removed_spans in cases
    )


@pytest.mark.parametrize("changes", [{}, NO_BROADCASTS])
def test_removes_passage_despite_earlier_partial_match(spark, settings, changes):
    settings(changes)
    rows, expected = [], {}
    for base_id in range(0, 800, 20):
        words = [f"{base_id}w{i}" for i in range(55)]
        for n, size in enumerate([45, 48, *[55] * 18], base_id):
            rows.append((n, " ".join([f"a{n}", *words[:size], f"z{n}"])))
            expected[n] = rows[-1][1] if n < base_id + 3 else f"a{n} z{n}"
    cleaned = line_dedup.remove_shared_passages(make_df(spark, rows))
    assert dict(cleaned.select("doc_id", "text").collect()) == expected


def test_removes_passage_despite_partial_match_on_earlier_page_of_source_document(
    spark,
):
    rows, expected = [], {}
    for n in range(0, 80, 2):
        words = [f"{n}w{i}" for i in range(55)]
        source_text = " ".join([*words[:45], generate_text(n, 920 + n), *words])
        rows += [(n, source_text), (n + 1, " ".join(["so", *words, "ends"]))]
        expected |= {n: source_text, n + 1: "so ends"}
    cleaned = line_dedup.remove_shared_passages(make_df(spark, rows))
    assert dict(cleaned.select("doc_id", "text").collect()) == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
@pytest.mark.parametrize(
    "remove", [line_dedup.remove_shared_blocks, line_dedup.remove_shared_passages]
)
def test_tables_without_words(spark, remove, rows):
    assert sort_rows(remove(make_df(spark, rows)).collect()) == [
        (*row, *CONFLICTING_COLUMNS, []) for row in rows
    ]
