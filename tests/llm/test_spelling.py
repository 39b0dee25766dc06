import random
import re
from collections import Counter
from itertools import product

import pytest

from cytotally.llm import spelling
from tests.brute import edit_distance
from tests.llm.corpus import NO_BROADCASTS, make_df, make_edge_case_rows, sort_rows
from tests.tasks import logged_tasks


def letter_runs(text: str | None) -> list[str]:
    return [
        run.encode().lower().decode() for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def brute_force_variants(counts: dict[str, int], ratio: int = 5) -> list[tuple]:
    """Compute the expected `group_variants` output by enumerating every single-character edit of each word."""
    alphabet = set("".join(counts))
    neighbours = {}
    corrections = {}
    for word, n in counts.items():
        edits = product(range(len(word) + 1), ["", *alphabet], (0, 1))
        neighbours[word] = counts.keys() & (
            word[:i] + inserted + word[i + n_deleted :]
            for i, inserted, n_deleted in edits
        )
        neighbours[word].remove(word)
        most_frequent = min(
            neighbours[word],
            key=lambda neighbour: (-counts[neighbour], neighbour),
            default=None,
        )
        corrections[word] = (
            most_frequent
            if most_frequent and counts[most_frequent] >= ratio * n
            else None
        )

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    return sorted(
        (
            w,
            corrections[w],
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections[w]),
        )
        for w, n in counts.items()
    )


def test_one_edit_pairs_match_brute_force(spark, settings):
    settings(NO_BROADCASTS)
    rng = random.Random(1)
    words = [
        "".join(rng.choices("aab\té\N{TEST TUBE}<", k=rng.randrange(7)))
        for _ in range(500)
    ]
    words += [f"ab{word}ba" * 2 for word in words[:30]] + [
        f"{word}ababab" for word in words[:60]
    ]
    expected = [
        (a, b)
        for a, b in product(sorted(set(words)), repeat=2)
        if abs(len(a) - len(b)) <= 1
    ]
    expected = [pair for pair in expected if edit_distance(*pair) == 1]
    words_df = make_df(
        spark, [(word,) for word in [*words, None, "a\nb"]], "word string"
    )
    assert (
        len(expected) > 1000
        and sort_rows(spelling.find_one_edit_pairs(words_df).collect()) == expected
    )


def test_corrections_require_frequency_ratio_break_ties_lexicographically_and_resolve_to_root(
    spark,
):
    chain = [("x" * (6 + i), 5**i) for i in range(7)]
    rows = [
        ("colour", 10),
        ("color", 49),
        ("grey", 1),
        ("grey", 1),
        ("gray", 10),
        ("gréy", 10),
        ("alone", 3),
    ]
    invalid_rows = [(None, 9), ("grew", None), ("greg", 0)]
    result = sort_rows(
        spelling.group_variants(
            make_df(spark, rows + chain + invalid_rows, "word string, n long")
        ).collect()
    )
    assert result[:6] == [
        ("alone", None, "alone", 3, 0, None),
        ("color", None, "color", 49, 1, None),
        ("colour", None, "colour", 10, 1, None),
        ("gray", None, "gray", 10, 2, None),
        ("grey", "gray", "gray", 2, 2, 10),
        ("gréy", None, "gréy", 10, 2, None),
    ]
    assert result[6:] == brute_force_variants(dict(chain)) and {
        row[2] for row in result[6:]
    } == {"x" * 12}


def test_edge_case_texts_and_million_character_words(spark):
    long_word = "ab" * 500_000
    rows = [
        *make_edge_case_rows(300),
        (1, "ÄRGERLICH Ärgerlich ärgerlich l'Ärgerlich2×÷ Ārgerlich"),
    ]
    long_word_rows = [
        (2, f"{long_word} " * 5),
        (3, long_word[:600_000] + long_word[600_001:]),
    ]
    words_df = spelling.extract_words(make_df(spark, rows + long_word_rows))
    result = sort_rows(
        spelling.group_variants(spelling.count_words(words_df, 2, 1)).collect()
    )
    counts = Counter(
        word for _, text in rows for word in letter_runs(text) if len(word) >= 2
    )
    assert [row for row in result if len(row[0]) <= 5000] == brute_force_variants(
        counts
    )
    assert sorted(
        (row[2] == long_word, *row[3:5]) for row in result if len(row[0]) > 5000
    ) == [(True, 1, 1), (True, 5, 1)]


def test_words_that_share_a_long_prefix_are_not_paired(spark, settings, tmp_path):
    settings(NO_BROADCASTS)
    words_df = spark.range(5000).selectExpr(
        "'thesamelongbeginning' || left(md5(string(id)), 12) AS word"
    )
    with logged_tasks(spark, tmp_path / "log") as tasks:
        assert spelling.find_one_edit_pairs(words_df).isEmpty()
    assert sum(task.shuffled for task in tasks) < 100 * 5000


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tables_without_words(spark, rows):
    assert (
        spelling.group_variants(
            spelling.count_words(spelling.extract_words(make_df(spark, rows)))
        ).collect()
        == []
    )
