import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cytotally.llm.batches import balanced_slices, row_sums
from cytotally.llm.words import (
    ALPHANUMERIC_TABLE,
    NON_BLANK_TABLE,
    WordBatch,
    distinct_per_row,
)
from tests.llm.corpus import alphanumeric_words, non_blank_words

TEXTS = st.lists(st.text("aAb é字_.\n\x00", max_size=40), min_size=1, max_size=6)


def assert_one_to_one(values: list, hashes: np.ndarray) -> None:
    assert len(values) == len(hashes)
    assert (
        len(set(values))
        == len(set(hashes.tolist()))
        == len(set(zip(values, hashes.tolist())))
    )


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    for translation_table, split_words in (
        (NON_BLANK_TABLE, non_blank_words),
        (ALPHANUMERIC_TABLE, alphanumeric_words),
    ):
        batch = WordBatch.of([text.encode() for text in texts], translation_table)
        assert batch.counts.tolist() == [len(split_words(text)) for text in texts]
        assert_one_to_one(
            [word for text in texts for word in split_words(text)], batch.hashes
        )


def test_long_word_hash_depends_on_every_byte():
    variants = [b"a" * i + b"b" + b"a" * (99 - i) for i in range(100)]
    assert_one_to_one(variants, WordBatch.of(variants, NON_BLANK_TABLE).hashes)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingles_do_not_cross_text_boundaries(texts, width):
    words_per_text = [non_blank_words(text) for text in texts]
    expected = [
        [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in words_per_text
    ]
    hashes, counts = WordBatch.of(
        [text.encode() for text in texts], NON_BLANK_TABLE
    ).shingles(width)
    assert_one_to_one(sum(expected, []), hashes)
    _, frequencies, distinct_counts = distinct_per_row(hashes, counts)
    assert distinct_counts.tolist() == [len(set(shingles)) for shingles in expected]
    assert row_sums(frequencies, distinct_counts).tolist() == [
        len(shingles) for shingles in expected
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 300), max_size=50), st.integers(1, 500))
def test_batches_cover_all_rows_and_respect_size_budget(sizes, budget):
    batches = balanced_slices(np.array(sizes, np.int64), budget)
    assert [size for batch in batches for size in sizes[batch]] == sizes
    assert all(sizes[batch] and sum(sizes[batch][:-1]) <= budget for batch in batches)
