"""Test that 8 MiB texts, with and without spaces, are processed without truncation."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cytotally.llm import (
    decontamination,
    language_model,
    line_dedup,
    near_dedup,
    packing,
    quality,
    queries,
    secret_scan,
    tokens,
    toxicity,
    vocabulary,
)
from tests.llm.corpus import make_df, sort_rows, generate_text
from tests.llm.test_classifiers import LABELS_SCHEMA, generate_toxic_text
from tests.llm.test_tokens import load_reference_encoder

# The password is fake test data.
SECRET_SUFFIX = f"{generate_text('ending', 60)} password=hunter2hunter2"
REPEATS = 27_000
FILLER = " ".join(letter * 38 for letter in "stuvwxyz") + " "
ROWS = [
    (1, SECRET_SUFFIX),
    (2, FILLER * REPEATS + SECRET_SUFFIX),
    (3, "x" * 2**23 + " " + SECRET_SUFFIX),
]
N_WORDS = [61, 8 * REPEATS + 61, 62]


@pytest.fixture
def docs(spark, tmp_path):
    pq.write_table(
        pa.table(list(zip(*ROWS)), ["doc_id", "text"]), tmp_path / "documents.parquet"
    )
    return queries.read(spark, tmp_path, "documents")


def test_finds_matches_at_end_of_long_texts(spark, docs):
    removed_df = line_dedup.remove_shared_text(docs).select("doc_id", "removed_words")
    assert [spans for _, spans in sort_rows(removed_df.collect())] == [
        [],
        *[[(n - 61, n)] for n in N_WORDS[1:]],
    ]
    overlap = decontamination.find_overlap(
        docs, make_df(spark, ROWS[:1], "item_id long, text string")
    )
    assert [len(row.hit_words) for row in overlap.collect()] == [62] * 3
    secrets = sort_rows(secret_scan.find_secrets(docs).collect())
    assert [spans for _, spans in secrets] == [
        [("assign", len(text) - 23, len(text))] for _, text in ROWS
    ]
    assert [row[1] for row in sort_rows(near_dedup.find_groups(docs).collect())] == [
        57,
        57 + 8 + 4,
        58,
    ]


def test_every_token_is_counted_and_scored(docs):
    vocab = vocabulary.build_vocabulary(docs)
    scored = language_model.with_scores(docs, language_model.fit(docs, vocab))
    scored = vocabulary.score_unigrams(scored, vocab).orderBy("doc_id").collect()
    assert [(row.n_tokens, row.score < 0) for row in scored] == [
        (n + 1, True) for n in N_WORDS
    ]

    def expected_token_count(tokenizer: str) -> int:
        count_once, count_twice = (
            len(load_reference_encoder(tokenizer)(FILLER * repeats + SECRET_SUFFIX))
            for repeats in (1, 2)
        )
        return count_once + (count_twice - count_once) * (REPEATS - 1)

    spaced_docs = docs.filter("doc_id = 2")
    (row,) = (
        tokens.with_token_counts(spaced_docs, queries.COUNTING_TOKENIZER)
        .drop("text")
        .collect()
    )
    assert row.n_tokens == expected_token_count(queries.COUNTING_TOKENIZER)
    chunks = packing.tokenize_and_chunk(
        spaced_docs, queries.PACKING_TOKENIZER, 1024, queries.END_ID
    )
    assert (
        chunks.selectExpr("sum(length)").first()[0]
        == expected_token_count(queries.PACKING_TOKENIZER) + 1
    )


@pytest.mark.parametrize("classifier", [quality, toxicity])
def test_classifiers_score_long_texts(spark, docs, classifier):
    training = make_df(
        spark,
        [
            (n, generate_toxic_text(n, "dolt") if n % 2 else generate_text(n, 60))
            for n in range(20)
        ],
    )
    model = classifier.fit(
        training, make_df(spark, [(n, n % 2, n % 2) for n in range(20)], LABELS_SCHEMA)
    )
    assert (
        classifier.with_scores(docs, model).filter("score BETWEEN 0 AND 1").count() == 3
    )
