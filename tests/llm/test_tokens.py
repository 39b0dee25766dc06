import os
import random
import string
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from cytotally.llm import packing, queries, tokens
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    NO_BROADCASTS,
    make_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)

TOKENIZER_FILES = ("piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json")
FRAGMENTS = [
    *"   \n\n\r\t.'|_aé字😀▁ \u0085 　\x00\x1f",
    "the",
    "The",
    "'s",
    "12",
    "<s>",
    "<|endoftext|>",
]


def load_reference_encoder(name: str):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_segmented_encoding_matches_full_text_encoding(spark, name):
    encoder = tokens.Encoder(spark, name)
    encode = load_reference_encoder(name)
    assert encoder.splits

    @settings(deadline=None, max_examples=500)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        ids, counts = encoder.ids([text.encode() for text in texts])
        assert ids.tolist() == [token for text in texts for token in encode(text)]
        assert counts.tolist() == [len(encode(text)) for text in texts]

    assert_matches_reference()


def make_hard_to_split_texts(length: int) -> list[str]:
    """Generate texts with few or no safe split points: encoded data, DNA, Chinese, punctuation and repeats."""
    rng = random.Random(length)
    chinese_chars = [chr(code) for code in range(0x4E00, 0x5200)]
    alphabets = [
        string.ascii_letters + string.digits,
        "ACGT",
        "ab",
        chinese_chars,
        " \n\t",
        "'s.",
        FRAGMENTS,
    ]
    texts = ["".join(rng.choices(alphabet, k=length)) for alphabet in alphabets]
    return texts + [
        (pattern * length)[:length]
        for pattern in ("x", "ha", "0", " ", "-", "😀", "<|endoftext|>")
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES[:2])
@pytest.mark.parametrize("window", [512, 1001, 4096])
def test_windowed_encoding_matches_full_text_encoding(spark, name, window):
    backend = tokens.Encoder(spark, name)._library
    encode = load_reference_encoder(name)
    for text in make_hard_to_split_texts(9000 + window):
        assert tokens._encode_in_windows(
            backend, backend.lead.decode() + text, window
        ).tolist() == encode(text)


@pytest.mark.parametrize("name", TOKENIZER_FILES[:2])
def test_long_segments_are_encoded_in_bounded_windows(spark, monkeypatch, name):
    encoder = tokens.Encoder(spark, name)
    encode = load_reference_encoder(name)
    input_lengths = []
    original_encode = encoder._library.encode
    monkeypatch.setattr(
        encoder._library,
        "encode",
        lambda batch: input_lengths.extend(map(len, batch)) or original_encode(batch),
    )
    texts = [f"A start {text} and an end" for text in make_hard_to_split_texts(140_000)]
    ids, counts = encoder.ids([text.encode() for text in texts])
    assert [
        token_ids.tolist() for token_ids in np.split(ids, counts.cumsum()[:-1])
    ] == [encode(text) for text in texts]
    assert max(input_lengths) < 70_000


def test_splitting_is_disabled_when_a_token_spans_a_space(spark, tmp_path):
    model = tokenizers.models.BPE(
        {"a": 0, " ": 1, "a ": 2, "a a": 3}, [("a", " "), ("a ", "a")]
    )
    tokenizers.Tokenizer(model).save(str(tmp_path / "phrases.json"))
    encoder = tokens.Encoder(spark, str(tmp_path / "phrases.json"))
    assert not encoder.splits
    assert encoder.ids([b"a a"])[0].tolist() == [3]


def test_tokens_stay_aligned_with_words_when_vocabulary_lacks_a_byte(spark, tmp_path):
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE({"a": 0, "Ġ": 1, "Ġa": 2}, [("Ġ", "a")])
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    )
    tokenizer.save(str(tmp_path / "gaps.json"))
    ids, counts = tokens.Encoder(spark, str(tmp_path / "gaps.json")).ids(
        [b" abba", b" a", b" aa"]
    )
    assert (ids.tolist(), counts.tolist()) == ([2, 0, 2, 2, 0], [2, 1, 2])


def test_token_counts_handle_edge_case_rows(spark):
    rows = make_edge_case_rows()
    encode = load_reference_encoder(TOKENIZER_FILES[0])
    counts_df = tokens.with_token_counts(make_df(spark, rows), TOKENIZER_FILES[0])
    assert counts_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_bytes",
        "n_tokens",
    ]
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert sort_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens").collect()
    ) == sort_rows(expected)
    assert (
        tokens.with_token_counts(make_df(spark, []), TOKENIZER_FILES[0]).collect() == []
    )


def test_over_limit_is_set_only_above_context_length(spark, tmp_path):
    rows = [(n, " ".join(["a"] * n)) for n in (4096, 4097)]
    make_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.token_counts(spark, tmp_path).select("n_tokens", "over_limit")
    assert sort_rows(report_df.collect()) == [(4096, False), (4097, True)]


def test_invalid_utf8_is_decoded_as_replacement_character(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT cast(X'61FF2062' AS string) AS text")
    counts = (
        tokens.with_token_counts(invalid_df, TOKENIZER_FILES[0])
        .select("n_bytes", "n_tokens")
        .first()
    )
    assert counts == (4, len(load_reference_encoder(TOKENIZER_FILES[0])("a� b")))


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_bin_packing_picks_open_bin_minimising_sum_of_squares(lengths):
    def sum_of_squares(gaps):
        return sum(n * n for gap, n in Counter(gaps.values()).items() if gap)

    gaps = {}
    for item_index, (length, bin_id, offset) in enumerate(
        zip(lengths, *packing.sum_of_squares_bin_packing(np.array(lengths), 12))
    ):
        costs = [
            sum_of_squares({**gaps, candidate: gap - length})
            for candidate, gap in gaps.items()
            if gap >= length
        ]
        assert offset == 12 - gaps.get(bin_id, 12) <= 12 - length
        gaps[bin_id] = 12 - offset - length
        assert sum_of_squares(gaps) == min(costs) if costs else bin_id == item_index


@pytest.mark.parametrize("changes", [{}, NO_BROADCASTS])
def test_packed_sequences_contain_every_token_exactly_once(spark, request, changes):
    request.getfixturevalue("settings")(changes)
    rows = (
        make_edge_case_rows(3000)
        + [(n, generate_text(n, n % 40)) for n in range(150)]
        + [(200, " a" * 63), (201, " a" * 64)]
    )
    encode = load_reference_encoder(TOKENIZER_FILES[1])
    expected = []
    for doc_id, text in rows:
        ids = np.array([*encode(text or ""), 2], "<u4")
        boundaries = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        expected += [
            (doc_id, n, start, end - start, ids[start:end].tobytes())
            for n, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]

    packed_df = packing.pack_pieces(
        packing.tokenize_and_chunk(make_df(spark, rows), TOKENIZER_FILES[1], 64, 2),
        64,
        shard_pieces=60,
    )
    pieces = packed_df.collect()
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(expected)
    sequences = {
        row.sequence_id: row.ids for row in packing.build_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 4 * 64
    assert sum(map(len, sequences.values())) == 4 * sum(
        piece.length for piece in pieces
    )
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )


def test_packing_preserves_other_columns_and_rejects_invalid_lengths(spark):
    packed_df = packing.pack_pieces(
        make_df(spark, [(3, "x"), (5, "y")], "length int, offset string"), 8
    )
    assert packed_df.columns == [
        "length",
        "offset",
        *CONFLICTING_COLUMNS,
        "sequence_id",
    ]
    assert sort_rows(row[:-1] for row in packed_df.collect()) == [
        (3, 5, *CONFLICTING_COLUMNS),
        (5, 0, *CONFLICTING_COLUMNS),
    ]
    assert (
        packing.pack_pieces(
            packing.tokenize_and_chunk(make_df(spark, []), TOKENIZER_FILES[1], 8, 2), 8
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(
            make_df(spark, [(9,), (0,), (None,), (8,)], "length int"), 8
        )


def test_corpus_sequence_count_is_near_lower_bound(spark, trial_dir):
    encode = load_reference_encoder(TOKENIZER_FILES[1])
    sequence_lengths = defaultdict(int)
    ids_by_doc = {
        row.doc_id: [*encode(row.text), 2]
        for row in queries.read(spark, trial_dir, "documents").collect()
    }
    for piece in queries.packed_pieces(spark, trial_dir).orderBy("offset").collect():
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.offset) == (
            zlib.crc32(expected_ids.tobytes()),
            sequence_lengths[piece.sequence_id],
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 1024 and sum(
        sequence_lengths.values()
    ) == sum(map(len, ids_by_doc.values()))
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths.values()) / 1024
