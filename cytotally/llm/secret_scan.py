"""Detect credentials using known patterns and a battery of randomness tests.

A generated key is uniformly random over its encoding's alphabet, while words, paths and identifiers
are not, so every long token is tested against that null hypothesis. The tests have little power on
short tokens, where passing them is weak evidence. A token is therefore reported only if it looks random
and is also unlikely to be an identifier. The false discovery rate (FDR) is controlled for both decisions.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from cytotally.llm.batches import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    map_texts,
)
from cytotally.llm.words import WordBatch
from cytotally.runtime import checkpoint_with_stats

SECRET_KINDS = ("assign", "access", "hex", "random")
# Known secret patterns. Assignments are matched on lower-cased text and need a value of at least 8 characters.
_ASSIGNMENT_PATTERN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
_ACCESS_KEY_PATTERN = re.compile(rb"AKIA[A-Z0-9]{12,}")
_HEX_PATTERN = re.compile(rb"[0-9a-f]{32,}")
_SHORTEST_VALUE, _SHORTEST_SHAPE = 8, 16

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
# Alphabets of common encodings, smallest first.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper base36": string.digits + string.ascii_uppercase,
    "base62": _BASE62,
    "base64": "+/" + _BASE62,
    "base64url": "-_" + _BASE62,
    "mixed": "+/-_" + _BASE62,
}
_ALPHABET_SIZES = np.array([len(alphabet) for alphabet in ENCODINGS.values()])
_SYMBOL_INDICES = np.array(
    [
        [alphabet.find(chr(code)) for code in range(256)]
        for alphabet in ENCODINGS.values()
    ]
)
_BYTE_CASES = np.array(
    [chr(code).islower() + 2 * chr(code).isupper() for code in range(256)]
)
_CASE_PROPORTIONS = np.array(
    [
        np.bincount(_BYTE_CASES[row >= 0], minlength=3) / (row >= 0).sum()
        for row in _SYMBOL_INDICES
    ]
)
_TOKEN_TRANSLATION_TABLE = bytes(
    code if chr(code) in ENCODINGS["mixed"] else ord(" ") for code in range(256)
)
_MIXED_ALPHABET_BYTES = np.frombuffer(ENCODINGS["mixed"].encode(), np.uint8)
_STRETCH = 1 << 18

# Frequencies of the letters a to z in English text, as percentages rounded up.
_LETTER_PERCENTAGES = [
    9,
    2,
    3,
    5,
    13,
    3,
    2,
    7,
    7,
    1,
    1,
    4,
    3,
    7,
    8,
    2,
    1,
    6,
    7,
    10,
    3,
    1,
    3,
    1,
    2,
    1,
]
# Transition probabilities for identifiers and paths, from each state to (lower case, upper case, digit, separator).
_IDENTIFIER_TRANSITIONS = {
    "lower case": (0.80, 0.10, 0.03, 0.07),
    "one capital": (0.78, 0.17, 0.02, 0.03),
    "a digit": (0.08, 0.07, 0.70, 0.15),
    "a separator or the start": (0.58, 0.24, 0.14, 0.04),
    "two capitals": (0.08, 0.77, 0.04, 0.11),
}
_CAPITAL, _SEPARATOR, _CAPITALS = 1, 3, 4
_IDENTIFIER_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/-_",
)

_FINDINGS_SCHEMA = "array<struct<start long, kind int, end long, encoding int, p_value double, as_name double>>"


def _erfc(values: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.erfc, values), float)


def _chi_squared_p_value(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return Pearson's chi-squared p-value for each row, using the Wilson-Hilferty normal approximation."""
    dof = (expected > 0).sum(axis=1) - 1
    statistic = ((observed - expected) ** 2 / np.where(expected > 0, expected, 1)).sum(
        axis=1
    )
    variance = 2 / (9 * dof)
    return _erfc((np.cbrt(statistic / dof) - 1 + variance) / np.sqrt(2 * variance)) / 2


def _iter_position_chunks(
    lengths: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (positions, token indices, positions within the token) for concatenated tokens, in bounded chunks."""
    offsets = counts_to_offsets(lengths)
    for start in range(0, offsets[-1], _STRETCH):
        positions = np.arange(start, min(start + _STRETCH, offsets[-1]))
        token_idx = np.searchsorted(offsets, positions, "right") - 1
        yield positions, token_idx, positions - offsets[token_idx]


def score_randomness(
    characters: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoding of each concatenated token and its p-value for being uniformly random in it.

    The encoding is the smallest alphabet that covers the token. Single-case alphabets require both digits
    and letters, since otherwise any word or number would match one. Two chi-squared tests check
    uniformity: over symbols, and over character classes (lower case, upper case, other). Two tests check
    independence: runs above and below the alphabet's midpoint, and lag-one serial correlation. The tests
    in each pair overlap, so the smaller p-value is used with the Sidak correction. Fisher's method then
    combines the two results.
    """
    n_tokens = len(lengths)
    alphabet_masks = _SYMBOL_INDICES[:, _MIXED_ALPHABET_BYTES] >= 0
    observed = np.zeros((n_tokens, len(_MIXED_ALPHABET_BYTES)))
    for positions, token_idx, _ in _iter_position_chunks(lengths):
        np.add.at(observed, (token_idx, _SYMBOL_INDICES[-1, characters[positions]]), 1)
    case_counts = observed @ np.eye(3)[_BYTE_CASES[_MIXED_ALPHABET_BYTES]]
    fits_alphabet = ~alphabet_masks @ observed.T == 0
    fits_alphabet[_ALPHABET_SIZES < len(_BASE62)] &= (case_counts[:, 0] > 0) & (
        case_counts[:, 0] < lengths
    )
    encoding = fits_alphabet.argmax(axis=0)

    alphabet_sizes = _ALPHABET_SIZES[encoding]
    n_pairs = lengths - 1
    expected = alphabet_masks[encoding] * (lengths / alphabet_sizes)[:, None]
    runs = np.zeros(n_tokens)
    correlation = np.zeros(n_tokens)
    for positions, token_idx, pos_in_token in _iter_position_chunks(lengths):
        centred = (
            _SYMBOL_INDICES[encoding[token_idx], characters[[positions - 1, positions]]]
            - (alphabet_sizes[token_idx] - 1) / 2
        )
        products = centred.prod(axis=0) * (pos_in_token > 0)
        runs += np.bincount(token_idx, np.sign(products), n_tokens)
        correlation += (
            np.bincount(token_idx, products, n_tokens) * 12 / (alphabet_sizes**2 - 1)
        )
    p_uniform = np.minimum(
        _chi_squared_p_value(observed, expected),
        _chi_squared_p_value(
            case_counts, _CASE_PROPORTIONS[encoding] * lengths[:, None]
        ),
    )
    p_independent = _erfc(
        np.maximum(np.abs(runs), np.abs(correlation)) / np.sqrt(2 * n_pairs)
    )
    p_product = np.maximum(
        p_uniform * (2 - p_uniform) * p_independent * (2 - p_independent), 1e-300
    )
    return encoding, p_product * (1 - np.log(p_product))


def identifier_likelihood_ratio(
    characters: np.ndarray, lengths: np.ndarray, encoding: np.ndarray
) -> np.ndarray:
    """Return each token's likelihood ratio of identifier to random string in its `encoding`, capped at 1.

    Identifiers are modelled as a Markov chain over character classes, with English letter frequencies. Under
    that model the inverse ratio has a mean of about 1, so the ratio serves as a p-value (Wang and Ramdas, 2022).
    """
    char_classes = np.full(256, _SEPARATOR)
    emission_probs = np.ones(256)
    for class_id, members in enumerate(_IDENTIFIER_CHAR_CLASSES):
        weights = (
            np.array(_LETTER_PERCENTAGES)
            if members.isalpha()
            else np.ones(len(members))
        )
        char_classes[list(members.encode())], emission_probs[list(members.encode())] = (
            class_id,
            weights / weights.sum(),
        )
    transition_probs = np.array(list(_IDENTIFIER_TRANSITIONS.values()))
    log_ratio = lengths * np.log(_ALPHABET_SIZES[encoding])
    for positions, token_idx, pos_in_token in _iter_position_chunks(lengths):
        current_class, prev_class, prev2_class = (
            np.where(
                pos_in_token >= lag,
                char_classes[characters[np.maximum(positions - lag, 0)]],
                _SEPARATOR,
            )
            for lag in range(3)
        )
        state = np.where(
            (prev_class == _CAPITAL) & (prev2_class == _CAPITAL), _CAPITALS, prev_class
        )
        log_ratio += np.bincount(
            token_idx,
            np.log(
                transition_probs[state, current_class]
                * emission_probs[characters[positions]]
            ),
            len(lengths),
        )
    return np.exp(np.minimum(log_ratio, 0))


def _match_known_patterns(
    data: bytes, tokens: WordBatch
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, kind, end) for each match, as byte offsets. Keys and digests can only occur in long tokens."""
    for match in _ASSIGNMENT_PATTERN.finditer(data.lower()):
        if len(match[2]) >= _SHORTEST_VALUE:
            yield match.start(), SECRET_KINDS.index("assign"), match.end()
    is_long = tokens.lengths >= _SHORTEST_SHAPE
    for start, length in zip(
        tokens.starts[is_long].tolist(), tokens.lengths[is_long].tolist()
    ):
        for kind, pattern in (("access", _ACCESS_KEY_PATTERN), ("hex", _HEX_PATTERN)):
            for match in pattern.finditer(data, start, start + length):
                yield match.start(), SECRET_KINDS.index(kind), match.end()


def _scan_texts(texts: list[bytes], min_length: int) -> pa.Array:
    """Return each text's findings in order: pattern matches, and scored tokens that no match covers."""
    tokens = WordBatch.of(texts, _TOKEN_TRANSLATION_TABLE)
    data = b"\n".join([b"", *texts])
    matches = np.array(sorted(_match_known_patterns(data, tokens)), np.int64).reshape(
        -1, 3
    )

    is_long = tokens.lengths >= min_length
    starts, lengths = tokens.starts[is_long], tokens.lengths[is_long]
    max_match_ends = np.maximum.accumulate(np.append(0, matches[:, 2]))
    is_uncovered = (
        starts + lengths
        > max_match_ends[np.searchsorted(matches[:, 0], starts, "right")]
    )
    starts, lengths = starts[is_uncovered], lengths[is_uncovered]
    characters = np.frombuffer(
        b"".join(data[a:b] for a, b in zip(starts, starts + lengths)), np.uint8
    )
    encoding, p_value = score_randomness(characters, lengths)
    identifier_ratio = identifier_likelihood_ratio(characters, lengths, encoding)

    candidates = np.column_stack(
        [starts, np.full(len(starts), SECRET_KINDS.index("random")), starts + lengths]
    )
    order = np.argsort(np.append(matches[:, 0], starts), kind="stable")
    start, kind, end = np.vstack([matches, candidates])[order].T
    text_starts = counts_to_offsets([len(text) + 1 for text in texts]) + 1
    text_idx = np.searchsorted(text_starts, start, "right") - 1
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    def pad_with_nulls(values: np.ndarray) -> pa.Array:
        return pa.array(
            np.pad(values, (len(matches), 0))[order], mask=order < len(matches)
        )

    findings = to_struct_array(
        start=to_char_offsets(start) - to_char_offsets(text_starts[text_idx]),
        kind=kind.astype(np.int32),
        end=to_char_offsets(end) - to_char_offsets(text_starts[text_idx]),
        encoding=pad_with_nulls(encoding.astype(np.int32)),
        p_value=pad_with_nulls(p_value),
        as_name=pad_with_nulls(identifier_ratio),
    )
    return to_list_array(findings, np.bincount(text_idx, minlength=len(texts)))


# Tests are grouped into families by encoding and length bucket. Bucket bounds grow by a factor of sqrt(2).
_format_family_sql = "100 * {0}.encoding + int(2 * log2({0}.end - {0}.start))".format


def _compute_fdr_thresholds(
    findings_df: DataFrame, p_value: str, rate: float
) -> dict[int, float]:
    """Return each family's Benjamini-Hochberg rejection threshold for `p_value`, a SQL expression on `span`.

    P-values are rounded up to powers of 2^(1/8), so a family has a few hundred levels regardless of data size.
    """
    tests_df = findings_df.selectExpr("explode(findings) AS span").filter(
        "span.encoding IS NOT NULL"
    )
    level_sql = f"pow(2, ceil(8 * log2(greatest({p_value}, 1e-20D))) / 8) AS level"
    histogram_df = (
        tests_df.selectExpr(f"{_format_family_sql('span')} AS family", level_sql)
        .groupBy("family", "level")
        .count()
    )
    family_window = Window.partitionBy("family")
    cumulative_share = F.sum("count").over(family_window.orderBy("level")) / F.sum(
        "count"
    ).over(family_window)
    rejected_df = histogram_df.withColumn("share", cumulative_share).filter(
        col("level") <= rate * col("share")
    )
    return dict(rejected_df.groupBy("family").max("level").collect())


def _build_rejection_sql(findings_df: DataFrame, p_value: str, rate: float) -> str:
    """Build a SQL predicate: true if a `span`'s `p_value` is at most its family's threshold, else false or null."""
    thresholds = _compute_fdr_thresholds(findings_df, p_value, rate)
    entries = ", ".join(
        f"{family}, {threshold!r}D" for family, threshold in thresholds.items()
    )
    return (
        f"{p_value} <= try_element_at(map({entries}), {_format_family_sql('span')})"
        if thresholds
        else "false"
    )


def find_secrets(
    docs: DataFrame, min_length: int = 20, rate: float = 0.01
) -> DataFrame:
    """Return each row's `doc_id` and `spans`: the `kind`, `start` and `end` of its secrets, in code points.

    Spans are sorted by start, then in `SECRET_KINDS` order, and `end` is exclusive. The kinds are:

    - `assign`: a password, secret, token or API key assignment, from the name to the end of the value.
    - `access`: a cloud access key id. `hex`: 32 or more lower-case hex digits.
    - `random`: any other token of at least `min_length` characters that looks random and unlike an identifier.

    A token is discarded if its `score_randomness` p-value is rejected at false discovery rate `rate`, among
    tokens of the same encoding and similar length across all documents. At most that fraction of discarded
    tokens is expected to be real keys, and short tokens, where the tests have little power, do not affect
    the threshold for long ones. A remaining token is reported if its `identifier_likelihood_ratio` is
    rejected by the same procedure. At most that fraction of reported tokens is expected to be identifiers,
    provided identifiers follow the model.

    Null and empty texts have no spans, duplicate rows are reported separately, other columns are ignored, and
    empty input returns no rows. Very long tokens are tested in full, one chunk at a time.
    """
    findings_col = map_texts(
        "text", lambda texts: _scan_texts(texts, min_length), _FINDINGS_SCHEMA
    )
    findings_df = checkpoint_with_stats(
        docs.select("doc_id", findings_col.alias("findings"))
    )
    non_random_sql = _build_rejection_sql(findings_df, "span.p_value", rate)
    is_secret_sql = "span.encoding IS NULL OR " + _build_rejection_sql(
        findings_df, f"if({non_random_sql}, 1, span.as_name)", rate
    )
    span_struct_sql = (
        "struct(kinds[span.kind] AS kind, span.start AS start, span.end AS end)"
    )
    spans_sql = f"transform(filter(findings, span -> {is_secret_sql}), span -> {span_struct_sql})"
    return findings_df.withColumn("kinds", lit(list(SECRET_KINDS))).select(
        "doc_id", expr(spans_sql).alias("spans")
    )
