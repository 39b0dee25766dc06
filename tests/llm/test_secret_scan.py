"""Tests for secret scanning. All passwords and keys in this file are fake test data."""

import math
import random
import re
from itertools import pairwise
from pathlib import Path
from statistics import NormalDist, pvariance

import numpy as np
import pyspark
import pytest

from cytotally.llm import queries, secret_scan
from tests.llm.corpus import make_df, make_edge_case_rows, sort_rows, generate_text

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
FRAGMENTS = [
    "Token",
    "api_Key",
    "APIKEY",
    "passwd",
    "secret=",
    "AKIA",
    "TEST1234",
    "0123456789abcdef",
    *"=: '\"é😀\n",
]


def find_pattern_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def run_randomness_tests(tokens: list[str]) -> tuple[list[str], np.ndarray]:
    characters = np.frombuffer("".join(tokens).encode(), np.uint8)
    encodings, p_values = secret_scan.score_randomness(
        characters, np.array([len(token) for token in tokens])
    )
    return [list(secret_scan.ENCODINGS)[encoding] for encoding in encodings], p_values


def test_known_patterns_match_reference_regexes(spark):
    rng = random.Random(0)
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(FRAGMENTS, k=60))) for n in range(600)
    ]
    findings = secret_scan.find_secrets(make_df(spark, rows)).collect()
    pattern_matches = [
        (row.doc_id, [tuple(span) for span in row.spans if span.kind != "random"])
        for row in findings
    ]
    assert sort_rows(pattern_matches) == sort_rows(
        (doc_id, find_pattern_spans(text)) for doc_id, text in rows
    )
    assert {span[0] for _, spans in pattern_matches for span in spans} == set(
        SECRET_PATTERNS
    )
    assert secret_scan.find_secrets(make_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "encoding", ["hex", "upper hex", "base32", "base36", "base62", "base64"]
)
def test_random_tokens_have_approximately_uniform_p_values(encoding):
    rng = random.Random(1)
    inferred, p_values = run_randomness_tests(
        [
            "".join(rng.choices(secret_scan.ENCODINGS[encoding], k=48))
            for _ in range(2000)
        ]
    )
    assert inferred.count(encoding) > 1400
    assert (p_values < 0.01).mean() < 0.03 and 0.4 < (p_values < 0.5).mean() < 0.6


def reference_p_value(token: str, alphabet: str) -> float:
    def chi_square_p_value(groups: list[str]) -> float:
        expected = [
            (group, len(token) * len(group) / len(alphabet))
            for group in groups
            if group
        ]
        statistic = sum(
            (sum(map(token.count, group)) - mean) ** 2 / mean
            for group, mean in expected
        )
        variance = 2 / 9 / (len(expected) - 1)
        return 1 - NormalDist(1 - variance, variance**0.5).cdf(
            (statistic / (len(expected) - 1)) ** (1 / 3)
        )

    char_classes = [
        "".join(re.findall(pattern, alphabet))
        for pattern in ("[a-z]", "[A-Z]", "[^a-zA-Z]")
    ]
    centred = [alphabet.index(symbol) - (len(alphabet) - 1) / 2 for symbol in token]
    runs = sum(1 if (a > 0) == (b > 0) else -1 for a, b in pairwise(centred))
    correlation = sum(a * b for a, b in pairwise(centred)) / pvariance(
        range(len(alphabet))
    )
    serial_p_value = 2 * NormalDist(0, (len(token) - 1) ** 0.5).cdf(
        -max(abs(runs), abs(correlation))
    )
    p_product = math.prod(
        1 - (1 - p) ** 2
        for p in (
            min(chi_square_p_value(list(alphabet)), chi_square_p_value(char_classes)),
            serial_p_value,
        )
    )
    return p_product * (1 - math.log(p_product))


def test_vectorized_p_values_match_per_token_reference(monkeypatch):
    monkeypatch.setattr(secret_scan, "_STRETCH", 37)
    rng = random.Random(4)
    alphabets = secret_scan.ENCODINGS.values()
    tokens = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in alphabets
        for n in range(20, 60)
    ]
    encodings, p_values = run_randomness_tests(tokens)
    expected = [
        reference_p_value(token, secret_scan.ENCODINGS[encoding])
        for token, encoding in zip(tokens, encodings)
    ]
    assert p_values.tolist() == pytest.approx(expected, abs=1e-9)


def test_identifiers_cause_few_false_positives(spark):
    sources = " ".join(
        path.read_text("utf-8") for path in Path(pyspark.__file__).parent.rglob("*.py")
    )
    identifiers = {
        *re.findall(r"(?:def |class |self\.)([A-Za-z0-9_]{20,})", sources),
        "getElementsByTagNameNS",
    }
    rng = random.Random(5)
    alphabets = [
        secret_scan.ENCODINGS[encoding] for encoding in ("base32", "base36", "base62")
    ]
    keys = ["".join(rng.choices(alphabets[n % 3], k=20 + n % 25)) for n in range(200)]
    findings = secret_scan.find_secrets(
        make_df(spark, list(enumerate([*keys, *sorted(identifiers)])))
    )
    is_identifier = [
        row.doc_id >= len(keys) for row in findings.filter("size(spans) > 0").collect()
    ]
    assert (
        len(identifiers) > 2 * len(keys)
        and np.mean(is_identifier) <= 0.01
        and is_identifier.count(False) >= 190
    )


def test_structured_tokens_fail_randomness_tests():
    skewed = "a1a1aa11" * 5
    alternating = "0f1e2d3c4b5a6978" * 2
    sorted_digits = "00112233445566778899aabbccddeeff"
    ordinary_tokens = [
        "internationalisationally",
        "usr/local/share/doc/readme",
        "12345678901234567890",
    ]
    assert (
        run_randomness_tests([skewed, alternating, sorted_digits, *ordinary_tokens])[1]
        < 1e-3
    ).all()


def test_per_family_fdr_thresholds_match_benjamini_hochberg(spark):
    rng = random.Random(3)
    families = {
        (encoding, length): 15 * encoding + length
        for encoding in (0, 5)
        for length in (32, 64)
    }
    p_values = {
        key: [2 ** (-rng.randrange(upper_bound) / 8) for _ in range(80)]
        for key, upper_bound in families.items()
    }
    rows = [
        ([(0, 3, length, encoding, p, 1.0) for p in family_p_values],)
        for (encoding, length), family_p_values in p_values.items()
    ]
    expected = {}
    for (encoding, length), family_p_values in p_values.items():
        if rejected := [
            p
            for rank, p in enumerate(sorted(family_p_values), 1)
            if p <= 0.05 * rank / len(family_p_values)
        ]:
            expected[100 * encoding + 2 * (length.bit_length() - 1)] = max(rejected)
    findings = spark.createDataFrame(rows, f"findings {secret_scan._FINDINGS_SCHEMA}")
    assert 0 < len(expected) < len(families)
    assert secret_scan._compute_fdr_thresholds(
        findings, "span.p_value", 0.05
    ) == pytest.approx(expected, 0.1)


def test_detects_standalone_keys_and_ignores_long_words(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(secret_scan.ENCODINGS["base64"], k=24 + n % 40))
        for n in range(200)
    ]
    words = [
        generate_text(n, 5).replace(" ", "").encode("ascii", "ignore").decode()
        + "ishnessfully"
        for n in range(200)
    ]
    rows = [(n, f"é😀 {key} {word}.") for n, (key, word) in enumerate(zip(keys, words))]
    spans = [
        (row.doc_id, *span)
        for row in secret_scan.find_secrets(make_df(spark, rows)).collect()
        for span in row.spans
    ]
    assert set(spans) <= {(n, "random", 3, 3 + len(key)) for n, key in enumerate(keys)}
    assert len(spans) >= 190


def test_report_lists_and_counts_spans(spark, tmp_path):
    text = "é password: 'hunter2hunter2' AKIATESTTESTTEST1 token=short q7ZpX2mVb9KdT4wRy6NcJ8sH"
    make_df(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    digest = spark.sql("SELECT sha2('assign:2:27,access:29:46', 256)").first()[0]
    assert queries.secret_spans(spark, tmp_path).collect() == [
        (1, 1, 1, 0, digest, "assign:2:27,access:29:46,random:59:83")
    ]
