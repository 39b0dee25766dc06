import random
import string
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from cytotally.llm import quality, queries, toxicity
from cytotally.llm.words import ALPHANUMERIC_TABLE, WordBatch, mix64
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    alphanumeric_words,
    make_df,
    non_blank_words,
    make_edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def generate_toxic_text(seed: int, *insults: str) -> str:
    """Generate synthetic toxic text by placing insults at three random word positions."""
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for _ in range(3):
        words[rng.randrange(60)] = rng.choice(insults)
    return " ".join(words)


@pytest.mark.parametrize(
    ("query", "label", "precision", "recall"),
    [
        (queries.quality_scores, "1 - quality", 0.95, 0.95),
        (queries.toxicity_scores, "toxic", 0.9, 0.9),
    ],
)
def test_held_out_precision_and_recall_meet_targets(
    spark, data_root, query, label, precision, recall
):
    data_dir = data_root / "sf0.1"
    labels_df = queries.read(spark, data_dir, "labels").selectExpr(
        "doc_id", f"{label} AS bad"
    )
    scores = (
        query(spark, data_dir).join(labels_df, "doc_id").where("held_out").toPandas()
    )
    is_rejected = scores.predicted == (label == "toxic")
    assert scores.bad[is_rejected].mean() >= precision
    assert is_rejected[scores.bad == 1].mean() >= recall


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, query):
    docs_df = spark.createDataFrame(
        [
            (n, generate_toxic_text(n, "dolt") if n % 3 else generate_text(n, 50))
            for n in range(60)
        ],
        ["doc_id", "text"],
    )
    true_label = docs_df.doc_id % 3 > 0
    scores = []
    for name, label in (
        ("true", true_label),
        ("flipped", true_label != queries.held_out(queries.LABEL_FOLDS)),
    ):
        docs_df.write.parquet(str(tmp_path / name / "documents.parquet"))
        labels_df = docs_df.select(
            "doc_id",
            *(label.cast("int").alias(column) for column in ("quality", "toxic")),
        )
        labels_df.write.parquet(str(tmp_path / name / "labels.parquet"))
        report = query(spark, tmp_path / name).orderBy("doc_id").toPandas()
        scores.append(report.score)
    np.testing.assert_allclose(*scores, atol=1e-9)
    assert report.held_out.tolist() == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in range(60)
    ]


@pytest.mark.parametrize(
    "query, classifier, least",
    [(queries.quality_scores, quality, 30), (queries.toxicity_scores, toxicity, 50)],
)
def test_prediction_threshold_is_inclusive(
    spark, trial_dir, monkeypatch, query, classifier, least
):
    monkeypatch.setattr(classifier, "fit", lambda docs, labels: None)
    monkeypatch.setattr(
        classifier, "with_scores", lambda df, _: df.withColumn("score", df.doc_id / 100)
    )
    assert (
        query(spark, trial_dir)
        .where("predicted = 1")
        .selectExpr("min(doc_id)")
        .first()[0]
        == least
    )


def reference_statistics(text: str) -> list[float]:
    words = [word.encode() for word in non_blank_words(text)]
    data = text.encode()
    n_words = max(len(words), 1)
    n_bytes = max(len(data), 1)
    lengths = np.array([len(word) for word in words])
    trigrams = [tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    char_classes = (
        string.ascii_uppercase,
        string.digits,
        ".,",
        "!?",
        "#$%&*+<=>@\\^_`{|}~",
        "\"'()-/:;[]",
        "\n",
    )
    ratios = [
        *(
            sum(character in char_class for character in text) / n_bytes
            for char_class in char_classes
        ),
        sum(byte >= 128 for byte in data) / n_bytes,
        sum(lengths == 1) / n_words,
        sum(lengths <= 3) / n_words,
        len(set(words)) / n_words,
        sum(count * (count - 1) for count in Counter(words).values()) / n_words**2,
        1 - len(set(trigrams)) / len(trigrams),
        sum(
            len(line) * (count - 1)
            for line, count in Counter(data.splitlines()).items()
        )
        / n_bytes,
    ]
    length_features = [
        len(words),
        lengths.sum() / n_words,
        np.sqrt((lengths**2).sum() / n_words),
    ]
    return [*np.log1p(length_features), *np.arcsin(np.sqrt(ratios))]


def test_quality_scores_match_local_fit_on_reference_statistics(spark):
    rng, fragments = random.Random(0), [*"aB7 \n\n.!#(é", " the ", generate_text(0, 4)]
    texts = ["".join(rng.choices(fragments[n % 2 :], k=n)) for n in range(120)]
    docs_df = make_df(spark, list(enumerate(texts)))
    model = quality.fit(
        docs_df, make_df(spark, [(n, n % 2, 0) for n in range(120)], LABELS_SCHEMA)
    )
    augmented = np.array([[1, *reference_statistics(text)] for text in texts])
    moments = np.array(
        [augmented[label::2].T @ augmented[label::2] for label in (0, 1)]
    )
    expected = quality.GaussianDiscriminant.from_moments(
        moments, 0.05, 0.1
    ).probability(augmented[:, 1:])
    scores = (
        quality.with_scores(docs_df, model)
        .orderBy("doc_id")
        .select("score")
        .toPandas()
        .score
    )
    np.testing.assert_allclose(scores, expected, atol=1e-6)


def test_toxicity_score_matches_softmax_of_mean_subword_vector(spark):
    rng = np.random.default_rng(3)
    vectors, weights, bias = (
        rng.normal(size=shape) for shape in ((toxicity.NUM_BUCKETS, 2), (2, 2), 2)
    )

    def hash_to_buckets(word: bytes) -> np.ndarray:
        padded = b" " + word + b" "
        ngrams = [
            padded[i : i + size]
            for size in (4, 5, 6)
            for i in range(len(padded) - size + 1)
        ]
        hashes = mix64(
            np.frombuffer(b"".join(ngram.rjust(8, b"\0") for ngram in ngrams), "<u8")
        )
        return (
            np.append(hashes, WordBatch.of([word], ALPHANUMERIC_TABLE).hashes)
            % toxicity.NUM_BUCKETS
        )

    model = toxicity.SubwordModel(
        np.arange(toxicity.NUM_BUCKETS), vectors, weights, bias
    )
    for row in toxicity.with_scores(
        make_df(spark, make_edge_case_rows(200)), model
    ).collect():
        bag = [
            bucket
            for word in alphanumeric_words(row.text)
            for bucket in hash_to_buckets(word.encode()).tolist()
        ]
        exp_logits = np.exp(
            vectors[bag].sum(axis=0) / max(len(bag), 1) @ weights + bias
        )
        assert row.score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)


def test_discriminant_matches_reference_formula():
    rng = np.random.default_rng(1)
    class_samples = [
        rng.normal(size=(200, 3)) * [3, 1, 2],
        rng.normal(size=(400, 3)) @ np.tri(3) + 1,
    ]
    augmented = [np.column_stack([np.ones(len(x)), x]) for x in class_samples]
    model = quality.GaussianDiscriminant.from_moments(
        np.array([x.T @ x for x in augmented]), pooling=0.2, ridge=0.1
    )

    points = rng.normal(size=(50, 3))
    pooled_cov = sum(len(x) * np.cov(x.T, ddof=0) for x in class_samples) / 600
    densities = []
    for x in class_samples:
        covariance = 0.9 * (
            0.8 * np.cov(x.T, ddof=0) + 0.2 * pooled_cov
        ) + 0.1 * np.diag(np.diag(pooled_cov))
        offsets = points - x.mean(axis=0)
        distances = np.einsum(
            "ni,ij,nj->n", offsets, np.linalg.inv(covariance), offsets
        )
        densities.append(
            (len(x) + 1) * np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance))
        )
    np.testing.assert_allclose(
        model.probability(points), densities[1] / sum(densities), atol=1e-6
    )


def test_ngrams_detect_unseen_misspellings():
    texts = [
        (
            generate_toxic_text(n, "blockhead", "nincompoop")
            if n % 4 == 0
            else generate_text(n, 60)
        )
        for n in range(400)
    ]
    model = toxicity.train(
        [text.encode() for text in texts], (np.arange(400) % 4 == 0).astype(int), 0.25
    )
    test_texts = [
        generate_toxic_text(n, "bl0ckheadz", "NINCOMPOOOP", "nincompop")
        for n in range(1000, 1050)
    ]
    test_texts += [generate_text(n, 60) for n in range(2000, 2050)]
    bucket_weights, bias = model.margins()
    log_odds = (
        toxicity.SubwordBags.of([text.encode() for text in test_texts]).average(
            bucket_weights
        )
        + bias
    )
    assert (log_odds[:50] > 0).mean() >= 0.9 and (log_odds[50:] < 0).all()


@pytest.mark.parametrize(("class_rows", "expected"), [(15, [15, 10]), (500, [20, 10])])
def test_training_sample_respects_row_and_byte_limits_without_truncation(
    spark, class_rows, expected
):
    docs_df = make_df(spark, [(n, "x" * (50 + n % 2 * 50)) for n in range(200)] * 2)
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id % 2) AS label").distinct()
    sample = toxicity._sample_per_class(
        docs_df, labels_df, class_rows, class_bytes=1000
    ).to_pandas()
    assert (
        sample.doc_id.is_unique and sample.groupby("label").size().tolist() == expected
    )
    assert (sample.text.map(len) == 50 + 50 * sample.label).all()


@pytest.mark.parametrize("n_bytes", [1, 3, 7, 64])
def test_chunked_bags_sum_to_unchunked_average(n_bytes):
    texts = [
        b"a b a",
        b"",
        generate_text(0, 40).encode(),
        generate_text(1, 40).replace(" ", "").encode(),
        b"ab abc abcd",
    ]
    bucket_weights = np.random.default_rng(0).normal(size=toxicity.NUM_BUCKETS)
    summed = sum(
        bags.average(bucket_weights)
        for bags in toxicity.SubwordBags.stretches(texts, n_bytes)
    )
    assert summed == pytest.approx(
        toxicity.SubwordBags.of(texts).average(bucket_weights)
    )


def test_very_long_word_is_fully_processed_in_bounded_memory():
    word = b"x" * 2**23
    bucket_weights = np.ones(toxicity.NUM_BUCKETS)
    tracemalloc.start()
    try:
        summed = sum(
            bags.average(bucket_weights)
            for bags in toxicity.SubwordBags.stretches([word])
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert summed == pytest.approx([1], rel=1e-12) and peak < 10 * len(word)


def test_backpropagation_is_transpose_of_average():
    bags = toxicity.SubwordBags.of([b"a b a", b"", b"longer words, too"])
    rng = np.random.default_rng(0)
    bucket_weights = rng.normal(size=bags.buckets.max() + 1)
    text_gradients = rng.normal(size=3)
    assert bags.average(np.ones(toxicity.NUM_BUCKETS)) == pytest.approx([1, 0, 1])
    assert bags.average(bucket_weights) @ text_gradients == pytest.approx(
        bags.distribute(text_gradients, bags.shares) @ bucket_weights
    )


@pytest.mark.parametrize("classifier", [quality, toxicity])
def test_scores_every_row_with_edge_case_texts_and_labels(spark, classifier):
    rows = make_edge_case_rows() + [
        (n, generate_toxic_text(n, "dolt!!") if n % 2 else generate_text(n, 60))
        for n in range(40)
    ]
    labels = [(n, n % 2, n % 2) for n in [*range(40), *range(9000, 9008)]]
    labels += [
        (0, 1, 1),
        (1, 1, 1),
        (2, None, None),
        (3, 7, 7),
        (None, 1, 1),
        (777, 0, 0),
    ]
    docs_df = make_df(spark, rows)
    scored_df = classifier.with_scores(
        docs_df, classifier.fit(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    )
    assert scored_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "score"]
    scored_rows = scored_df.collect()
    score_by_text = {row.text: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert score_by_text[None] == pytest.approx(score_by_text[""])
    assert (
        score_by_text[generate_toxic_text(5, "dolt!!")]
        > 0.5
        > score_by_text[generate_text(4, 60)]
    )


@pytest.mark.parametrize(
    ("classifier", "unlabelled", "one_class"),
    [(quality, 0.5, 0.75), (toxicity, 0.25, 0.625)],
)
def test_scores_are_constant_with_fewer_than_two_classes(
    spark, classifier, unlabelled, one_class
):
    docs_df = make_df(spark, [(1, "some words"), (2, None)])
    empty_df = make_df(spark, [])
    models = {
        unlabelled: classifier.fit(empty_df, make_df(spark, [], LABELS_SCHEMA)),
        one_class: classifier.fit(
            docs_df, make_df(spark, [(1, 1, 1), (2, 1, 1)], LABELS_SCHEMA)
        ),
    }
    for expected, model in models.items():
        scores = [row.score for row in classifier.with_scores(docs_df, model).collect()]
        assert scores == pytest.approx([expected] * 2)
        assert classifier.with_scores(empty_df, model).collect() == []
