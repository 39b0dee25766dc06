import math
import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from cytotally.llm import language_model, queries, vocabulary
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_df,
    non_blank_words,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)

END_TOKEN = " "


def tokenize(text: str | None) -> list[str]:
    return [*non_blank_words(text), END_TOKEN]


def phrases(seed: int) -> str:
    """Generate text from a fixed pool of phrases, so that word order is predictive."""
    return " ".join(
        generate_text(phrase, 4)
        for phrase in random.Random(seed).choices(range(30), k=12)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    training = [(n, phrases(n)) for n in range(200)] + make_edge_case_rows(3000)
    held_out = [(n, phrases(n)) for n in range(300, 320)] + [(320, "never seen WORDS")]
    held_out += [(n + 100, " ".join(phrases(n).split()[::-1])) for n in range(300, 320)]
    return training, held_out, vocabulary.build_vocabulary(make_df(spark, training))


@pytest.mark.parametrize("broadcast_tokens", [0, 100, 10**6])
def test_unigram_scores_are_exact_for_any_broadcast_limit(
    spark, corpus, broadcast_tokens
):
    training, held_out, vocab = corpus
    counts = Counter(token for _, text in training for token in tokenize(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in training + held_out:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(math.log10((count + 0.1) / total) for count in token_counts)
        expected.append(
            (
                doc_id,
                *CONFLICTING_COLUMNS,
                len(token_counts),
                sum(map(bool, token_counts)),
                score,
            )
        )
    actual = vocabulary.score_unigrams(
        make_df(spark, training + held_out), vocab, broadcast_tokens
    ).collect()
    assert vocab.n_tokens == counts.total()
    assert sort_rows(actual) == [
        (*row[:-1], pytest.approx(row[-1], rel=1e-11)) for row in sort_rows(expected)
    ]


def test_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    fingerprints = rng.permutation(200_000).astype(np.uint64)
    counts = rng.zipf(2.0, 100_000)
    filter_words = language_model.build_filter(fingerprints[:100_000], counts)
    levels = language_model.probe_levels(
        filter_words, np.array([0, len(filter_words)]), fingerprints
    )
    true_levels = np.append(
        [int(count).bit_length() for count in counts], np.zeros(100_000)
    )
    assert (levels >= true_levels).all() and (levels > true_levels).mean() < 0.03
    assert filter_words.nbytes < 2.5 * len(counts)


def test_tiers_never_underestimate_and_overestimates_are_bounded():
    rng = np.random.default_rng(1)
    keys = (
        rng.permutation(200_000).astype(np.uint64)
        | rng.integers(0, 40, 200_000, np.uint64) << 32
    )
    counts = np.where(
        (keys >> 32) % 3 * (keys & 1) > 0,
        np.minimum(rng.zipf(1.4, len(keys)), 2**40),
        0,
    )
    filters = []
    for shard in rng.permutation(40).tolist():
        shard_mask = (keys >> 32 == shard) & (counts > 0)
        filters += language_model.build_tiers(
            shard, keys[shard_mask], counts[shard_mask]
        )
    tiers = language_model.FilterTier.all_of(pa.Table.from_batches(filters))
    level_errors = language_model.lookup_levels(tiers, keys) - np.array(
        [int(count).bit_length() for count in counts]
    )
    assert [tier.floor for tier in tiers] == sorted(
        language_model.TIER_FLOORS, reverse=True
    )
    assert (
        level_errors.min() == 0
        and (level_errors > 0).mean() < 0.03
        and level_errors.max() <= 4
    )


def test_scoring_shuffles_only_rare_keys_and_no_text(spark):
    docs = make_df(
        spark, [*((n, "a stock phrase") for n in range(50)), (50, "a stock oddity")]
    )
    model = language_model.fit(docs, vocabulary.build_vocabulary(docs))
    broadcast_limit = (
        model.filters.where("floor > 0").selectExpr("8 * sum(n_words + 2)").first()[0]
    )
    blocks = language_model._build_lookup_blocks(
        docs,
        model.layout,
        language_model._TierPlacement.of(model, broadcast_limit).upper,
        1,
    )
    assert (
        blocks.selectExpr("sum(n_keys)").first()[0] == 3
        and "text" not in blocks.columns
    )
    scores = language_model.score_texts(docs, model, broadcast_limit)
    assert not re.search(
        r"\btext#", scores._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(scores.collect()) == sorted(
        language_model.score_texts(docs, model).collect()
    )
    assert (
        language_model.score_texts(
            docs.where("doc_id < 2"), model, broadcast_limit
        ).count()
        == 2
    )
    assert (
        language_model.score_texts(make_df(spark, []), model, broadcast_limit).collect()
        == []
    )


def test_scores_approximate_reference_with_broadcast_or_shuffle(
    spark, settings, monkeypatch, corpus
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    monkeypatch.setattr(language_model, "_COUNTING_BYTES", 4000)
    monkeypatch.setattr(language_model, "_RACK_BYTES", 2000)
    monkeypatch.setattr(language_model, "_LANE_KEYS", 1000)
    training, held_out, vocab = corpus
    model = language_model.fit(
        make_df(spark, training), vocab, order=3, shard_ngrams=4000
    )
    docs = make_df(spark, training + held_out)
    scored = sort_rows(language_model.with_scores(docs, model).collect())
    assert model.layout.shards > 5 and len(scored) == len(training + held_out)
    total_bytes = model.filters.selectExpr("8 * sum(n_words + 2)").first()[0]
    for broadcast_limit in (0, total_bytes // 2, total_bytes - 1):
        placement = language_model._TierPlacement.of(model, broadcast_limit)
        broadcast_size = sum(
            tier.words.nbytes + 2 * tier.shards.nbytes for tier in placement.upper.value
        )
        assert (
            bool(broadcast_limit) <= broadcast_size <= broadcast_limit
            and broadcast_size + placement.lower_bytes == total_bytes
        )
        assert scored == sort_rows(
            language_model.with_scores(
                docs, model, broadcast_bytes=broadcast_limit
            ).collect()
        )

    def extract_ngrams(text: str | None) -> list[list[tuple]]:
        padded = [END_TOKEN, END_TOKEN, *tokenize(text)]
        return [
            [tuple(padded[i - size : i + 1]) for size in range(3)]
            for i in range(2, len(padded))
        ]

    counts = Counter(
        ngram
        for _, text in training
        for token_ngrams in extract_ngrams(text)
        for ngram in token_ngrams
    )
    counts[END_TOKEN, END_TOKEN] = counts[(END_TOKEN,)]
    quantized_counts = Counter(
        {ngram: 0.75 * 2 ** count.bit_length() - 0.5 for ngram, count in counts.items()}
    )

    def reference_score(text: str | None) -> float:
        score = 0
        for unigram, *higher_order in extract_ngrams(text):
            probability = (quantized_counts[unigram] + 0.1) / vocab.smoothed_total
            for ngram in higher_order:
                prior_weight = 10 * max(quantized_counts[ngram[:-1]], 1) ** 0.75
                probability = (quantized_counts[ngram] + prior_weight * probability) / (
                    quantized_counts[ngram[:-1]] + prior_weight
                )
            score += math.log10(probability)
        return score

    assert (
        np.median([abs(row[-1] / reference_score(row[1]) - 1) for row in scored]) < 0.01
    )
    scores_by_id = {row[0]: row[-1] for row in scored}
    assert all(scores_by_id[n] > scores_by_id[n + 100] + 20 for n in range(300, 320))


def test_fit_cleans_up_shuffle_files(spark, corpus):
    training, _, vocab = corpus
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*")
        }

    before = list_shuffle_files()
    language_model.fit(make_df(spark, training), vocab)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= before


def test_empty_tables(spark):
    empty_df = make_df(spark, [])
    docs = make_df(spark, [(1, "a b"), (2, None)])
    vocab = vocabulary.build_vocabulary(empty_df)
    model = language_model.fit(empty_df, vocab)
    scored = vocabulary.score_unigrams(language_model.with_scores(docs, model), vocab)
    metrics = scored.select("n_tokens", "n_known", "base_score", "score").collect()
    assert sort_rows(metrics) == [(1, 0, 0, 0), (3, 0, 0, 0)]
    assert (
        vocabulary.score_unigrams(
            language_model.with_scores(empty_df, model), vocab
        ).collect()
        == []
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, trial_dir):
    scores = queries.language_model_scores(spark, trial_dir).toPandas()
    held_out = scores[scores.held_out]
    training = scores[~scores.held_out]
    assert (scores.train_tokens == training.n_tokens.sum()).all()
    assert (training.n_known == training.n_tokens).all()
    assert held_out.base_score.sum() < held_out.score.sum() < 0
