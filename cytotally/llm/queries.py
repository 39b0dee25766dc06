"""Queries that run each corpus operator with production parameters on a directory of Parquet tables.

The tables are `documents` (doc_id, text), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text) and `embeddings` (vec_id, embedding). Where an operator returns texts, ids or lists,
the query reports a digest instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, expr, lit

from cytotally.llm import (
    clustering,
    decontamination,
    jaccard_join,
    language_model,
    line_dedup,
    near_dedup,
    neighbours,
    packing,
    quality,
    secret_scan,
    spelling,
    tokens,
    toxicity,
    vocabulary,
)
from cytotally.llm.batches import limit_arrow_batch_size
from cytotally.llm.frames import document_key
from cytotally.operators.joins import skew_join

COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2
LABEL_FOLDS, TEXT_FOLDS = 5, 10


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def held_out(n_folds: int) -> Column:
    """Flag documents in the held-out fold, one of `n_folds`. Documents with a null id are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == 0, lit(True)
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels").filter(~held_out(LABEL_FOLDS))


def _build_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out(LABEL_FOLDS).alias("held_out"), "score", predicted
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove text that appears in an earlier document: first blocks of lines, then spans within lines."""
    limit_arrow_batch_size(spark)
    return line_dedup.remove_shared_text(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, with a decision threshold of 0.3."""
    docs = _read_documents(spark, data_dir)
    return _build_predictions(
        quality.with_scores(docs, quality.fit(docs, training_labels(spark, data_dir))),
        0.3,
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    counts_df = tokens.with_token_counts(
        _read_documents(spark, data_dir), COUNTING_TOKENIZER
    )
    return counts_df.drop("text").withColumn(
        "over_limit", col("n_tokens") > CONTEXT_TOKENS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic, with a decision threshold of 0.5."""
    docs = _read_documents(spark, data_dir)
    return _build_predictions(
        toxicity.with_scores(
            docs, toxicity.fit(docs, training_labels(spark, data_dir))
        ),
        0.5,
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching items."""
    overlap_df = decontamination.find_overlap(
        _read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return overlap_df.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of the known-pattern matches, plus all spans."""
    format_spans_sql = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    pattern_spans_sql = "filter(spans, span -> span.kind != 'random')"
    count_exprs = [
        f"bigint(size(filter(spans, span -> span.kind = '{k}'))) AS n_{k}"
        for k in secret_scan.SECRET_KINDS[:-1]
    ]
    return secret_scan.find_secrets(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans_sql(pattern_spans_sql)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    chunks_df = packing.tokenize_and_chunk(
        _read_documents(spark, data_dir), PACKING_TOKENIZER, SEQUENCE_TOKENS, END_ID
    )
    return packing.pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), 20
    )


def language_model_scores(
    spark: SparkSession,
    data_dir: str,
    broadcast_bytes: int = language_model.BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's log10 probability under the Bloom filter model and its exact unigram score."""
    limit_arrow_batch_size(spark)
    docs = _read_documents(spark, data_dir)
    train_df = docs.filter(~held_out(TEXT_FOLDS))
    vocab = vocabulary.build_vocabulary(train_df)
    scores_df = language_model.score_texts(
        docs, language_model.fit(train_df, vocab), broadcast_bytes
    )
    baseline_df = vocabulary.score_unigrams(
        docs.select("doc_id", document_key(), "text"), vocab
    )
    return skew_join(baseline_df, scores_df, ["origin"]).select(
        "doc_id",
        held_out(TEXT_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(vocab.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard threshold of 0.85 on three-word shingles."""
    groups_df = near_dedup.find_groups(
        _read_documents(spark, data_dir), width=3, threshold=0.85
    )
    return groups_df.withColumn("kept", expr("doc_id <=> component_id"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word with at least six letters and five occurrences to its canonical spelling."""
    return spelling.group_variants(
        spelling.count_words(
            spelling.extract_words(_read_documents(spark, data_dir), 6)
        )
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by exact Jaccard similarity, using a threshold of 0.85 on four-word shingles."""
    return jaccard_join.find_groups(
        _read_documents(spark, data_dir), width=4, threshold=0.85
    )


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to one of 40 clusters in five iterations, with inertias and a centroid digest."""
    vectors = clustering.quantise_vectors(read(spark, data_dir, "embeddings"), width=64)
    result = clustering.cluster(vectors, k=40, rounds=5, seed=2)
    clusters_df = result.summary().select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
        expr(
            "sha2(array_join(cast(centroid AS array<string>), ','), 256) AS centroid_sha256"
        ),
    )
    joined_df = result.members.join(broadcast(clusters_df), "cluster")
    return joined_df.select(*result.members.columns, *clusters_df.columns[1:])


_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_NON_BLANK_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
)
_SHINGLES_SQL = "[words[i:i + n - 1]::VARCHAR FOR i IN range(1, len(words) - n + 2)]"

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS_SQL} AS words FROM benchmark),
sized AS (SELECT *, least(len(words), 10) AS n FROM items WHERE len(words) > 0),
windows AS (SELECT item, n, unnest({_SHINGLES_SQL}) AS phrase FROM sized),
stretches AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS start, unnest({_SHINGLES_SQL}) AS phrase
    FROM docs JOIN (SELECT DISTINCT n FROM windows) ON n <= len(words)),
places AS (
    SELECT doc_id, item, unnest(range(start, start + n)) AS place FROM stretches JOIN windows USING (phrase))
SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN places USING (doc_id) GROUP BY doc_id"""


def _build_groups_sql(shingle_size: int, last_column: str) -> str:
    return f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, {_NON_BLANK_WORDS_SQL} AS words, least(len(words), {shingle_size}) AS n FROM documents),
held AS (SELECT DISTINCT doc_id, unnest({_SHINGLES_SQL}) AS shingle FROM docs WHERE n > 0),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN held USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM held a JOIN held b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other)
SELECT doc_id, any_value(size) AS n_shingles, min(other) AS component_id, {last_column}
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id"""


NEAR_DUPLICATE_GROUPS_SQL = _build_groups_sql(3, "doc_id = component_id AS kept")
JACCARD_GROUPS_SQL = _build_groups_sql(4, "count(*) - 1 AS n_linked")
