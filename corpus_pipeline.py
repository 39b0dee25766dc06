"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory that holds the `labels` and
`benchmark` tables. Every stage except the last returns the columns of `docs`. Null and empty texts are
never flagged as duplicates or contaminated, and are packed as a single end token. Empty input gives empty
output. Texts are processed without truncation, and other columns pass through regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from cytotally.llm import decontamination, line_dedup, near_dedup, packing, toxicity
from cytotally.llm.batches import trigger_executor_gc, limit_arrow_batch_size
from cytotally.llm.frames import unwrap_rows, wrap_rows
from cytotally.llm.queries import (
    END_ID,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    read,
    training_labels,
)
from cytotally.runtime import get_current_scratch, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents that score 0.5 or higher.

    Each row is scored on its own text, so duplicate rows get the same result.
    """
    limit_arrow_batch_size(spark)
    return toxicity.drop_toxic(docs, toxicity.fit(docs, training_labels(spark, sf_dir)))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and passages seen in an earlier document, update `n_chars`, and drop texts left blank.

    Earlier means a smaller id. Rows with equal or null ids are not deduplicated against each other.
    """
    limit_arrow_batch_size(spark)
    deduped_df = line_dedup.remove_shared_text(
        wrap_rows(docs, col("doc_id"), col("text"))
    )
    deduped_df = deduped_df.filter(r"NOT changed OR text RLIKE '\\S'")
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        updated_columns["n_chars"] = when(col("changed"), n_chars).otherwise(
            col("row.n_chars")
        )
    return unwrap_rows(deduped_df, **updated_columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per group of near-duplicates, using 80% similarity on five-word shingles.

    The smallest id is kept, and duplicate rows are kept once. Ties on id are broken by the text's hash.
    """
    limit_arrow_batch_size(spark)
    return near_dedup.drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item, including all their duplicates."""
    limit_arrow_batch_size(spark)
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token `ids`, their checksum, and its position in a sequence.

    Long texts are split into chunks rather than truncated. Duplicate rows are each packed separately.
    """
    limit_arrow_batch_size(spark)
    trigger_executor_gc(spark)
    chunks_df = packing.tokenize_and_chunk(
        docs, PACKING_TOKENIZER, SEQUENCE_TOKENS, END_ID
    )
    return packing.pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory.

    A stage's intermediate tables and broadcasts are released as soon as its result is written.
    """
    docs = read(spark, sf_dir, "documents")
    scratch = get_current_scratch(spark)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = scratch.spill(stage(spark, docs, sf_dir))
    return docs
