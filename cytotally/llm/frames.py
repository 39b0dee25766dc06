"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from cytotally.llm.batches import to_utf8_bytes
from cytotally.operators.joins import skew_join
from cytotally.runtime import checkpoint_with_stats

BROADCAST_BYTES = 32 << 20
# Upper bound on the size of a number, digest or document key in a broadcast row.
_FIELD_BYTES = 48


def document_key() -> Column:
    """Return the document join key `origin`, a struct of `doc_id` and a hash of the text.

    Duplicate rows have the same key, while rows that share only their ID do not. The key is never
    null, so rows with a null ID join like any other.
    """
    doc_id = col("doc_id").cast("long")
    text_hash = xxhash64(to_utf8_bytes("text"))
    return struct(doc_id.alias("doc_id"), text_hash.alias("text_hash")).alias("origin")


def wrap_rows(rows: DataFrame, *keys: Column) -> DataFrame:
    """Nest all columns in a `row` struct alongside the keys, avoiding name collisions with temporary columns."""
    return rows.select(struct("*").alias("row"), *keys)


def unwrap_rows(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the `row` struct and append `extra_columns`. Existing columns of the same name are replaced in place."""
    row_columns = [
        extra_columns.pop(name.lower(), col("row")[name]).alias(name)
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *row_columns, *(column.alias(name) for name, column in extra_columns.items())
    )


def with_unique_id(rows: DataFrame, column_name: str) -> DataFrame:
    """Add a unique ID column and checkpoint the result so that task retries cannot change the IDs."""
    return checkpoint_with_stats(
        rows.withColumn(column_name, monotonically_increasing_id())
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a table of keys, numbers and numeric arrays before it is joined to the texts.

    If its estimated size is at most `BROADCAST_BYTES`, it is broadcast to avoid shuffling the texts.
    Otherwise, or if broadcast joins are disabled for the session, the join shuffles.
    """
    df = checkpoint_with_stats(df)
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return df
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    row_bytes = sum(
        (8 * size(name) for name in array_columns), lit(_FIELD_BYTES * len(df.columns))
    )
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if total_bytes <= BROADCAST_BYTES else df


def get_consistent_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one `label` per `doc_id`, dropping nulls, values other than 0 and 1, and IDs with conflicting labels."""
    valid_labels = labels.select(
        col("doc_id").cast("long"), col(label_column).cast("int").alias("label")
    )
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    label_ranges = valid_labels.groupBy("doc_id").agg(
        expr("min(label) AS label"), expr("max(label) AS highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and `label` for the documents that have a label from `get_consistent_labels`."""
    texts = docs.select(col("doc_id").cast("long"), "text")
    return skew_join(texts, broadcast_if_small(labels), ["doc_id"])
