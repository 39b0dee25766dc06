"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    xxhash64,
)

from cytotally.llm.batches import (
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    release_memory,
    iter_text_batches,
    to_utf8_bytes,
)
from cytotally.llm.frames import (
    broadcast_if_small,
    with_unique_id,
    unwrap_rows,
    wrap_rows,
)
from cytotally.llm.tokens import TEXT_BATCH_BYTES, Encoder
from cytotally.operators.joins import skew_join, repartition_by_keys


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split it into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (0-based), `start`, `length` and `ids`, which holds the token ids as
    little-endian uint32. Only a document's first piece can be shorter than `capacity`. A null or empty
    text produces only the EOS token. Duplicate rows and rows with a null id are processed like any
    other. Other columns are ignored, and empty input returns no rows.
    """
    encoder = Encoder(docs.sparkSession, tokenizer)

    def chunk_batch(doc_ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        token_ids, token_counts = encoder.ids(texts)
        token_ids = np.insert(
            token_ids.astype("<u4"), counts_to_offsets(token_counts)[1:], eos_id
        )
        piece_counts = token_counts // capacity + 1
        first_lengths = token_counts % capacity + 1
        doc_indices = counts_to_row_indices(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        lengths = np.where(piece_indices == 0, first_lengths[doc_indices], capacity)
        buffers = [
            None,
            pa.array(4 * counts_to_offsets(lengths), pa.int32()).buffers()[1],
            pa.py_buffer(token_ids),
        ]
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": first_lengths[doc_indices]
                + piece_indices * capacity
                - lengths,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            }
        )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"], TEXT_BATCH_BYTES):
                yield chunk_batch(batch["doc_id"][rows], texts)
        release_memory()

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), to_utf8_bytes("text").alias("text")
    )
    return texts.mapInArrow(
        chunk_partition, "doc_id long, piece int, start long, length long, ids binary"
    )


def sum_of_squares_bin_packing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in order and return each item's bin id and its offset within that bin.

    A bin's id is the index of its first item. Let N(g) be the number of open bins with remaining
    capacity (gap) g, excluding full bins. Each item goes to the bin that minimises the sum of N(g)^2,
    with ties broken by tightest fit. A new bin is opened only if the item fits in no existing one:
    with items sorted longest first, opening a bin early just leaves it half empty.
    """
    gap_counts = np.zeros(capacity, np.int64)
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for item, length in enumerate(lengths.tolist()):
        gap, bin_id = capacity, item
        residual_gaps = np.flatnonzero(gap_counts[length:])
        if len(residual_gaps):
            # Moving a bin from gap g to gap h changes the sum by 2 (N(h) - N(g) + 1), or 1 less if h is 0.
            cost_deltas = 2 * (
                gap_counts[residual_gaps] - gap_counts[residual_gaps + length]
            ) - (residual_gaps == 0)
            gap = int(residual_gaps[cost_deltas.argmin()]) + length
            bin_id = bins_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if gap > length:
            bins_by_gap[gap - length].append(bin_id)
            gap_counts[gap - length] += 1
        bin_ids[item], offsets[item] = bin_id, capacity - gap
    return bin_ids, offsets


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 50_000
) -> DataFrame:
    """Bin-pack rows by `length` into a small number of sequences, adding `sequence_id` and `offset`.

    A full-length piece gets its own sequence. The rest are hash-partitioned into shards of about
    `shard_pieces`, which are packed in parallel, longest piece first. Only row ids and lengths are
    shuffled to the shards. Every row is assigned, including duplicates; pieces of equal length are
    interchangeable. Raises ValueError if a length is null, below 1 or above `capacity`. Empty input
    returns no rows.
    """
    pieces = with_unique_id(
        wrap_rows(pieces, col("length").cast("long").alias("length")), "number"
    )
    is_valid = col("length").between(1, capacity)
    is_partial = col("length") < capacity
    n_invalid, n_partial = pieces.agg(
        count("*") - count_if(is_valid), count_if(is_partial)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length between 1 and {capacity}.")

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("number", "ascending")])
        bin_ids, offsets = sum_of_squares_bin_packing(
            shard["length"].to_numpy(), capacity
        )
        row_ids = shard["number"]
        return pa.table(
            {"number": row_ids, "sequence_id": row_ids.take(bin_ids), "offset": offsets}
        )

    shard_id = pmod(xxhash64("number"), lit(n_partial // shard_pieces + 1)).alias(
        "shard"
    )
    shards = repartition_by_keys(
        pieces.filter(is_partial).select(shard_id, "number", "length"), ["shard"]
    ).groupBy("shard")
    assignments = shards.applyInArrow(
        pack_shard, "number long, sequence_id long, offset long"
    )
    packed = skew_join(pieces, broadcast_if_small(assignments), ["number"], "left")
    return unwrap_rows(
        packed,
        sequence_id=coalesce("sequence_id", "number"),
        offset=coalesce("offset", lit(0)),
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with `doc_ids`, `lengths` and concatenated `ids` in offset order."""
    sorted_parts = expr(
        "array_sort(collect_list(struct(offset, doc_id, length, ids))) AS parts"
    )
    concat_ids_sql = (
        "aggregate(parts, X'', (joined, part) -> concat(joined, part.ids)) AS ids"
    )
    grouped = packed.groupBy("sequence_id").agg(sorted_parts)
    return grouped.selectExpr(
        "sequence_id",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
        concat_ids_sql,
    )
