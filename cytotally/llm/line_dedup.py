"""Line-level deduplication: remove blocks of lines that a document shares with an earlier one.

Overlapping documents are found by their line hashes and aligned with patience diff. A document is
paired only with the first document containing each of its hashes, so the number of pairs is linear
rather than quadratic in the copies of a passage, and the first occurrence is always kept.

Only hashes are shuffled. Long documents are split into pages for alignment, which bounds the size of a pair.
`remove_shared_blocks` compares physical lines. `remove_shared_passages` treats the word shingle at each
position as a line, to catch text that was pasted into the middle of a line or rewrapped.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sequence,
    split,
    transform,
    when,
)

from cytotally.llm.batches import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    flat,
    map_texts,
    counts_to_row_indices,
    concat_ranges,
    to_utf8_bytes,
)
from cytotally.llm.frames import (
    broadcast_if_small,
    document_key,
    unwrap_rows,
    wrap_rows,
)
from cytotally.llm.words import GOLDEN_GAMMA, NON_BLANK_TABLE, WordBatch, window_hashes
from cytotally.operators.joins import skew_join, prefilter_for_join
from cytotally.runtime import checkpoint_with_stats, checkpoint_with_size

PAGE_LINES = 512
BLANK_LINE_HASH = 0
SLIDING_LINE_WORDS = 5
_SPANS_SCHEMA = "array<struct<start: int, stop: int>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
_RUNS_SCHEMA = "array<struct<start: int, line: long>>"
_IS_LATER_DOC_SQL = "earlier.origin.doc_id < page.origin.doc_id"
_HASH_BASE_AND_INVERSE = GOLDEN_GAMMA, np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(left: Sequence[int], right: Sequence[int]) -> list[tuple[int, int]]:
    """Return index pairs of lines that occur once on each side, falling back to first occurrences."""
    left_index, right_index = (
        {line: i for i, line in reversed(list(enumerate(side)))}
        for side in (left, right)
    )
    common = (left_index.keys() & right_index.keys()) - {BLANK_LINE_HASH}
    line_counts = Counter([*left, *right])
    unique = [line for line in common if line_counts[line] == 2]
    return _longest_increasing_subsequence(
        sorted((left_index[line], right_index[line]) for line in unique or common)
    )


def patience_diff(left: Sequence[int], right: Sequence[int]) -> list[tuple[int, int]]:
    """Return index pairs of aligned equal lines, increasing on both sides. Blank lines are never anchors."""
    aligned = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        start, end, right_start, right_end = gaps.pop()
        while (
            start < end
            and right_start < right_end
            and left[start] == right[right_start]
        ):
            aligned.append((start, right_start))
            start, right_start = start + 1, right_start + 1
        while (
            start < end
            and right_start < right_end
            and left[end - 1] == right[right_end - 1]
        ):
            end, right_end = end - 1, right_end - 1
            aligned.append((end, right_end))
        if start == end or right_start == right_end:
            continue
        relative_anchors = _find_anchors(left[start:end], right[right_start:right_end])
        if anchors := [(start + i, right_start + j) for i, j in relative_anchors]:
            aligned += anchors
            boundaries = [(start - 1, right_start - 1), *anchors, (end, right_end)]
            gaps += [
                (lo[0] + 1, hi[0], lo[1] + 1, hi[1]) for lo, hi in pairwise(boundaries)
            ]
    return sorted(aligned)


def find_common_blocks(left: Sequence[int], right: Sequence[int]) -> list[list[int]]:
    """Return the `left` indices of each run of aligned lines that is contiguous on both sides."""
    shifts = (
        (i - rank, j - rank, i)
        for rank, (i, j) in enumerate(patience_diff(left, right))
    )
    return [
        [i for *_, i in run] for _, run in groupby(shifts, key=lambda shift: shift[:2])
    ]


def find_shared_spans(
    left: Sequence[int], sizes: Sequence[int], right: Sequence[int], min_size: int
) -> list[tuple]:
    """Return the (start, stop) in `left` of each common block whose `sizes` sum to at least `min_size`.

    A single alignment preserves line order, so the remaining lines are realigned to find moved blocks.
    A run that only repeats lines from matched blocks is included too, which saves an alignment per repeat.
    """

    def filter_by_size(blocks: Iterable[list[int]]) -> list[list[int]]:
        return [block for block in blocks if sum(sizes[i] for i in block) >= min_size]

    remaining = list(left)
    right_lines = set(right)
    spans = []
    while (
        sum(size for line, size in zip(remaining, sizes) if line in right_lines)
        >= min_size
    ):
        aligned = {
            remaining[i]
            for block in filter_by_size(find_common_blocks(remaining, right))
            for i in block
        }
        # The alignment can favor short lines over a moved line that is large enough to be a block by itself.
        aligned = aligned or {
            line
            for line, size in zip(remaining, sizes)
            if size >= min_size and line in right_lines
        }
        if not aligned:
            break
        runs = groupby(range(len(remaining)), key=lambda i: remaining[i] in aligned)
        for block in filter_by_size(
            list(indices) for is_aligned, indices in runs if is_aligned
        ):
            spans.append((block[0], block[-1] + 1))
            remaining[block[0] : block[-1] + 1] = [None] * len(block)
    return sorted(spans)


def collapse_runs(
    left: np.ndarray, right: np.ndarray
) -> tuple[list[int], list[int], list[int]]:
    """Collapse each run that can only align as a whole into a single line.

    These are runs that are missing from the other side or occur exactly once on each side.
    Returns the collapsed left lines, their sizes in original lines, and the collapsed right lines.
    """
    distinct, codes = np.unique(np.append(left, right), return_inverse=True)
    left_ids = codes[: len(left)] + 1
    right_ids = codes[len(left) :] + 1
    left_counts, right_counts = (
        np.bincount(side, minlength=len(distinct) + 1) for side in (left_ids, right_ids)
    )
    n_matches = left_counts * right_counts
    successor = np.zeros_like(left_counts)
    successor[right_ids[:-1]] = right_ids[1:]
    mergeable = (
        (successor[left_ids[:-1]] == left_ids[1:])
        & (n_matches[left_ids[:-1]] == 1)
        & (n_matches[left_ids[1:]] == 1)
    )
    continues_run = np.zeros(len(n_matches), bool)
    unmatched = n_matches == 0
    continues_run[left_ids[1:][mergeable]] = True
    left_starts, right_starts = (
        np.flatnonzero(
            np.append(
                True,
                ~(continues_run[side[1:]] | unmatched[side[1:]] & unmatched[side[:-1]]),
            )
        )
        for side in (left_ids, right_ids)
    )
    sizes = [
        stop - start for start, stop in pairwise([*left_starts.tolist(), len(left)])
    ]
    return left_ids[left_starts].tolist(), sizes, right_ids[right_starts].tolist()


def _merge_spans(spans: Iterable[tuple]) -> list[tuple]:
    """Merge overlapping or adjacent `spans`, which must be sorted."""
    merged: list[tuple] = []
    for start, stop in spans:
        if merged and start <= merged[-1][1]:
            start, prev_stop = merged.pop()
            stop = max(stop, prev_stop)
        merged.append((start, stop))
    return merged


def _merge_shared_runs(
    spans: list[tuple], starts: np.ndarray, stops: np.ndarray
) -> list[tuple]:
    """Merge aligned `spans` with runs present on both sides, which the diff can miss by anchoring elsewhere."""
    for start, stop in spans:
        outside = (starts < start) | (stops > stop)
        starts, stops = starts[outside], stops[outside]
    return _merge_spans(sorted([*spans, *zip(starts.tolist(), stops.tolist())]))


def _split_lines(text: str) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _split_into_pages(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return each distinct `page` with the `hashes` and `sizes` of its trimmed lines. Page keys sort by document.

    A page starts every `PAGE_LINES` non-blank lines and overlaps the next by `block_bytes` non-blank lines,
    so every minimal block is fully contained in some page.
    """
    lines = transform(
        _split_lines("text"), lambda line: btrim(line, lit(" \t\r"))
    ).alias("lines")
    hashed_docs = (
        docs.filter("doc_id IS NOT NULL")
        .select(document_key(), lines)
        .selectExpr(
            "origin",
            f"transform(lines, line -> if(line = '', {BLANK_LINE_HASH}, xxhash64(line))) AS hashes",
            "transform(lines, line -> octet_length(line)) AS sizes",
        )
    )
    hashed_docs = hashed_docs.selectExpr(
        "*", "filter(sequence(0, size(sizes) - 1), at -> sizes[at] > 0) AS filled"
    )
    start_sql = "if(n = 0, 0, filled[n])"
    slice_args = f"{start_sql} + 1, coalesce(get(filled, n + {PAGE_LINES + block_bytes}), size(sizes)) - {start_sql}"
    page_sql = f"struct({start_sql} AS first, slice(hashes, {slice_args}) AS hashes, slice(sizes, {slice_args}) AS sizes)"
    pages_sql = f"transform(sequence(0, greatest(size(filled) - 1, 0), {PAGE_LINES}), n -> {page_sql})"
    pages = hashed_docs.selectExpr("origin", f"inline({pages_sql})")
    return pages.selectExpr(
        "struct(origin, first) AS page", "hashes", "sizes"
    ).distinct()


def _join_first_occurrences(lines: DataFrame) -> DataFrame:
    """Return the (`page`, `line`) rows whose line first occurs on another page, with that page as `earlier`."""
    duplicates = checkpoint_with_size(
        lines.groupBy("line").count().filter("count > 1").select("line")
    )
    shared = checkpoint_with_stats(
        skew_join(
            prefilter_for_join(lines, duplicates, ["line"]), duplicates.rows, ["line"]
        )
    )
    first_pages = shared.groupBy("line").agg(expr("min(page) AS earlier"))
    return skew_join(shared, first_pages, ["line"]).filter("earlier <> page")


def _hash_blocks(
    lines: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute each block's polynomial hash from prefix sums. Inverse powers make it position-independent."""
    powers, inverses = (
        np.full(len(lines), base).cumprod() for base in _HASH_BASE_AND_INVERSE
    )
    prefix_sums = np.append(np.uint64(0), (lines.astype(np.uint64) * powers).cumsum())
    return ((prefix_sums[stops] - prefix_sums[starts]) * inverses[starts]).view(
        np.int64
    )


def _find_minimal_blocks(
    hashes: np.ndarray, sizes: np.ndarray, counts: Sequence[int], min_bytes: int
) -> tuple:
    """Return the starts, stops and hashes of the shortest blocks of `min_bytes` starting or ending at each line.

    The input is concatenated pages, with `counts` lines per page. Any larger block is covered by the
    minimal blocks it contains.
    """
    non_blank = np.flatnonzero(sizes)
    byte_offsets = counts_to_offsets(sizes)
    min_bytes = max(min_bytes, 1)
    starts = np.column_stack(
        [
            non_blank,
            byte_offsets.searchsorted(byte_offsets[non_blank + 1] - min_bytes, "right")
            - 1,
        ]
    )
    stops = np.column_stack(
        [byte_offsets.searchsorted(byte_offsets[non_blank] + min_bytes), non_blank + 1]
    )
    page_offsets = counts_to_offsets(counts)
    page_idx = counts_to_row_indices(counts)[non_blank, None]
    keep_mask = (starts >= page_offsets[page_idx]) & (
        stops <= page_offsets[page_idx + 1]
    )
    keep_mask[:, 1] &= sizes[non_blank] < min_bytes
    starts = starts[keep_mask]
    stops = stops[keep_mask]
    return starts, stops, _hash_blocks(hashes, starts, stops)


def _find_candidate_pairs(pages: DataFrame, block_bytes: int) -> DataFrame:
    """Return the (`page`, `earlier`) pairs to align, where `earlier` is a page of an earlier document."""

    def hash_minimal_blocks(hashes: pa.Array, sizes: pa.Array) -> pa.Array:
        lines, counts = flat(hashes)
        starts, _, blocks = _find_minimal_blocks(
            lines, flat(sizes)[0], counts, block_bytes
        )
        return to_list_array(
            blocks,
            np.bincount(counts_to_row_indices(counts)[starts], minlength=len(counts)),
        )

    block_hashes = array_distinct(
        arrow_udf(hash_minimal_blocks, "array<long>")("hashes", "sizes")
    )
    pairs = _join_first_occurrences(
        pages.select("page", explode(block_hashes).alias("line"))
    )
    return pairs.filter(_IS_LATER_DOC_SQL).select("page", "earlier").distinct()


def _attach_page_lines(pages: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each pair to the lines of its `page` (as `lines`) and of its `earlier` page (as `theirs`)."""
    sized_pairs = checkpoint_with_size(pairs)
    earlier_pages = prefilter_for_join(
        pages.selectExpr("page AS earlier", "lines AS theirs"), sized_pairs, ["earlier"]
    )
    return skew_join(
        skew_join(sized_pairs.rows, earlier_pages, ["earlier"]),
        prefilter_for_join(pages, sized_pairs, ["page"]),
        ["page"],
    )


def _collect_spans_by_document(aligned: DataFrame) -> DataFrame:
    """Collect the sorted `spans` per `origin`, converting page offsets to document offsets."""
    # `inline_outer` stops the optimizer from running the alignment again just to filter out empty arrays.
    spans = aligned.selectExpr("page", "inline_outer(spans)").groupBy("page.origin")
    span_sql = "nvl2(start, struct(page.first + start AS start, page.first + stop AS stop), NULL)"
    return spans.agg(expr(f"sort_array(collect_set({span_sql})) AS spans")).filter(
        "size(spans) > 0"
    )


def remove_shared_blocks(docs: DataFrame, block_bytes: int = 40) -> DataFrame:
    """Return all rows with shared blocks removed from `text` and their 0-based line numbers in `removed_lines`.

    Lines are split on line feeds and compared after trimming. Documents are ordered by `doc_id`. Each is
    aligned with the first document containing each of its minimal blocks of `block_bytes`, regardless of
    how many others contain the block or where its individual lines first appeared.
    Shared blocks of at least `block_bytes` are removed even if they have been reordered.

    Null texts, rows with a null id and repeats within a document are left unchanged. Rows with the same id
    are not deduplicated against each other. Other columns pass through, but `removed_lines` is overwritten.
    """

    def align_pair(left: pa.StructScalar, right: pa.StructScalar) -> list[tuple]:
        hashes, sizes, right_hashes, right_sizes = (
            side[field].values.to_numpy()
            for side in (left, right)
            for field in ("hashes", "sizes")
        )
        left_lines = hashes.tolist()
        right_lines = right_hashes.tolist()
        spans = find_shared_spans(left_lines, sizes.tolist(), right_lines, block_bytes)
        if len(spans) == 1:
            ((start, stop),) = spans
            if {*left_lines[:start], *left_lines[stop:]}.intersection(right_lines) <= {
                BLANK_LINE_HASH
            }:
                return spans
        lines = np.append(hashes, right_hashes), np.append(sizes, right_sizes)
        starts, stops, blocks = _find_minimal_blocks(
            *lines, [len(sizes), len(right_sizes)], block_bytes
        )
        is_left = starts < len(sizes)
        shared_idx = np.flatnonzero(np.isin(blocks[is_left], blocks[~is_left]))
        return _merge_shared_runs(spans, starts[shared_idx], stops[shared_idx])

    def align_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(map(align_pair, left, right), _SPANS_ARROW_TYPE)

    pages = checkpoint_with_stats(_split_into_pages(docs, block_bytes))
    pairs = _find_candidate_pairs(pages, block_bytes)
    pairs_with_lines = _attach_page_lines(
        pages.selectExpr("page", "struct(hashes, sizes) AS lines"), pairs
    )
    aligned = pairs_with_lines.select(
        "page", arrow_udf(align_batch, _SPANS_SCHEMA)("lines", "theirs").alias("spans")
    )
    spans = _collect_spans_by_document(aligned)
    line_numbers_sql = (
        "flatten(transform(spans, span -> sequence(span.start, span.stop - 1)))"
    )
    lines_to_remove = spans.selectExpr(
        "origin", f"sort_array(array_distinct({line_numbers_sql})) AS doomed"
    )
    joined = skew_join(
        wrap_rows(docs, document_key()),
        broadcast_if_small(lines_to_remove),
        ["origin"],
        "left",
    )

    def drop_shared_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), F.size(lines) - 1), "doomed")
        return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

    # The single-element array binds the split text to a lambda variable, so it is split once, not once per line.
    cleaned_text = transform(array(_split_lines("row.text")), drop_shared_lines)[0]
    text = when(isnull("doomed"), col("row.text")).otherwise(cleaned_text)
    return unwrap_rows(joined, text=text, removed_lines=coalesce("doomed", array()))


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the indices of the sliding-window minima, comparing the upper 32 bits. Ties go to the first index."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    indices = (minima & 0xFFFFFFFF).view(np.int64)
    return indices[np.diff(indices, prepend=-1) > 0]


def _build_sliding_pages(texts: list[bytes], fingerprint_words: int) -> pa.Array:
    """Split each text into pages with a `first` word index, 32-bit shingle hashes (`lines`) and fingerprints (`marks`).

    Fingerprints are hashes of runs of `fingerprint_words` words, selected by winnowing (Schleimer, Wilkerson
    and Aiken, 2003) so that all copies of a passage twice that long share at least one. Pages overlap
    enough to fully contain such a passage around each of their fingerprints.
    """
    words = WordBatch.of(texts, NON_BLANK_TABLE)
    offsets = counts_to_offsets(words.counts)
    run_hashes = window_hashes(words.hashes, fingerprint_words)
    positions = winnow(run_hashes, fingerprint_words)
    text_idx = np.searchsorted(offsets, positions, "right") - 1
    within_text = positions + fingerprint_words <= offsets[text_idx + 1]
    positions = positions[within_text]
    text_idx = text_idx[within_text]

    n_pages = -(-words.counts // PAGE_LINES) * (words.counts >= fingerprint_words)
    page_text_idx = counts_to_row_indices(n_pages)
    core_start = concat_ranges(0, n_pages) * PAGE_LINES
    first_word = np.maximum(core_start - fingerprint_words - 1, 0)
    n_words = (
        np.minimum(
            core_start + PAGE_LINES + 2 * fingerprint_words, words.counts[page_text_idx]
        )
        - first_word
    )
    n_shingles = n_words - SLIDING_LINE_WORDS + 1
    shingles = window_hashes(words.hashes, SLIDING_LINE_WORDS)[
        concat_ranges(offsets[page_text_idx] + first_word, n_shingles)
    ]
    page_idx = (
        counts_to_offsets(n_pages)[text_idx]
        + (positions - offsets[text_idx]) // PAGE_LINES
    )
    buffers = [
        None,
        pa.py_buffer(4 * counts_to_offsets(n_shingles).astype(np.int32)),
        pa.py_buffer(shingles.astype("<u4")),
    ]
    fingerprints = to_struct_array(
        start=(positions - offsets[text_idx] - first_word[page_idx]).astype(np.int32),
        line=run_hashes[positions].view(np.int64),
    )
    pages = to_struct_array(
        first=first_word.astype(np.int32),
        lines=pa.Array.from_buffers(pa.binary(), len(page_text_idx), buffers),
        marks=to_list_array(
            fingerprints, np.bincount(page_idx, minlength=len(page_text_idx))
        ),
    )
    return to_list_array(pages, n_pages)


def _compare_pages(
    left: np.ndarray,
    right: np.ndarray,
    fingerprint_starts: list[int],
    passage_words: int,
) -> tuple:
    """Return the spans of `left` shared with `right`, plus the starts and hashes of runs missing from `right`.

    Runs are windows of `passage_words` words around each fingerprint. Only those not covered by the
    alignment are hashed.
    """
    fingerprint_words = passage_words // 2
    shingles_per_run = passage_words - SLIDING_LINE_WORDS + 1
    left_lines, sizes, right_lines = collapse_runs(left, right)
    offsets = [0, *accumulate(sizes)]
    blocks = find_shared_spans(
        left_lines, sizes, right_lines, fingerprint_words - SLIDING_LINE_WORDS + 1
    )
    spans = [(offsets[start], offsets[stop]) for start, stop in blocks]

    is_candidate = np.zeros(max(len(left) - shingles_per_run + 1, 0), bool)
    for start in fingerprint_starts:
        is_candidate[max(start + fingerprint_words - passage_words, 0) : start + 1] = (
            True
        )
    for start, stop in spans:
        is_candidate[start : max(stop - shingles_per_run + 1, 0)] = False
    starts = np.flatnonzero(is_candidate).astype(np.int32)
    if not len(starts):
        return spans, starts, np.empty(0, np.int64)
    all_starts = np.append(
        starts, len(left) + np.arange(len(right) - shingles_per_run + 1)
    )
    left_hashes, right_hashes = np.split(
        _hash_blocks(np.append(left, right), all_starts, all_starts + shingles_per_run),
        [len(starts)],
    )
    right_hashes.sort()
    is_shared = right_hashes.searchsorted(left_hashes) < right_hashes.searchsorted(
        left_hashes, "right"
    )
    return (
        _merge_shared_runs(
            spans, starts[is_shared], starts[is_shared] + shingles_per_run
        ),
        starts[~is_shared],
        left_hashes[~is_shared],
    )


def _find_passage_spans(pages: DataFrame, passage_words: int) -> DataFrame:
    """Return, per `origin`, the shingle `spans` covering every passage that occurs in an earlier document.

    All copies of a run of `passage_words` words share a fingerprint. Either the first page with that
    fingerprint also contains the run, or every copy reports it as missing (`lacking`) and the copies
    are then joined on the hash of the whole run.
    """

    def compare_batch(
        left: pa.Array, right: pa.Array, fingerprint_starts: pa.Array
    ) -> pa.Array:
        sides = (
            (np.frombuffer(lines.as_py(), "<u4") for lines in side)
            for side in (left, right)
        )
        rows = (
            _compare_pages(*pair, passage_words)
            for pair in zip(*sides, fingerprint_starts.to_pylist())
        )
        spans, starts, hashes = zip(*rows)
        runs = to_struct_array(
            start=np.concatenate(starts), line=np.concatenate(hashes)
        )
        return to_struct_array(
            spans=pa.array(spans, _SPANS_ARROW_TYPE),
            lacking=to_list_array(runs, list(map(len, starts))),
        )

    # Pairs with the same `doc_id` remove nothing, but are compared because a later document may repeat their runs.
    shared = _join_first_occurrences(pages.selectExpr("page", "inline(marks)"))
    pairs = shared.groupBy("page", "earlier").agg(collect_set("start").alias("marks"))
    comparison = arrow_udf(
        compare_batch, f"struct<spans: {_SPANS_SCHEMA}, lacking: {_RUNS_SCHEMA}>"
    )("lines", "theirs", "marks")
    pairs_with_lines = _attach_page_lines(pages.drop("marks"), pairs)
    compared = checkpoint_with_stats(
        pairs_with_lines.select(
            "page", expr(_IS_LATER_DOC_SQL).alias("is_later"), comparison.alias("found")
        )
    )

    runs = _join_first_occurrences(
        compared.selectExpr("page", "inline(found.lacking)")
    ).filter(_IS_LATER_DOC_SQL)
    duplicates = runs.groupBy("page").agg(
        expr("sort_array(collect_set(start)) AS starts")
    )
    heads_sql, tails_sql = (
        f"array_except(starts, transform(starts, start -> start {sign} 1))"
        for sign in "+-"
    )
    span_sql = f"struct(head AS start, tail + {passage_words - SLIDING_LINE_WORDS + 1} AS stop)"
    duplicates = duplicates.selectExpr(
        "page",
        f"zip_with({heads_sql}, {tails_sql}, (head, tail) -> {span_sql}) AS spans",
    )
    return _collect_spans_by_document(
        compared.filter("is_later")
        .select("page", "found.spans")
        .unionByName(duplicates)
    )


def remove_passages(
    text: bytes, spans: Iterable[tuple], min_words: int
) -> tuple[bytes, list[tuple]]:
    """Merge the sorted `spans` and remove those of at least `min_words` words. Return the text and removed spans.

    Of the whitespace before and after a removed span, the side with more line feeds is kept.
    """
    removed_spans = [
        (start, stop)
        for start, stop in _merge_spans(spans)
        if stop - start >= min_words
    ]
    words = WordBatch.of([text], NON_BLANK_TABLE)
    # Gap i is the whitespace before word i.
    gap_starts = np.append(0, words.starts + words.lengths - 1)
    gap_stops = np.append(words.starts - 1, len(text))
    parts, cursor = [], 0
    for start, stop in removed_spans:
        gaps = (text[gap_starts[i] : gap_stops[i]] for i in (start, stop))
        parts.append(text[cursor : gap_starts[start]])
        if start > 0 and stop < len(words.starts):
            parts.append(max(gaps, key=lambda gap: gap.count(b"\n")))
        cursor = gap_stops[stop]
    return b"".join([*parts, text[cursor:]]), removed_spans


def remove_shared_passages(docs: DataFrame, passage_words: int = 50) -> DataFrame:
    """Return all rows with shared passages removed from `text`, regardless of line boundaries.

    Words are split on ASCII whitespace, with A-Z lowercased, and each five-word shingle is treated as a line.
    A document is aligned with the first document containing each of its fingerprints. Aligned blocks of at
    least half of `passage_words` are removed where together they cover `passage_words` or more contiguous
    words, so a passage is also removed if its parts first appeared in different documents. Every run of
    `passage_words` words found in an earlier document is removed, wherever its parts first appeared.
    `removed_words` holds the `start` and exclusive `stop` of each removed span as 0-based word indices.

    Null texts, rows with a null id and repeats within a document are left unchanged. Rows with the same id
    are not deduplicated against each other. Other columns pass through, but `removed_words` is overwritten.
    """
    fingerprint_words = passage_words // 2
    if fingerprint_words < SLIDING_LINE_WORDS:
        raise ValueError(f"A passage needs at least {2 * SLIDING_LINE_WORDS} words.")
    schema = f"array<struct<first: int, lines: binary, marks: {_RUNS_SCHEMA}>>"
    pages_col = map_texts(
        "text", lambda texts: _build_sliding_pages(texts, fingerprint_words), schema
    )
    pages = docs.filter("doc_id IS NOT NULL").select(
        document_key(), pages_col.alias("pages")
    )
    pages = pages.selectExpr("origin", "inline_outer(pages)")
    pages = checkpoint_with_stats(
        pages.selectExpr("struct(origin, first) AS page", "lines", "marks")
    )
    spans = _find_passage_spans(pages, passage_words)
    word_stops_sql = (
        f"transform(spans, span -> span.stop + {SLIDING_LINE_WORDS - 1}) AS stops"
    )
    spans = broadcast_if_small(
        spans.selectExpr("origin", "spans.start AS starts", word_stops_sql)
    )

    def remove_spans(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        rows = zip(texts, starts.to_pylist(), stops.to_pylist())
        results = (
            row_starts
            and remove_passages(text.as_py(), zip(row_starts, row_stops), passage_words)
            for text, row_starts, row_stops in rows
        )
        return pa.array(
            results, pa.struct({"text": pa.binary(), "removed": _SPANS_ARROW_TYPE})
        )

    # Marked nondeterministic so that a downstream filter on the result does not evaluate the UDF twice.
    remove_spans_udf = arrow_udf(
        remove_spans, f"struct<text: binary, removed: {_SPANS_SCHEMA}>"
    ).asNondeterministic()
    joined = skew_join(wrap_rows(docs, document_key()), spans, ["origin"], "left")
    matched_text = when(isnotnull("starts"), to_utf8_bytes("row.text"))
    return unwrap_rows(
        joined.withColumn("cut", remove_spans_udf(matched_text, "starts", "stops")),
        text=expr("coalesce(string(cut.text), row.text)"),
        removed_words=coalesce("cut.removed", array()),
    )


def remove_shared_text(docs: DataFrame) -> DataFrame:
    """Apply `remove_shared_blocks`, then `remove_shared_passages`. `changed` is true if either removed text.

    An existing `changed` column is overwritten, and empty input returns no rows.
    """
    cleaned = remove_shared_passages(remove_shared_blocks(docs))
    return cleaned.withColumn(
        "changed", expr("size(removed_lines) + size(removed_words) > 0")
    )
