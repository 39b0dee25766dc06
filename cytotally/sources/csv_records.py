"""Parallel detection of CSV record boundaries, with support for multiline quoted fields.

Spark reads a large file in line-aligned splits, and a task cannot know whether its split starts
inside a quoted field. `scan_lines` therefore computes each line's position for both initial quote
states, and `assemble_records` resolves the actual state from one summary row per split. Only the
lines of multiline records are shuffled; single-line records stay in their partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    expr,
    last,
    lit,
    max_by,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from cytotally.operators.joins import skew_join
from cytotally.runtime import checkpoint_with_stats

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{QUOTED_TEXT}"|(?!"))[^,\r]*+'
_ENDS_IN_QUOTES = rf'\A(?:{_FIELD}[,\r])*+"{QUOTED_TEXT}\z'
_UP_TO_CARRIAGE_RETURN = rf"({_FIELD}(?:,{_FIELD})*+(?=\r)|(?s:.+))\r"

_SPLIT_KEYS = ["file_name", "split"]
_LINE_POSITION_SCHEMA = "struct<at: long, leading: boolean, first0: long, open0: boolean, first1: long, open1: boolean>"


def _track_quote_state(
    opens: np.ndarray, stays_open: np.ndarray, was_open: bool
) -> np.ndarray:
    """Return whether a quoted field is open after each line, given the initial state `was_open`.

    `opens` and `stays_open` hold each line's end state if it starts outside or inside quotes, respectively.
    """
    toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
    last_reset_index = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(opens)), -1)
    )
    return np.append(opens ^ toggle_parity, was_open)[last_reset_index] ^ toggle_parity


def _compute_line_positions(
    batches: Iterator[tuple[pa.Array, ...]],
) -> Iterator[pa.Array]:
    """Compute each line's index in its split (`at`) and its record boundaries for both initial quote states.

    Suffix 0 assumes the split starts outside quotes, and suffix 1 inside. `first` is the index of the
    record's first line, or -1 if that is in an earlier split. `open` is true if the record continues
    on the next line. `leading` flags the first non-empty line of a split.
    """
    split_id = None
    n_lines = 0
    n_nonempty = 0
    states = []
    for batch in batches:
        split_ids, nonempty, opens, stays_open = (
            column.to_numpy(zero_copy_only=False) for column in batch
        )
        positions = []
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(split_ids)) + 1, len(split_ids)]
        ):
            if split_ids[start] != split_id:
                split_id = split_ids[start]
                n_lines = 0
                n_nonempty = 0
                states = [(-1, False), (-1, True)]
            indices = np.arange(n_lines, n_lines + stop - start)
            nonempty_cumsum = n_nonempty + nonempty[start:stop].cumsum()
            fields = {
                "at": indices,
                "leading": nonempty[start:stop] & (nonempty_cumsum == 1),
            }
            for initial_state, (first_line, was_open) in enumerate(states):
                is_open = _track_quote_state(
                    opens[start:stop], stays_open[start:stop], was_open
                )
                first_lines = np.maximum.accumulate(
                    np.where(np.append(was_open, is_open[:-1]), first_line, indices)
                )
                fields |= {
                    f"first{initial_state}": first_lines,
                    f"open{initial_state}": is_open,
                }
                states[initial_state] = first_lines[-1], is_open[-1]
            n_lines = indices[-1] + 1
            n_nonempty = nonempty_cumsum[-1]
            positions.append(
                pa.StructArray.from_arrays(list(fields.values()), list(fields))
            )
        yield pa.concat_arrays(positions)


def scan_lines(
    reader: DataFrameReader | DataStreamReader, path: str, single_line: bool = False
) -> DataFrame:
    """Read file lines with their positions, as a batch or a stream.

    Write the result out once before passing it to `assemble_records`.
    With `single_line`, quoted fields cannot span lines.
    """
    raw_lines = reader.text(path, lineSep=None if single_line else "\n")
    opens = f"""contains(value, '"') AND value RLIKE r'{_ENDS_IN_QUOTES}'"""
    stays_open = (
        f"""NOT contains(value, '"') OR concat('"', value) RLIKE r'{_ENDS_IN_QUOTES}'"""
    )
    file_name = col("_metadata.file_path")
    split = col("_metadata.file_block_start")
    quote_flags = (
        expr(f"{not single_line} AND ({sql})") for sql in (opens, stays_open)
    )
    position_udf = arrow_udf(
        _compute_line_positions, _LINE_POSITION_SCHEMA
    ).asNondeterministic()
    position = position_udf(
        xxhash64(file_name, split), expr(r"btrim(value, '\r') <> ''"), *quote_flags
    )
    lines = raw_lines.select(
        file_name.alias("file_name"),
        split.alias("split"),
        "value",
        position.alias("place"),
    )
    return lines.select(*_SPLIT_KEYS, col("value").alias("text"), "place.*")


def _compute_split_starts(lines: DataFrame) -> DataFrame:
    """Compute each split's first line number and whether it `continues` a record started at line `begun`."""
    splits = lines.groupBy(_SPLIT_KEYS).agg(
        expr("count(*) AS n_lines"),
        *[
            max_by(name, "at").alias(name)
            for name in ("first0", "open0", "first1", "open1")
        ],
    )
    preceding = (
        Window.partitionBy("file_name")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = splits.select(
        "*",
        (coalesce(F.sum("n_lines").over(preceding), lit(0)) + 1).alias("start"),
        (count_if(expr("open0 AND NOT open1")).over(preceding) % 2 == 1).alias(
            "flipped"
        ),
    )
    # As in `_track_quote_state`, take the last split whose end state is independent of its initial state,
    # then apply every later toggle.
    last_reset = last(
        expr("if(open0 = open1, open0 <> flipped, NULL)"), ignorenulls=True
    ).over(preceding)
    resolved = with_offsets.withColumn(
        "continues", coalesce(last_reset, lit(False)) != col("flipped")
    )
    record_start = F.max(
        expr("start + nullif(if(continues, first1, first0), -1)")
    ).over(preceding)
    return checkpoint_with_stats(
        resolved.select(*_SPLIT_KEYS, "start", "continues", record_start.alias("begun"))
    )


def _with_split_starts(lines: DataFrame) -> DataFrame:
    """Add the columns from `_compute_split_starts`, skipping the join if every split starts at offset 0."""
    if lines.filter("split > 0").isEmpty():
        return lines.selectExpr(
            "*", "1L AS start", "false AS continues", "bigint(NULL) AS begun"
        )
    return skew_join(lines, _compute_split_starts(lines), _SPLIT_KEYS)


def assemble_records(lines: DataFrame, max_record_lines: int = 100_000) -> DataFrame:
    """Assemble lines into records with `file_name`, `line_text` (no terminator) and the sort key `line_no`.

    A record ends at an LF, CR or CRLF outside quotes. `line_no` holds the record's first `line` number,
    counted by LF, and its `part` index within that line. `leading` flags a few candidate records, which
    include each file's first. A record longer than `max_record_lines` is treated as an unterminated
    quote and raises an error.
    """
    positioned = _with_split_starts(lines).selectExpr(
        "file_name",
        "text",
        "leading",
        "start + at AS own_line",
        "coalesce(start + nullif(if(continues, first1, first0), -1), begun) AS line",
        "if(continues, open1, open0) AS open",
    )
    is_single_line = expr("line = own_line AND NOT open")
    quote_error = "raise_error(format_string('The quote in line %d of %s is never closed.', line, file_name))"
    checked_text = (
        f"if(own_line - line < {max_record_lines}, text, {quote_error}) AS text"
    )
    multiline_records = (
        positioned.filter(~is_single_line)
        .groupBy("file_name", "line")
        .agg(
            expr("bool_or(leading) AS leading"),
            expr(
                rf"array_join(sort_array(collect_list(struct(own_line, {checked_text}))).text, '\n') AS text"
            ),
        )
    )
    trimmed = r"btrim(text, '\r')"
    parts = rf"""if(contains({trimmed}, '\r'), regexp_extract_all(text || '\r', r'{_UP_TO_CARRIAGE_RETURN}'),
                    array({trimmed}))"""
    return (
        multiline_records.union(
            positioned.filter(is_single_line).select(multiline_records.columns)
        )
        .selectExpr(
            "file_name", "line", "leading", f"posexplode({parts}) AS (part, line_text)"
        )
        .filter("line_text <> ''")
        .selectExpr(
            "file_name", "struct(line, part) AS line_no", "line_text", "leading"
        )
    )
