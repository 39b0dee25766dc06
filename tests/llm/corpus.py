"""Synthetic texts and edge-case rows that every corpus operator must handle."""

from __future__ import annotations

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "origin",
    "number",
    "_route",
    "label",
    "count",
    "lines",
    "doomed",
    "member",
    "shard",
    "a.b",
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ré si tö vu".split()


def generate_text(seed, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return rows with nulls, empty, blank and long texts, and duplicate rows and IDs. IDs start at 9000."""
    duplicate_row = (9005, generate_text("repeated", 30))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\r\x0b\x0c "),
        (9003, "One"),
        (
            9004,
            "İstanbul ÄB c 字字 😀\x00 ▁ x　 y z  <s> <|endoftext|> it's\r\n\n  end ",
        ),
        duplicate_row,
        duplicate_row,
        (9005, generate_text("namesake", 30)),
        (None, generate_text("nameless", 30)),
        (9006, generate_text("long", long_text_words)),
        (9007, "x" * 5000),
    ]


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from `rows`, with an extra column for each name in `CONFLICTING_COLUMNS`."""
    return spark.createDataFrame(rows, schema).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def non_blank_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def run_sql(data_dir, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()
