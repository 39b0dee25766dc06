"""Permissive parsing of raw CSV lines, where each file has its own header.

Spark's CSV reader assumes one column order for all files and silently repairs malformed quoting.
Here each line is parsed against its own file's header and either typed or given a rejection reason.
The input has the columns ``file_name``, ``line_no`` and ``line_text``, one record per line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, min_by, regexp_replace, size

from cytotally.operators.joins import skew_join
from cytotally.operators.ordered import SLICE_COLUMN, with_running_aggregates
from cytotally.runtime import checkpoint_with_stats
from cytotally.schemas import Dataset
from cytotally.sources import files
from cytotally.sources.csv_records import QUOTED_TEXT

REJECTION_REASONS = ("bad_header", "bad_shape", "bad_number")

_BYTE_ORDER_MARK = r"\A\x{FEFF}"


@dataclass(frozen=True)
class Grammar:
    """Regex patterns for unquoted fields and integers."""

    unquoted: str = '[^",]*+'
    integer: str = "-?[0-9]{1,18}"

    def raw_fields(self, line_column: str) -> Column:
        """Split a line into fields, keeping their quotes. Return null if the quoting is malformed."""
        field_pattern = f'(?:"{QUOTED_TEXT}"|{self.unquoted})'
        return expr(
            rf"""CASE WHEN NOT contains({line_column}, '"') THEN split({line_column}, ',')
                      WHEN {line_column} RLIKE r'\A{field_pattern}(?:,{field_pattern})*+\z'
                      THEN regexp_extract_all({line_column} || ',', r'({field_pattern}),') END"""
        )

    def is_no_integer(self, column: str) -> str:
        """Build a SQL predicate that matches non-null values that are not valid bigints."""
        is_bigint = rf"{column} RLIKE r'\A{self.integer}\z' AND try_cast({column} AS bigint) IS NOT NULL"
        return f"({column} IS NOT NULL AND NOT ({is_bigint}))"


def _unquote_sql(field: str) -> str:
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with line numbers. Large files are read and numbered per input split."""
    files.require_exists(spark, path)
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        f"_metadata.file_block_start AS {SLICE_COLUMN}",
        "monotonically_increasing_id() AS _order",
        "value AS text",
    )
    numbered = with_running_aggregates(
        lines, ["file_name"], ["_order"], "sum", {"line_no": lit(1)}
    )
    return numbered.selectExpr("file_name", "line_no", "text AS line_text")


def infer_file_layouts(
    lines: DataFrame, dataset: Dataset, grammar: Grammar = Grammar()
) -> DataFrame:
    """Return one row per file with its header, declared column positions and schema mismatches."""
    headers = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_line_no"),
        regexp_replace(min_by("line_text", "line_no"), _BYTE_ORDER_MARK, "").alias(
            "header"
        ),
    )
    parsed_headers = headers.select(
        "*",
        grammar.raw_fields("header").alias("_raw"),
        lit(dataset.columns).alias("_declared"),
    ).withColumn(
        "_names", expr(f"coalesce(transform(_raw, f -> {_unquote_sql('f')}), array())")
    )
    layouts = parsed_headers.selectExpr(
        "file_name",
        "header_line_no",
        "header",
        "size(_names) AS width",
        "transform(_declared, name -> int(array_position(_names, name)) - 1) AS positions",
        "bigint(size(array_except(_declared, _names))) AS missing_columns",
        "bigint(size(filter(_names, name -> NOT array_contains(_declared, name)))) AS extra_columns",
        "filter(_declared, name -> size(array_remove(_names, name)) <> size(_names) - 1) AS faulty_columns",
    )
    return checkpoint_with_stats(
        layouts.withColumn("usable", size("faulty_columns") == 0)
    )


def parse_lines(
    lines: DataFrame, layouts: DataFrame, dataset: Dataset, grammar: Grammar = Grammar()
) -> DataFrame:
    """Parse each data line into typed columns and a rejection `reason`, which is null for valid lines.

    Headers, repeated headers and empty lines are skipped. Empty fields become null.
    """
    records = (
        skew_join(lines, layouts, ["file_name"])
        .filter("line_no > header_line_no AND line_text NOT IN ('', header)")
        .withColumn("_raw", grammar.raw_fields("line_text"))
    )
    passthrough_columns = ["file_name", "line_no", "line_text"]
    projected = records.selectExpr(
        *passthrough_columns,
        """CASE WHEN NOT usable THEN 'bad_header'
                WHEN _raw IS NULL OR size(_raw) <> width THEN 'bad_shape' END AS reason""",
        *[
            f"get(_raw, positions[{index}]) AS {column}"
            for index, column in enumerate(dataset.columns)
        ],
    )
    # The generator blocks predicate pushdown, which would otherwise inline the line-splitting
    # expression into a filter on `reason` once per field.
    unquoted_sql = ", ".join(
        f"nullif({_unquote_sql(column)}, '') AS {column}" for column in dataset.columns
    )
    fields = projected.selectExpr(
        *passthrough_columns, f"inline(array(struct(reason, {unquoted_sql})))"
    )

    bigint_columns = [
        column for column, dtype in dataset.types.items() if dtype == "bigint"
    ]
    bad_number = " OR ".join(map(grammar.is_no_integer, bigint_columns)) or "false"
    return fields.selectExpr(
        *passthrough_columns,
        f"coalesce(reason, CASE WHEN {bad_number} THEN 'bad_number' END) AS reason",
        *[
            f"try_cast({column} AS {dtype}) AS {column}"
            for column, dtype in dataset.types.items()
        ],
    )


def audit_files(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Count missing and extra header columns, and accepted and rejected data lines, per file."""
    layouts = infer_file_layouts(lines, dataset)
    line_counts = (
        parse_lines(lines, layouts, dataset)
        .groupBy("file_name")
        .agg(
            expr("count(*) AS data_lines"),
            *[
                expr(f"count_if(reason = '{reason}') AS {reason}")
                for reason in REJECTION_REASONS
            ],
            expr("count_if(reason IS NULL) AS accepted"),
        )
    )
    headers = layouts.select("file_name", "missing_columns", "extra_columns")
    return headers.join(line_counts, "file_name", "left").fillna(0)
