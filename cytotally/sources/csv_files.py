"""Read and write RFC 4180 CSV with a header. Text is never trimmed or altered.

Spark's reader assumes one column order and one line ending for all files, and cannot split a file with
multiline fields. That works for the reports that cytotally writes. Deliveries come from many different
programs, so their records are assembled by `csv_records` and joined to their own file's header.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cytotally.runtime import checkpoint_with_stats
from cytotally.schemas import Dataset
from cytotally.sources import csv_lines, csv_records, files

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Set lineSep explicitly: with auto-detection, Spark also rewrites line endings inside quoted fields.
WRITE_OPTIONS = {**_DIALECT, "header": True, "encoding": "UTF-8", "lineSep": "\n"}

# Empty fields are null, quoted or not. Column pruning would hide records with the wrong field count.
READ_OPTIONS = {
    **WRITE_OPTIONS,
    "multiLine": True,
    "mode": "FAILFAST",
    "columnPruning": False,
}

# Reports must distinguish the empty string ("") from null (an unquoted empty field). Spark does so
# if nullValue is a sentinel that never occurs in the data.
LOSSLESS_READ_OPTIONS = {
    **READ_OPTIONS,
    "enforceSchema": False,
    "nullValue": uuid.uuid4().hex,
}

# A quote inside an unquoted field is literal, as in 5" lesion, and integers may use the full bigint range.
_DELIVERY_GRAMMAR = csv_lines.Grammar(unquoted='(?!")[^,]*+', integer="[-+]?[0-9]+")


def parse_typed_rows(lines_df: DataFrame, dataset: Dataset) -> DataFrame | None:
    """Parse the output of `csv_records.scan_lines` as `read_csv` does. Return None if all lines are empty."""
    records_df = csv_records.assemble_records(lines_df)
    layouts_df = csv_lines.infer_file_layouts(
        records_df.filter("leading"), dataset, _DELIVERY_GRAMMAR
    )
    worst_layout = (
        layouts_df.select("faulty_columns", "file_name")
        .orderBy("usable", "file_name")
        .first()
    )
    if worst_layout is None:
        return None
    if invalid_columns := ", ".join(worst_layout.faulty_columns):
        raise ValueError(
            f"The header of {worst_layout.file_name} lacks or repeats: {invalid_columns}"
        )
    error_format_args = "'Line %d of %s is unreadable (%s): %.300s', line_no.line, file_name, reason, line_text"
    parsed_df = csv_lines.parse_lines(
        records_df, layouts_df, dataset, _DELIVERY_GRAMMAR
    )
    validated_df = parsed_df.filter(
        f"if(reason IS NULL, true, raise_error(format_string({error_format_args})) IS NULL)"
    )
    return validated_df.select(dataset.columns)


def read_csv(
    spark: SparkSession, path: str, dataset: Dataset, single_line: bool = False
) -> DataFrame:
    """Read a CSV file or directory, resolving each file's columns by name from its own header.

    The header is the first record, after any number of empty lines. Line endings may vary between
    records, and line breaks inside quotes are preserved. Empty lines and repeated headers are skipped.
    A missing input, missing column or malformed record raises an error that names the file; use
    `csv_lines` to read such deliveries permissively.

    Only executors open the files, and large files are split across tasks at line feeds. Set `single_line`
    if no field contains a line break. Files are then also split at carriage returns, and the fragments
    of a multiline record are treated as errors.
    """
    files.require_exists(spark, path)
    df = parse_typed_rows(
        checkpoint_with_stats(csv_records.scan_lines(spark.read, path, single_line)),
        dataset,
    )
    if df is None:
        raise ValueError(f"No file at {path} has a header.")
    return df
