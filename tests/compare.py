"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from cytotally.schemas import (
    AMENDMENTS,
    DELIVERY,
    DELIVERY_LINES,
    FEED,
    LOOKUPS,
    SAMPLES,
    SUBJECTS,
    Dataset,
)
from cytotally.sources.store import Store

TABLES = (
    DELIVERY,
    DELIVERY_LINES,
    SUBJECTS,
    SAMPLES,
    *LOOKUPS.values(),
    FEED,
    AMENDMENTS,
)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect(config={"memory_limit": "4GB"}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table.name} AS FROM read_parquet('{source}')"
                )
        return connection.sql(statement).to_arrow_table()


def run_sql_to_pandas(data_dir: str, statement: str) -> pd.DataFrame:
    return run_sql(data_dir, statement).to_pandas()


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_tables_equal(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match. Even tiny p-values must meet the relative tolerance."""
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if not pa.types.is_floating(actual_col.type):
            assert (
                actual_col.equals(expected_col)
                or actual_col.to_pylist() == expected_col.to_pylist()
            ), name
            continue
        assert actual_col.is_null().equals(expected_col.is_null()), name
        atol = 1e-300 if name.startswith("p_") else 1e-9
        np.testing.assert_allclose(
            actual_col.drop_null(), expected_col.drop_null(), 1e-8, atol, False, name
        )


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, statement: str, empty: bool = False
) -> None:
    """Assert that the result matches DuckDB's. Empty results prove little, so they require `empty=True`."""
    expected = run_sql(data_dir, statement)
    assert (expected.num_rows == 0) == empty
    assert_tables_equal(result_df, expected)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def list_local_files(store: Store, dataset: Dataset, pattern: str) -> list[Path]:
    """List the dataset's current files that match `pattern`, in write order."""
    folders = [Path(folder.removeprefix("file:")) for folder in store.paths(dataset)]
    return sorted(path for folder in folders for path in folder.glob(pattern))
