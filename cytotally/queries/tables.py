"""Read tables from a data directory that holds either one ``<table>.parquet`` per table or a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytotally.runtime import get_session_scratch
from cytotally.schemas import LOOKUPS, SAMPLES, SUBJECTS, Dataset
from cytotally.sources import files
from cytotally.sources.store import Store, load


def table_path(data_dir: str, table: Dataset) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def _has_plain_parquet(spark: SparkSession, data_dir: str, table: Dataset) -> bool:
    return files.exists(spark, table_path(data_dir, table))


def read_table(spark: SparkSession, data_dir: str, table: Dataset) -> DataFrame:
    if _has_plain_parquet(spark, data_dir, table):
        return load(spark, table, table_path(data_dir, table))
    return Store(spark, data_dir).read(table)


def read_samples_and_subjects(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, SAMPLES), read_table(spark, data_dir, SUBJECTS)


def read_lookups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        column: read_table(spark, data_dir, lookup)
        for column, lookup in LOOKUPS.items()
    }


def create_scratch_store(
    spark: SparkSession, data_dir: str, *seed_tables: Dataset
) -> Store:
    """Create a scratch store seeded from `data_dir`. Plain Parquet tables are referenced, not copied."""
    external_paths = {
        t.name: table_path(data_dir, t)
        for t in seed_tables
        if _has_plain_parquet(spark, data_dir, t)
    }
    store = Store(spark, get_session_scratch(spark).new_path(), external_paths)
    for table in seed_tables:
        if table.name not in external_paths:
            store.replace(table, read_table(spark, data_dir, table))
    return store
