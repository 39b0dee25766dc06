"""Tests that partial table refreshes keep shuffle and write volume low without losing rows."""

from pathlib import Path

import pyarrow.parquet as pq

from cytotally.operators.joins import anti_join
from cytotally.plans import frequencies
from cytotally.queries.tables import create_scratch_store
from cytotally.runtime import checkpoint_with_stats, checkpoint_with_size
from cytotally.schemas import SAMPLES
from tests.compare import collect_sorted_rows
from tests.tasks import logged_tasks


def test_anti_join_does_not_shuffle_removed_rows(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = checkpoint_with_stats(
        spark.range(100_000).selectExpr("nullif(id DIV 20, 7) AS key", "id")
    )
    keys_df = checkpoint_with_size(spark.range(2500).selectExpr("nullif(id, 7) AS key"))
    with logged_tasks(spark, tmp_path / "log") as tasks:
        unmatched_rows = collect_sorted_rows(
            anti_join(df, keys_df, ["key"]).select("id")
        )
    assert unmatched_rows == [(i,) for i in [*range(140, 160), *range(50_000, 100_000)]]
    assert sum(task.shuffled for task in tasks) < 15_000


def test_saved_frequencies_are_smaller_than_with_default_encoding(
    spark, trial_dir, tmp_path
):
    store = create_scratch_store(spark, trial_dir, SAMPLES)
    saved_df = frequencies.save_frequencies(store)
    saved_df.write.parquet(str(tmp_path / "plain"))
    directories = (
        store.paths(frequencies.FREQUENCIES)[0].removeprefix("file:"),
        tmp_path / "plain",
    )
    store_files, default_files = (
        list(Path(directory).glob("*.parquet")) for directory in directories
    )
    assert sum(pq.read_table(file).num_rows for file in store_files) == saved_df.count()
    assert sum(file.stat().st_size for file in store_files) < 0.85 * sum(
        file.stat().st_size for file in default_files
    )
