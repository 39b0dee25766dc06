import json
import random
import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr

from cytotally import runtime
from cytotally.schemas import Dataset
from cytotally.sources.store import Store
from tests.compare import list_local_files, collect_sorted_rows
from tests.made_up import EDGE_CASE_TEXTS
from tests.tasks import logged_tasks

ITEMS = Dataset("items", "name string, size bigint", key=("name",))


@pytest.fixture
def items(spark):
    return lambda *rows: spark.createDataFrame(list(rows), ITEMS.schema).coalesce(1)


def test_read_missing_dataset_raises_unless_missing_ok(store):
    with pytest.raises(FileNotFoundError, match="items"):
        store.read(ITEMS)
    assert store.read(ITEMS, missing_ok=True).collect() == []


def test_append_creates_and_extends_without_rewriting(store, items):
    store.append(ITEMS, items(("a", 1)))
    initial_paths = store.paths(ITEMS)
    store.append(ITEMS, items(("a", 1), ("b", 2)))
    assert store.paths(ITEMS)[:1] == initial_paths
    assert collect_sorted_rows(store.read_marked(ITEMS, "new")) == [
        ("a", 1, False),
        ("a", 1, True),
        ("b", 2, True),
    ]


def test_replace_is_atomic_and_can_read_from_target_table(store, items):
    original_df = store.replace(ITEMS, items(("a", 1), ("b", 2)))
    with pytest.raises(SparkRuntimeException):
        store.replace(
            ITEMS,
            original_df.withColumn(
                "size", expr("if(size = 2, raise_error('stop'), size)")
            ),
        )
    assert collect_sorted_rows(store.read(ITEMS)) == [("a", 1), ("b", 2)]
    store.replace(ITEMS, original_df.filter("size > 1"))
    assert collect_sorted_rows(
        store.sql("SELECT name FROM {items} WHERE size > :least", ITEMS, least=0)
    ) == [("b",)]
    assert len(store.superseded(ITEMS)) == 2


def test_merge_upserts_and_deletes_by_key_idempotently(store, items):
    store.replace(ITEMS, items(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    store.merge(
        ITEMS, items(("a", 6)), items(("a", 0), ("b", 0), (None, 0)), once="batch-1"
    )
    store.merge(ITEMS, items(("a", 99)), items(("a", 0)), once="batch-1")
    store.merge(ITEMS, items(("b", 7)), items(("b", 0)), once="batch-2")
    assert collect_sorted_rows(store.read(ITEMS)) == [
        (None, 5),
        ("a", 6),
        ("b", 7),
        ("c", 4),
    ]
    assert collect_sorted_rows(store.read(ITEMS, before="batch-2")) == [
        (None, 5),
        ("a", 6),
        ("c", 4),
    ]


def test_empty_append_adds_directory_only_when_creating_dataset(store, items):
    assert [store.append(ITEMS, df) for df in (items(), items(("a", 1)), items())] == [
        False,
        True,
        False,
    ]
    assert len(list(Path(store.root, ITEMS.name).iterdir())) == 2


def make_items_df(spark, num_rows: int):
    return spark.range(num_rows).selectExpr("string(id) AS name", "id AS size")


def test_read_after_mixed_writes_is_a_single_parquet_scan(store, items, capsys):
    rng, expected = random.Random(3), []
    for step, mode in enumerate("mamamramm"):
        rows = [(str(rng.randrange(9)), step) for _ in range(3)]
        deletes = [(str(rng.randrange(9)), 0) for _ in range(2)]
        if mode == "m":
            store.merge(ITEMS, items(*rows), items(*deletes))
            expected = [row for row in expected if (row[0], 0) not in deletes]
        elif mode == "a":
            store.append(ITEMS, items(*rows))
        else:
            store.replace(ITEMS, items(*rows))
            expected = []
        store.prune(ITEMS)
        expected_marked = sorted(
            [(*row, False) for row in expected] + [(*row, True) for row in rows]
        )
        assert collect_sorted_rows(store.read_marked(ITEMS, "new")) == expected_marked
        expected += rows
    parts = [
        pq.ParquetFile(path).read(ITEMS.columns)
        for path in list_local_files(store, ITEMS, "*.parquet")
    ]
    assert sorted(
        tuple(row.values()) for part in parts for row in part.to_pylist()
    ) == sorted(expected)
    store.read(ITEMS).explain("formatted")
    assert re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.MULTILINE) == [
        "Scan",
        "ColumnarToRow",
    ]


def test_merge_and_key_lookup_scan_only_matching_buckets(spark, tmp_path, items):
    store = Store(spark, tmp_path / "store", min_buckets=16)
    store.merge(ITEMS, make_items_df(spark, 16_000), items())
    paths_before = set(store.paths(ITEMS))
    with logged_tasks(spark, tmp_path / "log") as tasks:
        store.merge(ITEMS, items(("7", -1)), items(("7", 0)))
        assert collect_sorted_rows(
            store.read(ITEMS, among=items(("7", 0)).select("name"))
        ) == [("7", -1)]
    assert sum(task.scanned for task in tasks) < 2400
    assert (
        len(paths_before & set(store.paths(ITEMS))) == 15
        and store.read(ITEMS).count() == 16_000
    )


def test_bucket_count_doubles_as_table_grows(spark, tmp_path, items):
    store = Store(spark, tmp_path / "store", bucket_bytes=50_000)
    store.merge(ITEMS, make_items_df(spark, 20_000), items())
    assert len(store.paths(ITEMS)) == 1
    store.merge(ITEMS, items(), items(("7", 0)))
    assert len(store.paths(ITEMS)) in (4, 8) and store.read(ITEMS).count() == 19_999
    assert collect_sorted_rows(
        store.read(ITEMS, among=items(("7", 0), ("8", 0)).select("name"))
    ) == [("8", 8)]


def test_merge_is_atomic_and_can_delete_last_row_in_bucket(store, items):
    store.merge(ITEMS, items(("a", 1)), items())
    with pytest.raises(SparkRuntimeException):
        failing_df = items(("a", 2)).withColumn(
            "size", expr("if(size = 2, raise_error('stop'), size)")
        )
        store.merge(ITEMS, failing_df, items(("a", 0)))
    assert collect_sorted_rows(store.read(ITEMS)) == [("a", 1)]
    store.merge(ITEMS, items(), items(("a", 0)))
    assert collect_sorted_rows(store.read(ITEMS)) == []


def test_prune_retains_preexisting_directories_and_last_two_versions(
    spark, store, items
):
    store.replace(ITEMS, items(("old", 0)))
    preexisting_paths = store.paths(ITEMS)
    new_store = Store(spark, store.root)
    for size in range(4):
        new_store.merge(
            ITEMS, items(("a", size)), items(("a", 0)), once=f"batch-{size}"
        )
        new_store.prune(ITEMS)
    assert collect_sorted_rows(new_store.read(ITEMS)) == [("a", 3), ("old", 0)]
    assert collect_sorted_rows(new_store.read(ITEMS, before="batch-3")) == [
        ("a", 2),
        ("old", 0),
    ]
    assert (
        new_store.superseded(ITEMS)[:1] == preexisting_paths
        and len(new_store.superseded(ITEMS)) == 2
    )


def test_external_files_are_read_in_place_and_never_modified(spark, tmp_path, items):
    source_dir = tmp_path / "given [1]"
    items(("a", 1)).write.parquet(str(source_dir))
    files_before = sorted(source_dir.iterdir())
    store = Store(spark, tmp_path / "store {2}", {"items": str(source_dir)})
    store.append(ITEMS, items(("b", 2)))
    assert collect_sorted_rows(store.read(ITEMS)) == [("a", 1), ("b", 2)]
    for _ in range(3):
        store.replace(ITEMS, items())
        store.prune(ITEMS)
    assert sorted(source_dir.iterdir()) == files_before


def test_csv_report_preserves_text_and_writes_header_when_empty(store, items):
    report = ITEMS.renamed("report", format="csv")
    df = items(
        *[(text, i) for i, text in enumerate([*EDGE_CASE_TEXTS, "", None, '"', "\r"])],
        (None, None),
    )
    assert collect_sorted_rows(store.replace(report, df)) == collect_sorted_rows(df)
    store.replace(report, df.filter("size > 99").orderBy("name"))
    assert [path.read_text() for path in list_local_files(store, report, "*.csv")] == [
        "name,size\n"
    ]


def test_json_output_has_one_file_per_partition(store, items):
    dataset = ITEMS.renamed("grouped", format="json", partition_by=("name",))
    assert collect_sorted_rows(store.replace(dataset, items(("a", 1), ("b", 2)))) == [
        ("a", 1),
        ("b", 2),
    ]
    paths = list_local_files(store, dataset, "*/*.json")
    records_by_partition = {
        path.parent.name: json.loads(path.read_text()) for path in paths
    }
    assert records_by_partition == {"name=a": {"size": 1}, "name=b": {"size": 2}}


def test_scratch_dir_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    shared_dir = Path(runtime.get_shared_dir(spark).removeprefix("file:"))
    assert shared_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    open_scratch = runtime.ScratchDir(spark)
    closed_scratch = runtime.ScratchDir(spark)
    spilled_df = open_scratch.spill(spark.range(3))
    deleted_file, *_ = closed_scratch.spill(spark.range(3)).inputFiles()
    closed_scratch.close()
    assert (
        spilled_df.count() == 3
        and not Path(deleted_file.removeprefix("file://")).exists()
    )


def test_scratch_scope_deletes_only_checkpoints_from_its_threads(spark):
    unscoped_df = runtime.checkpoint_with_stats(spark.range(3))
    with runtime.scratch_scope(spark):
        (checkpoint,) = runtime.run_concurrently(
            spark, lambda: runtime.checkpoint_with_size(spark.range(5))
        )
        checkpoint_file = Path(checkpoint.rows.inputFiles()[0].removeprefix("file://"))
        assert (checkpoint.count, checkpoint.is_small, checkpoint_file.exists()) == (
            5,
            True,
            True,
        )
    assert unscoped_df.count() == 3 and not checkpoint_file.exists()


def test_cluster_requires_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(sparkContext=mock_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(mock_spark)
