"""Test that streaming jobs match batch results across micro-batches and after a mid-batch failure."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cytotally import cli
from cytotally.plans import load
from cytotally.queries import streams
from cytotally.queries.sql_parts import (
    CURRENT_RESULTS,
    SAMPLE_COLUMNS,
    TOTAL_COUNT_EXPR,
)
from cytotally.queries.tables import read_table, table_path
from cytotally.schemas import DELIVERY, FEED, SAMPLES, SUBJECTS
from cytotally.sources.store import Store
from cytotally.streaming import monitors, tables
from cytotally.streaming.runner import Pace
from tests import made_up
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.interruption import InterruptedStore
from tests.made_up import message, sample, subject
from tests.tasks import logged_tasks

ONE_FILE_PER_TRIGGER = Pace(max_files=1)

JOBS = {
    tables.stream_frequencies: (
        tables.LIVE_FAILED_TOTALS,
        streams.CURRENT_FREQUENCIES_SQL,
    ),
    tables.stream_baseline_changes: (tables.LIVE_CHANGES, streams.CURRENT_CHANGES_SQL),
    monitors.stream_daily_intake: (monitors.DAILY_INTAKE, streams.DAILY_INTAKE_SQL),
    monitors.stream_head_counts: (
        monitors.LIVE_COHORT_COUNTS,
        streams.CURRENT_COHORT_COUNTS_SQL,
    ),
    monitors.stream_responder_monitor: (
        monitors.LIVE_TESTS,
        streams.CURRENT_COMPARISON_SQL,
    ),
}
JOBS_REQUIRING_SUBJECTS = (
    monitors.stream_head_counts,
    monitors.stream_responder_monitor,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_feed_job_resumes_after_failure_and_matches_batch_result(
    spark, store, odd_dir, inbox, settings, job
):
    settings(
        {
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    feed = pq.read_table(table_path(odd_dir, FEED))
    for part, batch in enumerate(feed.to_batches(-(-feed.num_rows // 3))):
        pq.write_table(feed.from_batches([batch]), inbox / f"{part}.parquet")
    last_output, expected_sql = JOBS[job]
    job_args = [
        str(inbox),
        *(
            [read_table(spark, odd_dir, SUBJECTS)]
            if job in JOBS_REQUIRING_SUBJECTS
            else []
        ),
    ]

    with pytest.raises(StreamingQueryException, match="Interrupted"):
        job(
            InterruptedStore(store, last_output, after=1),
            *job_args,
            pace=ONE_FILE_PER_TRIGGER,
        )
    (metadata_path,) = Path(store.root).glob("_streams/*/metadata")
    stream_id = (
        f"{metadata_path.parent.name}-{json.loads(metadata_path.read_text())['id']}"
    )
    assert [
        store.has_written(last_output, f"{stream_id}-{batch_id}") for batch_id in (0, 1)
    ] == [True, False]
    assert not store.read(last_output).isEmpty()
    assert_matches_sql(
        job(store, *job_args, pace=ONE_FILE_PER_TRIGGER), odd_dir, expected_sql
    )
    if last_output == tables.LIVE_FAILED_TOTALS:
        totals_sql = f"SELECT {SAMPLE_COLUMNS}, {TOTAL_COUNT_EXPR} AS total_count, message_id FROM ({CURRENT_RESULTS})"
        assert_matches_sql(
            store.read(last_output), odd_dir, f"{totals_sql} WHERE total_count <= 0"
        )


def test_late_baseline_and_its_retraction_update_results(spark, store, inbox):
    subjects_df = made_up.make_df(spark, SUBJECTS, [subject()])

    def process_message(seq, *payload):
        pq.write_table(
            made_up.make_arrow_table(FEED, [message(seq, seq, *payload)]),
            inbox / f"{seq}.parquet",
        )
        changes = tables.stream_baseline_changes(store, str(inbox)).filter(
            "population = 'b_cell'"
        )
        counts = monitors.stream_head_counts(store, str(inbox), subjects_df)
        return collect_sorted_rows(
            changes.select("sample", "change")
        ), collect_sorted_rows(counts.select("label", "count"))

    assert process_message(1, sample("later", day=7, counts=(30, 0, 30, 15, 25))) == (
        [],
        [],
    )
    assert process_message(2, sample("first")) == (
        [("later", 20)],
        [("F", 1), ("prj1", 1), ("yes", 1)],
    )
    assert process_message(3, {"sample": "first"}, "retract") == ([], [])


def test_streamed_deliveries_match_batch_load(spark, store, inbox, tmp_path):
    rows = made_up.generate_dirty_trial()[DELIVERY]
    for part, start in enumerate((0, 150, 300)):
        made_up.write_csv(
            inbox / f"{part}.csv", rows[start : start + 300], DELIVERY.columns[::-1]
        )
    with pytest.raises(StreamingQueryException, match="Interrupted"):
        tables.stream_deliveries(
            InterruptedStore(store, SAMPLES, after=1), str(inbox), ONE_FILE_PER_TRIGGER
        )
    streamed_df = tables.stream_deliveries(store, str(inbox), ONE_FILE_PER_TRIGGER)

    batch_store = Store(spark, tmp_path / "at_once")
    load.load_delivery(batch_store, str(inbox))
    assert collect_sorted_rows(streamed_df) == collect_sorted_rows(
        load.read_stored_rows(batch_store)
    )


def test_cli_starts_stream_with_empty_source_dir(spark, store, inbox):
    args = cli.build_parser().parse_args(
        ["stream", "deliveries", "--source", str(inbox), "--store", store.root]
    )
    cli.execute(spark, args)
    assert not store.paths(SAMPLES)
    made_up.write_csv(inbox / "first.csv", [made_up.flat()])
    cli.execute(spark, args)
    assert collect_sorted_rows(store.read(SAMPLES)) == [tuple(sample().values())]


def test_delivery_stream_maps_columns_per_file_header_and_preserves_text(
    spark, store, inbox, tmp_path
):
    delivery_df = made_up.make_df(spark, DELIVERY, made_up.write_edge_case_files(inbox))
    streamed_df = tables.stream_deliveries(store, str(inbox), Pace(max_files=5))
    batch_store = Store(spark, tmp_path / "at_once")
    load.load_delivery(batch_store, str(inbox))
    assert collect_sorted_rows(streamed_df) == collect_sorted_rows(
        load.read_stored_rows(batch_store)
    )
    assert collect_sorted_rows(store.read(SUBJECTS)) == collect_sorted_rows(
        load.split(delivery_df, SUBJECTS)
    )


def test_delivery_micro_batches_append_new_rows_without_scanning_stored_rows(
    spark, store, inbox, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": "1"})
    rows = [made_up.flat(f"sample{i}") for i in range(5008)]
    load.load_delivery(store, made_up.write_csv(tmp_path / "first.csv", rows[:5000]))
    tables.stream_deliveries(store, str(inbox))
    for i in range(8):
        made_up.write_csv(inbox / f"{i}.csv", rows[4999 : 5001 + i])
    with logged_tasks(spark, tmp_path / "log") as tasks:
        tables.stream_deliveries(store, str(inbox), ONE_FILE_PER_TRIGGER)
    assert sum(task.scanned for task in tasks) < 2000
    assert collect_sorted_rows(store.read(SAMPLES)) == collect_sorted_rows(
        made_up.make_df(spark, SAMPLES, rows)
    )
    dir_counts = {
        table: len(list(Path(store.root, table.name).iterdir()))
        for table in load.STORED_TABLES
    }
    assert dir_counts.pop(SAMPLES) <= 1 + 8 and set(dir_counts.values()) == {1}


@pytest.mark.parametrize(
    "job",
    [
        tables.stream_frequencies,
        tables.stream_baseline_changes,
        monitors.stream_head_counts,
    ],
    ids=lambda job: job.__name__,
)
def test_feed_micro_batch_scans_and_shuffles_only_affected_buckets(
    spark, inbox, tmp_path, job
):
    store = Store(spark, tmp_path / "store", min_buckets=32)
    job_args = []
    if job in JOBS_REQUIRING_SUBJECTS:
        subjects = [subject(f"sbj{i}") for i in range(3000)]
        job_args.append(
            read_table(
                spark, made_up.write_tables(tmp_path, {SUBJECTS: subjects}), SUBJECTS
            )
        )
    history = [
        message(i, 0, sample(f"sample{i}", f"sbj{i // 2}", 7 * (i % 2)))
        for i in range(6000)
    ]
    pq.write_table(made_up.make_arrow_table(FEED, history), inbox / "history.parquet")
    job(store, str(inbox), *job_args)
    stored_row_count = sum(
        pq.read_metadata(path).num_rows
        for path in Path(store.root).glob("live_*/**/*.parquet")
    )

    pq.write_table(
        made_up.make_arrow_table(FEED, [message(9000, 1, sample("sample2", day=7))]),
        inbox / "news.parquet",
    )
    with logged_tasks(spark, tmp_path / "log") as tasks:
        job(store, str(inbox), *job_args)
    assert 0 < sum(task.scanned for task in tasks) < stored_row_count / 12
    assert sum(task.shuffled for task in tasks) < stored_row_count / 20


def test_delivery_stream_with_trigger_interval_runs_until_stopped(spark, store, inbox):
    made_up.write_csv(inbox / "first.csv", [made_up.flat()])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            tables.stream_deliveries, store, str(inbox), Pace(interval="1 second")
        )
        deadline = time.monotonic() + 120
        while not (
            list(Path(store.root).glob("_streams/unseen_rows/commits/0"))
            or future.done()
        ):
            if time.monotonic() > deadline:
                break
            time.sleep(0.2)
        for query in spark.streams.active[:1]:
            query.stop()
        assert future.result().count() == 5 and not spark.streams.active
