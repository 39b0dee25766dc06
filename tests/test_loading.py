"""Tests for reading and loading deliveries and updating stored tables."""

import csv
import gzip
import io
import random
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from cytotally.plans import frequencies, load, maintenance, quality
from cytotally.queries import checks
from cytotally.queries.tables import read_table
from cytotally.runtime import checkpoint_with_stats
from cytotally.schemas import (
    AMENDMENTS,
    DELIVERY,
    FEED,
    LOOKUPS,
    SAMPLES,
    SUBJECTS,
    Dataset,
)
from cytotally.sources import csv_lines, csv_records
from cytotally.sources.csv_files import read_csv
from tests import brute
from tests.compare import list_local_files, collect_sorted_rows
from tests.interruption import Interrupted, InterruptedStore
from tests.made_up import (
    EDGE_CASE_TEXTS,
    START,
    format_csv_line,
    flat,
    make_df,
    message,
    sample,
    subject,
    write_csv,
    write_edge_case_files,
)
from tests.tasks import logged_tasks

NOTES = Dataset("notes", "number bigint, title string, body string")
BOTH_READ_MODES = pytest.mark.parametrize(
    "single_line", [False, True], ids=["whole files", "in splits"]
)


def test_read_csv_maps_columns_by_name_and_preserves_text(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "700"})
    texts = [*EDGE_CASE_TEXTS, 'over\n\n"many"\nsplits, ' * 99, "\n", '"\n"'] * 2
    rows = [
        flat(f"sample{i}", condition=text, project=text, response=None)
        for i, text in enumerate(texts)
    ]
    path = write_csv(
        tmp_path / "in.csv", rows, ["lab `no.`", *reversed(DELIVERY.columns)]
    )
    assert collect_sorted_rows(read_csv(spark, path, DELIVERY)) == collect_sorted_rows(
        make_df(spark, DELIVERY, rows)
    )


def test_read_csv_detects_header_and_line_ending_per_file(spark, tmp_path):
    rows = write_edge_case_files(tmp_path)
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress((tmp_path / "crlf.csv").read_bytes())
    )
    rows += [row for row in rows if row["sample"].startswith("crlf")]
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), DELIVERY)
    ) == collect_sorted_rows(make_df(spark, DELIVERY, rows))


@BOTH_READ_MODES
def test_read_csv_skips_empty_lines_before_header(
    spark, tmp_path, settings, single_line
):
    settings({"spark.sql.files.maxPartitionBytes": "50000"})
    (tmp_path / "late.csv").write_bytes(
        b"\n\r\n" * 70_000 + b"body,title,number\nlate,,1\n"
    )
    (tmp_path / "wide.csv").write_bytes(
        b"x" * 70_000 + b",number,title,body\n,+9223372036854775807,,wide"
    )
    rows = collect_sorted_rows(read_csv(spark, str(tmp_path), NOTES, single_line))
    assert rows == [(1, None, "late"), (2**63 - 1, None, "wide")]


@BOTH_READ_MODES
def test_read_csv_strips_line_ending_from_last_field(spark, tmp_path, single_line):
    (tmp_path / "in.csv").write_bytes(
        b'number,title,body\n1,,yes\r\n2,,"yes"\r\n3,,yes\r4,,yes\n5,,\r\n6,,yes\r'
    )
    bodies = [
        body
        for *_, body in collect_sorted_rows(
            read_csv(spark, str(tmp_path), NOTES, single_line)
        )
    ]
    assert bodies == ["yes", "yes", "yes", "yes", None, "yes"]


def test_read_csv_handles_quotes_and_mixed_line_endings_across_splits(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    rng, expected = random.Random(5), []

    def make_random_field() -> str:
        if rng.random() < 0.4:
            return rng.choice(["", "plain", '5" wide', 'a""'])
        parts = rng.choices(
            ["\n", "\r\n", "\r", ",", '""', "text"], k=rng.choice([0, 1, 2, 5, 5, 20])
        )
        return (
            '"'
            + "".join(parts)
            + "7,like,a record\n" * rng.choices([0, 70], [60, 1])[0]
            + '"'
        )

    for name in "ab":
        lines = [
            'number,title,body,"two\nlines"',
            *[
                f"{i},{make_random_field()},{make_random_field()},{make_random_field()}"
                for i in range(120)
            ],
        ]
        text = "".join(
            line + rng.choice(["\n", "\r\n", "\r", "\n\n"]) for line in lines
        )
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
        _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
        expected += [
            (int(number), title or None, body or None)
            for number, title, body, _ in records
        ]
    expected = collect_sorted_rows(spark.createDataFrame(expected, NOTES.schema))
    assert (
        len(expected) == 240
        and collect_sorted_rows(read_csv(spark, str(tmp_path), NOTES)) == expected
    )


def test_read_csv_splits_large_file_and_shuffles_only_multiline_records(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "60000"})
    rows = [
        {"number": i, "body": "two\nlines" if i % 100 == 0 else "one line"}
        for i in range(30_000)
    ]
    path = write_csv(tmp_path / "in.csv", rows, NOTES.columns)
    with logged_tasks(spark, tmp_path / "log") as tasks:
        counts = collect_sorted_rows(
            read_csv(spark, path, NOTES).groupBy("body").count()
        )
    assert counts == [("one line", 29_700), ("two\nlines", 300)]
    assert (
        max(task.scanned for task in tasks) < 5000
        and sum(task.shuffled for task in tasks) < 1000
    )


def test_errors_report_line_number_and_unclosed_quote_hits_record_line_limit(
    spark, tmp_path
):
    # Synthetic malformed input: an inequality in a numeric field and an unclosed quote.
    (tmp_path / "bound.csv").write_text('number,title,body\n1,"two\nlines",\n\n<10,,\n')
    with pytest.raises(
        SparkRuntimeException, match="Line 5 of .*bound.csv is unreadable .bad_number"
    ):
        read_csv(spark, str(tmp_path / "bound.csv"), NOTES).count()
    (tmp_path / "open.csv").write_text('number,title,body\n1,"open,\n' + "2,,\n" * 20)
    lines_df = checkpoint_with_stats(
        csv_records.scan_lines(spark.read, str(tmp_path / "open.csv"))
    )
    with pytest.raises(
        SparkRuntimeException, match="line 2 of .*open.csv is never closed"
    ):
        csv_records.assemble_records(lines_df, max_record_lines=10).collect()


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_single_line_mode_splits_file_into_partitions(
    spark, tmp_path, settings, ending
):
    settings({"spark.sql.files.maxPartitionBytes": "700"})
    columns = DELIVERY.columns[::-1]
    rows = [flat(f"sample{i}", project=' "a", b ') for i in range(40)]
    lines = [
        "",
        format_csv_line(columns),
        *[format_csv_line(map(row.get, columns)) for row in rows],
    ]
    (tmp_path / "in.csv").write_bytes(ending.join(lines).encode())
    df = read_csv(spark, str(tmp_path), DELIVERY, single_line=True)
    assert df.rdd.getNumPartitions() > 3 and collect_sorted_rows(
        df
    ) == collect_sorted_rows(make_df(spark, DELIVERY, rows))


@pytest.mark.parametrize("column", ["project", "condition", "notes"])
def test_single_line_mode_raises_on_multiline_record(spark, tmp_path, column):
    path = write_csv(
        tmp_path / "in.csv",
        [flat(**{column: "two\nlines"})],
        [*DELIVERY.columns, "notes"],
    )
    with pytest.raises(SparkRuntimeException, match="in.csv is unreadable .bad_shape"):
        read_csv(spark, path, DELIVERY, single_line=True).select("sample").collect()


@BOTH_READ_MODES
def test_read_csv_handles_spreadsheet_export(spark, tmp_path, single_line):
    row = flat(response=None)
    lines = [
        format_csv_line(DELIVERY.columns),
        format_csv_line(map(row.get, DELIVERY.columns), quoting=csv.QUOTE_ALL),
        "",
    ]
    (tmp_path / "in.csv").write_bytes(
        "".join(f"{line}\r\n" for line in lines).encode("utf-8-sig")
    )
    assert [
        r.asDict()
        for r in read_csv(spark, str(tmp_path), DELIVERY, single_line).collect()
    ] == [row]


@BOTH_READ_MODES
def test_read_csv_raises_on_missing_or_malformed_delivery(spark, tmp_path, single_line):
    def read_delivery(path):
        return read_csv(spark, str(path), DELIVERY, single_line).collect()

    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_delivery(tmp_path / "absent.csv")
    with pytest.raises(ValueError, match="project, age"):
        read_delivery(
            write_csv(tmp_path / "short.csv", [], [*DELIVERY.columns[1:], "age"])
        )
    with pytest.raises(SparkRuntimeException, match="<10"):
        read_delivery(write_csv(tmp_path / "text.csv", [flat(b_cell="<10")]))

    # A synthetic unclosed quote that would consume the rest of the file as one field.
    (tmp_path / "open.csv").write_text(
        format_csv_line(DELIVERY.columns) + '\n"prj1,sbj1\nprj1,sbj2\n'
    )
    with pytest.raises(SparkRuntimeException, match="open.csv"):
        read_delivery(tmp_path / "open.csv")

    (tmp_path / "nothing.csv").touch()
    with pytest.raises(ValueError, match="has a header"):
        read_delivery(tmp_path / "nothing.csv")


def test_raw_lines_are_numbered_across_splits_and_malformed_lines_rejected(
    spark, store, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "1500"})
    valid_lines = [
        format_csv_line(flat(f"sample{i}")[c] for c in DELIVERY.columns)
        for i in range(60)
    ]
    # Synthetic malformed input: an unclosed quote, an extra field and an inequality in a numeric field.
    malformed_lines = [
        '"' + valid_lines[0],
        valid_lines[0] + ",",
        valid_lines[0].replace(",10,", ",<10,"),
    ]
    header = format_csv_line(DELIVERY.columns)
    lines = ["\N{BYTE ORDER MARK}" + header, *valid_lines, "", header, *malformed_lines]
    (tmp_path / "a.csv").write_text("\n".join(lines), "utf-8")
    write_csv(tmp_path / "b.csv", [flat()], DELIVERY.columns[1:])

    accepted_df = load.parse_raw_lines(
        store, csv_lines.read_lines(spark, f"{tmp_path}/*.csv")
    )
    assert collect_sorted_rows(accepted_df.select("line_no", "sample")) == [
        (i + 2, f"sample{i}") for i in range(60)
    ]
    rejected_rows = collect_sorted_rows(
        store.read(load.REJECTED_LINES).select("line_no", "reason")
    )
    assert rejected_rows == [
        (2, "bad_header"),
        (64, "bad_shape"),
        (65, "bad_shape"),
        (66, "bad_number"),
    ]


def test_load_keeps_invalid_rows_reports_violations_and_preserves_lookup_values(
    store, tmp_path
):
    initial_rows = [flat("sample9", "sbj9", condition="glioma")]
    load.load_delivery(store, write_csv(tmp_path / "first.csv", initial_rows))
    rows = [
        flat(),
        flat(),
        flat("sample2", age=51),
        flat("sample3", "sbj2", condition="", nk_cell=-1),
    ]
    load.load_delivery(store, write_csv(tmp_path / "second.csv", rows))

    ages = collect_sorted_rows(store.read(SUBJECTS).select("subject", "age"))
    assert ages == [("sbj1", 50), ("sbj1", 51), ("sbj2", 50)]
    assert collect_sorted_rows(store.read(SAMPLES).select("sample")) == [
        ("sample1",),
        ("sample2",),
        ("sample3",),
    ]
    assert collect_sorted_rows(store.read(LOOKUPS["condition"])) == [
        ("glioma",),
        ("melanoma",),
    ]
    assert collect_sorted_rows(store.read(LOOKUPS["treatment"])) == [("miraclib",)]
    assert collect_sorted_rows(store.read(load.VIOLATIONS)) == [
        ("samples", "non_negative", "nk_cell", "sample3", "-1", 1),
        ("subjects", "not_null", "condition", "sbj2", None, 1),
        ("subjects", "primary_key", "duplicate", "sbj1", None, 2),
    ]


def test_export_after_load_returns_deduplicated_delivery(spark, store, tmp_path):
    rows = [
        flat(
            f"sample{i}-{replicate}",
            f"sbj{i}",
            condition=text,
            b_cell=replicate or None,
        )
        for i, text in enumerate(EDGE_CASE_TEXTS)
        for replicate in range(3)
    ]
    load.load_delivery(store, write_csv(tmp_path / "in.csv", rows * 2))
    assert collect_sorted_rows(maintenance.export_flat(store)) == collect_sorted_rows(
        make_df(spark, DELIVERY, rows)
    )


def test_percentages_sum_to_100_per_sample_row(spark, odd_dir):
    frequencies_df = frequencies.relative_frequencies(
        read_table(spark, odd_dir, SAMPLES)
    )
    by_sample = frequencies_df.toPandas().groupby("sample")
    assert by_sample.percentage.sum().tolist() == pytest.approx(
        (by_sample.size() / 5 * 100).tolist()
    )


def test_strict_load_writes_nothing_on_validation_failure(spark, store, tmp_path):
    rows = [flat(), flat("sample2", age=51)]
    with pytest.raises(quality.ValidationError, match="duplicate"):
        load.load_delivery(store, write_csv(tmp_path / "in.csv", rows), strict=True)
    with pytest.raises(quality.ValidationError, match="conflict"):
        load.validated_load(store, make_df(spark, DELIVERY, rows), strict=True)
    assert not (tmp_path / "store").exists()


def test_validated_load_quarantines_whole_rows(spark, store):
    rows = [flat(), flat("sample2", "sbj2", sex="m"), flat("sample3", b_cell=None)]
    load.validated_load(store, make_df(spark, DELIVERY, rows))
    assert collect_sorted_rows(store.read(SUBJECTS)) == [tuple(subject().values())]
    assert collect_sorted_rows(store.read(SAMPLES)) == [tuple(sample().values())]
    invalid_subject = subject("sbj2", sex="m")
    assert collect_sorted_rows(store.read(load.QUARANTINE_TABLES[SUBJECTS])) == [
        (*invalid_subject.values(), "invalid")
    ]
    assert collect_sorted_rows(store.read(load.QUARANTINE_TABLES[SAMPLES])) == [
        (*sample("sample2", "sbj2").values(), "orphan"),
        (*sample("sample3", b_cell=None).values(), "missing"),
    ]


def test_invalid_totals_raise_in_strict_mode_and_are_quarantined_otherwise(
    spark, store
):
    valid_samples = [
        sample(f"sample{i}", counts=(10, None, 30, 0, 10)) for i in range(30, 0, -1)
    ]
    store.replace(
        SAMPLES,
        make_df(spark, SAMPLES, [*valid_samples, sample("empty", counts=[0] * 5)]),
    )
    assert quality.check_totals(make_df(spark, SAMPLES, valid_samples)).passed()
    assert not quality.check_totals(store.read(SAMPLES)).passed()
    with pytest.raises(quality.ValidationError, match="empty"):
        frequencies.save_frequencies(store, strict=True)
    assert not store.paths(frequencies.FREQUENCIES) and not store.paths(
        frequencies.FAILED_TOTALS
    )

    frequencies.save_frequencies(store)
    assert collect_sorted_rows(
        store.read(frequencies.FAILED_TOTALS).select("sample")
    ) == [("empty",)]
    saved = pq.read_table(
        list_local_files(store, frequencies.FREQUENCIES, "*.parquet")
    ).to_pydict()
    assert saved["sample"] == sorted(row["sample"] for row in valid_samples * 5)
    assert saved["percentage"] == [20, None, 60, 0, 20] * 30


def test_sample_updates_are_idempotent(spark, store):
    delivery_df = make_df(
        spark,
        DELIVERY,
        [flat(), flat(), flat(None, None), flat("sample2", b_cell=None)],
    )
    assert [
        row.appended for row in maintenance.append_samples(store, delivery_df).collect()
    ] == [True] * 3
    assert [
        row.appended for row in maintenance.append_samples(store, delivery_df).collect()
    ] == [False] * 3
    assert maintenance.reload_samples(store, delivery_df).isEmpty()

    saved_rows = collect_sorted_rows(frequencies.save_frequencies(store))
    for _ in range(2):
        assert (
            collect_sorted_rows(
                frequencies.refresh_frequencies(store, delivery_df).drop("refreshed")
            )
            == saved_rows
        )

    corrected = sample(b_cell=11)
    retraction = message(3, 0, {"sample": "sample2"}, "retract")
    feed = [message(1, 5, corrected), message(2, 4, sample()), retraction]
    for _ in range(2):
        maintenance.merge_feed(store, make_df(spark, FEED, feed))
        assert collect_sorted_rows(store.read(SAMPLES)) == [
            tuple(sample(None, None).values()),
            tuple(corrected.values()),
        ]


def test_refresh_quarantines_invalid_rows_and_removes_their_frequencies(spark, store):
    store.replace(SAMPLES, make_df(spark, SAMPLES, [sample(), sample("sample2")]))
    frequencies.save_frequencies(store)
    delivery_rows = [flat(b_cell=-91), flat(b_cell=-91), flat("sample3")]
    refreshed_df = frequencies.refresh_frequencies(
        store, make_df(spark, DELIVERY, delivery_rows)
    )
    assert set(collect_sorted_rows(refreshed_df.select("sample", "refreshed"))) == {
        ("sample2", False),
        ("sample3", True),
    }
    assert collect_sorted_rows(store.read(frequencies.FAILED_IN_REFRESH)) == [
        (*sample(b_cell=-91).values(), -1)
    ]


def test_interrupted_amendment_merge_completes_on_retry_with_original_report(
    spark, store
):
    subjects_df = make_df(spark, SUBJECTS, [subject(), subject("sbj2")])
    store.replace(SUBJECTS, subjects_df)
    samples = [sample(), sample("sample2", "sbj2"), sample("sample3", None)]
    store.replace(SAMPLES, make_df(spark, SAMPLES, samples))
    withdrawal = {
        "amendment_id": 1,
        "amendment_kind": "withdraw",
        "amended_at": START,
        "subject": "sbj1",
    }
    insertion = (
        withdrawal | subject("sbj3") | {"amendment_id": 2, "amendment_kind": "record"}
    )
    amendments_df = make_df(spark, AMENDMENTS, [withdrawal, insertion])

    def run_merge(target_store):
        return collect_sorted_rows(
            maintenance.merge_amendments(target_store, amendments_df).select(
                "outcome", "sample_rows"
            )
        )

    with pytest.raises(Interrupted):
        run_merge(InterruptedStore(store, SAMPLES))
    assert run_merge(store) == [("inserted", 0), ("kept", 1), ("withdrawn", 1)]
    assert collect_sorted_rows(store.read(SUBJECTS).select("subject")) == [
        ("sbj2",),
        ("sbj3",),
    ]
    assert collect_sorted_rows(store.read(SAMPLES).select("sample")) == [
        ("sample2",),
        ("sample3",),
    ]

    # After a reload, the same amendments are applied as a new merge rather than a retry.
    store.replace(SUBJECTS, subjects_df)
    assert run_merge(store) == [("inserted", 0), ("kept", 1), ("withdrawn", 0)]
    assert collect_sorted_rows(store.read(SUBJECTS).select("subject")) == [
        ("sbj2",),
        ("sbj3",),
    ]


def find_nearest_name(value: str, names) -> tuple:
    def normalise(text):
        return text.strip(" ").encode().lower().decode()

    distance, name = min(
        (brute.edit_distance(normalise(value), normalise(name)), name) for name in names
    )
    return (name, distance) if distance <= 2 else (None, None)


def test_typo_candidates_match_brute_force(spark, odd_dir):
    delivery = brute.table(odd_dir, DELIVERY.name)
    expected = []
    for column, lookup in LOOKUPS.items():
        names = set(brute.table(odd_dir, lookup.name).name)
        counts = delivery[column].value_counts().items()
        expected += [
            (column, v, n, *find_nearest_name(v, names))
            for v, n in counts
            if v not in names
        ]
    assert collect_sorted_rows(checks.lookup_typo_candidates(spark, odd_dir)) == sorted(
        expected
    )


def test_edit_distance_counts_code_points_and_lowercases_only_ascii(spark):
    alphabet = [
        "a",
        "B",
        " ",
        "\t",
        "\N{LATIN CAPITAL LETTER E WITH ACUTE}",
        "\N{TEST TUBE}",
    ]
    values = sorted(
        {
            "".join(chars)
            for length in range(5)
            for chars in product(alphabet, repeat=length)
        }
    )
    names = [
        "abab",
        " Ba\N{LATIN SMALL LETTER E WITH ACUTE}",
        "\N{TEST TUBE}" * 5,
        "bbb",
        "BBB ",
    ]
    delivery_df = spark.createDataFrame(
        [(value,) for value in values], "condition string"
    )
    lookups = {
        "condition": spark.createDataFrame([(name,) for name in names], "name string")
    }
    expected = [
        ("condition", v, 1, *find_nearest_name(v, names))
        for v in values
        if v not in names
    ]
    assert (
        collect_sorted_rows(quality.find_typo_candidates(delivery_df, lookups))
        == expected
    )
