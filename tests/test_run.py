"""End-to-end tests for the four-stage pipeline, covering restarts, the dashboard and the CLI."""

import csv
import json
from dataclasses import replace

import pytest

from cytotally import cli
from cytotally.plans import comparison, dashboard, publishing, run, subset, update
from cytotally.plans.cohort import Cohort
from cytotally.plans.frequencies import FREQUENCIES
from cytotally.plans.quality import ValidationError
from cytotally.queries.tables import create_scratch_store
from cytotally.schemas import (
    AMENDMENTS,
    DAY,
    DELIVERY,
    FEED,
    POPULATIONS,
    SAMPLES,
    SUBJECTS,
)
from cytotally.sources.csv_files import read_csv
from cytotally.sources.store import Store
from tests.compare import list_local_files, collect_sorted_rows
from tests.interruption import Interrupted, InterruptedStore
from tests.made_up import START, flat, make_df, message, sample, write_csv, write_tables


def make_two_day_trial() -> list[dict]:
    """Build delivery rows for 12 subjects. On day 7 the six responders have more B cells and fewer monocytes."""
    rows = []
    for i in range(12):
        for day in (0, 7):
            b_cell_count = i + (50 if day and i % 2 else 0)
            attributes = {
                "response": ["no", "yes"][i % 2],
                "sex": "FFM"[i % 3],
                DAY: day,
            }
            counts = {"b_cell": b_cell_count, "monocyte": 135 - b_cell_count}
            rows.append(flat(f"sample{i}-{day}", f"sbj{i}", **counts, **attributes))
    return rows


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Return the store and settings of a run interrupted in the statistics stage and completed on retry."""
    base_dir = tmp_path_factory.mktemp("run")
    store = Store(spark, base_dir / "store")
    settings = run.Settings(
        write_csv(base_dir / "delivery.csv", make_two_day_trial() * 2)
    )
    with pytest.raises(Interrupted):
        run.run_trial(InterruptedStore(store, comparison.SIGNIFICANT_RESULTS), settings)
    assert store.paths(comparison.TEST_RESULTS) and not store.paths(
        subset.BASELINE_SUBSET
    )
    assert run.run_trial(store, settings) == ["statistics", "subset"]
    return store, settings


def test_restart_skips_completed_stages_without_duplicating_rows(finished):
    assert collect_sorted_rows(run.get_run_status(finished[0])) == [
        ("baseline_subset", "subset", 2, 12),
        ("relative_frequencies", "frequencies", 1, 120),
        ("responder_comparison", "statistics", 2, 10),
        ("samples", "load", 1, 24),
        ("samples_per_project", "subset", 2, 1),
        ("subjects", "load", 1, 12),
        ("subjects_by_response", "subset", 2, 2),
        ("subjects_by_sex", "subset", 2, 2),
    ]


def test_saved_reports_have_expected_values_and_order(finished):
    store, _ = finished
    exact_p_value = 2 / 924
    expected_p_values = pytest.approx(exact_p_value), pytest.approx(exact_p_value * 5)
    assert collect_sorted_rows(
        run.read_saved_reports(store).filter("count IS NOT NULL OR p_adj < 0.5")
    ) == [
        ("responder_comparison", "b_cell", 7, None, *expected_p_values),
        ("responder_comparison", "monocyte", 7, None, *expected_p_values),
        ("samples_per_project", "prj1", None, 12, None, None),
        ("subjects_by_response", "no", None, 6, None, None),
        ("subjects_by_response", "yes", None, 6, None, None),
        ("subjects_by_sex", "F", None, 8, None, None),
        ("subjects_by_sex", "M", None, 4, None, None),
    ]
    for dataset, expected_strata in {
        comparison.TEST_RESULTS: [
            [population, day] for population in POPULATIONS for day in "07"
        ],
        comparison.SIGNIFICANT_RESULTS: [["b_cell", "7"], ["monocyte", "7"]],
    }.items():
        (report_path,) = list_local_files(store, dataset, "*.csv")
        header, *strata = [
            line.split(",")[:2] for line in report_path.read_text().splitlines()
        ]
        assert header == ["population", DAY] and strata == expected_strata


def test_dashboard_filters_results_and_warns_on_missing_data(finished, store):
    view = dashboard.population_view(finished[0], "B Cell", significant_only=True)
    assert collect_sorted_rows(view.select(DAY, "response", "n", "median")) == [
        (7, "no", 6, 2.5),
        (7, "yes", 6, 28),
    ]
    for source_store, label in ((finished[0], "b cell"), (store, "B Cell")):
        with pytest.warns(UserWarning, match=label):
            assert dashboard.population_view(source_store, label).isEmpty()


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args) -> str:
        cli.execute(spark, cli.build_parser().parse_args(args))
        return capsys.readouterr().out

    return run_cli


def test_cli_appends_and_exports_files_with_different_column_order(
    store, tmp_path, command
):
    initial_path = write_csv(tmp_path / "in" / "a.csv", [flat()])
    new_rows = [flat("sample2"), flat("sample3", age="old")]
    write_csv(tmp_path / "in" / "b.csv", new_rows, DELIVERY.columns[::-1])
    command("update", "validated-load", "--source", initial_path, "--store", store.root)
    command(
        "update",
        "append",
        "--lenient",
        "--source",
        str(tmp_path / "in"),
        "--store",
        store.root,
    )
    exported = read_csv(
        store.spark, command("export", "--store", store.root).strip(), DELIVERY
    )
    assert collect_sorted_rows(exported) == collect_sorted_rows(
        make_df(store.spark, DELIVERY, [flat(), flat("sample2")])
    )


def test_cli_shows_results_and_queries_store(spark, finished, tmp_path, command):
    assert "failed_totals" in command(
        "run", "--delivery", finished[1].delivery, "--store", finished[0].root
    )
    output = command("show", "tests", "--significant-only", "--store", finished[0].root)
    assert "monocyte" in output and "nk_cell" not in output
    assert "prj1" in command("show", "subset", "--store", finished[0].root)
    command(
        "query",
        "subjects_by_sex",
        "--tables",
        finished[0].root,
        "--output",
        str(tmp_path / "out"),
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("F", 8),
        ("M", 4),
    ]


def test_selected_stages_rerun_only_when_stale(store, tmp_path):
    rows = make_two_day_trial()
    settings = run.Settings(write_csv(tmp_path / "delivery.csv", rows))
    stages = ["load", "subset"]
    with pytest.raises(FileNotFoundError, match="samples"):
        run.run_trial(store, settings, ["subset"])
    assert run.run_trial(store, settings, stages) == stages
    assert run.run_trial(store, replace(settings, alpha=0.01), stages) == []

    # An output without a _SUCCESS marker is incomplete, even if its stage is recorded as complete.
    list_local_files(store, subset.BASELINE_SUBSET, "_SUCCESS")[0].unlink()
    assert run.run_trial(store, settings, stages) == ["subset"]
    assert run.run_trial(
        store, replace(settings, cohort=Cohort(sample_type="WB")), stages
    ) == ["subset"]
    assert store.read(subset.BASELINE_SUBSET).isEmpty()

    write_csv(tmp_path / "delivery.csv", rows[:4])
    assert run.run_trial(store, settings, stages) == stages
    assert store.read(subset.BASELINE_SUBSET).count() == 2

    # Rerunning with an unchanged delivery must not restore a subject deleted after the load.
    store.replace(SUBJECTS, store.read(SUBJECTS).filter("subject <> 'sbj0'"))
    assert run.run_trial(store, settings, stages) == ["subset"]
    assert store.read(subset.BASELINE_SUBSET).count() == 1

    list_local_files(store, SAMPLES, "_SUCCESS")[0].unlink()
    assert run.run_trial(store, settings, ["load"]) == ["load"]


def test_missing_delivery_raises_file_not_found(store, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        run.run_trial(store, run.Settings(str(tmp_path / "absent.csv")))


def test_load_interrupted_between_table_writes_is_treated_as_incomplete(
    store, tmp_path
):
    valid_settings = run.Settings(
        write_csv(tmp_path / "first.csv", make_two_day_trial())
    )
    invalid_age_settings = run.Settings(
        write_csv(tmp_path / "other.csv", [flat("sample99", "sbj99", age=-1)])
    )
    stages = ["load", "subset"]
    run.run_trial(store, valid_settings, stages)
    before = [
        collect_sorted_rows(store.read(dataset))
        for dataset in (SUBJECTS, SAMPLES, subset.BASELINE_SUBSET)
    ]

    # A delivery that fails validation leaves the tables unchanged.
    with pytest.raises(ValidationError):
        run.run_trial(store, replace(invalid_age_settings, strict=True), stages)
    assert run.run_trial(store, valid_settings, stages) == []

    with pytest.raises(Interrupted):
        run.run_trial(InterruptedStore(store, SAMPLES), invalid_age_settings, stages)
    assert collect_sorted_rows(store.read(SUBJECTS).select("subject")) == [("sbj99",)]
    with pytest.raises(ValueError, match="stopped half way"):
        run.run_trial(store, valid_settings, ["statistics"])
    assert run.run_trial(store, valid_settings, stages) == stages
    assert [
        collect_sorted_rows(store.read(dataset))
        for dataset in (SUBJECTS, SAMPLES, subset.BASELINE_SUBSET)
    ] == before


def read_csv_records(paths) -> list[dict]:
    """Read records from CSV files in sorted path order, parsing unquoted empty fields as None."""
    records = []
    for path in sorted(paths):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file, quoting=csv.QUOTE_NOTNULL)
    return records


def test_saved_and_published_subsets_are_sorted_with_nulls_first(
    spark, odd_dir, tmp_path
):
    store = create_scratch_store(spark, odd_dir, SUBJECTS, SAMPLES)
    subject_with_nulls = {
        "subject": "sbj999",
        "project": None,
        "sex": None,
        "response": None,
    }
    for table in (SUBJECTS, SAMPLES):
        store.append(
            table,
            make_df(
                spark,
                DELIVERY,
                [flat("sample0", "sbj999"), flat(None) | subject_with_nulls],
            ),
        )
    publishing.publish(store, str(tmp_path))
    sort_columns_by_dataset = {
        subset.BASELINE_SUBSET: ["subject", "project", "sample"]
    } | {report.dataset: [report.group] for report in subset.HEAD_COUNT_REPORTS}
    for dataset, columns in sort_columns_by_dataset.items():
        for paths in (
            list_local_files(store, dataset, "*.csv"),
            tmp_path.glob(f"{publishing.OUTPUT_FILE_NAMES[dataset]}/*.csv"),
        ):
            keys = [
                tuple(map(record.get, columns)) for record in read_csv_records(paths)
            ]
            assert any(None in key for key in keys) and keys == collect_sorted_rows(
                store.read(dataset).select(columns)
            )


def test_republishing_replaces_reports_at_same_paths(store, tmp_path, command):
    run.run_trial(
        store,
        run.Settings(write_csv(tmp_path / "delivery.csv", make_two_day_trial())),
        ["load"],
    )
    output_dir = tmp_path / "out"
    exact_p_value = 2 / 924

    def publish(*populations) -> list[str]:
        command(
            "publish",
            "--store",
            store.root,
            "--output",
            str(output_dir),
            *[f"--population={p}" for p in populations],
        )
        return sorted(path.name for path in output_dir.glob("3-box*"))

    assert publish("nk_cell", "b_cell", "nk_cell") == [
        "3-boxplot-b-cell.json",
        "3-boxplot-nk-cell.json",
    ]
    (finding,) = read_csv_records(output_dir.glob("3-sig-stats.csv/*.csv"))
    assert (finding["population"], float(finding["p_adj"])) == (
        "b_cell",
        pytest.approx(4 * exact_p_value),
    )
    (plot_path,) = output_dir.glob("3-boxplot-b-cell.json/*.json")
    assert [
        json.loads(line)["slug"] for line in plot_path.read_text().splitlines()
    ] == ["b-cell"] * 4

    assert publish("nk_cell") == ["3-boxplot-nk-cell.json"]
    (findings_path,) = output_dir.glob("3-sig-stats.csv/*.csv")
    assert findings_path.read_text() == f"population,{DAY},p_value,p_adj\n"
    assert len(read_csv_records(output_dir.glob("3-stats.csv/*.csv"))) == 2
    assert (
        len(read_csv_records(output_dir.glob("_editions/*/replaced-3-stats.csv/*.csv")))
        == 4
    )


@pytest.mark.parametrize(
    "stop_at", [None, SUBJECTS, FREQUENCIES], ids=["whole", "one merge", "both merges"]
)
def test_refresh_reports_lost_findings_and_deletes_withdrawn_records(
    spark, store, tmp_path, command, stop_at
):
    run.run_trial(
        store,
        run.Settings(write_csv(tmp_path / "delivery.csv", make_two_day_trial())),
        ["load"],
    )
    feed = [
        message(1, 0, sample("late", "sbj1")),
        message(2, 0, {"sample": "sample0-0"}, "retract"),
    ]
    withdrawal = {"amendment_kind": "withdraw", "amended_at": START}
    amendments = [
        withdrawal | {"amendment_id": n, "subject": f"sbj{n}"} for n in (1, 3, 5)
    ]
    write_tables(tmp_path, {FEED: feed, AMENDMENTS: amendments})
    source_args = [
        f"--feed={tmp_path}/{FEED.name}.parquet",
        f"--amendments={tmp_path}/{AMENDMENTS.name}.parquet",
    ]
    if stop_at:
        update_dfs = make_df(spark, FEED, feed), make_df(spark, AMENDMENTS, amendments)
        with pytest.raises(Interrupted):
            update.update_trial(InterruptedStore(store, stop_at), *update_dfs)
        assert store.read(SAMPLES).filter("sample = 'sample0-0'").isEmpty()

    command("refresh", "--store", store.root, *source_args)
    changes = store.read(update.CHANGED_FINDINGS).filter(
        "finding <> 'none' OR report = 'subjects_by_response'"
    )
    assert collect_sorted_rows(
        changes.select("label", "count_before", "count_after", "finding")
    ) == [
        ("b_cell", None, None, "lost"),
        ("monocyte", None, None, "lost"),
        ("no", 6, 5, None),
        ("yes", 6, 3, None),
    ]
    deleted_filter = "sample IN ('late', 'sample0-0', 'sample1-0', 'sample5-7')"
    assert all(
        store.read(dataset).filter(deleted_filter).isEmpty()
        for dataset in (SAMPLES, FREQUENCIES, subset.BASELINE_SUBSET)
    )

    if not stop_at:
        before = [
            collect_sorted_rows(store.read(table)) for table in (SUBJECTS, SAMPLES)
        ]
        assert "lost" not in command("refresh", "--store", store.root, *source_args)
        assert [
            collect_sorted_rows(store.read(table)) for table in (SUBJECTS, SAMPLES)
        ] == before
