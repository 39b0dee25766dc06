"""Test trial data cleaning, anonymised release and batch correction against hand-computed results."""

import hmac
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from cytotally import cli
from cytotally.operators import anonymity
from cytotally.plans import calibration, cleaning, comparison, release
from cytotally.plans.quality import ValidationError
from cytotally.schemas import FEED, LOOKUPS, SAMPLES, SUBJECTS
from cytotally.sources.store import Store
from tests.compare import list_local_files, collect_sorted_rows
from tests.made_up import START, make_df, message, sample, subject, write_tables

# Dummy secret used only in tests.
SECRET = b"not a real secret"
LOOKUP_NAMES = {
    "condition": ["melanoma", "glioma"],
    "treatment": ["miraclib", "none"],
    "sample_type": ["PBMC", "WB"],
}


def run_cli(spark, *args) -> None:
    cli.execute(spark, cli.build_parser().parse_args(map(str, args)))


def populate_store(store: Store, subjects: list[dict], samples: list[dict]) -> None:
    store.replace(SUBJECTS, make_df(store.spark, SUBJECTS, subjects))
    store.replace(SAMPLES, make_df(store.spark, SAMPLES, samples))


def test_cleaning_logs_repairs_preserves_conflicts_and_is_idempotent(
    spark, store, tmp_path
):
    unrepairable_subject = subject(
        "sbj\N{KELVIN SIGN}",
        condition="sarcoma",
        sex="\tM",
        response="y",
        treatment=None,
    )
    subjects = [
        subject(),
        subject(" SBJ1", condition="mélanom", sex="f ", response="Yes"),
        subject("sbj2", project="PRJ1", condition="mélanom", treatment="nnoe"),
        subject("Sbj2", age=51),
        unrepairable_subject,
    ]
    samples = [
        sample(),
        sample("SAMPLE1", "SBJ1", sample_type="pbmc"),
        sample("sample2", "sbj9", sample_type="xy"),
    ]
    populate_store(store, subjects, samples)
    write_tables(
        tmp_path,
        {
            LOOKUPS[column]: [{"name": n} for n in names]
            for column, names in LOOKUP_NAMES.items()
        },
    )
    cleaned_store = Store(spark, tmp_path / "cleaned")
    rerun_store = Store(spark, tmp_path / "again")
    run_cli(
        spark,
        "clean",
        "--store",
        store.root,
        "--names",
        tmp_path,
        "--output",
        cleaned_store.root,
    )

    expected_subjects = [
        subject(),
        subject("sbj2", treatment="none"),
        subject("sbj2", age=51),
        unrepairable_subject,
    ]
    assert collect_sorted_rows(cleaned_store.read(SUBJECTS)) == collect_sorted_rows(
        make_df(spark, SUBJECTS, expected_subjects)
    )
    assert collect_sorted_rows(cleaned_store.read(SAMPLES)) == collect_sorted_rows(
        make_df(spark, SAMPLES, samples[::2])
    )
    assert collect_sorted_rows(store.read(SUBJECTS)) == collect_sorted_rows(
        make_df(spark, SUBJECTS, subjects)
    )
    assert collect_sorted_rows(cleaned_store.read(cleaning.REPAIR_LOG)) == [
        ("samples", "sample", "SAMPLE1", "sample1", 1),
        ("samples", "sample_type", "pbmc", "PBMC", 1),
        ("samples", "subject", "SBJ1", "sbj1", 1),
        ("subjects", "condition", "mélanom", "melanoma", 2),
        ("subjects", "project", "PRJ1", "prj1", 1),
        ("subjects", "response", "Yes", "yes", 1),
        ("subjects", "sex", "f ", "F", 1),
        ("subjects", "subject", " SBJ1", "sbj1", 1),
        ("subjects", "subject", "Sbj2", "sbj2", 1),
        ("subjects", "treatment", "nnoe", "none", 1),
    ]
    report_df = cleaned_store.read(cleaning.CLEANING_REPORT).filter(
        "report IN ('rows', 'unmatched')"
    )
    assert collect_sorted_rows(
        report_df.select("label", "count_before", "count_after")
    ) == [
        ("condition", 3, 1),
        ("sample_type", 2, 1),
        ("samples", 3, 2),
        ("subject", 2, 1),
        ("subjects", 5, 4),
        ("treatment", 1, 0),
    ]
    assert cleaned_store.read(comparison.BOX_SUMMARY).count() == 5

    lookups = {column: cleaned_store.read(lookup) for column, lookup in LOOKUPS.items()}
    cleaning.save_cleaned_tables(
        rerun_store,
        {table: cleaned_store.read(table) for table in (SUBJECTS, SAMPLES)},
        lookups,
    )
    assert rerun_store.read(cleaning.REPAIR_LOG).isEmpty()
    assert collect_sorted_rows(rerun_store.read(SUBJECTS)) == collect_sorted_rows(
        cleaned_store.read(SUBJECTS)
    )


@pytest.mark.parametrize(
    "secret", [SECRET, SECRET * 9], ids=["short", "longer than a block"]
)
def test_pseudonyms_match_hmac_without_leaking_key_in_query_plan(spark, capsys, secret):
    subject_ids = ["", "sbj1", "sbj\N{TEST TUBE}"]
    df = spark.createDataFrame(
        [(subject_id,) for subject_id in [None, *subject_ids]], "subject string"
    )
    result_df = anonymity.with_pseudonyms(df, "subject", secret)
    expected = [
        (subject_id, hmac.digest(secret, subject_id.encode(), "sha256").hex())
        for subject_id in subject_ids
    ]
    assert collect_sorted_rows(result_df) == [(None, None), *expected]
    result_df.explain(extended=True)
    plan = capsys.readouterr().out.lower()
    assert "sha2" in plan and not any(
        key.hex()[:16] in plan for key in (secret, *anonymity.derive_hmac_keys(secret))
    )
    with pytest.raises(ValueError, match="secret"):
        anonymity.with_pseudonyms(df, "subject", b"")


def test_release_generalises_or_suppresses_subjects_in_small_groups(
    spark, store, tmp_path
):
    subject_overrides = [
        *[{"age": age} for age in (90, 117)],
        *[{"age": age, "project": f"prj{age}"} for age in (None, -1)],
        *[{"age": age} for age in (29, 30)],
        {"condition": "glioma"},
    ]
    subjects = [
        subject(f"sbj{i}", **overrides) for i, overrides in enumerate(subject_overrides)
    ]
    subjects += [
        subject("sbj7"),
        subject("sbj7", age=51),
        subject("sbj8"),
        subject(None),
    ]
    populate_store(
        store,
        subjects,
        [sample(f"sample{i}", f"sbj{i % 8}") for i in range(9)]
        + [sample("sample9", None)],
    )
    (tmp_path / "secret").write_bytes(SECRET)
    run_cli(
        spark,
        "release",
        "--store",
        store.root,
        "--secret-file",
        tmp_path / "secret",
        "--group-size",
        2,
    )

    release_df = store.read(release.RELEASE)
    assert collect_sorted_rows(
        release_df.select("level", "project", "sex", "age_band", "group_size")
    ) == [
        *[(0, "prj1", "F", 90, 2)] * 3,
        *[(1, None, "F", None, 2)] * 2,
        *[(2, None, None, None, 2)] * 2,
    ]
    assert dict(store.read(release.RELEASE_REPORT).collect()) == dict(
        zip(release.OUTCOMES, [2, 2, 2, 1, 1, 1])
    )
    written = pq.read_table(
        list_local_files(store, release.RELEASE, "*.parquet")
    ).to_pydict()
    assert list(written) == release.RELEASE.columns and written["pseudonym"] == sorted(
        written["pseudonym"]
    )
    assert not any(
        prefix in str(list(written.values())) for prefix in ("sbj", "sample")
    )


def test_release_writes_nothing_when_k_anonymity_is_violated(store, monkeypatch):
    populate_store(store, [subject()], [sample()])
    original_generalised = anonymity.generalised
    monkeypatch.setattr(
        anonymity,
        "generalised",
        lambda df, levels, k: original_generalised(df, levels, 1),
    )
    with pytest.raises(ValidationError, match="fewer than 5"):
        release.save_release(store, SECRET)
    assert not store.paths(release.RELEASE)


def test_control_samples_correct_daily_batch_effect_in_patient_samples(
    spark, store, tmp_path, settings
):
    settings({"spark.sql.session.timeZone": "Pacific/Auckland"})
    baseline_counts = (10, 30, 30, 30, 0)
    biased_counts = (20, 30, 30, 30, 0)
    dated_samples = [
        *[
            (day, sample(f"control{day}", "donor", counts=baseline_counts))
            for day in (0, 1, 8)
        ],
        (4, sample("control4", "donor", counts=biased_counts)),
        (4, sample("same day", counts=(50, 25, 25, 25, 0))),
        (6, sample("tie", counts=(50, 25, 25, 25, 0))),
        (7, sample("nearer the later", counts=(25, 25, 25, 25, 0))),
        (4, sample("no control", counts=(25, 25, 25, 25, 0), sample_type="WB")),
        (4, sample("negative", counts=(-1, 25, 25, 25, 0))),
        (5, sample("retracted", "donor")),
    ]
    feed = [
        message(i, 24 * day + 23.5, sample_row)
        for i, (day, sample_row) in enumerate(dated_samples)
    ]
    write_tables(
        tmp_path,
        {FEED: [message(99, 999, {"sample": "retracted"}, "retract"), *feed * 2]},
    )
    run_cli(
        spark,
        "correct",
        "--store",
        store.root,
        "--donor",
        "donor",
        "--feed",
        *tmp_path.glob("*.parquet"),
    )

    patients_df = store.read(calibration.CORRECTED).filter(
        "population = 'b_cell' AND sample NOT LIKE 'control%'"
    )
    day_4, day_8 = (START.date() + timedelta(days) for days in (4, 8))
    assert collect_sorted_rows(
        patients_df.select("sample", "control_on", "percentage", "factor", "corrected")
    ) == [
        ("nearer the later", day_8, 25, 1, 25),
        ("no control", None, 25, 1, 25),
        ("same day", day_4, 40, pytest.approx(0.55), pytest.approx(25)),
        ("tie", day_4, 40, pytest.approx(0.55), pytest.approx(25)),
    ]
    assert set(
        collect_sorted_rows(
            store.read(calibration.DAILY_FACTORS).select("monocyte_factor")
        )
    ) == {(1,)}
