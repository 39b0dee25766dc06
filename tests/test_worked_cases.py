"""Small test cases with hand-calculated results, for queries that are otherwise checked only against SQL."""

import math
from datetime import timedelta

import pytest
from pyspark.sql.functions import unix_seconds
from pytest import approx

from cytotally.queries import checks, inference, loading, over_time, participants
from cytotally.schemas import (
    AMENDMENTS,
    DELIVERY,
    DELIVERY_LINES,
    FEED,
    LOOKUPS,
    SAMPLES,
    SUBJECTS,
)
from tests.compare import collect_sorted_rows
from tests.made_up import (
    START,
    format_csv_line,
    flat,
    message,
    sample,
    subject,
    write_tables,
)

LOOKUP_NAMES = {
    "condition": ["melanoma", "healthy"],
    "treatment": ["miraclib", "none"],
    "sample_type": ["PBMC"],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, tables: dict):
        lookups = {
            LOOKUPS[column]: [{"name": name} for name in names]
            for column, names in LOOKUP_NAMES.items()
        }
        return query(
            spark,
            write_tables(tmp_path, {SUBJECTS: [], SAMPLES: []} | lookups | tables),
        )

    return run_query


def tube(
    subject_id: str, percent: int, day: int = 0, sample_id: str | None = None
) -> dict:
    """Build a sample row with the given percentage of B cells. The remaining cells are monocytes."""
    return sample(
        sample_id or f"sample-{subject_id}-{day}-{percent}",
        subject_id,
        day,
        (percent, 0, 0, 0, 100 - percent),
    )


def make_trial(*patients: tuple[int, dict]) -> dict:
    """Build tables with one subject and one baseline sample per (B cell percentage, attributes) pair."""
    return {
        SUBJECTS: [
            subject(f"sbj{i}", **attributes)
            for i, (_, attributes) in enumerate(patients)
        ],
        SAMPLES: [tube(f"sbj{i}", percent) for i, (percent, _) in enumerate(patients)],
    }


def collect_b_cell_rows(df) -> list[tuple]:
    return collect_sorted_rows(df.filter("population = 'b_cell'").drop("population"))


def amendment(amendment_id: int, hour: int, kind: str = "record", **attributes) -> dict:
    amended_at = START + timedelta(hours=hour)
    return subject(**attributes) | {
        "amendment_id": amendment_id,
        "amendment_kind": kind,
        "amended_at": amended_at,
    }


def approx_normal_p_value(z: float):
    return approx(math.erfc(abs(z) / math.sqrt(2)))


def test_foreign_keys(run):
    subjects = [subject(), subject("sbj2", condition="Melanoma", treatment=None)]
    samples = [
        sample(),
        sample("s2", "sbj9"),
        sample("s2", "sbj9", 7),
        sample(None, None, sample_type="WB"),
    ]
    assert collect_sorted_rows(
        run(checks.check_foreign_key, {SUBJECTS: subjects, SAMPLES: samples})
    ) == [
        ("samples", "sample_type", None, "WB", 1),
        ("samples", "subject", "s2", "sbj9", 2),
        ("subjects", "condition", "sbj2", "Melanoma", 1),
    ]


def test_id_prefixes(run):
    subjects = [
        subject("SBJ", project=None),
        subject(" sbj2", project=""),
        subject("ſbj3"),
    ]
    samples = [sample("SAMPLE1", "nobody"), sample("sampl"), sample(None)]
    assert collect_sorted_rows(
        run(checks.check_id_pattern, {SUBJECTS: subjects, SAMPLES: samples})
    ) == [
        ("samples", "sample", "sampl", "sampl", 1),
        ("subjects", "project", " sbj2", "", 1),
        ("subjects", "subject", " sbj2", " sbj2", 1),
        ("subjects", "subject", "ſbj3", "ſbj3", 1),
    ]


def test_response_must_be_valid_for_treatment(run):
    cases = [
        ("none", None),
        ("none", "no"),
        ("miraclib", None),
        ("miraclib", ""),
        (None, "yes"),
        (None, "Yes"),
    ]
    subjects = [
        subject(f"sbj{i}", treatment=t, response=r) for i, (t, r) in enumerate(cases)
    ]
    violations_df = run(checks.check_conditional, {SUBJECTS: subjects})
    assert collect_sorted_rows(violations_df.select("key", "value", "n_rows")) == [
        ("sbj1", "no", 1),
        ("sbj3", "", 1),
        ("sbj5", "Yes", 1),
    ]


def test_constraint_summary(run):
    subjects = [subject("sbj2", age=-1), subject(age=-5), subject()]
    assert collect_sorted_rows(
        run(
            checks.constraint_summary,
            {SUBJECTS: subjects, SAMPLES: [sample(of="sbj9")]},
        )
    ) == [
        ("samples", "foreign_key", "subject", 1, "sample1"),
        ("subjects", "non_negative", "age", 2, "sbj1"),
        ("subjects", "primary_key", "duplicate", 2, "sbj1"),
    ]


def test_file_audit(run):
    header = format_csv_line(DELIVERY.columns)
    valid_line = format_csv_line(map(flat().get, DELIVERY.columns))
    # Malformed input: an extra field, an unclosed quote, "<50" in a numeric column, and a misspelt header.
    lines_by_file = {
        "a": [
            header,
            valid_line,
            "",
            header,
            valid_line + ",",
            '"' + valid_line,
            valid_line.replace(",50,", ",<50,"),
        ],
        "b": [header.replace("age", "Age") + ",notes", valid_line + ",x"],
        "c": [header],
    }
    rows = [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    ]
    assert collect_sorted_rows(run(loading.csv_file_audit, {DELIVERY_LINES: rows})) == [
        ("a", 0, 0, 4, 0, 2, 1, 1),
        ("b", 1, 2, 1, 1, 0, 0, 0),
        ("c", 0, 0, 0, 0, 0, 0, 0),
    ]


def test_project_quality(run):
    rows = [
        flat(),
        flat(),
        flat("s2", response=None),
        flat("s3", age=None, b_cell=-90),
        flat("s4", condition="x"),
    ]
    rows.append(flat("s2", project=None))
    assert collect_sorted_rows(
        run(checks.project_quality_report, {DELIVERY: rows})
    ) == [
        (None, 1, 1, 1, 0, 0, 0, 1, 0),
        ("prj1", 5, 4, 1, 1, 1, 1, 1, 1),
    ]


def test_replicate_precision(run):
    # The two within-visit sums of squares are 8 and 18, with three degrees of freedom in total.
    samples = [
        tube("a", 10),
        tube("a", 14),
        *(tube("b", p) for p in (20, 23, 26)),
        tube("b", 90, day=7),
    ]
    assert collect_b_cell_rows(run(checks.replicate_precision, {SAMPLES: samples})) == [
        ("PBMC", 2, 5, approx(math.sqrt(26 / 3)))
    ]


def test_head_counts_all_cohorts(run):
    subjects = [subject(), subject(sex="M"), subject("sbj2", response=None)]
    samples = [
        sample(),
        sample(of="sbj2"),
        sample(None),
        sample(None, b_cell=1),
        sample("lost", "sbj9"),
    ]
    counts_df = run(
        participants.head_counts_all_cohorts, {SUBJECTS: subjects, SAMPLES: samples}
    )
    assert [row[4:] for row in collect_sorted_rows(counts_df)] == [
        ("all", None, 2, 2),
        ("project", "prj1", 2, 2),
        ("response", None, 1, 1),
        ("response", "yes", 2, 1),
        ("sex", "F", 2, 2),
        ("sex", "M", 2, 1),
    ]


def test_response_rates_exclude_only_subjects_with_conflicts_in_relevant_columns(run):
    subjects = [
        subject(),
        subject(age=51),
        subject("sbj2", response="no"),
        subject(None),
        subject(None, age=1),
    ]
    subjects += [
        subject("sbj3"),
        subject("sbj3", response="no"),
        subject("sbj4"),
        subject("sbj4", condition="x"),
    ]
    margin = 1.96 * math.sqrt(0.5 + 1.96**2 / 4) / (2 + 1.96**2)
    assert collect_sorted_rows(
        run(participants.response_rates, {SUBJECTS: subjects})
    ) == [
        (
            "melanoma",
            "miraclib",
            2,
            1,
            2,
            2,
            0.5,
            approx(0.5 - margin),
            approx(0.5 + margin),
        ),
        ("x", "miraclib", 0, 0, 1, 0, None, None, None),
    ]


AMENDMENT_HISTORY = [
    amendment(1, 0, response=None),
    amendment(2, 1, response=None),
    amendment(4, 2, response="yes"),
    amendment(3, 2, response="no"),
    amendment(5, 4, "withdraw"),
    amendment(6, 7, response="yes"),
]


def test_subject_history(run):
    hours = [
        (unix_seconds(column) - START.timestamp()) / 3600
        for column in ("valid_from", "valid_to")
    ]
    history_df = run(
        participants.subject_history, {AMENDMENTS: AMENDMENT_HISTORY[::-1] * 2}
    ).select(*hours, "response")
    assert collect_sorted_rows(history_df) == [
        (0, 2, None),
        (2, 4, "yes"),
        (7, None, "yes"),
    ]


def test_response_as_of_measurement(run):
    feed = [message(i, hour, sample()) for i, hour in enumerate([-1, 1.5, 2, 5])]
    feed += [
        feed[2],
        message(8, 3, sample(of=None)),
        message(9, 3, {"sample": "sample1"}, "retract"),
    ]
    result_df = run(
        participants.response_as_of_measurement,
        {FEED: feed, AMENDMENTS: AMENDMENT_HISTORY},
    )
    assert collect_sorted_rows(result_df.drop("sample", "subject")) == [
        (0, "none", None, None, None),
        (1, "recorded", 2, "miraclib", None),
        (2, "recorded", 4, "miraclib", "yes"),
        (3, "withdrawn", 5, None, None),
        (8, "none", None, None, None),
    ]


def test_measurement_drift(run):
    percents = [9, 11] * 10 + [9, 14]
    feed = [message(i, i, tube("sbj0", percent)) for i, percent in enumerate(percents)]
    expected_stddev = approx(math.sqrt(20 / 19))
    assert collect_b_cell_rows(
        run(over_time.repeat_measurement_drift, {FEED: feed[::-1] + feed[:3]})
    ) == [
        (20, "sbj0", "PBMC", 9, approx(10), expected_stddev, False),
        (21, "sbj0", "PBMC", 14, approx(10), expected_stddev, True),
    ]


def test_paired_signed_rank(run):
    # Dropping the zero, the differences +1, -1, +3, +4 have ranks 1.5, 1.5, 3, 4: mean 5, variance 7.5 - 6 / 48.
    tables = make_trial(*[(10, {})] * 5)
    tables[SAMPLES] += [
        tube(f"sbj{i}", percent, day=7) for i, percent in enumerate([10, 11, 9, 13, 14])
    ]
    assert collect_b_cell_rows(run(over_time.paired_signed_rank, tables)) == [
        (7, "yes", 4, 8.5, approx_normal_p_value(3.5 / 7.375**0.5))
    ]


def test_stratified_rank_test(run):
    # U is 0 of 4 pairs in prj1 (variance 5/3) and 1 of 1 in prj2 (variance 1/4). prj3 has only one arm.
    arms_by_project = {
        "prj1": ([1, 2], [3, 4]),
        "prj2": ([60], [50]),
        "prj3": ([5], []),
    }
    patients = [
        (percent, {"project": project, "response": response})
        for project, arms in arms_by_project.items()
        for response, percents in zip(("no", "yes"), arms)
        for percent in percents
    ]
    z = (-2 / 5 + 0.5 / 3) / math.sqrt(5 / 3 / 25 + 1 / 4 / 9)
    result_df = run(inference.project_stratified_rank_test, make_trial(*patients))
    assert collect_b_cell_rows(result_df) == [
        (0, 2, approx(z), approx_normal_p_value(z))
    ]


def test_kruskal_wallis_across_conditions(run):
    # For ranks (1, 2.5) and (2.5, 4), the between-group sum of squares is 2.25 out of a total of 4.5.
    conditions = [
        (1, "healthy"),
        (2, "healthy"),
        (2, "melanoma"),
        (3, "melanoma"),
        (9, "unlisted"),
    ]
    tables = make_trial(
        *[(percent, {"condition": condition}) for percent, condition in conditions]
    )
    assert collect_b_cell_rows(run(inference.condition_kruskal_wallis, tables)) == [
        (4, 2, approx(1.5), approx_normal_p_value(1.5**0.5))
    ]


def test_project_batch_effects_among_controls(run):
    # For ranks (1, 2) and (3, 4), the between-project sum of squares is 4 out of a total of 5.
    controls = [
        (percent, {"condition": "healthy", "project": f"prj{percent // 3}"})
        for percent in (1, 2, 3, 4)
    ]
    effects_df = run(inference.project_batch_effects, make_trial(*controls, (0, {})))
    assert collect_b_cell_rows(effects_df) == [
        (4, 2, approx(2.4), approx_normal_p_value(2.4**0.5), approx(0.7))
    ]


def test_rank_correlation(run):
    sample_counts = [(1, 1, 5, 0, 93), (2, 3, 4, 0, 91), (3, 2, 3, 0, 92)]
    samples = [
        sample(f"sample{i}", counts=counts) for i, counts in enumerate(sample_counts)
    ]
    result_df = run(
        inference.population_rank_correlation, {SUBJECTS: [subject()], SAMPLES: samples}
    )
    assert collect_sorted_rows(
        result_df.filter("population_a = 'b_cell'").select("population_b", "n", "rho")
    ) == [
        ("cd4_t_cell", 3, -1),
        ("cd8_t_cell", 3, 0.5),
        ("monocyte", 3, -0.5),
        ("nk_cell", 3, None),
    ]


def test_cd4_to_cd8_ratio(run):
    # For ratios (1, 2) vs. (3, 4), two of the six possible group assignments are this extreme, so p = 1/3.
    cases = [("no", 8, 8), ("no", 1, 2), ("yes", 2, 6), ("yes", 1, 4), ("yes", 0, 5)]
    subjects = [subject(f"sbj{i}", response=case[0]) for i, case in enumerate(cases)]
    samples = [
        sample(f"s{i}", f"sbj{i}", cd8_t_cell=cd8, cd4_t_cell=cd4)
        for i, (_, cd8, cd4) in enumerate(cases)
    ]
    result_df = run(
        inference.cd4_cd8_ratio_comparison, {SUBJECTS: subjects, SAMPLES: samples}
    )
    assert collect_sorted_rows(result_df) == [
        (0, 2, 2, 0, "exact", approx(1 / 3), approx(1 / 3))
    ]


def test_biomarker_cutoffs_break_ties_by_lowest_value(run):
    arms = {"no": (1, 3), "yes": (2, 4)}
    tables = make_trial(
        *[
            (percent, {"response": response})
            for response, values in arms.items()
            for percent in values
        ]
    )
    cutoffs = {
        row[0]: row[2:]
        for row in collect_sorted_rows(run(inference.biomarker_cutoffs, tables))
    }
    assert cutoffs["b_cell"] == (2, 2, 1, "high", 1, 0.5)
    assert cutoffs["monocyte"] == (2, 2, 96, "low", 0.5, 1)
    assert cutoffs["nk_cell"] == (2, 2, 0, "high", 0, 1)
