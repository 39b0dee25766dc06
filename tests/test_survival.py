"""Test time-to-response analysis against hand-calculated cases and NumPy/pandas reference implementations."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from cytotally.models import survival
from cytotally.plans import response_times
from cytotally.queries import modelling
from cytotally.schemas import DAY, FOLLOW_UP
from tests import brute
from tests.brute import COUNTS
from tests.compare import collect_sorted_rows
from tests.made_up import START, make_df


def build_survival_data(data_dir: str, covariate_cols: list[str]) -> pd.DataFrame:
    follow_up = brute.table(data_dir, "follow_up").dropna(subset="seen_at")
    outcomes = []
    for subject_id, entries in follow_up.assign(
        date=follow_up.seen_at.dt.floor("D")
    ).groupby("subject"):
        start = entries.date[entries.entry_kind == "start"].min()
        responses = entries.date[(entries.response == "yes") & (entries.date >= start)]
        if pd.notna(start):
            outcomes.append(
                (
                    subject_id,
                    (min(responses, default=entries.date.max()) - start).days,
                    len(responses) > 0,
                )
            )
    subjects = brute.table(data_dir, "subjects")[
        ["subject", *covariate_cols]
    ].drop_duplicates()
    subjects = subjects.drop_duplicates("subject", keep=False).query(
        "treatment in ('miraclib', 'phauximab')"
    )
    samples = brute.complete(brute.table(data_dir, "samples")).query(
        f"sample_type == 'PBMC' and {DAY} == 0"
    )
    frequencies = brute.shares(
        samples[samples[COUNTS].min(axis=1) >= 0].groupby("subject")[COUNTS].sum()
    )
    return (
        pd.DataFrame(outcomes, columns=["subject", "days", "event"])
        .merge(subjects)
        .merge(frequencies.reset_index())
    )


def log_rank_p_value(df: pd.DataFrame, group_col: str) -> float | None:
    one_hot = pd.get_dummies(df[group_col]).to_numpy(float)
    score = np.zeros(one_hot.shape[1])
    covariance = np.zeros((one_hot.shape[1],) * 2)
    for day in set(df.days[df.event]):
        at_risk = one_hot[df.days >= day]
        events = one_hot[df.event & (df.days == day)]
        n, d = len(at_risk), len(events)
        score += events.sum(axis=0) - d * at_risk.mean(axis=0)
        covariance += d * (n - d) / max(n - 1, 1) * np.cov(at_risk.T, ddof=0)
    dof = np.linalg.matrix_rank(covariance, 1e-9)
    if not dof:
        return None
    chi_grid = math.sqrt(
        score @ np.linalg.pinv(covariance, 1e-10) @ score
    ) + np.linspace(0, 12, 200_001)
    density = (
        chi_grid ** (dof - 1)
        * np.exp(-(chi_grid**2) / 2)
        / (2 ** (dof / 2 - 1) * math.gamma(dof / 2))
    )
    return np.trapezoid(density, chi_grid)


def test_durations_count_utc_days_from_earliest_start(spark, settings):
    settings({"spark.sql.session.timeZone": "Pacific/Auckland"})
    entries_by_subject = {
        "overnight": [
            ("start", 23, None),
            ("start", 99, None),
            ("assessment", 25, "yes"),
            ("contact", 999, None),
        ],
        "same day": [("start", 20, None), ("assessment", 3, "yes")],
        "too early": [
            ("assessment", -1, "yes"),
            ("start", 1, None),
            ("assessment", 50, "Yes"),
        ],
        "undated": [("start", 0, None), ("assessment", None, "yes")],
        "never started": [("assessment", 5, "yes"), ("start", None, None)],
        None: [("start", 0, None)],
    }
    rows = [
        {"subject": subject_id, "entry_kind": kind, "response": response}
        | ({} if hour is None else {"seen_at": START + timedelta(hours=hour)})
        for subject_id, entries in entries_by_subject.items()
        for kind, hour, response in entries * 2
    ]
    assert collect_sorted_rows(
        response_times.compute_time_to_response(make_df(spark, FOLLOW_UP, rows))
    ) == [
        ("overnight", 1, True),
        ("same day", 0, True),
        ("too early", 2, False),
        ("undated", 0, False),
    ]


def test_kaplan_meier_and_log_rank_match_hand_calculated_values(spark):
    # For kind 1, arm a has 2 observed events against 1/2 + 1/3 expected, with variance 1/4 + 2/9.
    rows = [
        (1, "a", 1, True),
        (1, "a", 2, True),
        (1, "b", 2, False),
        (1, "b", 3, True),
        (1, "c", 0, False),
    ]
    rows += [
        (2, "a", 1, True),
        (2, "a", 2, False),
        (3, "a", 1, False),
        (3, "b", 1, False),
    ]
    curves_df = survival.kaplan_meier(
        spark.createDataFrame(rows, "kind int, arm string, days long, event boolean"),
        ["kind", "arm"],
    )
    assert [row[1:] for row in collect_sorted_rows(curves_df.where("kind = 1"))] == [
        ("a", 1, 2, 1, 0, 0.5),
        ("a", 2, 1, 1, 0, 0),
        ("b", 2, 2, 0, 1, 1),
        ("b", 3, 1, 1, 0, 0),
        ("c", 0, 1, 0, 1, 1),
    ]
    p_value = pytest.approx(math.erfc(math.sqrt(49 / 17 / 2)))
    assert collect_sorted_rows(survival.log_rank_test(curves_df, ["kind"], "arm")) == [
        (1, p_value),
        (2, None),
        (3, None),
    ]


@pytest.mark.parametrize("tables", ["odd_dir", "trial_dir"])
def test_response_curves_match_reference_implementation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    df = build_survival_data(data_dir, ["treatment"])
    df["profile"] = (df[COUNTS] - df[COUNTS].mean()).idxmax(axis=1)
    p_profiles = {
        name: log_rank_p_value(group, "profile")
        for name, group in df.groupby("treatment")
    }
    p_treatments = {
        name: log_rank_p_value(group, "treatment")
        for name, group in df.groupby("profile")
    }
    expected = []
    for (treatment, profile), group in df.groupby(["treatment", "profile"]):
        survival_prob = 1.0
        for day, day_df in group.groupby("days"):
            at_risk = (group.days >= day).sum()
            responded = day_df.event.sum()
            survival_prob *= 1 - responded / at_risk
            stats = (survival_prob, p_profiles[treatment], p_treatments[profile])
            expected.append(
                (
                    treatment,
                    profile,
                    day,
                    at_risk,
                    responded,
                    len(day_df) - responded,
                    *stats,
                )
            )
    assert len(expected) > 20
    assert collect_sorted_rows(modelling.time_to_response(spark, data_dir)) == [
        pytest.approx(row) for row in expected
    ]


@pytest.mark.parametrize("tables", ["odd_dir", "trial_dir"])
def test_penalised_gradient_is_zero_at_fitted_cox_coefficients(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    df = build_survival_data(data_dir, ["treatment", "age", "sex"]).query("age >= 0")
    x = np.column_stack(
        [df.treatment == "miraclib", df.age, df.sex == "F", df[COUNTS[:4]]]
    )
    fit = modelling.response_hazard_model(spark, data_dir).toPandas()
    gradient = fit.coefficient.to_numpy().copy()
    hessian = np.eye(7)
    for covariates, day in zip(x[df.event], df.days[df.event]):
        at_risk = x[df.days >= day]
        hazards = np.exp(at_risk @ fit.coefficient.to_numpy())
        gradient += np.average(at_risk, axis=0, weights=hazards) - covariates
        hessian += np.cov(at_risk.T, aweights=hazards, ddof=0)
    assert list(fit.term) == ["miraclib", "age", "female", *COUNTS[:4]]
    assert (set(fit.n), set(fit.n_responded)) == ({len(df)}, {df.event.sum()})
    assert np.abs(gradient).max() < 1e-6
    assert fit.std_error.to_numpy() == pytest.approx(
        np.sqrt(np.diag(np.linalg.inv(hessian)))
    )
    assert fit.hazard_ratio.to_numpy() == pytest.approx(np.exp(fit.coefficient))


@pytest.mark.parametrize(
    "query", [modelling.time_to_response, modelling.response_hazard_model]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
