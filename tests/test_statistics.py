"""Check rank tests, FDR correction, box plots and moments against known values and brute-force references."""

import math

import numpy as np
import pandas as pd
import pytest

from cytotally.operators import boxes, fdr, moments, ranks
from cytotally.operators.measure import Arms, Measure
from cytotally.queries import inference
from cytotally.schemas import DAY
from tests import brute
from tests.compare import collect_sorted_rows, run_sql_to_pandas

ARMS = Arms("response", "no", "yes")
VALUE = Measure("value")


def make_two_arm_df(spark, cases: dict):
    rows = [
        (case, arm, None if value is None else float(value))
        for case, arm_values in cases.items()
        for arm, values in zip(("no", "yes", "other"), arm_values)
        for value in values
    ]
    return spark.createDataFrame(rows, "stratum string, response string, value double")


def test_mann_whitney_selects_method_and_handles_degenerate_strata(spark):
    cases = {
        "apart": ([1, 2, 3], [4, 5, 6]),
        "tied": ([1, 2, 2], [2, 3, 4]),
        "eight": (range(1, 9), range(9, 18)),
        "nine": (range(1, 10), range(10, 19)),
        "equal": ([5, 5], [5]),
        "empty": ([1, 2], [None]),
        None: ([1, 2, 3, None, math.nan], [4, 5, 6], [1, 4, 4]),
    }
    results_df = ranks.mann_whitney(
        make_two_arm_df(spark, cases), ["stratum"], VALUE, ARMS
    )
    assert {row.stratum: tuple(row)[1:] for row in results_df.collect()} == {
        "apart": (3, 3, 0, "exact", pytest.approx(0.1)),
        "tied": (3, 3, 1, "normal", pytest.approx(0.164159728479)),
        "eight": (8, 9, 0, "exact", pytest.approx(8.2270670506e-05)),
        "nine": (9, 9, 0, "normal", pytest.approx(4.1229480206e-04)),
        "equal": (2, 1, 1, "normal", 1),
        "empty": (2, 0, None, None, None),
        None: (3, 3, 0, "exact", pytest.approx(0.1)),
    }


def test_weighted_u_matches_brute_force_across_magnitudes_and_p_value_is_symmetric(
    spark,
):
    rng = np.random.default_rng(0)
    values = rng.integers(-30, 30, 900) * rng.choice([1e-300, 1, 1 + 1e-9, 1e200], 900)
    pdf = pd.DataFrame(
        {
            "value": values,
            "weight": rng.integers(1, 4, 900),
            "response": rng.choice(["no", "yes"], 900),
        }
    )
    no, yes = brute.split_by_arm(pdf.loc[pdf.index.repeat(pdf.weight)], "value")
    df = spark.createDataFrame(pdf)
    weighted_measure = Measure("value", "weight")
    result = ranks.mann_whitney(df, [], weighted_measure, ARMS).first()
    swapped = ranks.mann_whitney(
        df, [], weighted_measure, Arms("response", "yes", "no")
    ).first()
    assert (result.n_no, result.n_yes, result.u) == (
        len(no),
        len(yes),
        brute.u_statistic(no, yes),
    )
    assert (swapped.u, swapped.p_value) == (
        len(no) * len(yes) - result.u,
        pytest.approx(result.p_value),
    )


def test_ranks_average_ties_and_respect_weights(spark):
    rng = np.random.default_rng(12)
    groups = rng.choice(["a", None], 200)
    values = rng.integers(-9, 9, 200)
    weights = rng.integers(0, 3, 200)
    rows = list(zip(range(200), groups, (values / 7).tolist(), weights.tolist()))
    null_value_row = (200, "a", None, 1)
    df = spark.createDataFrame(
        [*rows, null_value_row], "id int, kind string, value double, weight int"
    )
    expected = []
    for row, group, value in zip(rows, groups, values):
        in_group = groups == group
        expected.append(
            (
                *row,
                weights[in_group].sum(),
                weights[in_group] @ np.sign(value - values[in_group]) / 2,
            )
        )
    assert (
        collect_sorted_rows(ranks.with_ranks(df, ["kind"], Measure("value", "weight")))
        == expected
    )


def test_weights_in_the_trillions_do_not_overflow(spark):
    rows = [
        ("no", 1.0, 3 * 10**12),
        ("no", 2.0, 10**12),
        ("yes", 1.0, 10**12),
        ("yes", 2.0, 10**12),
    ]
    df = spark.createDataFrame(rows, "response string, value double, weight bigint")
    result = ranks.mann_whitney(df, [], Measure("value", "weight"), ARMS).first()
    assert (result.u, result.p_value) == (pytest.approx(3e24), 0)


@pytest.mark.parametrize(
    "adjust", [fdr.benjamini_hochberg, fdr.benjamini_hochberg_sliced]
)
def test_benjamini_hochberg_matches_brute_force(spark, adjust):
    random_p_values = (np.random.default_rng(1).random(200).round(2) ** 4).tolist()
    families = {
        "small": [0.01, 0.04, 0.03, 0.5, None],
        None: [*random_p_values, 0.0, 1e-310, 1.0],
        "none": [None],
    }
    rows = [
        (family, i, p)
        for family, p_values in families.items()
        for i, p in enumerate(p_values)
    ]
    p_values_df = spark.createDataFrame(rows, "family string, at int, p_value double")
    adjusted = collect_sorted_rows(adjust(p_values_df, ["family"]))
    for family, p_values in families.items():
        actual = [row[-1] for row in adjusted if row[0] == family]
        expected = brute.benjamini_hochberg(p_values)
        assert actual == [p and pytest.approx(p, rel=1e-12, abs=0) for p in expected]


def test_p_value_equal_to_alpha_is_significant_only_when_inclusive(spark):
    p_values_df = spark.createDataFrame(
        [(0.04,), (0.05,), (0.06,), (None,)], "p_adj double"
    )
    assert collect_sorted_rows(fdr.filter_significant(p_values_df)) == [
        (0.04,),
        (0.05,),
    ]
    assert collect_sorted_rows(
        fdr.filter_significant(p_values_df, inclusive=False)
    ) == [(0.04,)]


def test_box_plots_use_hazen_quartiles_and_tukey_fences(spark):
    rng = np.random.default_rng(2)
    cases = {
        str(n): rng.standard_cauchy(n).round(1).tolist()
        for n in (1, 2, 3, 4, 5, 50, 401)
    }
    cases |= {
        "outlier": [1, 2, 3, 4, 5, 6, 7, 100],
        "on fence": [1, 2, 3, 4, 5, 6, 7, 12.5],
    }
    df = make_two_arm_df(spark, {case: [values] for case, values in cases.items()})
    expected, outliers = {}, []
    for case, values in cases.items():
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75], method="hazen")
        inliers = [
            v for v in values if q1 - 1.5 * (q3 - q1) <= v <= q3 + 1.5 * (q3 - q1)
        ]
        expected[case] = pytest.approx(
            (len(values), min(q1, *inliers), q1, median, q3, max(q3, *inliers))
        )
        outliers += [(case, "no", value) for value in values if value not in inliers]
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(boxes.box_summary(df, ["stratum"], VALUE))
    } == expected
    assert collect_sorted_rows(
        boxes.find_box_outliers(df, ["stratum"], VALUE)
    ) == sorted(outliers)


def test_t_statistic_is_null_for_degenerate_strata_and_stable_for_large_values(spark):
    cases = {
        "flat": ([0.1] * 3, [0.7] * 3),
        "lone": ([1, 2], []),
        "far": ([1e9, 1e9 + 2], [1e9 + 4, 1e9 + 6]),
    }
    results_df = moments.student_t(
        make_two_arm_df(spark, cases), ["stratum"], VALUE, ARMS
    )
    expected = [("far", pytest.approx(8**0.5)), ("flat", None), ("lone", None)]
    assert collect_sorted_rows(results_df.select("stratum", "t")) == expected


def test_responder_t_test_matches_brute_force(spark, odd_dir):
    strata = run_sql_to_pandas(odd_dir, inference.ARM_POINTS_SQL).groupby(
        ["population", DAY]
    )
    results = inference.responder_t_test(spark, odd_dir).collect()
    assert len(results) == len(strata)
    for population, day, *actual in results:
        no, yes = brute.split_by_arm(strata.get_group((population, day)))
        degrees_of_freedom = len(no) + len(yes) - 2
        t = None
        if len(no) and len(yes) and np.ptp(no) + np.ptp(yes):
            pooled_variance = (
                no.var() * len(no) + yes.var() * len(yes)
            ) / degrees_of_freedom
            t = (yes.mean() - no.mean()) / math.sqrt(
                pooled_variance * (1 / len(no) + 1 / len(yes))
            )
        means = [arm.mean() if len(arm) else None for arm in (no, yes)]
        p_value = None if t is None else brute.student_t_p_value(t, degrees_of_freedom)
        assert actual == pytest.approx([len(no), len(yes), *means, t, p_value])
