from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from cytotally.operators import resampling
from cytotally.operators.draws import BlockConfig, without_replacement
from cytotally.operators.sampling import sample_per_group
from cytotally.plans import comparison
from cytotally.plans.cohort import BOX_KEYS, RESPONSE_ARMS
from cytotally.queries import analysis, inference
from cytotally.queries.tables import read_samples_and_subjects
from cytotally.schemas import DAY, POPULATIONS
from tests import brute
from tests.compare import collect_sorted_rows, run_sql_to_pandas


@pytest.mark.parametrize("units, block_size", [(103, 10), (10**12 + 7, 3 * 10**11)])
def test_block_allocation_without_replacement_is_hypergeometric(units, block_size):
    draws = np.full(4000, units // 3)
    blocks = [
        pd.DataFrame({"_units": [units], "_block": i})
        for i in range(-(-units // block_size))
    ]
    allocations = [
        BlockConfig(block_size).share(block, draws, without_replacement, [5])[0]
        for block in blocks
    ]
    assert (sum(allocations) == draws).all()
    fraction = draws[0] / units
    variance = (
        block_size * fraction * (1 - fraction) * (units - block_size) / (units - 1)
    )
    assert allocations[1].mean() == pytest.approx(
        block_size * fraction, abs=4 * (variance / len(draws)) ** 0.5
    )
    assert allocations[1].var() == pytest.approx(variance, rel=0.1)


def test_bootstrap_interval_matches_reference_with_more_resamples(spark, trial_dir):
    units = brute.read_cohort_subjects(trial_dir).merge(
        brute.compute_visit_percentages(trial_dir)
    )
    intervals = inference.bootstrap_mean_difference(spark, trial_dir).collect()
    assert (
        len(intervals)
        == len(POPULATIONS) * (units.groupby(DAY).response.nunique() == 2).sum()
    )
    rng = np.random.default_rng(4)
    for population, day, n_no, n_yes, difference, ci_low, ci_high in intervals:
        no, yes = brute.split_by_arm(units[units[DAY] == day], population)
        assert (n_no, n_yes, difference) == (
            len(no),
            len(yes),
            pytest.approx(yes.mean() - no.mean()),
        )
        if min(n_no, n_yes) < 30:
            assert ci_low is ci_high is None
            continue
        means = [rng.choice(arm, (5000, len(arm))).mean(axis=1) for arm in (no, yes)]
        assert 0.005 < (means[1] - means[0] < ci_low).mean() < 0.06
        assert 0.94 < (means[1] - means[0] < ci_high).mean() < 0.995


def test_multi_block_bootstrap_has_expected_interval_width_and_ignores_row_order(spark):
    rng = np.random.default_rng(5)
    responses = rng.choice(["no", "yes", None], 700)
    pdf = pd.DataFrame({"x": rng.normal(size=700).round(1), "response": responses})
    result, reversed_result = (
        resampling.bootstrap_mean_difference(
            df, [], ["x"], RESPONSE_ARMS, blocks=BlockConfig(7)
        ).first()
        for df in map(spark.createDataFrame, (pdf, pdf[::-1]))
    )
    assert result == reversed_result
    standard_error = (
        sum(arm.var() / len(arm) for arm in brute.split_by_arm(pdf, "x")) ** 0.5
    )
    assert result.ci_high - result.ci_low == pytest.approx(
        2 * 1.96 * standard_error, rel=0.12
    )


def permutation_statistics(
    units: pd.DataFrame, values: pd.DataFrame, columns, assignments: np.ndarray
) -> dict:
    """Return the absolute standardized U statistic per (column, day) for each arm assignment.

    `assignments` has one row per permutation and one column per unit, with True marking the first arm.
    """
    statistics = {}
    for day, day_pdf in units.assign(at=range(len(units))).merge(values).groupby(DAY):
        if day_pdf.response.nunique() == 2:
            in_first_arm = assignments[:, day_pdf["at"]]
            n_first = in_first_arm.sum(axis=1)
            n = len(day_pdf)
            for column in columns:
                u = (
                    in_first_arm @ day_pdf[column].rank().to_numpy()
                    - n_first * (n_first + 1) / 2
                )
                stddev = np.sqrt(np.maximum(n_first * (n - n_first), 1) * (n + 1) / 12)
                statistics[column, day] = (
                    np.abs(u - n_first * (n - n_first) / 2) / stddev
                )
    return statistics


def assert_family_p_values(results, units, values, columns, assignments):
    observed = permutation_statistics(
        units, values, columns, (units.response == "no").to_numpy()[None]
    )
    max_statistics = np.max(
        list(permutation_statistics(units, values, columns, assignments).values()),
        axis=0,
    )
    assert len(results) == len(observed)
    for column, day, statistic, p_family in results:
        p = (max_statistics >= statistic - 1e-9).mean()
        assert statistic == pytest.approx(observed[column, day][0])
        assert p_family == pytest.approx(p, abs=4 * (p * (1 - p) / 999) ** 0.5 + 0.003)
    p_values = [row[3] for row in sorted(results, key=lambda row: -row[2])]
    assert p_values == sorted(p_values) and 0.001 <= p_values[0] <= p_values[-1] <= 1


def test_permutation_test_matches_reference_with_more_permutations(spark, odd_dir):
    visits = brute.compute_visit_percentages(odd_dir)
    units = brute.read_cohort_subjects(odd_dir)
    units = units[units.subject.isin(visits.subject)]
    assignments = np.random.default_rng(6).permuted(
        np.tile(units.response == "no", (20_000, 1)), axis=1
    )
    results = inference.permutation_rank_test(spark, odd_dir).collect()
    assert_family_p_values(results, units, visits, POPULATIONS, assignments)


def test_multi_block_permutation_test_matches_full_enumeration(spark):
    units = pd.DataFrame(
        {"subject": [0, *range(9)], "response": ["no"] * 4 + ["yes"] * 6}
    )
    # Day 21 has only responders, so it is not tested and must not affect any permutation's max statistic.
    subjects_by_day = {0: range(9), 7: (1, 2, 3, 5, 6, 7), 21: range(3, 9)}
    values = pd.DataFrame(
        [
            (s, day, float(s + day * (s % 2)), float(s % 3))
            for day, ids in subjects_by_day.items()
            for s in ids
        ],
        columns=["subject", DAY, "x", "y"],
    )
    input_dfs = map(spark.createDataFrame, (units, values))
    results_df = resampling.max_rank_permutation_test(
        *input_dfs, "subject", [DAY], ["x", "y"], RESPONSE_ARMS, blocks=BlockConfig(3)
    )
    all_assignments = np.array(
        [np.isin(range(10), first_arm) for first_arm in combinations(range(10), 4)]
    )
    results = results_df.select("column", DAY, "statistic", "p_family").collect()
    assert_family_p_values(results, units, values, ["x", "y"], all_assignments)


def test_plot_point_sample_is_representative_subset(spark, trial_dir):
    sampled_pdf = analysis.plot_point_sample(spark, trial_dir).toPandas()
    sampled_by_box = sampled_pdf.groupby(list(BOX_KEYS))
    for key, box in run_sql_to_pandas(trial_dir, inference.ARM_POINTS_SQL).groupby(
        list(BOX_KEYS)
    ):
        sampled = sampled_by_box.get_group(key)
        assert (
            len(sampled) == min(500, len(box)) and (sampled.box_size == len(box)).all()
        )
        counts = [
            pdf.fillna({"sample": ""}).value_counts(["sample", "percentage"])
            for pdf in (sampled, box)
        ]
        assert counts[0].sub(counts[1], fill_value=0).max() <= 0
        ecdfs = [
            np.sort(pdf.percentage).searchsorted(box.percentage, "right") / len(pdf)
            for pdf in (sampled, box)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.12


def test_small_samples_from_dirty_data_ignore_row_order(spark, odd_dir):
    samples, subjects = read_samples_and_subjects(spark, odd_dir)
    original = collect_sorted_rows(
        comparison.sample_plot_points(samples, subjects, size=5)
    )
    repartitioned = collect_sorted_rows(
        comparison.sample_plot_points(samples.repartition(3), subjects, size=5)
    )
    box_sizes = (
        run_sql_to_pandas(odd_dir, inference.ARM_POINTS_SQL)
        .groupby(list(BOX_KEYS))
        .size()
    )
    assert original == repartitioned and len(original) == box_sizes.clip(upper=5).sum()


def test_sampling_treats_weights_as_row_counts(spark):
    weighted_names_expr = (
        "inline(array(('rare', 2L), ('common', 3L), ('usual', 5L))) AS (name, weight)"
    )
    low_weight_df = spark.range(3000).selectExpr("id AS box", weighted_names_expr)
    high_weight_df = low_weight_df.where("box = 0").selectExpr(
        "-1L AS box", "name", "weight * 1000000000000 AS weight"
    )
    sampled_pdf = sample_per_group(
        low_weight_df.union(high_weight_df), ["box"], "weight", size=4, seed=1
    ).toPandas()
    counts = pd.crosstab(sampled_pdf.box, sampled_pdf.name)
    assert len(counts) == 3001 and (counts.sum(axis=1) == 4).all()
    hypergeometric_pmf = [70 / 210, 112 / 210, 28 / 210]
    assert (np.bincount(counts.rare.loc[0:]) / 3000).tolist() == pytest.approx(
        hypergeometric_pmf, abs=0.03
    )
