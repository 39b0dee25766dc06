"""Test that approximate queries stay within their error bounds on a full trial and on dirty data."""

import math

import numpy as np
import pytest

from cytotally.operators.approximate import (
    approximate_rank_effect,
    five_number_summaries,
    magnitude_bin,
)
from cytotally.operators.measure import Measure
from cytotally.plans import screens
from cytotally.plans.cohort import COHORT_COLUMNS, RESPONSE_ARMS, STRATUM_KEYS
from cytotally.queries import inference, participants
from cytotally.queries.sql_parts import SAMPLES_WITH_SUBJECTS, unpivot_with_percentages
from cytotally.queries.tables import read_samples_and_subjects
from cytotally.schemas import SUBJECTS
from tests import brute
from tests.compare import collect_sorted_rows, run_sql, run_sql_to_pandas
from tests.made_up import make_df, subject

KEYS = [*COHORT_COLUMNS, *STRATUM_KEYS]


@pytest.fixture(params=["odd_dir", "trial_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_by_key(data_dir: str, query: str, num_keys: int) -> dict:
    rows = [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]
    return {row[:num_keys]: row[num_keys:] for row in rows}


def assert_quartiles_within_a_thousandth(summary_df, data_dir):
    query = f"""SELECT {", ".join(KEYS)}, response, list_sort(list(percentage))
                    FROM ({unpivot_with_percentages(SAMPLES_WITH_SUBJECTS)}) WHERE count IS NOT NULL GROUP BY ALL"""
    expected = query_by_key(data_dir, query, 6)
    for *key, n, minimum, q1, median, q3, maximum in summary_df.collect():
        (values,) = expected.pop(tuple(key))
        assert (n, minimum, maximum) == (
            len(values),
            values[0],
            values[-1],
        ) and q1 <= median <= q3
        for probability, quartile in ((0.25, q1), (0.5, median), (0.75, q3)):
            min_rank = math.floor((probability - 0.001) * n)
            max_rank = math.ceil((probability + 0.001) * n + 1)
            assert (
                values[max(min_rank, 1) - 1] <= quartile <= values[min(max_rank, n) - 1]
            )
    assert not expected


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    assert_quartiles_within_a_thousandth(
        inference.approx_box_summary(spark, data_dir), data_dir
    )


def test_duplicate_subject_without_samples_does_not_change_quartiles(spark, trial_dir):
    samples_df, subjects_df = read_samples_and_subjects(spark, trial_dir)
    unmatched_df = make_df(
        spark, SUBJECTS, [subject("sbj-unsampled", age=age) for age in range(17)]
    )
    actual_df = screens.screen_boxes(samples_df, subjects_df.union(unmatched_df))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        screens.screen_boxes(samples_df, subjects_df)
    )


def test_sketches_with_skewed_weights_merge_within_error_bound(spark):
    weight_expr = (
        "CASE WHEN id % 9000 = 7 THEN 5000 WHEN id < 20000 THEN 3 ELSE 1 END AS weight"
    )
    df = spark.range(120_000, numPartitions=7).selectExpr(
        "double(id) AS x", weight_expr
    )
    pdf = df.toPandas()
    values = np.repeat(pdf.x.to_numpy(), pdf.weight)
    _, n, minimum, *quartiles, maximum = five_number_summaries(
        df, [], ["x"], "weight"
    ).first()
    assert (n, minimum, maximum) == (len(values), values[0], values[-1])
    for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
        assert (
            values[int((probability - 0.001) * n)]
            <= quartile
            <= values[int((probability + 0.001) * n)]
        )


def test_magnitude_bins_preserve_order_across_double_range(spark):
    positive = [5e-324, 1e-300, 0.5, 1.0, 1.002, 100.0, 1e308, float("inf")]
    values = [(value,) for value in [*[-v for v in reversed(positive)], 0.0, *positive]]
    bins = [
        row[0]
        for row in spark.createDataFrame(values, "x double")
        .select(magnitude_bin("x", 1024))
        .collect()
    ]
    assert bins == sorted(set(bins))


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    query = f"""
        WITH tagged AS (SELECT 'stored' AS source, * FROM ({SAMPLES_WITH_SUBJECTS})
                        UNION ALL BY NAME SELECT 'delivery' AS source, * FROM cell_counts)
        SELECT coalesce(source, 'combined'), condition, treatment,
               count(*), count(DISTINCT subject), count(DISTINCT sample)
        FROM tagged GROUP BY ROLLUP (source), condition, treatment"""
    expected = query_by_key(data_dir, query, 3)
    for *key, n_rows, n_subjects, n_samples in participants.approx_distinct_counts(
        spark, data_dir
    ).collect():
        expected_n_rows, *distinct_counts = expected.pop(tuple(key))
        assert n_rows == expected_n_rows
        assert [n_subjects, n_samples] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )
    assert not expected


def test_approx_effect_size_is_within_tolerance_in_every_stratum(spark, data_dir):
    expected = {}
    for key, stratum in run_sql_to_pandas(
        data_dir, inference.ALL_COHORT_POINTS_SQL
    ).groupby(KEYS):
        arm_sizes = [len(arm) for arm in brute.split_by_arm(stratum)]
        if all(arm_sizes):
            effect = brute.u_statistic(*brute.split_by_arm(stratum)) / np.prod(
                arm_sizes
            )
            expected[key] = (*arm_sizes, pytest.approx(effect, abs=0.01))
    effects = inference.approx_responder_effect(spark, data_dir).collect()
    assert {row[:5]: row[5:] for row in effects} == expected and len(effects) == len(
        expected
    )


def test_single_bin_stratum_uses_exact_ranks(spark):
    no = 50 + np.array([1, 2, 3, 7]) * 1e-9
    yes = 50 + np.array([3, 4, 5, 8]) * 1e-9
    rows = [(None, "no", value) for value in no.tolist()] + [
        (None, "yes", value) for value in yes.tolist()
    ]
    rows += [("apart", "no", 2.0), ("apart", "yes", 1.0)]
    df = spark.createDataFrame(rows, "stratum string, response string, value double")
    effects_df = approximate_rank_effect(
        df, ["stratum"], Measure("value"), RESPONSE_ARMS
    )
    assert collect_sorted_rows(effects_df) == [
        (None, 4, 4, brute.u_statistic(no, yes) / 16),
        ("apart", 1, 1, 1),
    ]
