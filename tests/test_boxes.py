"""Test box plot statistics against NumPy on distributions with edge-case Tukey fences."""

import numpy as np
import pandas as pd
import pytest

from cytotally.operators import boxes
from cytotally.operators.measure import Measure
from cytotally.operators.ordered import VALUE_COUNT_MEASURE, value_counts


def make_distributions() -> dict[str | None, np.ndarray]:
    rng = np.random.default_rng(0)
    return {
        "bell": rng.normal(size=3000),
        "heavy tails": rng.standard_cauchy(3000),
        "ties": rng.poisson(3, 3000).astype(float),
        # The histogram bin containing a quartile spans the gap, so the bounds on the fence are very wide.
        "gap": np.concatenate([rng.normal(size=3000), [1e6], 1e6 + rng.random(999)]),
        "on the fences": np.array([-3.5, -3, 0, 0, 0, 1, 1, 2, 2, 2, 5, 5.5]),
        None: np.array([7.0]),
        **{f"few {n}": rng.standard_cauchy(n) for n in range(2, 30)},
    }


def reference_box_stats(values: np.ndarray) -> list[float]:
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75], method="hazen")
    inliers = values[
        (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
    ]
    return [
        len(values),
        inliers.min(initial=q1),
        q1,
        median,
        q3,
        inliers.max(initial=q3),
    ]


@pytest.fixture(scope="module")
def counts(spark):
    pdf = pd.DataFrame(
        [
            (name, value)
            for name, values in make_distributions().items()
            for value in values
        ]
    )
    return value_counts(
        spark.createDataFrame(pdf, "shape string, x double"), ["shape"], Measure("x")
    )


@pytest.mark.parametrize("lane_slices", [1, 16])
def test_box_summary_matches_numpy(counts, monkeypatch, lane_slices):
    monkeypatch.setattr(boxes, "_LANE_SLICES", lane_slices)
    actual = boxes.box_summary(counts, ["shape"], VALUE_COUNT_MEASURE).collect()
    expected = {
        name: pytest.approx(reference_box_stats(values), rel=1e-12)
        for name, values in make_distributions().items()
    }
    assert (
        len(actual) == len(expected)
        and {row.shape: list(row[1:]) for row in actual} == expected
    )


def test_box_summary_without_group_keys_returns_one_row(counts):
    (actual,) = boxes.box_summary(counts, [], VALUE_COUNT_MEASURE).collect()
    assert list(actual) == pytest.approx(
        reference_box_stats(np.concatenate(list(make_distributions().values()))),
        rel=1e-12,
    )


def test_bins_per_task_are_bounded_for_wide_candidate_ranges(counts):
    candidate_bins_df = boxes._select_candidate_bins(
        boxes._build_histogram(counts, ["shape"]), ["shape"]
    )
    bin_counts = candidate_bins_df.groupBy("shape", "_lane").count().toPandas()
    assert bin_counts["count"].max() <= boxes._LANE_SLICES + 6
    assert (
        (bin_counts["shape"] == "gap").sum()
        > 1
        == (bin_counts["shape"] == "bell").sum()
    )
