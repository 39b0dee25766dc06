import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from cytotally.operators.differences import ValueBlock, select
from cytotally.operators.measure import Arms, Measure
from cytotally.operators.shift import hodges_lehmann
from cytotally.queries import inference
from cytotally.schemas import DAY
from tests import brute
from tests.compare import collect_sorted_rows, run_sql_to_pandas

ARMS = Arms("response", "no", "yes")
WEIGHTED_MEASURE = Measure("percentage", "weight")
BOTH_EXECUTION_MODES = pytest.mark.parametrize(
    "limits",
    [{}, {"task_values": 5, "block_size": 16}],
    ids=["in one task", "in blocks"],
)


def brute_force_shift_estimates(points: pd.DataFrame, keys: list[str]) -> list[tuple]:
    estimates = []
    for key, stratum in points.groupby(keys):
        no, yes = brute.split_by_arm(stratum)
        differences = np.sort(np.subtract.outer(yes, no), axis=None)
        if num_pairs := len(differences):
            k = math.floor(
                num_pairs / 2 - 1.96 * math.sqrt(num_pairs * (len(stratum) + 1) / 12)
            )
            interval = (differences[k - 1], differences[-k]) if k >= 1 else (None, None)
            estimates.append(
                (*key, len(no), len(yes), np.median(differences), *interval)
            )
    return estimates


def test_responder_shift_equals_median_of_pairwise_differences(spark, odd_dir):
    expected = brute_force_shift_estimates(
        run_sql_to_pandas(odd_dir, inference.ARM_POINTS_SQL), ["population", DAY]
    )
    assert (
        collect_sorted_rows(inference.responder_shift_estimate(spark, odd_dir))
        == expected
    )


@BOTH_EXECUTION_MODES
def test_shift_matches_brute_force_exactly(spark, limits):
    rng = np.random.default_rng(3)
    distributions = {
        "smooth": rng.normal(20, 5, 500),
        "lattice": rng.integers(0, 60, 500) * 100 / 59,
        "wild": rng.standard_cauchy(300) ** 3,
        "one hot value": np.where(rng.random(400) < 0.4, 0, rng.normal(20, 5, 400)),
        "few": np.arange(6.0) ** 2,
        "constant": np.full(8, 7.0),
    }
    pdf = pd.concat(
        [
            pd.DataFrame({"stratum": name, "percentage": values})
            for name, values in distributions.items()
        ],
        ignore_index=True,
    )
    pdf["response"] = np.resize(["no", "yes"], len(pdf))
    pdf["weight"] = np.where(pdf.stratum == "few", 1, rng.integers(1, 4, len(pdf)))
    estimates = hodges_lehmann(
        spark.createDataFrame(pdf), ["stratum"], WEIGHTED_MEASURE, ARMS, **limits
    )
    assert collect_sorted_rows(estimates) == brute_force_shift_estimates(
        pdf.loc[pdf.index.repeat(pdf.weight)], ["stratum"]
    )


@BOTH_EXECUTION_MODES
def test_shift_handles_pair_counts_exceeding_int64(spark, limits):
    rows = [
        (arm, value + offset, 10**12)
        for arm, offset in (("no", 0), ("yes", 5))
        for value in (1.0, 2.0, 4.0)
    ]
    df = spark.createDataFrame(
        rows, "response string, percentage double, weight bigint"
    )
    estimate = hodges_lehmann(
        df.selectExpr("*", "1 AS stratum"),
        ["stratum"],
        WEIGHTED_MEASURE,
        ARMS,
        **limits,
    )
    assert estimate.first()[3:] == (5, 5, 5)


def test_pairwise_difference_selection_has_low_memory_overhead():
    size = 200_001
    x, y = (
        ValueBlock(np.arange(size) + offset, np.ones(size, np.int64))
        for offset in (0.0, 0.25)
    )
    tracemalloc.start()
    median = select(x, y, (size * size + 1) // 2)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert median == 0.25 and peak_bytes < 3 * x.values.nbytes
