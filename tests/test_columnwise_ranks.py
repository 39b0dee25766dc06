"""Check that rank tests on wide-format data match the same tests on unpivoted data."""

import pytest
from pyspark.sql.functions import expr

from cytotally.operators import levels, ranks
from cytotally.operators.measure import Arms, Measure, Measures
from cytotally.queries import inference, modelling
from tests.compare import collect_sorted_rows


@pytest.fixture
def packed_rows(monkeypatch) -> list:
    """Capture the DataFrames passed to `levels._runs` to build sorted runs."""
    captured_dfs, build_runs = [], levels._runs
    monkeypatch.setattr(
        levels,
        "_runs",
        lambda df, *args: captured_dfs.append(df) or build_runs(df, *args),
    )
    return captured_dfs


@pytest.mark.parametrize("keys", [["kind"], []])
def test_mann_whitney_on_wide_input_matches_unpivoted_input(spark, monkeypatch, keys):
    for name, size in {
        "_SORTED_ROWS": 500,
        "_RUN_LEVELS": 50,
        "_SLICE_LEVELS": 128,
    }.items():
        monkeypatch.setattr(levels, name, size)
    wide_df = spark.range(6000, numPartitions=3).selectExpr(
        "CASE WHEN id < 5 THEN 'few' WHEN id % 3 > 0 THEN 'many' END AS kind",
        "id % 2 AS arm",
        "id % 4 + 1 AS weight",
        "double(hash(id)) AS smooth",
        "if(id % 7 = 0 OR id < 5, NULL, double(id % 11)) AS tied",
        "double(NULL) AS absent",
    )
    columns = ("smooth", "tied", "absent")
    arms = Arms("arm", 0, 1)
    strata = [*keys, "name"]
    long_df = wide_df.unpivot(
        ["kind", "arm", "weight"], list(columns), "name", "x"
    ).dropna(subset="x")
    expected = collect_sorted_rows(
        ranks.mann_whitney(long_df, strata, Measure("x", "weight"), arms)
    )
    actual = collect_sorted_rows(
        ranks.mann_whitney(wide_df, strata, Measures(columns, "name", "weight"), arms)
    )
    assert actual == [
        (*row[:-1], pytest.approx(row[-1], rel=1e-12)) for row in expected
    ]


def test_imputation_sorts_one_row_per_completed_visit(spark, odd_dir, packed_rows):
    results_df = modelling.missing_visit_imputation(spark, odd_dir)
    n_observations = results_df.agg(expr("sum(n_no + n_yes)")).first()[0]
    assert [df.count() for df in packed_rows] == [10 * n_observations // 5]


def test_all_cohorts_screen_sorts_one_row_per_sample(spark, trial_dir, packed_rows):
    n_observations = (
        inference.all_cohorts_screen(spark, trial_dir)
        .agg(expr("sum(n_no + n_yes)"))
        .first()[0]
    )
    assert packed_rows[0].count() < n_observations / 4
