"""Test that cohort reports do not shuffle samples from subjects outside the cohort."""

import pytest

from cytotally.plans import comparison, subset
from cytotally.schemas import DAY, POPULATIONS
from tests.tasks import logged_tasks


@pytest.mark.parametrize("joined", [comparison.cohort_labels, subset.baseline_subset])
def test_samples_outside_cohort_are_not_shuffled(spark, settings, tmp_path, joined):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ids_df = spark.range(20_000)
    samples_df = ids_df.selectExpr(
        "string(id) AS sample",
        "string(id) AS subject",
        "'PBMC' AS sample_type",
        f"0L AS {DAY}",
        *[f"id AS {population}" for population in POPULATIONS],
    )
    subjects_df = ids_df.selectExpr(
        "string(id) AS subject",
        "'prj1' AS project",
        "if(id % 50 = 0, 'melanoma', 'healthy') AS condition",
        "id AS age",
        "'F' AS sex",
        "'miraclib' AS treatment",
        "'yes' AS response",
    )
    with logged_tasks(spark, tmp_path / "log") as tasks:
        actual = joined(samples_df, subjects_df).collect()
    assert sorted(int(row["sample"]) for row in actual) == list(range(0, 20_000, 50))
    assert sum(task.shuffled for task in tasks) < 5000
