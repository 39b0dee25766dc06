import pytest

from cytotally.operators.changes import without_repeats
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize("broadcast", ["10mb", "-1"])
def test_removes_duplicates_and_keeps_distinct_rows_on_hash_collision(
    spark, settings, broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    # Spark's hash functions skip nulls, so the first two rows collide.
    edge_cases = [
        ("x", None),
        (None, "x"),
        (None, None),
        (None, None),
        ("1", "1"),
        ("1", "1"),
    ]
    df = spark.createDataFrame(
        [*edge_cases, *[(str(i), "1") for i in range(200)]], "a string, b string"
    )
    deduplicated_df = without_repeats(df)
    assert (
        collect_sorted_rows(deduplicated_df) == collect_sorted_rows(df.distinct())
        and deduplicated_df.count() == 203
    )


def test_unique_rows_stay_in_original_partitions(spark):
    df = spark.range(1000, numPartitions=3).selectExpr("greatest(id, 1) AS number")
    partition_sizes = without_repeats(df).rdd.glom().map(len).collect()
    assert partition_sizes[:3] == [331, 333, 334] and sum(partition_sizes) == 999
