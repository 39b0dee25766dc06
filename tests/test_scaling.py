"""Tests that skew-handling optimizations preserve results and appear in the query plans."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, lit, spark_partition_id

from cytotally.operators import boxes, ranks
from cytotally.operators.components import (
    connected_components,
    build_shared_value_edges,
)
from cytotally.operators.counting import replicate_rows
from cytotally.operators.joins import apply_bloom_filter, skew_join, prefilter_for_join
from cytotally.operators.measure import Arms, Measure
from cytotally.operators.ordered import (
    SLICE_COLUMN,
    with_bounded_window_columns,
    slice_by_range,
    with_running_aggregates,
    slice_by_value,
)
from cytotally.plans import comparison, frequencies
from cytotally.queries import checks, steps
from cytotally.queries.tables import (
    create_scratch_store,
    read_table,
    read_samples_and_subjects,
    table_path,
)
from cytotally.runtime import checkpoint_with_stats, checkpoint_with_size
from cytotally.schemas import DAY, POPULATIONS, SAMPLES, SUBJECTS
from tests.compare import collect_sorted_rows
from tests.tasks import logged_tasks

# Force shuffle joins and skewed partition splitting so that small tables behave like large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
    "spark.sql.shuffle.partitions": "24",
}


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def unevenly_sliced(spark):
    """Return a DataFrame with three groups, one with a null key, in slices ranging from one row to dozens."""
    rng, rows, slice_id = random.Random(7), [], 0
    for i in range(300):
        slice_id += rng.random() < (0.7 if i < 60 else 0.04)
        rows.append(
            (
                rng.choice(["hot", "hot", "hot", "cold", None]),
                i,
                rng.randrange(100),
                slice_id,
            )
        )
    return spark.createDataFrame(
        rows, f"key string, at int, value int, {SLICE_COLUMN} int"
    )


@pytest.mark.parametrize("how", ["sum", "min", "max"])
def test_running_aggregate_matches_native_window(unevenly_sliced, how):
    window = Window.partitionBy("key")
    aggregate = getattr(F, how)("value")
    expected = unevenly_sliced.select(
        "*", aggregate.over(window.orderBy("at")), aggregate.over(window)
    )
    assert collect_sorted_rows(
        with_running_aggregates(
            unevenly_sliced, ["key"], ["at"], how, {"x": col("value")}
        )
    ) == collect_sorted_rows(expected)


def test_bounded_window_matches_native_window(unevenly_sliced):
    def build_columns(window):
        return {
            "behind": F.sum("value").over(window.rowsBetween(-3, -1)),
            "ahead": lead("value", 3).over(window),
        }

    expected = unevenly_sliced.withColumns(
        build_columns(Window.partitionBy("key").orderBy("at"))
    )
    assert collect_sorted_rows(
        with_bounded_window_columns(unevenly_sliced, ["key"], ["at"], 3, build_columns)
    ) == collect_sorted_rows(expected)


def test_value_slices_are_monotonic_and_group_signed_zeros(spark):
    values = [
        -float("inf"),
        *map(float, range(-40, 0)),
        -0.0,
        *map(float, range(40)),
        float("inf"),
    ]
    df = spark.createDataFrame(enumerate([*values, None]), "at int, _value double")
    *slice_ids, null_slice_id = [
        row[SLICE_COLUMN] for row in slice_by_value(df).orderBy("at").collect()
    ]
    assert slice_ids == sorted(slice_ids) and len(set(slice_ids)) > 10
    assert slice_ids[41] == slice_ids[42] == null_slice_id


def test_range_slices_split_a_single_key(spark):
    df = spark.range(4000).withColumn("key", lit("hot"))
    assert (
        slice_by_range(df, ["key", "id"])
        .groupBy(SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1500
    )


@pytest.mark.parametrize(
    "how, null_safe", [("inner", False), ("left", True), ("left_semi", False)]
)
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, settings, capsys, how, null_safe
):
    settings(LARGE_SCALE_CONF)
    ids = spark.range(60_000, numPartitions=4)
    facts = ids.selectExpr("if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS x")
    totals = spark.range(2000).groupBy(expr("id % 1000 AS key")).count()
    result = skew_join(facts, totals, ["key"], how, null_safe).groupBy("key").max()
    assert len(result.collect()) == 1000
    assert "skew=true" in get_query_plan(result, capsys)


def test_null_sample_ids_do_not_cause_partition_skew(spark, settings, tmp_path):
    ids = spark.range(30_000)
    samples = ids.selectExpr(
        "if(id % 3 = 0, NULL, string(id)) AS sample",
        "string(id) AS subject",
        "'PBMC' AS sample_type",
    )
    subjects = ids.selectExpr(
        "string(id) AS subject", "'melanoma' AS condition", "'miraclib' AS treatment"
    )
    for table, df in {SAMPLES: samples, SUBJECTS: subjects}.items():
        df.write.parquet(table_path(tmp_path, table))
    settings(LARGE_SCALE_CONF)
    joined = steps.join_samples_subjects(spark, tmp_path)
    partition_sizes = joined.select(spark_partition_id()).toPandas().value_counts()
    assert partition_sizes.sum() == 30_000 and partition_sizes.max() < 2000


@pytest.mark.parametrize(
    "operator, expected",
    [
        (
            lambda df: ranks.rank_effect(
                df, [], Measure("x"), Arms("arm", 0, 1)
            ).select("u"),
            124_999_750_000,
        ),
        (
            lambda df: ranks.with_ranks(df, [], Measure("x")).agg(
                F.max("centred_rank")
            ),
            499_999.5,
        ),
        (
            lambda df: boxes.box_summary(df, ["kind"], Measure("x")).select("median"),
            20.005999995,
        ),
    ],
    ids=["u", "ranks", "box"],
)
def test_values_in_narrow_range_are_distributed_across_tasks(
    spark, settings, tmp_path, operator, expected
):
    settings({"spark.sql.shuffle.partitions": "24"})
    df = spark.range(10**6).selectExpr(
        "20.001D + id / 1e8 AS x", "id % 2 AS arm", "'one' AS kind"
    )
    with logged_tasks(spark, tmp_path / "log") as tasks:
        assert collect_sorted_rows(operator(df)) == [
            (pytest.approx(expected, rel=1e-12),)
        ]
    assert max(task.fetched for task in tasks) < 250_000


def test_only_cohort_frequencies_are_shuffled(spark, settings, trial_dir, tmp_path):
    store = create_scratch_store(spark, trial_dir, SUBJECTS, SAMPLES)
    total_count = frequencies.save_frequencies(store).count()
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    points = comparison.read_saved_points(store)
    with logged_tasks(spark, tmp_path / "log") as tasks:
        cohort_count = points.count()
    assert sum(task.shuffled for task in tasks) < 1.5 * cohort_count < total_count / 2


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark):
    df = spark.range(5000)
    keys_df = spark.range(0, 5000, 10)
    for num_words, max_rows in ((1, 5000), (500, 550)):
        retained_ids = {
            row.id
            for row in apply_bloom_filter(df, keys_df, ["id"], num_words).collect()
        }
        assert retained_ids >= set(range(0, 5000, 10)) and len(retained_ids) <= max_rows


def test_prefilter_is_skipped_when_keys_are_broadcastable_or_exceed_filter_capacity(
    spark, settings
):
    df = spark.range(5000)
    keys_df = spark.range(0, 5000, 10)
    assert (
        prefilter_for_join(df, checkpoint_with_size(keys_df), ["id"], words=500) is df
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "1kb"})
    assert prefilter_for_join(df, checkpoint_with_size(keys_df), ["id"], words=49) is df
    assert (
        500
        <= prefilter_for_join(
            df, checkpoint_with_size(keys_df), ["id"], words=50
        ).count()
        < 1000
    )


def test_box_summary_scans_input_once(spark, tmp_path):
    df = checkpoint_with_stats(
        spark.range(100_000).selectExpr(
            "id % 2 AS kind", "if(id < 10, 1000, id % 100) AS x"
        )
    )
    with logged_tasks(spark, tmp_path / "log") as tasks:
        summary = collect_sorted_rows(boxes.box_summary(df, ["kind"], Measure("x")))
    assert summary == [(0, 50_000, 0, 24, 50, 74, 98), (1, 50_000, 1, 25, 51, 75, 99)]
    assert sum(task.scanned for task in tasks) < 101_000


def test_duplicate_join_keys_in_both_tables_do_not_cause_row_explosion(spark):
    """Fully materializing these many-to-many joins would produce 8e12 rows per population."""
    ids = spark.range(20_000)
    samples = ids.selectExpr(
        "'sample1' AS sample",
        "'sbj1' AS subject",
        "'PBMC' AS sample_type",
        f"0L AS {DAY}",
        *[f"id + {i} AS {population}" for i, population in enumerate(POPULATIONS)],
    )
    subjects = ids.selectExpr(
        "'sbj1' AS subject",
        "'melanoma' AS condition",
        "'miraclib' AS treatment",
        "id AS age",
        "if(id < 5000, 'no', 'yes') AS response",
    )
    effects = comparison.responder_effects(comparison.cohort_points(samples, subjects))
    expected = (2 * 10**12, 6 * 10**12, pytest.approx(0.5))
    assert collect_sorted_rows(effects.select("n_no", "n_yes", "effect")) == [
        expected
    ] * len(POPULATIONS)


def test_replicates_rows_across_chunks(spark):
    df = spark.createDataFrame(
        [("a", 1), ("b", 4), ("c", 9)], "name string, times bigint"
    )
    expected = [
        (name, copy_index)
        for name, num_copies in df.collect()
        for copy_index in range(num_copies)
    ]
    assert collect_sorted_rows(replicate_rows(df, "times", chunk=4)) == expected


def test_connected_components_labels_long_chains_and_large_stars_with_min_node(spark):
    chain = random.Random(8).sample([f"c{i}" for i in range(120)], 120)
    star = [f"s{i}" for i in range(500)]
    rows = [
        (node, f"link{i + offset}") for i, node in enumerate(chain) for offset in (0, 1)
    ]
    rows += [(node, "hub") for node in star]
    rows += [("alone", "x"), ("alone", "x"), (None, "x"), ("c1", None), ("s1", None)]
    edges = build_shared_value_edges(
        spark.createDataFrame(rows, "node string, value string"), "node", "value"
    )
    assert edges.count() == 119 + 499
    expected = sorted(
        (node, min(component), len(component))
        for component in (chain, star)
        for node in component
    )
    assert collect_sorted_rows(connected_components(edges, task_edges=20)) == expected


def test_frequencies_plan_has_no_join_shuffle_or_python_udf(spark, odd_dir, capsys):
    plan = get_query_plan(
        frequencies.relative_frequencies(read_table(spark, odd_dir, SAMPLES)), capsys
    )
    assert not re.search("Join|Exchange|Python", plan)


def test_cohort_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir, capsys):
    labels = comparison.cohort_labels(*read_samples_and_subjects(spark, odd_dir))
    plan = get_query_plan(labels, capsys) + get_query_plan(
        steps.strata_grid(spark, odd_dir), capsys
    )
    pushed_filters = " ".join(re.findall("PushedFilters.*", plan))
    for predicate in ("condition,melanoma", "treatment,miraclib", "sample_type,PBMC"):
        assert f"EqualTo({predicate})" in pushed_filters
    assert not re.search("ReadSchema.*(project|sex)|Python|Cartesian|NestedLoop", plan)


def test_row_level_checks_share_one_scan_per_table(spark, odd_dir, capsys):
    assert (
        get_query_plan(checks.check_not_null(spark, odd_dir), capsys).count(
            "ReadSchema"
        )
        == 2
    )
