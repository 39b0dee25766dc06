"""The trial's primary analysis: compare cell frequencies between responders and non-responders.

A *point* is one population's percentage in one sample, labelled with the response and day recorded
for that sample id in the cohort. Its `weight` is the number of times that combination occurs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit, struct, xxhash64

from cytotally.functions.text import map_lookup, slugify
from cytotally.operators import boxes, fdr, ranks
from cytotally.operators.counting import replicate_rows
from cytotally.operators.joins import bloom_filter_size, skew_join, prefilter_for_join
from cytotally.operators.measure import Measure
from cytotally.operators.ordered import VALUE_COUNT_MEASURE, value_counts
from cytotally.operators.sampling import sample_per_group
from cytotally.plans.cohort import (
    BOX_KEYS,
    CELL_COMPOSITION,
    PERCENTAGE_MEASURE,
    RESPONSE_ARMS,
    STRATUM_KEYS,
    Cohort,
    arm_samples,
    prefilter_by_subjects,
    join_subject_attributes,
)
from cytotally.plans.frequencies import FREQUENCIES, save_frequencies
from cytotally.runtime import (
    SizedCheckpoint,
    checkpoint,
    run_concurrently,
    checkpoint_with_stats,
    checkpoint_with_size,
)
from cytotally.schemas import (
    DAY,
    POPULATION_LABELS,
    POPULATIONS,
    SAMPLES,
    SUBJECTS,
    Dataset,
)
from cytotally.sources.store import Store

ALPHA = 0.05
POINT_COLUMNS = ("sample", "population", "percentage", "response", DAY)

TEST_RESULTS = Dataset(
    "responder_comparison",
    f"population string, {DAY} bigint, p_value double, p_adj double",
    "csv",
)
SIGNIFICANT_RESULTS = TEST_RESULTS.renamed("significant_results")
BOX_SUMMARY = Dataset(
    "box_summary",
    f"population string, {DAY} bigint, response string, slug string, label string, n bigint, "
    "lower_whisker double, q1 double, median double, q3 double, upper_whisker double",
    "json",
    partition_by=("slug",),
)


def cohort_labels(
    samples: DataFrame, subjects: DataFrame, cohort: Cohort = Cohort()
) -> DataFrame:
    """Return the cohort's sample ids with their response, day and `weight`."""
    cohort_samples = cohort.samples(samples).filter("sample IS NOT NULL")
    cohort_subjects = cohort.subjects(subjects)
    labelled_samples = join_subject_attributes(
        prefilter_by_subjects(cohort_samples, cohort_subjects),
        cohort_subjects,
        ["response"],
    )
    return labelled_samples.groupBy("sample", "response", DAY).agg(
        expr("sum(weight) AS weight")
    )


def _join_labels(rows: DataFrame, labels: SizedCheckpoint) -> DataFrame:
    return skew_join(
        prefilter_for_join(rows, labels, ["sample"], bloom_filter_size(labels)),
        labels.rows,
        ["sample"],
    )


def normalize_populations(populations: Sequence[str]) -> list[str]:
    """Validate and deduplicate the population names, and return them in `POPULATIONS` order."""
    if not populations or not set(populations) <= set(POPULATIONS):
        raise ValueError(
            f"Choose populations from {POPULATIONS}, not {tuple(populations)}."
        )
    return [population for population in POPULATIONS if population in populations]


def _read_saved_frequencies(
    store: Store, populations: Sequence[str] = POPULATIONS
) -> DataFrame:
    frequencies = store.read(FREQUENCIES).select("sample", "population", "percentage")
    return frequencies.filter(
        col("population").isin(normalize_populations(populations))
    )


def read_saved_points(
    store: Store, cohort: Cohort = Cohort(), populations: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Build the cohort's points from the saved frequencies and the stored tables."""
    labels = checkpoint_with_size(
        cohort_labels(store.read(SAMPLES), store.read(SUBJECTS), cohort)
    )
    return _join_labels(_read_saved_frequencies(store, populations), labels)


def save_frequencies_and_points(store: Store, cohort: Cohort = Cohort()) -> DataFrame:
    """Like `save_frequencies` then `read_saved_points`, but compute the cohort labels during the write."""
    _, labels = run_concurrently(
        store.spark,
        lambda: save_frequencies(store),
        lambda: checkpoint_with_size(
            cohort_labels(store.read(SAMPLES), store.read(SUBJECTS), cohort)
        ),
    )
    return _join_labels(_read_saved_frequencies(store), labels)


def cohort_points(
    samples: DataFrame,
    subjects: DataFrame,
    cohort: Cohort = Cohort(),
    reused: bool = False,
) -> DataFrame:
    """Compute the cohort's points directly from the tables, joining before the unpivot multiplies the rows.

    Set `reused` to checkpoint the joined rows for operators that scan the points several times.
    """
    valid_samples = CELL_COMPOSITION.passing(samples.select("sample", *POPULATIONS))
    labelled_samples = _join_labels(
        valid_samples, checkpoint_with_size(cohort_labels(samples, subjects, cohort))
    )
    return CELL_COMPOSITION.long(
        checkpoint_with_stats(labelled_samples) if reused else labelled_samples,
        ["sample", "response", DAY, "weight"],
    )


def explode_weighted_points(points: DataFrame) -> DataFrame:
    """Convert points to unweighted rows by repeating each one `weight` times."""
    return replicate_rows(points, "weight").select(*POINT_COLUMNS)


def point_counts(points: DataFrame) -> DataFrame:
    """Compute the value counts shared by the tests and box plots, for use with `VALUE_COUNT_MEASURE`."""
    return value_counts(
        points.dropna(subset=DAY), STRATUM_KEYS, PERCENTAGE_MEASURE, by=["response"]
    )


def compare_responders(
    points: DataFrame, measure: Measure = PERCENTAGE_MEASURE
) -> DataFrame:
    """Run a Mann-Whitney test per population and day, with FDR correction across all tests."""
    test_results = ranks.mann_whitney(
        points.dropna(subset=DAY), STRATUM_KEYS, measure, RESPONSE_ARMS
    )
    return fdr.benjamini_hochberg(test_results.drop("u", "method"))


def responder_effects(points: DataFrame) -> DataFrame:
    """Return the arm sizes, U statistic and effect size for each test in `compare_responders`."""
    return ranks.rank_effect(
        points.dropna(subset=DAY), STRATUM_KEYS, PERCENTAGE_MEASURE, RESPONSE_ARMS
    )


def compute_box_summary(
    points: DataFrame, measure: Measure = PERCENTAGE_MEASURE
) -> DataFrame:
    """Compute box plot statistics per population, day and response, with the population's slug and label."""
    summary = boxes.box_summary(
        points.dropna(subset=[DAY, "response"]), BOX_KEYS, measure
    )
    display_columns = {
        "slug": slugify("population"),
        "label": map_lookup("population", POPULATION_LABELS),
    }
    return summary.withColumns(display_columns).select(BOX_SUMMARY.columns)


def find_outliers(points: DataFrame) -> DataFrame:
    """Return the points that fall outside the box plot whiskers."""
    return explode_weighted_points(
        boxes.find_box_outliers(
            points.dropna(subset=[DAY, "response"]), BOX_KEYS, PERCENTAGE_MEASURE
        )
    )


def sample_plot_points(
    samples: DataFrame,
    subjects: DataFrame,
    cohort: Cohort = Cohort(),
    size: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Uniformly sample `size` points from each responder and non-responder box for plotting."""
    # Hash the whole row to distinguish samples that share an id and a percentage.
    hashed_samples = samples.withColumn(
        "_tube", xxhash64(struct(SAMPLES.columns).cast("string"))
    )
    labelled_samples = checkpoint(
        arm_samples(hashed_samples, subjects, cohort).drop("subject", "sample_type")
    )
    points = CELL_COMPOSITION.long(
        labelled_samples, ["sample", "_tube", "response", DAY, "weight"]
    ).filter("count IS NOT NULL")
    sampled_points = sample_per_group(points, BOX_KEYS, "weight", size, seed)
    return sampled_points.select(
        *BOX_KEYS, col("group_size").alias("box_size"), "sample", "percentage"
    )


def sort_for_report(test_results: DataFrame) -> DataFrame:
    """Coalesce test results for single-file output, sorted in `POPULATIONS` order and then by day."""
    population_order = array_position(lit(list(POPULATIONS)), col("population"))
    return test_results.coalesce(1).sortWithinPartitions(population_order, DAY)


def save_significant(
    store: Store, test_results: DataFrame, alpha: float = ALPHA
) -> DataFrame:
    """Save the results with an adjusted p-value of at most `alpha`, or only a header if there are none."""
    return store.replace(
        SIGNIFICANT_RESULTS,
        sort_for_report(fdr.filter_significant(test_results, alpha)),
    )


def save_statistics(store: Store, points: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Save the box plot summary, all test results and the significant ones. Return all saved test results."""
    counts = point_counts(points)

    def save_test_results() -> DataFrame:
        test_results = store.replace(
            TEST_RESULTS,
            sort_for_report(compare_responders(counts, VALUE_COUNT_MEASURE)),
        )
        save_significant(store, test_results, alpha)
        return test_results

    def save_box_summary() -> None:
        store.replace(BOX_SUMMARY, compute_box_summary(counts, VALUE_COUNT_MEASURE))

    return run_concurrently(store.spark, save_test_results, save_box_summary)[0]
