"""Individual steps of the core analysis, for inspecting or benchmarking intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cytotally.functions.text import display_name, map_lookup, slugify
from cytotally.operators import fdr, ranks
from cytotally.operators.counting import count_distinct_by
from cytotally.operators.joins import skew_join
from cytotally.operators.ordered import with_row_number
from cytotally.plans import comparison, dashboard, frequencies, load, screens, subset
from cytotally.plans.cohort import (
    CELL_COMPOSITION,
    PERCENTAGE_MEASURE,
    RESPONSE_ARMS,
    STRATUM_KEYS,
    Cohort,
)
from cytotally.queries import analysis, inference
from cytotally.queries.sql_parts import (
    COUNT_COLUMNS,
    DELIVERED_SAMPLES,
    POPULATION_LABEL_EXPR,
    SUBJECT_COLUMNS,
    TOTAL_COUNT_EXPR,
    with_adjusted_p_values,
    union,
    unpivoted,
)
from cytotally.queries.tables import (
    create_scratch_store,
    read_table,
    read_samples_and_subjects,
)
from cytotally.schemas import (
    DAY,
    DELIVERY,
    LOOKUPS,
    POPULATION_LABELS,
    POPULATIONS,
    SAMPLES,
    SUBJECTS,
)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.cohort_points(*read_samples_and_subjects(spark, data_dir))


def _cells_per_population(spark: SparkSession, data_dir: str) -> DataFrame:
    counts_df = CELL_COMPOSITION.unpivot(read_table(spark, data_dir, SAMPLES), [])
    return counts_df.groupBy("population").agg(expr("sum(count) AS cells"))


_CELLS_PER_POPULATION_SQL = f"""
SELECT population, sum(count)::BIGINT AS cells FROM ({unpivoted("FROM samples")}) GROUP BY population"""


# Scans and sinks


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each sample's counts from the store with a SQL query."""
    return create_scratch_store(spark, data_dir, SAMPLES).sql(
        f"SELECT sample, {COUNT_COLUMNS} FROM {{samples}}", SAMPLES
    )


SAMPLE_COUNTS_SQL = f"SELECT sample, {COUNT_COLUMNS} FROM samples"


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each sample's subject and collection day, pruning all other columns."""
    return read_table(spark, data_dir, SAMPLES).select("sample", "subject", DAY)


SAMPLE_VISITS_SQL = f"SELECT sample, subject, {DAY} FROM samples"


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the samples table with the delivered samples and read it back."""
    delivered_df = load.split(read_table(spark, data_dir, DELIVERY), SAMPLES)
    return create_scratch_store(spark, data_dir, SAMPLES).replace(SAMPLES, delivered_df)


DELIVERED_SAMPLES_SQL = DELIVERED_SAMPLES


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered subjects, including existing ones, to the subjects table and read it back."""
    store = create_scratch_store(spark, data_dir, SUBJECTS)
    store.append(SUBJECTS, distinct_rows(spark, data_dir))
    return store.read(SUBJECTS)


DELIVERED_SUBJECTS_SQL = f"SELECT DISTINCT {SUBJECT_COLUMNS} FROM cell_counts"
APPENDED_SUBJECTS_SQL = f"FROM subjects UNION ALL {DELIVERED_SUBJECTS_SQL}"


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the frequencies as Parquet, without sorting or validation, and read them back."""
    frequencies_df = frequencies.relative_frequencies(
        read_table(spark, data_dir, SAMPLES)
    )
    return create_scratch_store(spark, data_dir).replace(
        frequencies.FREQUENCIES, frequencies_df
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the subjects as a CSV report and read them back, distinguishing nulls from empty strings."""
    report = SUBJECTS.renamed("subject_listing", format="csv")
    return create_scratch_store(spark, data_dir).replace(
        report, read_table(spark, data_dir, SUBJECTS)
    )


SUBJECTS_SQL = f"SELECT {SUBJECT_COLUMNS} FROM subjects"


def json_scan_group(
    spark: SparkSession, data_dir: str, label: str = "CD4 T-Cell"
) -> DataFrame:
    """Read one population's box plot summary, scanning only that population's JSON output."""
    store = create_scratch_store(spark, data_dir)
    store.replace(
        comparison.BOX_SUMMARY, comparison.compute_box_summary(_points(spark, data_dir))
    )
    return dashboard.read_box_summary(store, label)


CD4_BOXES_SQL = f"FROM ({analysis.BOX_SUMMARY_SQL}) WHERE population = 'cd4_t_cell'"


# Projections, filters and reshaping


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each delivered sample and its type, aliased to the lookup tables' column name."""
    return read_table(spark, data_dir, DELIVERY).select(
        "sample", col("sample_type").alias("name")
    )


DELIVERED_TYPES_SQL = "SELECT sample, sample_type AS name FROM cell_counts"


def cohort_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter subjects by the cohort's condition and treatment."""
    return Cohort().subjects(read_table(spark, data_dir, SUBJECTS))


COHORT_SUBJECTS_SQL = (
    f"{SUBJECTS_SQL} WHERE condition = 'melanoma' AND treatment = 'miraclib'"
)


def significant_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responder tests with an adjusted p-value of at most 0.05, as in the saved report."""
    tests_df = comparison.compare_responders(_points(spark, data_dir))
    return fdr.filter_significant(tests_df, comparison.ALPHA).select(
        comparison.TEST_RESULTS.columns
    )


def significant_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved responder tests that pass the dashboard filter: adjusted p-value strictly below 0.05."""
    store = create_scratch_store(spark, data_dir)
    store.replace(
        comparison.TEST_RESULTS, comparison.compare_responders(_points(spark, data_dir))
    )
    return dashboard.significance_table(store, significant_only=True)


SIGNIFICANT_INCLUSIVE_SQL = (
    f"FROM ({analysis.RESPONDER_COMPARISON_SQL}) WHERE p_adj <= 0.05"
)
SIGNIFICANT_STRICT_SQL = (
    f"FROM ({analysis.RESPONDER_COMPARISON_SQL}) WHERE p_adj < 0.05"
)


def unpivot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the counts to one row per sample and population, keeping null counts."""
    return CELL_COMPOSITION.unpivot(read_table(spark, data_dir, SAMPLES), ["sample"])


LONG_COUNTS_SQL = f"SELECT sample, population, count FROM ({unpivoted('FROM samples')})"


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort samples by subject, day and ID, nulls first, and add the row number as `position`."""
    sort_cols = ["subject", DAY, "sample"]
    numbered_df = with_row_number(
        read_table(spark, data_dir, SAMPLES).select(sort_cols), [], sort_cols
    )
    return numbered_df.select("position", *sort_cols).orderBy("position")


SORTED_SAMPLES_SQL = f"""
SELECT row_number() OVER (ORDER BY subject NULLS FIRST, {DAY} NULLS FIRST, sample NULLS FIRST) AS position,
       subject, {DAY}, sample FROM samples"""


# Joins


def join_samples_subjects(
    spark: SparkSession, data_dir: str, cohort: Cohort = Cohort()
) -> DataFrame:
    """Join the cohort's samples to their subjects, returning each sample's response and day."""
    samples_df, subjects_df = read_samples_and_subjects(spark, data_dir)
    joined_df = skew_join(
        cohort.samples(samples_df), cohort.subjects(subjects_df), ["subject"]
    )
    return joined_df.select("sample", "response", DAY)


def join_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join long-format percentages to long-format counts on sample and population."""
    percentages_df = CELL_COMPOSITION.unpivot(
        percent_of_total(spark, data_dir), ["sample"], "percentage"
    )
    return skew_join(
        percentages_df, unpivot_counts(spark, data_dir), ["sample", "population"]
    )


ALIGNED_COUNTS_SQL = f"""
FROM (SELECT sample, population, count * 100 / nullif(total_count, 0) AS percentage
      FROM ({unpivoted("FROM samples")}))
JOIN ({LONG_COUNTS_SQL}) USING (sample, population)"""


def join_frequencies_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohort's labelled frequencies directly from the base tables."""
    return comparison.explode_weighted_points(_points(spark, data_dir))


def join_filtered_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline subset without sorting or saving it."""
    return subset.baseline_subset(*read_samples_and_subjects(spark, data_dir))


# Aggregations


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a delivery's distinct subject rows. Conflicting rows with the same ID are all kept."""
    return load.split(read_table(spark, data_dir, DELIVERY), SUBJECTS)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each delivery column that has a lookup table."""
    delivery_df = read_table(spark, data_dir, DELIVERY)
    return delivery_df.unpivot([], list(LOOKUPS), "column_name", "value").distinct()


DELIVERED_VALUES_SQL = union(
    f"SELECT DISTINCT '{column}' AS column_name, {column} AS value FROM cell_counts"
    for column in LOOKUPS
)


def count_distinct_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct stored subjects in each project."""
    return count_distinct_by(
        read_table(spark, data_dir, SUBJECTS), "subject", "project"
    )


SUBJECTS_PER_PROJECT_SQL = (
    "SELECT project, count(DISTINCT [subject]) AS count FROM subjects GROUP BY project"
)


# Statistical tests


def strata_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample sizes of both arms for each population and day in the cohort."""
    arm_size_exprs = [
        expr(
            f"sum(if(response = '{arm}' AND percentage IS NOT NULL, weight, 0)) AS n_{arm}"
        )
        for arm in (RESPONSE_ARMS.first, RESPONSE_ARMS.second)
    ]
    return (
        _points(spark, data_dir)
        .dropna(subset=DAY)
        .groupBy(*STRATUM_KEYS)
        .agg(*arm_size_exprs)
    )


ARM_SIZES_SQL = f"SELECT * EXCLUDE (u, effect) FROM ({analysis.RESPONDER_EFFECTS_SQL})"


def mann_whitney_asymptotic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the responder tests using the normal approximation, regardless of arm size."""
    points_df = _points(spark, data_dir).dropna(subset=DAY)
    return ranks.mann_whitney(
        points_df, STRATUM_KEYS, PERCENTAGE_MEASURE, RESPONSE_ARMS, allow_exact=False
    ).drop("method")


NORMAL_TESTS_SQL = f"""
SELECT population, {DAY}, n_no, n_yes, u, tail AS p_value FROM ({analysis.RESPONDER_TESTS_SQL})"""


def mann_whitney_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-project responder tests that are small enough to use the exact method."""
    tests_df = screens.run_project_tests(*read_samples_and_subjects(spark, data_dir))
    return tests_df.filter("method = 'exact'").drop("method")


EXACT_TESTS_SQL = f"SELECT * EXCLUDE (method) FROM ({inference.PROJECT_TESTS_SQL}) WHERE method = 'exact'"


def benjamini_hochberg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply false discovery rate correction to each project's responder tests separately."""
    return fdr.benjamini_hochberg(
        screens.run_project_tests(*read_samples_and_subjects(spark, data_dir)),
        ["project"],
    )


ADJUSTED_PER_PROJECT_SQL = f"""
SELECT * EXCLUDE (scaled) FROM ({with_adjusted_p_values(inference.PROJECT_TESTS_SQL, "project")})"""


# Scalar functions


def row_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's total cell count."""
    return CELL_COMPOSITION.with_total(read_table(spark, data_dir, SAMPLES)).select(
        "sample", "total_count"
    )


TOTALS_SQL = f"SELECT sample, {TOTAL_COUNT_EXPR} AS total_count FROM samples"


def percent_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's five population percentages in wide format, null where the total is 0."""
    totals_df = CELL_COMPOSITION.with_total(read_table(spark, data_dir, SAMPLES))
    return CELL_COMPOSITION.wide(totals_df).select("sample", *POPULATIONS)


WIDE_PERCENTAGES_SQL = f"""
SELECT sample, {", ".join(f"{p} * 100 / nullif(total, 0) AS {p}" for p in POPULATIONS)}
FROM (SELECT *, {TOTAL_COUNT_EXPR} AS total FROM samples)"""


def population_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total cell count per population, with a display name derived from its code."""
    return _cells_per_population(spark, data_dir).withColumn(
        "label", display_name("population")
    )


def population_slug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total cell count per population, with the slug used to name its outputs."""
    return _cells_per_population(spark, data_dir).withColumn(
        "slug", slugify("population")
    )


def label_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total cell count per population, with its label and the code that the label maps back to."""
    cell_totals_df = _cells_per_population(spark, data_dir)
    labelled_df = cell_totals_df.withColumn(
        "label", map_lookup("population", POPULATION_LABELS)
    )
    return labelled_df.withColumn(
        "selects", map_lookup("label", dashboard.POPULATION_BY_LABEL)
    )


LABELLED_CELLS_SQL = (
    f"SELECT *, {POPULATION_LABEL_EXPR} AS label FROM ({_CELLS_PER_POPULATION_SQL})"
)
SLUGGED_CELLS_SQL = f"SELECT *, replace(population, '_', '-') AS slug FROM ({_CELLS_PER_POPULATION_SQL})"
SELECTABLE_CELLS_SQL = f"SELECT *, population AS selects FROM ({LABELLED_CELLS_SQL})"
