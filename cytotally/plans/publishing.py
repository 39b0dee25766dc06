"""Publish the saved reports under stable file names for downstream consumers."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cytotally.operators.joins import union_all
from cytotally.plans import comparison, run, subset
from cytotally.plans.cohort import CELL_COMPOSITION
from cytotally.plans.frequencies import FREQUENCIES, relative_frequencies
from cytotally.runtime import run_concurrently
from cytotally.schemas import DAY, POPULATIONS, SAMPLES, Dataset
from cytotally.sources import files
from cytotally.sources.store import Store, load, save

# Downstream consumers depend on these file names.
OUTPUT_FILE_NAMES = {
    FREQUENCIES: "2-initial-analysis-results.parquet",
    comparison.TEST_RESULTS: "3-stats.csv",
    comparison.SIGNIFICANT_RESULTS: "3-sig-stats.csv",
    subset.BASELINE_SUBSET: "4-baseline-pbmc-miraclib-melanoma.csv",
    subset.SAMPLES_PER_PROJECT.dataset: "4-samples-per-project.csv",
    subset.SUBJECTS_BY_RESPONSE.dataset: "4-subjects-by-resp.csv",
    subset.SUBJECTS_BY_SEX.dataset: "4-subjects-by-sex.csv",
}
BOX_PLOT_FILE_NAMES = {
    population: f"3-boxplot-{population.replace('_', '-')}.json"
    for population in POPULATIONS
}

_SORT_KEYS = {
    subset.BASELINE_SUBSET: ["subject", "project", "sample"],
    **{report.dataset: [report.group] for report in subset.HEAD_COUNT_REPORTS},
}


def outputs(populations: Sequence[str] = POPULATIONS) -> dict[str, Dataset]:
    """Map each published file name to its dataset."""
    box_plots = {
        BOX_PLOT_FILE_NAMES[population]: comparison.BOX_SUMMARY
        for population in comparison.normalize_populations(populations)
    }
    datasets_by_name = {
        name: dataset for dataset, name in OUTPUT_FILE_NAMES.items()
    } | box_plots
    return {
        name: dataset.renamed(name, partition_by=())
        for name, dataset in datasets_by_name.items()
    }


def _read_sorted_frequencies(store: Store) -> DataFrame:
    """Recompute the frequencies in sorted order, since a scan does not preserve the saved order.

    Sorting the samples before unpivoting sorts only a fifth as many rows.
    """
    samples = CELL_COMPOSITION.with_total(
        store.read(SAMPLES).select("sample", *POPULATIONS)
    )
    return relative_frequencies(samples.orderBy("sample", "total_count")).select(
        FREQUENCIES.columns
    )


def _build_reports(store: Store) -> dict[str, DataFrame]:
    def read_sorted(dataset: Dataset) -> DataFrame:
        df = store.read(dataset)
        return (
            df.orderBy(_SORT_KEYS[dataset])
            if dataset in _SORT_KEYS
            else comparison.sort_for_report(df)
        )

    box_summary = store.read(comparison.BOX_SUMMARY)
    plots = {
        name: box_summary.filter(box_summary.population == population).coalesce(1)
        for population, name in BOX_PLOT_FILE_NAMES.items()
    }
    return {
        name: read_sorted(dataset)
        for dataset, name in OUTPUT_FILE_NAMES.items()
        if dataset != FREQUENCIES
    } | plots


def publish(
    store: Store, folder: str, settings: run.Settings = run.Settings()
) -> DataFrame:
    """Refresh the reports, publish each under its stable file name, and return `read_published_outputs`.

    All outputs are staged first and then moved into place, so readers never see a partial report.
    Nothing is deleted: replaced outputs are archived under ``<folder>/_editions``, as are the
    plots of populations that are no longer selected.
    """
    spark = store.spark
    selected_outputs = outputs(settings.populations)
    staging_dir = f"{folder}/_editions/{uuid.uuid4().hex}"

    def stage_output(name: str, df: DataFrame) -> None:
        save(selected_outputs[name], df, f"{staging_dir}/{name}")

    def stage_reports() -> None:
        run.run_trial(store, settings, run.REPORT_STAGES)
        reports = _build_reports(store)
        run_concurrently(
            spark,
            *[
                partial(stage_output, name, reports[name])
                for name in reports
                if name in selected_outputs
            ],
        )

    # Validate the totals first, then write the frequencies concurrently with the many short report jobs.
    run.run_trial(store, settings, ["frequencies"])
    run_concurrently(
        spark,
        partial(
            stage_output,
            OUTPUT_FILE_NAMES[FREQUENCIES],
            _read_sorted_frequencies(store),
        ),
        stage_reports,
    )
    for name in [*OUTPUT_FILE_NAMES.values(), *BOX_PLOT_FILE_NAMES.values()]:
        if files.exists(spark, f"{folder}/{name}"):
            files.move(spark, f"{folder}/{name}", f"{staging_dir}/replaced-{name}")
        if name in selected_outputs:
            files.move(spark, f"{staging_dir}/{name}", f"{folder}/{name}")
    return read_published_outputs(spark, folder, settings.populations)


def read_published_outputs(
    spark: SparkSession, folder: str, populations: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Read back the published files and return each `output` with its `row_count`, plus the test result rows."""
    dfs_by_name = {
        name: load(spark, dataset, f"{folder}/{name}")
        for name, dataset in outputs(populations).items()
    }
    parts = [
        (name, df.selectExpr("count(*) AS row_count"))
        for name, df in dfs_by_name.items()
    ]
    parts.append(
        (
            OUTPUT_FILE_NAMES[comparison.TEST_RESULTS],
            dfs_by_name[OUTPUT_FILE_NAMES[comparison.TEST_RESULTS]],
        )
    )
    summary = union_all(df.withColumn("output", lit(name)) for name, df in parts)
    return summary.select("output", "population", DAY, "row_count", "p_value", "p_adj")
