"""Dashboard queries. All of them read saved results without recomputing anything."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from cytotally.functions.text import map_lookup, slugify
from cytotally.operators import fdr
from cytotally.plans.cohort import STRATUM_KEYS
from cytotally.plans.comparison import ALPHA, BOX_SUMMARY, TEST_RESULTS
from cytotally.plans.frequencies import FREQUENCIES
from cytotally.plans.subset import HEAD_COUNT_REPORTS, BASELINE_SUBSET
from cytotally.schemas import DAY, POPULATION_LABELS
from cytotally.sources.store import Store

POPULATION_BY_LABEL = {
    label: population for population, label in POPULATION_LABELS.items()
}


def overview_table(store: Store) -> DataFrame:
    """Return the total count and relative frequencies of every sample."""
    return store.read(FREQUENCIES)


def significance_table(
    store: Store, significant_only: bool = False, alpha: float = ALPHA
) -> DataFrame:
    """Return all test results or, if `significant_only`, those with an adjusted p-value strictly below `alpha`."""
    test_results = store.read(TEST_RESULTS)
    return (
        fdr.filter_significant(test_results, alpha, inclusive=False)
        if significant_only
        else test_results
    )


def read_box_summary(store: Store, label: str) -> DataFrame:
    """Read the box plot summary for the population with this display label, scanning only its partition.

    Warns and returns an empty DataFrame if the label is unknown or the population has no saved data.
    """
    target_slug = slugify(map_lookup(lit(label), POPULATION_BY_LABEL))
    summary = store.read(BOX_SUMMARY, missing_ok=True).filter(
        col("slug") == target_slug
    )
    if summary.isEmpty():
        warnings.warn(f"No box-plot data is saved for {label!r}.", stacklevel=2)
    return summary


def population_view(
    store: Store, label: str, significant_only: bool = False, alpha: float = ALPHA
) -> DataFrame:
    """Return one population's box plot statistics with each day's adjusted p-value and significance flag."""
    joined_df = read_box_summary(store, label).join(
        store.read(TEST_RESULTS, missing_ok=True), list(STRATUM_KEYS), "left"
    )
    is_significant = coalesce(col("p_adj") < alpha, lit(False)).alias("significant")
    view = joined_df.select(
        DAY,
        "response",
        "label",
        "population",
        "n",
        "q1",
        "median",
        "q3",
        "p_adj",
        is_significant,
    )
    return view.filter("significant") if significant_only else view


def subset_view(store: Store) -> dict[str, DataFrame]:
    """Return the baseline subset and its head count reports, keyed by dataset name."""
    datasets = [BASELINE_SUBSET, *[report.dataset for report in HEAD_COUNT_REPORTS]]
    return {dataset.name: store.read(dataset) for dataset in datasets}
