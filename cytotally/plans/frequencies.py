"""Compute and save the relative frequency of each cell population within its sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cytotally.plans import quality
from cytotally.plans.cohort import CELL_COMPOSITION
from cytotally.plans.load import split
from cytotally.runtime import run_concurrently, checkpoint_with_size
from cytotally.schemas import POPULATIONS, SAMPLES, Dataset
from cytotally.sources.store import Store

FREQUENCIES = Dataset(
    "relative_frequencies",
    "sample string, total_count bigint, population string, count bigint, percentage double",
    key=("sample",),
)
FAILED_TOTALS = SAMPLES.renamed("failed_totals").extended("total_count bigint")
FAILED_IN_REFRESH = FAILED_TOTALS.renamed("failed_totals_in_refresh")


def relative_frequencies(samples: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per population for each input row with a sample id and a positive total."""
    return CELL_COMPOSITION.long(
        CELL_COMPOSITION.passing(samples.dropna(subset="sample")), ["sample", *keep]
    )


def save_frequencies(store: Store, strict: bool = False) -> DataFrame:
    """Validate the stored samples' totals, then save their frequencies sorted by sample.

    Rows without a positive total are written to `FAILED_TOTALS`. If `strict`, they fail the job before
    anything is written.
    """
    samples = store.read(SAMPLES)
    if strict:
        quality.check_totals(samples).enforce()
    # Sorting before the unpivot shuffles a fifth of the rows. Including the counts in the sort key
    # spreads the rows of a heavily skewed id across several tasks.
    sorted_samples = samples.select("sample", *POPULATIONS).orderBy(
        "sample", *POPULATIONS
    )
    _, saved_frequencies = run_concurrently(
        store.spark,
        lambda: store.replace(FAILED_TOTALS, CELL_COMPOSITION.failing(samples)),
        lambda: store.replace(FREQUENCIES, relative_frequencies(sorted_samples)),
    )
    return saved_frequencies


def refresh_frequencies(store: Store, delivery: DataFrame) -> DataFrame:
    """Recompute and replace the saved frequencies for the delivered sample ids only.

    Returns the full table, with the delivery's rows flagged as `refreshed`.
    """
    delivered_samples = checkpoint_with_size(split(delivery, SAMPLES))
    run_concurrently(
        store.spark,
        lambda: store.replace(
            FAILED_IN_REFRESH, CELL_COMPOSITION.failing(delivered_samples.rows)
        ),
        lambda: store.merge_batch(
            FREQUENCIES, relative_frequencies(delivered_samples.rows), delivered_samples
        ),
    )
    return store.read_marked(FREQUENCIES, "refreshed")
