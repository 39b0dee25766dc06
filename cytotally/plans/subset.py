"""Build the cohort's baseline subset and its head count reports."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from cytotally.operators.counting import count_distinct_by
from cytotally.operators.joins import skew_join
from cytotally.plans.cohort import Cohort, prefilter_by_subjects
from cytotally.runtime import run_concurrently, checkpoint_with_stats
from cytotally.schemas import (
    BASELINE_DAY,
    MEASUREMENT_FIELDS,
    SAMPLES,
    SUBJECTS,
    Dataset,
)
from cytotally.sources.store import Store

BASELINE_SUBSET = Dataset(
    "baseline_subset", f"{SUBJECTS.schema}, sample string, {MEASUREMENT_FIELDS}", "csv"
)


@dataclass(frozen=True)
class HeadCountReport:
    """A report that counts distinct `entity` IDs, grouped by the subject attribute `group`."""

    name: str
    entity: str
    group: str

    @property
    def dataset(self) -> Dataset:
        return Dataset(self.name, f"{self.group} string, count bigint", "csv")

    def of(self, subset_df: DataFrame) -> DataFrame:
        return count_distinct_by(subset_df, self.entity, self.group)

    def save(self, store: Store, subset_df: DataFrame) -> DataFrame:
        return store.replace(self.dataset, self.of(subset_df))


SAMPLES_PER_PROJECT = HeadCountReport("samples_per_project", "sample", "project")
SUBJECTS_BY_RESPONSE = HeadCountReport("subjects_by_response", "subject", "response")
SUBJECTS_BY_SEX = HeadCountReport("subjects_by_sex", "subject", "sex")
HEAD_COUNT_REPORTS = (SAMPLES_PER_PROJECT, SUBJECTS_BY_RESPONSE, SUBJECTS_BY_SEX)


def baseline_subset(
    samples: DataFrame,
    subjects: DataFrame,
    cohort: Cohort = Cohort(),
    day: int = BASELINE_DAY,
) -> DataFrame:
    """Return the cohort's samples for `day` joined to their subjects, with all columns of both tables."""
    cohort_subjects = cohort.subjects(subjects)
    joined_df = skew_join(
        prefilter_by_subjects(cohort.samples(samples, day), cohort_subjects),
        cohort_subjects,
        ["subject"],
    )
    return joined_df.select(BASELINE_SUBSET.columns)


def save_head_count(
    store: Store,
    report: HeadCountReport,
    cohort: Cohort = Cohort(),
    day: int = BASELINE_DAY,
) -> DataFrame:
    """Save one head count report, pruning unused subject columns and deduplicating before the join."""
    subject_groups = (
        cohort.subjects(store.read(SUBJECTS)).select("subject", report.group).distinct()
    )
    return report.save(
        store,
        skew_join(
            cohort.samples(store.read(SAMPLES), day), subject_groups, ["subject"]
        ),
    )


def save_subset(
    store: Store, cohort: Cohort = Cohort(), day: int = BASELINE_DAY
) -> DataFrame:
    """Save the subset, sorted by subject, project and sample, and its three head count reports."""
    subset_df = checkpoint_with_stats(
        baseline_subset(store.read(SAMPLES), store.read(SUBJECTS), cohort, day)
    )
    run_concurrently(
        store.spark,
        partial(
            store.replace,
            BASELINE_SUBSET,
            subset_df.orderBy("subject", "project", "sample"),
        ),
        *[partial(report.save, store, subset_df) for report in HEAD_COUNT_REPORTS],
    )
    return subset_df
