"""The cohort definition and the derived views shared by the analyses.

Stored ids are not guaranteed to be unique, so joining on them can fan out. Analyses that only aggregate
track the multiplicity in a `weight` column instead, so duplicate ids never make a join quadratic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from cytotally.operators.composition import Composition
from cytotally.operators.counting import filter_by_values, find_duplicate_keys
from cytotally.operators.joins import (
    apply_bloom_filter,
    skew_join,
    with_membership_flag,
)
from cytotally.operators.measure import Arms, Measure
from cytotally.runtime import is_broadcastable
from cytotally.schemas import BASELINE_DAY, DAY, POPULATIONS

CELL_COMPOSITION = Composition(POPULATIONS)
RESPONSE_ARMS = Arms("response", "no", "yes")
IS_ASSESSED = "response IN ('no', 'yes')"
PERCENTAGE_MEASURE = Measure("percentage", "weight")
CONTROL_CONDITION = "healthy"

# Responders are compared within each population and day. Days are never pooled.
STRATUM_KEYS = ("population", DAY)
BOX_KEYS = (*STRATUM_KEYS, "response")
COHORT_COLUMNS = ("condition", "treatment", "sample_type")
# A Bloom filter of up to 16 MiB rejects most non-cohort rows for cohorts of up to 20 million subjects.
_COHORT_BLOOM_FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class Cohort:
    """Filter criteria for the patients and samples to analyse. Strings are matched exactly."""

    condition: str = "melanoma"
    treatment: str = "miraclib"
    sample_type: str = "PBMC"

    def subjects(self, subjects: DataFrame) -> DataFrame:
        return filter_by_values(
            subjects, condition=self.condition, treatment=self.treatment
        )

    def assessed(self, subjects: DataFrame) -> DataFrame:
        return self.subjects(subjects).filter(IS_ASSESSED)

    def samples(self, samples: DataFrame, day: int | None = None) -> DataFrame:
        day_filter = {} if day is None else {DAY: day}
        return filter_by_values(samples, sample_type=self.sample_type, **day_filter)


def filter_unambiguous_subjects(subjects: DataFrame) -> DataFrame:
    """Return the subjects with exactly one stored row, whose attributes therefore cannot conflict."""
    subjects_with_id = subjects.dropna(subset="subject")
    return skew_join(
        subjects_with_id,
        find_duplicate_keys(subjects_with_id, ["subject"]),
        ["subject"],
        "left_anti",
    )


def with_exclusion_reason(subjects: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each subject's distinct values of `columns`, with any exclusion reason in `left_out`.

    A subject whose rows agree on these columns gets one row and a null reason. Conflicting rows are marked
    ``in_doubt``. Rows with a null id cannot be deduplicated, so each is kept and marked ``unnamed``.
    """
    distinct_df = (
        subjects.dropna(subset="subject").select("subject", *columns).distinct()
    )
    flagged_df = with_membership_flag(
        distinct_df,
        find_duplicate_keys(distinct_df, ["subject"]),
        ["subject"],
        "_in_doubt",
    )
    subjects_with_id = flagged_df.selectExpr(
        "subject", *columns, "if(_in_doubt, 'in_doubt', NULL) AS left_out"
    )
    return subjects_with_id.union(
        subjects.filter("subject IS NULL").select("subject", *columns, lit("unnamed"))
    )


def exclusion_counts(*reasons: str) -> list[Column]:
    """Build ``n_<reason>`` count aggregates for the reasons from `with_exclusion_reason` and any extra `reasons`."""
    conflict_count_sql = (
        "count(DISTINCT if(left_out = 'in_doubt', subject, NULL)) AS n_in_doubt"
    )
    return [
        expr(conflict_count_sql),
        *[expr(f"count_if(left_out = '{r}') AS n_{r}") for r in ("unnamed", *reasons)],
    ]


def prefilter_by_subjects(df: DataFrame, subjects: DataFrame) -> DataFrame:
    """Apply a Bloom filter to drop most non-matching rows before a join with `subjects`.

    If `subjects` is small enough to broadcast, no filter is needed and `df` is returned unchanged.
    """
    subject_ids = subjects.select("subject")
    return (
        df
        if is_broadcastable(subject_ids)
        else apply_bloom_filter(
            df, subject_ids, ["subject"], _COHORT_BLOOM_FILTER_WORDS
        )
    )


def join_subject_attributes(
    df: DataFrame, subjects: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Join each row to its subject's `attributes`. `weight` is the number of subject rows with those values."""
    weighted_subjects = subjects.groupBy("subject", *attributes).agg(
        expr("count(*) AS weight")
    )
    return skew_join(df, weighted_subjects, ["subject"])


def arm_samples(
    samples: DataFrame,
    subjects: DataFrame,
    cohort: Cohort,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Return the cohort's samples that have a day and a valid total, labelled with an assessed response."""
    valid_samples = CELL_COMPOSITION.passing(cohort.samples(samples).dropna(subset=DAY))
    return join_subject_attributes(
        valid_samples, cohort.assessed(subjects), ["response", *attributes]
    )


def arm_points(
    samples: DataFrame,
    subjects: DataFrame,
    cohort: Cohort,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Unpivot `arm_samples` to one row per sample and population with a non-null percentage."""
    labelled_samples = arm_samples(samples, subjects, cohort, attributes)
    id_columns = ["subject", DAY, "response", "weight", *attributes]
    return CELL_COMPOSITION.long(labelled_samples, id_columns).filter(
        "count IS NOT NULL"
    )


def visit_profiles(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pool the complete samples for each non-null key and return one percentage per population."""
    return CELL_COMPOSITION.wide(
        CELL_COMPOSITION.pooled(samples.dropna(subset=list(keys)), keys)
    ).drop("total_count")


def baseline_profiles(samples: DataFrame, sample_type: str) -> DataFrame:
    """Return each subject's pooled baseline percentages for one sample type."""
    return visit_profiles(
        filter_by_values(samples, sample_type=sample_type, **{DAY: BASELINE_DAY}),
        ["subject"],
    )
