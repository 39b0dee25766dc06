"""De-identified release of the trial's counts for external researchers.

Ids are pseudonymized and ages are generalized into bands. The release is k-anonymous on the
quasi-identifiers project, condition, treatment, sex and age: any matching group has at least k
subjects. Counts, visit days and response are released unchanged, so this does not protect against
an attacker who knows those values, nor hide a response shared by a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cytotally.operators import anonymity
from cytotally.operators.counting import find_duplicate_keys
from cytotally.operators.joins import reindex_summary, skew_join, with_membership_flag
from cytotally.plans.quality import CheckResult
from cytotally.runtime import run_concurrently, checkpoint_with_stats, scratch_scope
from cytotally.schemas import MEASUREMENT_FIELDS, SAMPLES, SUBJECTS, Dataset
from cytotally.sources.store import Store

MIN_GROUP_SIZE = 5
BAND_YEARS, TOP_BAND = 10, 90

# Quasi-identifiers released at each level. Project is suppressed first, then sex and age.
GENERALIZATION_LEVELS = (
    ("project", "condition", "treatment", "sex", "age_band"),
    ("condition", "treatment", "sex", "age_band"),
    ("condition", "treatment"),
)
OUTCOMES = (
    *[f"level_{level}" for level in range(len(GENERALIZATION_LEVELS))],
    "withheld",
    "in_doubt",
    "no_samples",
)

RELEASE = Dataset(
    "release",
    "pseudonym string, level bigint, project string, condition string, treatment string, sex string, "
    f"age_band bigint, group_size bigint, response string, {MEASUREMENT_FIELDS}",
)
RELEASE_REPORT = Dataset("release_report", "outcome string, n_subjects bigint", "csv")


def _with_release_eligibility(samples: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return the subject rows with a non-null id, with their `age_band` and any exclusion reason in `left_out`."""
    subjects_with_id = subjects.dropna(subset="subject")
    flagged = with_membership_flag(
        subjects_with_id,
        find_duplicate_keys(subjects_with_id, ["subject"]),
        ["subject"],
        "_in_doubt",
    )
    flagged = with_membership_flag(
        flagged, samples.select("subject").distinct(), ["subject"], "_sampled"
    )
    return flagged.selectExpr(
        *[column for column in SUBJECTS.columns if column != "age"],
        f"if(age >= 0, least(age - age % {BAND_YEARS}, {TOP_BAND}), NULL) AS age_band",
        "CASE WHEN _in_doubt THEN 'in_doubt' WHEN NOT _sampled THEN 'no_samples' END AS left_out",
    )


def _build_release_report(screened: DataFrame, generalized: DataFrame) -> DataFrame:
    outcomes = generalized.selectExpr(
        "coalesce('level_' || level, 'withheld') AS outcome"
    ).union(
        screened.filter("left_out IS NOT NULL")
        .select("subject", "left_out")
        .distinct()
        .drop("subject")
    )
    counts = outcomes.groupBy("outcome").agg(expr("count(*) AS n_subjects"))
    return reindex_summary(counts, "outcome", OUTCOMES).fillna(0).coalesce(1)


def save_release(store: Store, secret: bytes, k: int = MIN_GROUP_SIZE) -> DataFrame:
    """Save and return one row for each stored sample of a released subject, and save the `RELEASE_REPORT`.

    Subjects with samples and exactly one stored row are eligible. Each is released at the first of the
    `GENERALIZATION_LEVELS` where their group has at least `k` subjects, or else withheld. Group sizes are
    verified before anything is written. The same `secret` gives the same pseudonyms across releases; keep
    it outside the store. The directory to share is in ``store.paths(RELEASE)``.
    """
    samples = store.read(SAMPLES)
    with scratch_scope(store.spark):
        screened = checkpoint_with_stats(
            _with_release_eligibility(samples, store.read(SUBJECTS))
        )
        generalized = anonymity.generalised(
            screened.filter("left_out IS NULL"), GENERALIZATION_LEVELS, k
        )
        generalized = checkpoint_with_stats(
            anonymity.with_pseudonyms(generalized, "subject", secret)
        )
        released_subjects = generalized.filter("level IS NOT NULL")
        violations = anonymity.find_k_anonymity_violations(
            released_subjects, "pseudonym", ["level", *GENERALIZATION_LEVELS[0]], k
        )
        CheckResult(f"Some groups have fewer than {k} subjects", violations).enforce()

        # Sort after the join so that file layout and row order do not leak information about subject ids.
        release_df = (
            skew_join(samples, released_subjects, ["subject"])
            .select(RELEASE.columns)
            .orderBy(RELEASE.columns)
        )
        saved_release, _ = run_concurrently(
            store.spark,
            lambda: store.replace(RELEASE, release_df),
            lambda: store.replace(
                RELEASE_REPORT, _build_release_report(screened, generalized)
            ),
        )
    return saved_release
