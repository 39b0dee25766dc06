"""Compare the response rates of two treatments, matching patients on their propensity to receive the second."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    stddev_pop,
)

from cytotally.functions import tails
from cytotally.models.logistic import FeatureScaler, LogisticScorer, fit_logistic
from cytotally.operators.joins import union_all
from cytotally.operators.measure import Arms, Measure
from cytotally.operators.moments import standardized_difference
from cytotally.operators.pairing import match_pairs
from cytotally.plans.cohort import (
    IS_ASSESSED,
    Cohort,
    exclusion_counts,
    with_exclusion_reason,
)
from cytotally.plans.response_models import (
    BASELINE_FEATURES,
    INTERCEPT_PENALTY,
    build_baseline_features,
)
from cytotally.runtime import checkpoint, run_concurrently
from cytotally.schemas import POPULATIONS, SAMPLES, SUBJECTS, Dataset
from cytotally.sources.store import Store

TREATMENT_ARMS = Arms("treatment", "phauximab", "miraclib")
OVERALL = "(all conditions)"

MATCHED_PAIRS = Dataset(
    "matched_pairs",
    "pair string, subject string, condition string, treatment string, response string, logit double",
)
MATCHING_BALANCE = Dataset(
    "matching_balance", "variable string, patients string, std_difference double", "csv"
)

# In standard deviations of the propensity score logit; half the conventional caliper (Austin, 2011).
CALIPER = 0.1


def get_matching_candidates(
    samples: DataFrame, subjects: DataFrame, treatments: Arms, sample_type: str
) -> DataFrame:
    """Return the assessed patients on either treatment, with any exclusion reason in `left_out`.

    In addition to the reasons from `with_exclusion_reason`, a patient is ``incomplete`` if they lack
    a condition or a valid age, and ``unsampled`` if they have no complete baseline sample.
    """
    patients = with_exclusion_reason(
        subjects, ["condition", "age", "sex", "treatment", "response"]
    ).filter(
        col("treatment").isin(treatments.first, treatments.second) & expr(IS_ASSESSED)
    )
    exclusion_expr = f"""coalesce(left_out, CASE WHEN condition IS NULL OR age IS NULL THEN 'incomplete'
                                           WHEN {POPULATIONS[0]} IS NULL THEN 'unsampled' END) AS left_out"""
    features = build_baseline_features(samples, patients, sample_type, "left")
    return features.selectExpr(
        "subject",
        "condition",
        "treatment",
        "response",
        *BASELINE_FEATURES,
        exclusion_expr,
    )


def match_by_propensity(
    patients: DataFrame, treatments: Arms, seed: int = 0
) -> DataFrame:
    """Match patients by propensity score within condition and sex. Callers should checkpoint `patients`."""
    scaler = FeatureScaler.of(patients, BASELINE_FEATURES)
    is_second_arm = col("treatment") == treatments.second
    model = fit_logistic(
        patients, scaler.columns(), is_second_arm, intercept_penalty=INTERCEPT_PENALTY
    )
    scored_df = patients.withColumn(
        "logit", LogisticScorer(scaler, model.coefficients).logit()
    )
    logit_stddev = max(scored_df.agg(stddev_pop("logit")).first()[0] or 0, 1e-6)
    exact_match_keys = ["condition", "female"]
    return checkpoint(
        match_pairs(
            scored_df,
            "subject",
            exact_match_keys,
            "logit",
            treatments,
            CALIPER * logit_stddev,
            seed,
        )
    )


def compute_covariate_balance(
    patients: DataFrame, pairs: DataFrame, treatments: Arms
) -> DataFrame:
    """Compute each feature's standardised difference between the treatments, before and after matching."""
    combined_df = union_all(
        df.withColumn("patients", lit(name))
        for name, df in {"all": patients, "matched": pairs}.items()
    )
    long_df = combined_df.unpivot(
        ["patients", "treatment"], list(BASELINE_FEATURES), "variable", "value"
    )
    return standardized_difference(
        long_df, ["variable", "patients"], Measure("value"), treatments
    )


def _rollup_by_condition(df: DataFrame) -> GroupedData:
    """Group by condition, adding a grand total group labelled `OVERALL`."""
    group_label = explode(array_distinct(array("condition", lit(OVERALL))))
    return df.withColumn("condition", group_label).groupBy("condition")


def crude_response_rates(patients: DataFrame, treatments: Arms) -> DataFrame:
    """Compute patient counts per treatment, exclusion counts and the response rate difference before matching."""
    rate_expr = "avg(int(response = 'yes')) FILTER (WHERE _arm = {} AND left_out IS NULL)".format
    crude_rates = _rollup_by_condition(patients.select("*", treatments.number())).agg(
        *[
            expr(f"count_if(_arm = {arm} AND left_out IS NULL) AS n{arm}")
            for arm in (1, 2)
        ],
        *exclusion_counts("incomplete", "unsampled"),
        expr(f"{rate_expr(2)} - {rate_expr(1)} AS crude_difference"),
    )
    return treatments.name_columns(crude_rates)


def paired_response_rates(pairs: DataFrame, treatments: Arms) -> DataFrame:
    """Compute each treatment's response rate among matched patients and run McNemar's test.

    `difference` is the second treatment's rate minus the first's, with a paired 95% confidence interval.
    """
    pair_outcomes = (
        pairs.select("*", treatments.number())
        .groupBy("pair", "condition")
        .agg(
            *[
                expr(f"count_if(_arm = {arm} AND response = 'yes') AS _yes{arm}")
                for arm in (1, 2)
            ]
        )
    )
    rates = _rollup_by_condition(pair_outcomes).agg(
        expr("count(*) AS n_pairs"),
        *[expr(f"avg(_yes{arm}) AS rate{arm}") for arm in (1, 2)],
        expr("avg(_yes2 - _yes1) AS difference"),
        expr("1.96D * stddev_samp(_yes2 - _yes1) / sqrt(count(*)) AS _margin"),
        expr("greatest(abs(sum(_yes2 - _yes1)) - 1, 0) AS _excess"),
        expr("greatest(count_if(_yes1 <> _yes2), 1) AS _discordant"),
    )
    result_columns = {
        "ci_low": expr("difference - _margin"),
        "ci_high": expr("difference + _margin"),
        "p_value": tails.normal_two_sided_p_value(expr("_excess / sqrt(_discordant)")),
    }
    test_results = rates.withColumns(result_columns).drop(
        "_margin", "_excess", "_discordant"
    )
    return treatments.name_columns(test_results, ["rate"])


def compare_treatments(
    store: Store,
    treatments: Arms = TREATMENT_ARMS,
    sample_type: str = Cohort.sample_type,
    seed: int = 0,
) -> DataFrame:
    """Match the patients, and save `MATCHED_PAIRS` and `MATCHING_BALANCE`.

    Returns the crude and matched comparisons for each condition in `get_matching_candidates`, plus `OVERALL`.
    """
    candidates = checkpoint(
        get_matching_candidates(
            store.read(SAMPLES), store.read(SUBJECTS), treatments, sample_type
        )
    )
    eligible_patients = candidates.filter("left_out IS NULL").drop("left_out")
    pairs = match_by_propensity(eligible_patients, treatments, seed)
    saved_pairs, _ = run_concurrently(
        store.spark,
        lambda: store.replace(MATCHED_PAIRS, pairs),
        lambda: store.replace(
            MATCHING_BALANCE,
            compute_covariate_balance(eligible_patients, pairs, treatments),
        ),
    )
    crude_rates = crude_response_rates(candidates, treatments)
    return crude_rates.join(
        paired_response_rates(saved_pairs, treatments), "condition", "left"
    ).fillna({"n_pairs": 0})
