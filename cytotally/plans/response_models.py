"""Models of treatment response and of frequency trends over time by response arm."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit, pmod, when, xxhash64

from cytotally.models.logistic import FeatureScaler, LogisticScorer, fit_logistic
from cytotally.models.mixed import fit_random_intercept
from cytotally.operators import ranks
from cytotally.operators.joins import skew_join
from cytotally.operators.measure import Measure
from cytotally.plans.cohort import (
    CELL_COMPOSITION,
    IS_ASSESSED,
    RESPONSE_ARMS,
    Cohort,
    arm_points,
    baseline_profiles,
    filter_unambiguous_subjects,
    join_subject_attributes,
)
from cytotally.runtime import checkpoint, run_concurrently
from cytotally.schemas import BASELINE_DAY, DAY, POPULATIONS, SAMPLES, SUBJECTS, Dataset
from cytotally.sources.store import Store

MODEL = Dataset("response_model", LogisticScorer.SCHEMA)
MODEL_QUALITY = Dataset(
    "response_model_quality", "n_no bigint, n_yes bigint, held_out_auc double", "csv"
)

BASELINE_FEATURES = ("age", "female", *POPULATIONS)
# Weak regularization keeps the intercept finite even when only one class is present.
INTERCEPT_PENALTY = 0.01


def build_baseline_features(
    samples: DataFrame, patients: DataFrame, sample_type: str, how: str = "inner"
) -> DataFrame:
    """Return `BASELINE_FEATURES` for patients with a complete baseline sample, or for all if `how` is ``left``."""
    return skew_join(
        patients, baseline_profiles(samples, sample_type), ["subject"], how
    ).withColumns(
        {
            "age": expr("CASE WHEN age >= 0 THEN double(age) END"),
            "female": expr("CASE sex WHEN 'F' THEN 1D WHEN 'M' THEN 0D END"),
        }
    )


def estimate_adjusted_odds_ratios(
    samples: DataFrame, subjects: DataFrame, cohort: Cohort = Cohort()
) -> DataFrame:
    """Estimate adjusted odds ratios of response per year of age, for female sex, and per baseline percentage point.

    The last population is dropped to avoid collinearity. Returns no rows unless both arms are present.
    """
    terms = ["age", "female", *POPULATIONS[:-1]]
    patients = (
        cohort.assessed(subjects)
        .filter("age >= 0")
        .withColumn("female", expr("int(sex <=> 'F')"))
    )
    baseline_samples = CELL_COMPOSITION.wide(
        CELL_COMPOSITION.complete(cohort.samples(samples, BASELINE_DAY))
    )
    observations = join_subject_attributes(
        baseline_samples, patients, ["response", "age", "female"]
    )
    observations = checkpoint(observations.select("response", "weight", *terms))

    fit = fit_logistic(observations, terms, expr("response = 'yes'"), "weight")
    rows = [
        {
            "term": term,
            "coefficient": coefficient,
            "odds_ratio": np.exp(coefficient),
            "n": fit.n,
        }
        for term, coefficient in zip(
            ["intercept", *terms], fit.coefficients if fit else ()
        )
    ]
    schema = pa.schema(
        {
            "term": "string",
            "coefficient": "double",
            "odds_ratio": "double",
            "n": "int64",
        }
    )
    return samples.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))


def _patients_to_score(
    samples: DataFrame, subjects: DataFrame, cohort: Cohort
) -> DataFrame:
    patients = build_baseline_features(
        samples,
        cohort.subjects(filter_unambiguous_subjects(subjects)),
        cohort.sample_type,
    )
    return patients.select("subject", "response", *BASELINE_FEATURES)


def train_response_model(
    store: Store, cohort: Cohort = Cohort(), folds: int = 10, seed: int = 0
) -> DataFrame:
    """Train a model on baseline features and return each patient's `probability` of response.

    Assessed patients get out-of-fold predictions. All other patients are scored by the model
    fitted on all labeled data, which is saved as `MODEL`. The ROC AUC of the out-of-fold
    predictions is saved as `MODEL_QUALITY`.
    """
    hashed_fold = pmod(xxhash64("subject", lit(seed)), lit(folds)).cast("int")
    patients = _patients_to_score(store.read(SAMPLES), store.read(SUBJECTS), cohort)
    fold = when(expr(IS_ASSESSED), hashed_fold).otherwise(folds)
    patients = checkpoint(patients.withColumn("_fold", fold))

    scaler = FeatureScaler.of(patients, BASELINE_FEATURES)
    fit = fit_logistic(
        patients.filter(IS_ASSESSED),
        scaler.columns(),
        expr("response = 'yes'"),
        fold="_fold",
        folds=folds,
        intercept_penalty=INTERCEPT_PENALTY,
    )
    coefficients_by_term = np.vstack([fit.without_fold, fit.coefficients]).T
    out_of_fold_scorer = LogisticScorer(
        scaler,
        [
            get(lit(np.ascontiguousarray(values)), "_fold")
            for values in coefficients_by_term
        ],
    )
    scores = patients.select(
        "subject", "response", out_of_fold_scorer.probability().alias("probability")
    )

    metrics = ranks.rank_effect(scores, [], Measure("probability"), RESPONSE_ARMS)
    run_concurrently(
        store.spark,
        lambda: store.replace(
            MODEL, LogisticScorer(scaler, fit.coefficients).to_table(store.spark)
        ),
        lambda: store.replace(
            MODEL_QUALITY, metrics.withColumn("held_out_auc", 1 - col("effect"))
        ),
    )
    return scores


def score_patients(
    store: Store, samples: DataFrame, subjects: DataFrame, cohort: Cohort = Cohort()
) -> DataFrame:
    """Score the patients in a later delivery with the saved model."""
    probability = (
        LogisticScorer.from_table(store.read(MODEL)).probability().alias("probability")
    )
    return _patients_to_score(samples, subjects, cohort).select(
        "subject", "response", probability
    )


def fit_response_trends(
    samples: DataFrame, subjects: DataFrame, cohort: Cohort = Cohort()
) -> DataFrame:
    """Fit a linear mixed model per population, with a time trend per arm and a random intercept per subject.

    `interaction` is the responders' slope minus the non-responders', in percentage points per day.
    """
    terms = {
        "response_effect": expr("if(response = 'yes', 1, 0)"),
        "day_effect": col(DAY),
        "interaction": expr(f"if(response = 'yes', {DAY}, 0)"),
    }
    observations = arm_points(
        samples.filter(f"{DAY} >= {BASELINE_DAY}"), subjects, cohort
    ).withColumns(terms)
    fits = fit_random_intercept(
        observations, ["population"], "subject", list(terms), "percentage", "weight"
    )
    return fits.withColumnRenamed("group_variance", "subject_variance")
