"""Queries that fit models of treatment response and cell composition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytotally.plans import (
    composition_models,
    missing_visits,
    response_models,
    response_times,
    treatments,
)
from cytotally.queries.tables import (
    create_scratch_store,
    read_table,
    read_samples_and_subjects,
)
from cytotally.schemas import FOLLOW_UP, SAMPLES, SUBJECTS


def response_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate odds ratios of response for baseline frequencies, adjusted for each other, age and sex."""
    return response_models.estimate_adjusted_odds_ratios(
        *read_samples_and_subjects(spark, data_dir)
    )


def response_trend_mixed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each population's trend differs by response, using a repeated-measures mixed model."""
    return response_models.fit_response_trends(
        *read_samples_and_subjects(spark, data_dir)
    )


def response_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each patient's response probability with a model trained without that patient's label."""
    return response_models.train_response_model(
        create_scratch_store(spark, data_dir, SUBJECTS, SAMPLES)
    )


def time_to_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaplan-Meier curves and log-rank tests of time to response, by treatment and immune profile."""
    follow_up = read_table(spark, data_dir, FOLLOW_UP)
    return response_times.estimate_response_curves(
        follow_up, *read_samples_and_subjects(spark, data_dir)
    )


def response_hazard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response hazard ratios for treatment and baseline frequencies, adjusted for each other, age and sex."""
    follow_up = read_table(spark, data_dir, FOLLOW_UP)
    return response_times.estimate_hazard_ratios(
        follow_up, *read_samples_and_subjects(spark, data_dir)
    )


def missing_visit_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the response groups, pooling over ten imputations of missed visits and missing counts."""
    return missing_visits.compare_with_imputation(
        *read_samples_and_subjects(spark, data_dir)
    )


def propensity_matched_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare response rates of the two main treatments after 1:1 propensity score matching."""
    return treatments.compare_treatments(
        create_scratch_store(spark, data_dir, SUBJECTS, SAMPLES)
    )


def immune_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subjects into four immune profiles by their baseline frequencies."""
    return composition_models.cluster_immune_profiles(
        create_scratch_store(spark, data_dir, SAMPLES)
    )


def composition_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the samples' cell composition."""
    return composition_models.compute_principal_components(
        read_table(spark, data_dir, SAMPLES)
    )


def sample_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each sample's composition relative to its sample type."""
    return composition_models.compute_anomaly_scores(
        read_table(spark, data_dir, SAMPLES)
    )
