"""Tests for fitted models, using dense single-machine reference results and held-out accuracy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, when

from cytotally.models import imputation
from cytotally.models.kmeans import fit_kmeans
from cytotally.models.logistic import fit_logistic
from cytotally.models.mixed import fit_random_intercept
from cytotally.plans import (
    composition_models,
    missing_visits,
    response_models,
    treatments,
)
from cytotally.queries import inference, modelling
from cytotally.queries.tables import create_scratch_store, read_samples_and_subjects
from cytotally.schemas import DAY, SAMPLES, SCHEDULED_DAYS, SUBJECTS
from tests import brute
from tests.brute import COUNTS
from tests.compare import collect_sorted_rows, run_sql_to_pandas
from tests.made_up import make_df, sample, subject


def test_penalised_gradient_is_zero_at_fitted_logistic_coefficients(spark, odd_dir):
    samples = brute.complete(brute.table(odd_dir, "samples")).query(
        f"sample_type == 'PBMC' and {DAY} == 0"
    )
    rows = samples.merge(brute.read_cohort_subjects(odd_dir).query("age >= 0"))
    x = np.column_stack(
        [np.ones(len(rows)), rows.age, rows.sex == "F", brute.shares(rows)[COUNTS[:4]]]
    )
    fit = modelling.response_logistic_fit(spark, odd_dir).toPandas()
    beta = fit.coefficient.to_numpy()
    gradient = x.T @ (
        1 / (1 + np.exp(-x @ beta)) - (rows.response == "yes")
    ) + np.append(0, beta[1:])
    assert list(fit.term) == ["intercept", "age", "female", *COUNTS[:4]] and set(
        fit.n
    ) == {len(rows)}
    assert np.abs(gradient).max() < 1e-6
    assert fit.odds_ratio.to_numpy() == pytest.approx(np.exp(beta))


def test_logistic_fit_handles_perfect_separation_and_returns_none_for_single_class(
    spark,
):
    separable_rows = [(x, x > 0) for x in (-900.0, -2.0, -1.0, 1.0, 5000.0)]
    df = spark.createDataFrame(separable_rows, "x double, y boolean")
    assert 0 < fit_logistic(df, ["x"], col("y")).coefficients[1] < 2
    assert fit_logistic(df.where("y"), ["x"], col("y")) is None


def auc(scores: pd.DataFrame, column: str) -> float:
    non_responders, responders = brute.split_by_arm(scores, column)
    return brute.u_statistic(responders, non_responders) / (
        len(non_responders) * len(responders)
    )


def test_held_out_predictions_outperform_any_single_population_and_are_calibrated(
    spark, trial_dir
):
    store = create_scratch_store(spark, trial_dir, SUBJECTS, SAMPLES)
    scores = response_models.train_response_model(store).toPandas()
    labelled = scores.query("response in ('no', 'yes')").merge(
        brute.compute_visit_percentages(trial_dir).query(f"{DAY} == 0")
    )
    assert auc(labelled, "probability") > 0.5 + max(
        abs(auc(labelled, column) - 0.5) for column in COUNTS
    )
    assert labelled.probability.mean() == pytest.approx(
        (labelled.response == "yes").mean(), abs=0.01
    )
    metrics = store.read(response_models.MODEL_QUALITY).first()
    assert metrics.held_out_auc == pytest.approx(auc(labelled, "probability"))

    rescored = response_models.score_patients(
        store, *read_samples_and_subjects(spark, trial_dir)
    ).toPandas()
    unlabelled = scores[scores.response.isna()].merge(rescored, on="subject")
    assert len(unlabelled) and np.allclose(
        unlabelled.probability_x, unlabelled.probability_y
    )


def test_predictions_have_no_label_leakage(spark, odd_dir):
    store = create_scratch_store(spark, odd_dir, SUBJECTS, SAMPLES)
    before = (
        response_models.train_response_model(store)
        .toPandas()
        .set_index("subject")
        .sort_index()
    )
    single_record_subjects = brute.table(odd_dir, "subjects").drop_duplicates(
        "subject", keep=False
    )
    cohort = single_record_subjects.query(
        "condition == 'melanoma' and treatment == 'miraclib'"
    )
    expected = cohort.merge(brute.compute_visit_percentages(odd_dir))
    assert list(before.index) == sorted(expected.query(f"{DAY} == 0").subject)
    assert before.probability.between(0, 1).all()

    subject_id = before.query("response == 'yes'").index[0]
    flipped_response = when(col("subject") == subject_id, "no").otherwise(
        col("response")
    )
    store.replace(
        SUBJECTS, store.read(SUBJECTS).withColumn("response", flipped_response)
    )
    after = response_models.train_response_model(store).toPandas().set_index("subject")
    probability_diff = (after.probability - before.probability).abs()
    assert probability_diff[subject_id] < 1e-9 < probability_diff.max()


def dense_log_likelihood(observations: pd.DataFrame, estimates: np.ndarray) -> float:
    *beta, between_variance, within_variance = estimates
    r = (observations.response == "yes").to_numpy()
    day = observations[DAY].to_numpy()
    residuals = (
        observations.percentage
        - np.column_stack([np.ones(len(r)), r, day, r * day]) @ beta
    )
    total = 0
    for _, subject_residuals in residuals.groupby(observations.subject):
        covariance = between_variance + within_variance * np.eye(len(subject_residuals))
        total -= np.linalg.slogdet(covariance)[1] + subject_residuals @ np.linalg.solve(
            covariance, subject_residuals
        )
    return total / 2


def test_mixed_model_estimates_locally_maximise_likelihood(spark, odd_dir):
    by_population = run_sql_to_pandas(
        odd_dir, f"{inference.ARM_POINTS_SQL} AND {DAY} >= 0"
    ).groupby("population")
    fits = modelling.response_trend_mixed_model(spark, odd_dir).collect()
    assert len(fits) == 5 and any(fit.subject_variance > 0 for fit in fits)
    for population, n, *estimates in fits:
        group = by_population.get_group(population)
        perturbed_estimates = [
            estimates + step for step in np.vstack([np.eye(6), -np.eye(6)]) * 0.01
        ]
        log_likelihoods = [
            dense_log_likelihood(group, params)
            for params in perturbed_estimates
            if params[4] >= 0
        ]
        assert n == len(group) and dense_log_likelihood(
            group, np.array(estimates)
        ) > max(log_likelihoods)


def test_mixed_model_matches_closed_form_when_balanced_and_returns_nulls_when_degenerate(
    spark,
):
    cases = {
        "balanced": [
            (0, 0, 1.0),
            (0, 1, 4.0),
            (1, 0, 6.0),
            (1, 1, 7.0),
            (2, 0, 11.0),
            (2, 1, 13.0),
        ],
        "one row each": [(0, 0, 1.0), (1, 1, 4.0), (2, 0, 6.0), (3, 1, 8.0)],
        "constant term": [(0, 1, 1.0), (0, 1, 4.0), (1, 1, 6.0), (1, 1, 7.0)],
        "no noise": [(0, 0, 0.1), (0, 1, 0.3), (1, 0, 6.1), (1, 1, 6.3)],
    }
    rows = [(case, *row, 1) for case, case_rows in cases.items() for row in case_rows]
    df = spark.createDataFrame(
        rows, "kind string, unit int, x int, y double, weight int"
    )
    estimates_df = fit_random_intercept(df, ["kind"], "unit", ["x"], "y", "weight")
    fits = {row[0]: row[2:] for row in collect_sorted_rows(estimates_df)}
    assert fits.pop("balanced") == pytest.approx(
        (6, 2, np.var([2.5, 6.5, 12]) - 1 / 6, 1 / 3)
    )
    assert set(fits.values()) == {(None,) * 4} and len(fits) == 3


def read_log_counts(data_dir: str) -> pd.DataFrame:
    samples = brute.complete(brute.table(data_dir, "samples"))
    samples = samples[samples[COUNTS].min(axis=1) >= 0]
    return samples.assign(**np.log(samples[COUNTS] + 0.5))


def test_principal_components_match_svd(spark, odd_dir):
    log_counts = read_log_counts(odd_dir)[COUNTS].to_numpy()
    log_ratios = log_counts - log_counts.mean(axis=1, keepdims=True)
    _, singular_values, axes = np.linalg.svd(
        log_ratios - log_ratios.mean(axis=0), full_matrices=False
    )
    variances = singular_values**2 / (len(log_ratios) - 1)
    expected = {
        (component, population): pytest.approx(
            (loading, variance, variance / variances.sum())
        )
        for component, axis, variance in zip(range(1, 5), axes, variances)
        for population, loading in zip(COUNTS, axis * np.sign(max(axis, key=abs)))
    }
    assert {
        row[:2]: row[2:]
        for row in collect_sorted_rows(modelling.composition_pca(spark, odd_dir))
    } == expected


def test_anomaly_scores_match_squared_mahalanobis_distance(spark, odd_dir):
    scores = modelling.sample_anomaly_scores(spark, odd_dir).toPandas()
    expected = (
        read_log_counts(odd_dir).dropna(subset="sample_type").assign(score=np.nan)
    )
    for _, group in expected.groupby("sample_type"):
        if len(group) >= 30:
            log_ratios = group[COUNTS[:4]].sub(group.monocyte, axis=0)
            x = (log_ratios - log_ratios.mean()).to_numpy()
            expected.loc[group.index, "score"] = (
                x @ np.linalg.inv(np.cov(x.T)) * x
            ).sum(axis=1)
    expected = expected.assign(unusual=expected.score > 18.467)[scores.columns]
    assert scores.unusual.any() and scores.score.isna().any()
    sorted_dfs = [
        df.sort_values(list(df.columns), ignore_index=True) for df in (scores, expected)
    ]
    pd.testing.assert_frame_equal(*sorted_dfs)


def test_degenerate_compositions_have_no_principal_components_or_anomaly_scores(spark):
    uniform_df = make_df(spark, SAMPLES, [sample(counts=[i] * 5) for i in range(1, 40)])
    assert composition_models.compute_principal_components(uniform_df).isEmpty()
    collinear_df = make_df(
        spark, SAMPLES, [sample(counts=(i, i, i * i, i % 7, 9)) for i in range(40)]
    )
    scores_df = composition_models.compute_anomaly_scores(collinear_df)
    assert set(collect_sorted_rows(scores_df.select("score", "unusual"))) == {
        (None, False)
    }


def test_immune_profile_clustering_converges_with_low_inertia_and_saves_centroids(
    spark, trial_dir
):
    store = create_scratch_store(spark, trial_dir, SAMPLES)
    profiles = brute.compute_visit_percentages(trial_dir).query(f"{DAY} == 0")
    result = (
        composition_models.cluster_immune_profiles(store)
        .toPandas()
        .merge(profiles, how="outer")
    )
    points = result[COUNTS].to_numpy()
    means = result.groupby("cluster")[COUNTS].mean().to_numpy()
    distances = np.linalg.norm(points[:, None] - means, axis=2)
    assert len(result) == len(profiles) and set(result.cluster) == {0, 1, 2, 3}
    assert np.allclose(
        result.distance, distances[range(len(points)), result.cluster], atol=1e-4
    )
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.99
    assert np.allclose(
        [
            row[2:]
            for row in collect_sorted_rows(store.read(composition_models.MEAN_PROFILES))
        ],
        means,
    )

    rng, costs = np.random.default_rng(9), []
    for _ in range(10):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(40):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points)
                .groupby(squared_distances.argmin(axis=1))
                .mean()
                .to_numpy()
            )
        costs.append(squared_distances.min(axis=1).sum())
    assert (result.distance**2).sum() <= 1.02 * min(costs)


def test_kmeans_is_partition_invariant_and_finds_singleton_clusters(spark):
    def fit_and_assign(df):
        model = fit_kmeans(df, "id", ["x", "y"], 4)
        return collect_sorted_rows(model.assign(df).select("id", "cluster", "distance"))

    points_df = spark.range(900).selectExpr(
        "id", "id % 4 * 10 + sin(id) AS x", "cos(id * id) AS y"
    )
    assert fit_and_assign(points_df) == fit_and_assign(points_df.repartition(7))
    skewed_df = spark.range(500).selectExpr(
        "id", "double(least(id, 3)) AS x", "1 / 3 AS y"
    )
    assert {row[1:] for row in fit_and_assign(skewed_df)} == {
        (cluster_id, 0) for cluster_id in range(4)
    }
    assert {row[1] for row in fit_and_assign(skewed_df.where("id > 1"))} == {0, 1}


def test_imputation_removes_bias_when_data_is_missing_at_random(spark):
    rng = np.random.default_rng(10)
    x = rng.normal(size=3000)
    y = 5 + x + rng.normal(scale=0.5, size=3000)
    observed = pd.DataFrame(
        {"id": range(3000), "arm": "a", "x": x, "y": np.where(x > 0.3, np.nan, y)}
    )
    observed.loc[:9, ["x", "y"]] = np.nan
    df = spark.createDataFrame(observed).replace(float("nan"), None)
    completed = imputation.impute(
        df, ["id"], "arm", ["x", "y"], imputations=4
    ).toPandas()
    draws = completed.pivot(index="id", columns="imputation", values="y")
    assert draws.shape == (3000, 4) and completed.notna().all(axis=None)
    assert draws[observed.y.notna()].eq(observed.y.dropna(), axis=0).all(axis=None)
    assert observed.y.mean() < y.mean() - 0.5
    assert draws.mean(axis=None) == pytest.approx(y.mean(), abs=0.05)
    assert draws[x > 0.3].var(axis=1).mean() == pytest.approx(0.25, rel=0.2)


def test_imputation_raises_when_model_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(imputation, "_MAX_EM_STEPS", 2)
    df = spark.range(50).selectExpr(
        "id", "'a' AS arm", "sin(id) AS x", "if(id < 10, cos(id), NULL) AS y"
    )
    with pytest.raises(PythonException, match="did not converge"):
        imputation.impute(df, ["id"], "arm", ["x", "y"], imputations=1)


def test_pooling_follows_rubins_rules(spark):
    rows = [(1.0, 0.5), (2.0, 1.0), (3.0, 1.5)]
    estimates_df = spark.createDataFrame(rows, "estimate double, variance double")
    total_variance = 1 + 4 / 3
    p_value = brute.student_t_p_value(2 / total_variance**0.5, 2 * (1 + 3 / 4) ** 2)
    assert tuple(imputation.pool(estimates_df, []).first()) == pytest.approx(
        (2, total_variance**0.5, 4 / 7, p_value)
    )


def test_imputation_fills_all_scheduled_visits_on_dirty_data(spark, odd_dir):
    samples_df, subjects_df = read_samples_and_subjects(spark, odd_dir)
    completed = missing_visits.impute_missing_visits(
        missing_visits.aggregate_scheduled_visits(samples_df, subjects_df),
        imputations=2,
    ).toPandas()
    visits = completed.groupby(["imputation", "subject", DAY]).percentage
    assert len(visits) == 2 * completed.subject.nunique() * len(SCHEDULED_DAYS)
    assert (
        np.allclose(visits.sum(), 100)
        and (visits.count() == 5).all()
        and completed.percentage.min() >= 0
    )
    distinct_counts = completed.groupby(
        ["imputed", "subject", DAY, "population"]
    ).percentage.nunique()
    assert distinct_counts[False].max() == 1 and distinct_counts[True].max() == 2


def test_imputed_comparison_recovers_effects_after_dropping_visits(spark, trial_dir):
    samples_df, subjects_df = read_samples_and_subjects(spark, trial_dir)
    remaining_samples_df = samples_df.where(
        f"{DAY} <> 14 OR pmod(hash(subject), 3) > 0"
    )
    pooled = missing_visits.compare_with_imputation(
        remaining_samples_df, subjects_df
    ).toPandas()
    pooled = pooled.set_index(["population", DAY])
    visits = brute.read_cohort_subjects(trial_dir).merge(
        brute.compute_visit_percentages(trial_dir)
    )
    assert len(pooled) == 15
    for (population, day), effect in pooled.effect.items():
        assert effect == pytest.approx(
            1 - auc(visits[visits[DAY] == day], population), abs=0.035
        )
    missing_information = pooled.missing_information.groupby(DAY).mean()
    assert (
        missing_information[14] > missing_information[0]
        and (pooled.p_value <= pooled.p_adj).all()
    )


def test_imputed_comparison_uses_off_schedule_visits_and_counts_excluded_subjects(
    spark,
):
    subjects = [subject(f"sbj{i}", response=["no", "yes"][i % 2]) for i in range(6)]
    subjects += [
        subject("sbj1", age=51),
        subject("torn"),
        subject("torn", response="no"),
        subject(None),
    ]
    subjects += [subject("undated")]
    days_by_subject = {i: (0, 7, 14) for i in range(4)} | {
        4: (1, 8, 13),
        5: (-2, 7, 28),
    }
    b_cells = [1, 2, 2, 4, 3, 5]
    samples = [
        sample(
            f"sample{i}-{day}",
            f"sbj{i}",
            day,
            (b_cells[i], 20, 30, 15, 35 - b_cells[i]),
        )
        for i, visit_days in days_by_subject.items()
        for day in visit_days
    ]
    samples += [
        sample("farther", "sbj4", 9, (90, 1, 1, 1, 7)),
        sample(of="torn"),
        sample("x", "undated", None),
    ]
    pooled_df = missing_visits.compare_with_imputation(
        make_df(spark, SAMPLES, samples),
        make_df(spark, SUBJECTS, subjects),
        imputations=2,
    )
    count_columns = [
        "n_no",
        "n_yes",
        "n_off_schedule",
        "n_in_doubt",
        "n_unnamed",
        "n_unsampled",
    ]
    # No visits are missing. For [1, 2, 3] vs. [2, 4, 5], U = 1.5 with variance 9 / 12 * (7 - 6 / 30).
    expected_stats = pytest.approx(1.5 / 9), pytest.approx(5.1**0.5 / 9)
    assert collect_sorted_rows(
        pooled_df.where("population = 'b_cell'").select(
            DAY, *count_columns, "effect", "std_error"
        )
    ) == [
        (day, 3, 3, n_off_schedule, 1, 1, 1, *expected_stats)
        for day, n_off_schedule in ((0, 2), (7, 1), (14, 2))
    ]


def test_matching_keeps_conditions_without_pairs_and_counts_excluded_subjects(
    spark, store
):
    comparator_fields = {"treatment": "phauximab", "response": "no"}
    subjects = [
        subject("a"),
        subject("a", project="prj2"),
        subject("b", **comparator_fields),
        subject("c", condition="glioma"),
    ]
    subjects += [
        subject("torn"),
        subject("torn", **comparator_fields),
        subject("ageless", age=-1),
        subject(None),
    ]
    samples = [sample(f"sample{i}", row["subject"]) for i, row in enumerate(subjects)]
    store.replace(SUBJECTS, make_df(spark, SUBJECTS, [*subjects, subject("unsampled")]))
    store.replace(SAMPLES, make_df(spark, SAMPLES, samples))
    count_columns = [
        "n_phauximab",
        "n_miraclib",
        "n_pairs",
        "n_in_doubt",
        "n_unnamed",
        "n_incomplete",
        "n_unsampled",
    ]
    assert collect_sorted_rows(
        treatments.compare_treatments(store).select(
            "condition", *count_columns, "difference"
        )
    ) == [
        (treatments.OVERALL, 1, 2, 1, 1, 1, 1, 1, 1),
        ("glioma", 0, 1, 0, 0, 0, 0, 0, None),
        ("melanoma", 1, 1, 1, 1, 1, 1, 1, 1),
    ]


def test_matching_removes_confounding_by_age(spark, store):
    """Simulate equally effective drugs, with older subjects more likely to get miraclib and not respond."""
    rng = np.random.default_rng(11)
    subjects = [subject(None), subject("sbj0", age=1)]
    samples = []
    for i in range(4000):
        age = int(rng.integers(20, 80))
        attributes = {
            "age": age,
            "sex": ["F", "M", None][rng.integers(3)],
            "condition": ["melanoma", "carcinoma"][rng.integers(2)],
            "treatment": "miraclib" if rng.random() < age / 100 else "phauximab",
            "response": "no" if rng.random() < (age - 15) / 70 else "yes",
        }
        subjects.append(subject(f"sbj{i}", **attributes))
        samples.append(
            sample(f"sample{i}", f"sbj{i}", counts=rng.integers(50, 99, 5).tolist())
        )
    store.replace(SUBJECTS, make_df(spark, SUBJECTS, subjects))
    store.replace(SAMPLES, make_df(spark, SAMPLES, samples))

    rates = {
        row.condition: row for row in treatments.compare_treatments(store).collect()
    }
    overall = rates[treatments.OVERALL]
    assert (
        overall.crude_difference < -0.1
        and overall.n_miraclib + overall.n_phauximab == 3999
    )
    assert overall.ci_low < 0 < overall.ci_high and overall.p_value > 0.05
    assert (
        overall.n_pairs == rates["melanoma"].n_pairs + rates["carcinoma"].n_pairs > 1000
    )

    balance = {
        row[:2]: row.std_difference
        for row in store.read(treatments.MATCHING_BALANCE).collect()
    }
    assert balance["age", "all"] > 0.5 and abs(balance["age", "matched"]) < 0.03
    sexes = pd.DataFrame(subjects)[["subject", "sex"]].fillna("")
    matched = store.read(treatments.MATCHED_PAIRS).toPandas().merge(sexes)
    assert matched.subject.is_unique and "sbj0" not in set(matched.subject)
    distinct_counts = matched.groupby("pair")[
        ["subject", "treatment", "condition", "sex"]
    ].nunique()
    assert (distinct_counts == [2, 2, 1, 1]).all(axis=None)
