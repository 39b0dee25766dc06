"""Time-to-response survival analysis based on the clinics' follow-up log."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    element_at,
    expr,
    least,
    lit,
)

from cytotally.functions.dates import utc_epoch_day
from cytotally.models import survival
from cytotally.operators.joins import skew_join
from cytotally.operators.measure import Arms
from cytotally.plans.cohort import Cohort, baseline_profiles, with_exclusion_reason
from cytotally.plans.treatments import TREATMENT_ARMS
from cytotally.runtime import checkpoint
from cytotally.schemas import POPULATIONS


def compute_time_to_response(follow_up: DataFrame) -> DataFrame:
    """Compute each subject's `days` from the earliest start to response or censoring, with an `event` flag.

    The event is the first entry with response ``yes`` on or after the start date. Subjects without
    one are censored at their last entry. Days are UTC dates, and undated entries are ignored.
    """
    entries = follow_up.dropna(subset=["subject", "seen_at"]).withColumn(
        "_day", utc_epoch_day("seen_at")
    )
    follow_up_periods = entries.groupBy("subject").agg(
        expr("min(_day) FILTER (WHERE entry_kind = 'start') AS _start"),
        expr("max(_day) AS _last"),
    )
    responses = entries.filter("response = 'yes'").select("subject", "_day").distinct()
    first_response_sql = "min(_day) FILTER (WHERE _day >= _start)"
    return (
        follow_up_periods.filter("_start IS NOT NULL")
        .join(responses, "subject", "left")
        .groupBy("subject")
        .agg(
            expr(f"coalesce({first_response_sql}, max(_last)) - max(_start) AS days"),
            expr(f"{first_response_sql} IS NOT NULL AS event"),
        )
    )


def build_survival_cohort(
    follow_up: DataFrame,
    samples: DataFrame,
    subjects: DataFrame,
    treatments: Arms = TREATMENT_ARMS,
    sample_type: str = Cohort.sample_type,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Return the time to response and pooled baseline percentages for patients in both treatment arms.

    Patients whose rows conflict on the treatment or on `attributes` are excluded, as are samples
    with a negative count.
    """
    patients = (
        with_exclusion_reason(subjects, ["treatment", *attributes])
        .filter("left_out IS NULL")
        .drop("left_out")
    )
    treated_patients = patients.filter(
        col("treatment").isin(treatments.first, treatments.second)
    )
    profiles = baseline_profiles(samples.filter(least(*POPULATIONS) >= 0), sample_type)
    return skew_join(
        compute_time_to_response(follow_up), treated_patients, ["subject"]
    ).join(profiles, "subject")


def estimate_response_curves(
    follow_up: DataFrame,
    samples: DataFrame,
    subjects: DataFrame,
    treatments: Arms = TREATMENT_ARMS,
) -> DataFrame:
    """Estimate Kaplan-Meier curves per treatment and `profile` (the population furthest above its overall mean).

    `p_profiles` is the log-rank p-value across profiles within a treatment, and `p_treatments` is the
    p-value across treatments within a profile.
    """
    patients = checkpoint(
        build_survival_cohort(follow_up, samples, subjects, treatments)
    )
    means = patients.agg(*map(avg, POPULATIONS)).first()
    deviations = array(
        *[
            col(population) - (mean or 0.0)
            for population, mean in zip(POPULATIONS, means)
        ]
    )
    profile = element_at(
        lit(list(POPULATIONS)),
        array_position(deviations, array_max(deviations)).cast("int"),
    )
    curves = checkpoint(
        survival.kaplan_meier(
            patients.withColumn("profile", profile), ["treatment", "profile"]
        )
    )
    report = curves
    for stratum_col, group_col in (("treatment", "profile"), ("profile", "treatment")):
        test_results = survival.log_rank_test(
            curves, [stratum_col], group_col
        ).withColumnRenamed("p_value", f"p_{group_col}s")
        report = report.join(test_results, stratum_col)
    return report.select(
        *curves.columns, "p_profiles", "p_treatments"
    ).withColumnRenamed("n_events", "n_responded")


def estimate_hazard_ratios(
    follow_up: DataFrame,
    samples: DataFrame,
    subjects: DataFrame,
    treatments: Arms = TREATMENT_ARMS,
) -> DataFrame:
    """Estimate Cox hazard ratios of response for the second treatment, age, female sex and baseline percentages.

    Ratios are per year of age and per percentage point. The last population is dropped to avoid
    collinearity. Returns no rows if no patient responds.
    """
    patients = build_survival_cohort(
        follow_up, samples, subjects, treatments, attributes=["age", "sex"]
    )
    indicators = {
        "_second": col("treatment") == treatments.second,
        "female": expr("sex <=> 'F'"),
    }
    terms = ["age", "female", *POPULATIONS[:-1]]
    observations = patients.filter("age >= 0").withColumns(
        {name: condition.cast("int") for name, condition in indicators.items()}
    )
    fit = survival.fit_cox(
        checkpoint(observations.select("days", "event", "_second", *terms)),
        ["_second", *terms],
    )

    schema = pa.schema(
        {"term": "string"}
        | dict.fromkeys(["coefficient", "hazard_ratio", "std_error"], "double")
        | dict.fromkeys(["n", "n_responded"], "int64")
    )
    estimates = (
        zip([treatments.second, *terms], fit.coefficients, fit.std_errors)
        if fit
        else ()
    )
    rows = [
        (term, beta, np.exp(beta), std_error, fit.n, fit.n_events)
        for term, beta, std_error in estimates
    ]
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return samples.sparkSession.createDataFrame(table)
