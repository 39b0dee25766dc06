"""Survival analysis: Kaplan-Meier curves, the log-rank test and the Cox proportional hazards model.

Input rows have an integer `days` and a boolean `event`, which is false for censored rows. All three
methods need only daily aggregates, so the size of the scan output is bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, product

from cytotally.functions import tails
from cytotally.models.sums import sum_over_batches

_MAX_ITERATIONS = 100


def kaplan_meier(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `n_at_risk`, `n_events`, `n_censored` and `survival` per group and event or censoring day."""
    daily_counts = df.groupBy(*keys, "days").agg(
        expr("count_if(event) AS n_events"), expr("count_if(NOT event) AS n_censored")
    )
    window = Window.partitionBy(*keys)
    at_risk = expr("sum(n_events + n_censored)").over(window.orderBy(desc("days")))
    risk_table = daily_counts.select(
        *keys, "days", at_risk.alias("n_at_risk"), "n_events", "n_censored"
    )
    return risk_table.withColumn(
        "survival",
        product(expr("1 - n_events / n_at_risk")).over(window.orderBy("days")),
    )


def _log_rank_statistic(km_table: pd.DataFrame, group: str) -> tuple[float, int]:
    """Return the chi-square statistic and degrees of freedom for one family's `kaplan_meier` rows."""
    events, censored = (
        km_table.pivot(index="days", columns=group, values=column)
        .fillna(0)
        .to_numpy(float)
        for column in ("n_events", "n_censored")
    )
    at_risk = (events + censored)[::-1].cumsum(axis=0)[::-1]
    n, d = at_risk.sum(axis=1), events.sum(axis=1)
    proportions = at_risk / n[:, None]
    variance_weights = d * (n - d) / np.maximum(n - 1, 1)
    excess = events.sum(axis=0) - d @ proportions
    covariance = (
        np.diag(variance_weights @ proportions)
        - (proportions.T * variance_weights) @ proportions
    )
    # Risk sets only shrink, so all groups that contribute variance are at risk on the first day that does.
    # The covariance rank is therefore the number of such groups minus one, and any one can be dropped.
    indices = np.flatnonzero(variance_weights @ proportions)[1:]
    return excess[indices] @ np.linalg.solve(
        covariance[np.ix_(indices, indices)], excess[indices]
    ), len(indices)


def log_rank_test(km_table: DataFrame, family: Sequence[str], group: str) -> DataFrame:
    """Test for equal hazards across `group` within each `family` of a `kaplan_meier` table.

    `p_value` is null if the test is undefined, for example with a single group or no events.
    """

    def compute_statistic(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*key, *_log_rank_statistic(pdf, group))])

    schema = f"{km_table.select(*family).schema.toDDL()}, statistic double, freedom int"
    statistics = km_table.groupBy(*family).applyInPandas(compute_statistic, schema)
    p_value = tails.chi_square_p_value(
        expr("greatest(statistic, 0)"), expr("nullif(freedom, 0)")
    )
    return statistics.select(*family, p_value.alias("p_value"))


@dataclass(frozen=True)
class CoxFit:
    coefficients: np.ndarray
    std_errors: np.ndarray
    n: int
    n_events: int


def _risk_set_sums(
    batch: np.ndarray, event_days: np.ndarray, centre: np.ndarray, trial: np.ndarray
) -> np.ndarray:
    """Sum the hazard-weighted outer products of (1, terms), grouped by each row's last event day at risk.

    The columns of `batch` are the days followed by the terms. `trial` holds the candidate coefficients.
    """
    last_day_index = np.searchsorted(event_days, batch[:, 0], "right") - 1
    design = np.column_stack([np.ones(len(batch)), batch[:, 1:] - centre])
    sums = np.zeros((len(event_days), len(trial) + 1, len(trial) + 1))
    with np.errstate(over="ignore", invalid="ignore"):
        np.add.at(
            sums,
            last_day_index,
            np.einsum("n,ni,nj->nij", np.exp(design[:, 1:] @ trial), design, design),
        )
    return sums


def fit_cox(df: DataFrame, terms: Sequence[str], penalty: float = 1.0) -> CoxFit | None:
    """Fit an L2-penalised Cox model, using Breslow's method for ties. Return None if there are no events.

    Minimises the negative log partial likelihood plus `penalty` / 2 times the sum of squared coefficients.
    Newton's method scans `df` once per iteration, so checkpoint it first.
    """
    events = (
        df.where("event")
        .groupBy("days")
        .agg(count("*"), *[F.sum(col(t).cast("double")) for t in terms])
    )
    per_day = np.array(sorted(events.collect()), float)
    if not len(per_day):
        return None
    # Centring on the mean over event rows makes their terms sum to 0, so they drop out of the likelihood.
    event_days = per_day[:, 0]
    n_events = per_day[:, 1]
    n_terms = len(terms)
    centre = per_day[:, 2:].sum(axis=0) / n_events.sum()
    at_risk_df = df.where(col("days") >= event_days[0]).select("days", *terms)

    coefficients = np.zeros(n_terms)
    step = np.zeros(n_terms)
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = coefficients + step
        summarise = partial(
            _risk_set_sums, event_days=event_days, centre=centre, trial=candidate
        )
        sums = sum_over_batches(
            at_risk_df, summarise, (len(event_days), n_terms + 1, n_terms + 1)
        )[::-1].cumsum(axis=0)[::-1]
        hazards = sums[:, 0, 0]
        is_valid = np.isfinite(sums).all() and hazards.all()
        loss = (
            n_events @ np.log(hazards) + penalty * candidate @ candidate / 2
            if is_valid
            else np.nan
        )
        if not loss <= best_loss + 1e-9 * abs(best_loss):
            step = step / 2
            continue
        means = sums[:, 0, 1:] / hazards[:, None]
        second_moments = sums[:, 1:, 1:] / hazards[:, None, None]
        gradient = n_events @ means + penalty * candidate
        hessian = (
            np.tensordot(n_events, second_moments, 1)
            - (means.T * n_events) @ means
            + penalty * np.eye(n_terms)
        )
        coefficients = candidate
        step = -np.linalg.solve(hessian, gradient)
        best_loss = loss
        if -gradient @ step <= 1e-18 * (1 + abs(loss)):
            std_errors = np.sqrt(np.diag(np.linalg.inv(hessian)))
            return CoxFit(
                coefficients + step, std_errors, df.count(), int(n_events.sum())
            )
    raise ArithmeticError(
        f"The hazard model did not converge in {_MAX_ITERATIONS} passes."
    )
