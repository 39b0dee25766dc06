"""Ridge-penalised logistic regression fitted by Newton's method.

Newton's method needs about five passes over the data where gradient descent needs dozens, and the
models for all cross-validation folds share those passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exp, expr, lit

from cytotally.models.sums import sum_over_batches

_MAX_ITERATIONS = 100
# Clip standardised features to this magnitude so that a single outlier cannot dominate a model.
_CLIP_LIMIT = 4


@dataclass(frozen=True)
class LogisticFit:
    """Coefficients (intercept first) fitted on all rows, and with each fold held out."""

    coefficients: np.ndarray
    without_fold: np.ndarray
    n: int


def _likelihood_sums(batch: np.ndarray, models: np.ndarray) -> np.ndarray:
    """Sum the weight, positives, loss, gradient and Hessian for each model, excluding its held-out fold.

    The batch columns are the fold, the weight, the label and then the design matrix.
    """
    fold = batch[:, 0]
    weight = batch[:, 1]
    y = batch[:, 2]
    x = batch[:, 3:]
    sums = []
    for held_out_fold, coefficients in enumerate(models):
        w = weight * (fold != held_out_fold)
        logit = x @ coefficients
        loss_if_true = np.logaddexp(0, -logit)
        loss_if_false = np.logaddexp(0, logit)
        loss = w @ np.where(y, loss_if_true, loss_if_false)
        gradient = (w * (np.exp(-loss_if_true) - y)) @ x
        hessian = (x.T * (w * np.exp(-loss_if_true - loss_if_false))) @ x
        sums.append([w.sum(), w @ y, loss, *gradient, *hessian.ravel()])
    return np.array(sums)


def fit_logistic(
    df: DataFrame,
    features: Sequence[Column | str],
    label: Column,
    weight: str | None = None,
    fold: str | None = None,
    folds: int = 0,
    penalty: float = 1.0,
    intercept_penalty: float = 0.0,
) -> LogisticFit | None:
    """Minimise the summed log loss plus `penalty` / 2 times the squared coefficients.

    Returns None if there is no minimum because the intercept is unpenalised and one class is absent.
    The input is read once per iteration, so checkpoint or cache it. `fold` ranges from 0 to `folds` - 1.
    """
    n_terms = len(features) + 1
    ridge = np.array([intercept_penalty] + [penalty] * len(features))
    training_df = df.select(
        fold or lit(-1), weight or lit(1), label.cast("int"), lit(1), *features
    )

    coefficients, step = np.zeros((2, folds + 1, n_terms))
    best_loss = np.full(folds + 1, np.inf)
    for _ in range(_MAX_ITERATIONS):
        candidate = coefficients + step
        sums = sum_over_batches(
            training_df,
            partial(_likelihood_sums, models=candidate),
            (folds + 1, 3 + n_terms + n_terms * n_terms),
        )
        n, positives = sums[:, 0], sums[:, 1]
        if not intercept_penalty and ((positives == 0) | (positives == n)).any():
            return None
        loss = sums[:, 2] + (ridge * candidate**2).sum(axis=1) / 2
        gradient = sums[:, 3 : 3 + n_terms] + ridge * candidate
        hessian = sums[:, 3 + n_terms :].reshape(-1, n_terms, n_terms) + np.diag(ridge)
        newton_step = -np.linalg.solve(hessian, gradient[..., None])[..., 0]

        # Backtrack: if a step increases the loss, reject it and halve it.
        improved = loss <= best_loss * (1 + 1e-9)
        coefficients[improved], best_loss[improved] = (
            candidate[improved],
            loss[improved],
        )
        step = np.where(improved[:, None], newton_step, step / 2)
        squared_newton_decrement = -(gradient * newton_step).sum(axis=1)
        if improved.all() and (squared_newton_decrement <= 1e-14 * (1 + loss)).all():
            final_coefficients = coefficients + step
            return LogisticFit(
                final_coefficients[-1], final_coefficients[:-1], int(n[-1])
            )
    raise ArithmeticError(
        f"The logistic fit did not converge in {_MAX_ITERATIONS} passes."
    )


@dataclass(frozen=True)
class FeatureScaler:
    """The mean and standard deviation of each feature, fitted without labels."""

    features: Sequence[str]
    centres: Sequence[float]
    spreads: Sequence[float]

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> FeatureScaler:
        means_sql = ", ".join(f"coalesce(avg({name}), 0)" for name in features)
        stddevs_sql = ", ".join(
            f"coalesce(nullif(stddev_pop({name}), 0), 1)" for name in features
        )
        return cls(
            features,
            *df.selectExpr(f"array({means_sql})", f"array({stddevs_sql})").first(),
        )

    def columns(self) -> list[Column]:
        """Return the standardised and clipped features. Nulls are imputed with the mean."""
        return [
            expr(
                f"least(greatest(coalesce(({name} - {mean!r}D) / {stddev!r}D, 0), -{_CLIP_LIMIT}), {_CLIP_LIMIT})"
            )
            for name, mean, stddev in zip(self.features, self.centres, self.spreads)
        ]


@dataclass(frozen=True)
class LogisticScorer:
    """A fitted model on scaled features, which can be saved as a table and applied in SQL."""

    SCHEMA = "term string, centre double, spread double, coefficient double"

    scaling: FeatureScaler
    coefficients: Sequence[float | Column]

    def logit(self) -> Column:
        intercept, *slopes = map(lit, self.coefficients)
        return sum(
            (slope * x for slope, x in zip(slopes, self.scaling.columns())), intercept
        )

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.logit()))

    def to_table(self, spark: SparkSession) -> DataFrame:
        columns = {
            "term": ["intercept", *self.scaling.features],
            "centre": [None, *self.scaling.centres],
            "spread": [None, *self.scaling.spreads],
            "coefficient": list(self.coefficients),
        }
        return spark.createDataFrame(pa.table(columns), self.SCHEMA).coalesce(1)

    @classmethod
    def from_table(cls, table: DataFrame) -> LogisticScorer:
        terms = sorted(
            table.collect(), key=lambda row: (row.term != "intercept", row.term)
        )
        names, means, stddevs, coefficients = zip(*terms)
        return cls(FeatureScaler(names[1:], means[1:], stddevs[1:]), coefficients)
