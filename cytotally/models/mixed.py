"""Random-intercept linear mixed model, fitted by maximum likelihood.

The likelihood depends on the data only through within-group cross products and between-group cross
products per group size. Spark aggregates the rows to these sufficient statistics. N rows have at most
sqrt(2 N) distinct group sizes, so the variance ratio is then optimised on a very small table.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Scaled sums of squares below this tolerance are treated as zero.
_NOISE_TOLERANCE = 1e-13
_VARIANCE_RATIO_GRID = np.append(0, np.logspace(-14, 14, 141))


class _ProfileLikelihood:
    """Profile likelihood as a function of the ratio of group variance to residual variance.

    In all matrices the intercept comes first and the outcome last.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        groups: np.ndarray,
        between: np.ndarray,
        within: np.ndarray,
    ):
        self.sizes = sizes
        self.groups = groups
        self.between = between
        self.within = within
        self.n = sizes @ groups

    def has_unique_maximum(self) -> bool:
        """Return False if the terms are collinear or leave no within-group residual variance."""
        total = self.within + self.between.sum(axis=0)
        if (np.diag(total) <= 0).any():
            return False
        scale = np.sqrt(np.outer(np.diag(total), np.diag(total)))
        within = self.within / scale
        eigenvalues, eigenvectors = np.linalg.eigh(within[:-1, :-1])
        is_nonzero = eigenvalues > _NOISE_TOLERANCE
        explained = (
            (within[-1, :-1] @ eigenvectors)[is_nonzero] ** 2 / eigenvalues[is_nonzero]
        ).sum()
        is_full_rank = (
            np.linalg.eigvalsh((total / scale)[:-1, :-1])[0] > _NOISE_TOLERANCE
        )
        return bool(is_full_rank and within[-1, -1] - explained > _NOISE_TOLERANCE)

    def at(self, ratio: float) -> tuple[np.ndarray, float]:
        """Return the maximum likelihood coefficients and residual variance for a variance ratio."""
        cross_products = self.within + np.tensordot(
            1 / (1 + self.sizes * ratio), self.between, 1
        )
        coefficients = np.linalg.solve(
            cross_products[:-1, :-1], cross_products[:-1, -1]
        )
        return (
            coefficients,
            (cross_products[-1, -1] - coefficients @ cross_products[:-1, -1]) / self.n,
        )

    def deviance(self, ratio: float) -> float:
        return self.n * np.log(self.at(ratio)[1]) + self.groups @ np.log1p(
            self.sizes * ratio
        )

    def falling(self, ratio: float) -> bool:
        """Return whether the derivative of the deviance is negative at this ratio."""
        coefficients, variance = self.at(ratio)
        residual_weights = np.append(-coefficients, 1)
        inflation = 1 + self.sizes * ratio
        between = (
            self.between @ residual_weights @ residual_weights / inflation / variance
        )
        return (self.sizes / inflation) @ (self.groups - between) < 0

    def best_ratio(self) -> float:
        """Return the variance ratio with the lowest deviance.

        The candidates are 0 and every local minimum, each bracketed on a grid and refined by bisection.
        """
        is_decreasing = np.array(
            [self.falling(ratio) for ratio in _VARIANCE_RATIO_GRID]
        )
        candidates = [0.0]
        for index in np.flatnonzero(is_decreasing[:-1] & ~is_decreasing[1:]):
            low, high = _VARIANCE_RATIO_GRID[index : index + 2]
            for _ in range(50):
                midpoint = (low + high) / 2
                low, high = (
                    (midpoint, high) if self.falling(midpoint) else (low, midpoint)
                )
            candidates.append(low)
        return min(candidates, key=self.deviance)


def fit_random_intercept(
    df: DataFrame,
    keys: Sequence[str],
    group: str,
    terms: Sequence[str],
    outcome: str,
    weight: str,
) -> DataFrame:
    """Fit one random-intercept model per key.

    Returns `n`, `intercept`, one coefficient per term, `group_variance` and `residual_variance`.
    `weight` is a frequency weight. All estimates are null if the likelihood has no unique maximum.
    """
    keys, variables = list(keys), ["1", *terms, outcome]
    pairs = list(combinations_with_replacement(range(len(variables)), 2))
    per_group = df.groupBy(*keys, group).agg(
        *[
            expr(f"sum(double({weight}) * {variables[i]} * {variables[j]}) AS s{i}_{j}")
            for i, j in pairs
        ]
    )
    between_sql = ", ".join(f"sum(s0_{i} * s0_{j} / s0_0)" for i, j in pairs)
    within_sql = ", ".join(f"sum(s{i}_{j} - s0_{i} * s0_{j} / s0_0)" for i, j in pairs)
    per_size = per_group.groupBy(*keys, "s0_0").agg(
        expr("count(*) AS _groups"),
        expr(f"array({between_sql}) AS _between"),
        expr(f"array({within_sql}) AS _within"),
    )
    estimate_cols = ["intercept", *terms, "group_variance", "residual_variance"]
    triu = tuple(np.array(pairs).T)

    def unpack_symmetric(packed: pd.Series) -> np.ndarray:
        matrices = np.zeros((len(packed), len(variables), len(variables)))
        matrices[:, triu[0], triu[1]] = matrices[:, triu[1], triu[0]] = np.stack(packed)
        return matrices

    def fit_model(pdf: pd.DataFrame) -> pd.DataFrame:
        likelihood = _ProfileLikelihood(
            pdf["s0_0"].to_numpy(),
            pdf["_groups"].to_numpy(),
            unpack_symmetric(pdf["_between"]),
            unpack_symmetric(pdf["_within"]).sum(axis=0),
        )
        values = [None] * len(estimate_cols)
        if likelihood.has_unique_maximum():
            ratio = likelihood.best_ratio()
            coefficients, variance = likelihood.at(ratio)
            values = [*coefficients, ratio * variance, variance]
        return (
            pdf[keys]
            .head(1)
            .assign(n=int(likelihood.n), **dict(zip(estimate_cols, values)))
        )

    key_fields = [f"{name} {dtype}" for name, dtype in per_size.select(keys).dtypes]
    schema = ", ".join(
        [*key_fields, "n bigint", *[f"{name} double" for name in estimate_cols]]
    )
    return per_size.groupBy(*keys).applyInPandas(fit_model, schema)
