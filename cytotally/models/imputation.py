"""Multiple imputation under a multivariate normal model, and Rubin's rules for pooling.

Each imputation fits the model by EM to its own bootstrap sample (Honaker and King, 2010), so the
imputed values reflect parameter uncertainty. EM needs only the cross products for each missingness
pattern. One pass aggregates these for all imputations, and a second pass draws the missing values.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, try_divide, xxhash64

from cytotally.functions import tails

# One pseudo-observation with this variance in every column keeps the covariance invertible for small samples.
_PRIOR_VARIANCE = 0.1
_MAX_EM_STEPS = 100_000


def _draw_uniforms(row_hashes: np.ndarray, imputation: int, count: int) -> np.ndarray:
    """Draw `count` uniforms in (0, 1) per row, determined only by the row hash and the imputation."""
    counters = row_hashes.astype(np.uint64)[:, None] + np.arange(count, dtype=np.uint64)
    hashed = pd.util.hash_array((counters + np.uint64(imputation << 32)).ravel())
    return ((hashed >> np.uint64(12)) + 0.5).reshape(counters.shape) / 2.0**52


def _conditional_parameters(
    covariance: np.ndarray, observed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Regress all columns on the observed ones, returning the slopes and residual covariance per pattern."""
    padded = np.where(
        observed[:, :, None] & observed[:, None, :], covariance, np.eye(len(covariance))
    )
    slopes = np.linalg.solve(padded, covariance * observed[:, :, None]).transpose(
        0, 2, 1
    )
    return slopes, covariance - slopes @ covariance


def _fit_multivariate_normal(
    cross_products: np.ndarray, observed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the mean and covariance by EM from each pattern's cross products of (1, zero-filled values)."""
    weights = cross_products[:, 0, 0]
    size = observed.shape[1]
    counts = weights @ observed
    sums = cross_products[:, 0, 1:].sum(axis=0)
    grand_mean = np.full(size, sums.sum() / (counts.sum() or 1))
    mean = np.divide(sums, counts, out=grand_mean, where=counts > 0)
    covariance = np.eye(size)
    for _ in range(_MAX_EM_STEPS):
        slopes, residual_cov = _conditional_parameters(covariance, observed)
        coefficients = np.concatenate(
            [(mean - slopes @ mean)[:, :, None], slopes], axis=2
        )
        expected = coefficients @ cross_products
        sum_squares = (expected @ coefficients.transpose(0, 2, 1)).sum(
            axis=0
        ) + np.tensordot(weights, residual_cov, 1)
        previous = np.vstack([mean, covariance])
        mean = expected[:, :, 0].sum(axis=0) / weights.sum()
        scatter = sum_squares - weights.sum() * np.outer(mean, mean)
        covariance = (scatter + _PRIOR_VARIANCE * np.eye(size)) / (weights.sum() + 1)
        if np.abs(np.vstack([mean, covariance]) - previous).max() < 1e-7:
            return mean, covariance
    raise ArithmeticError(
        f"The imputation model did not converge in {_MAX_EM_STEPS} steps."
    )


def _draw_missing_values(
    values: np.ndarray,
    observed: np.ndarray,
    mean: np.ndarray,
    covariance: np.ndarray,
    row_hashes: np.ndarray,
    imputation: int,
) -> np.ndarray:
    """Impute rows that share a missingness pattern from their conditional normal distribution."""
    missing_idx = np.flatnonzero(~observed)
    if len(missing_idx):
        (slopes,), (residual_cov,) = _conditional_parameters(covariance, observed[None])
        # Skip each row's first uniform, used for its bootstrap weight. Box-Muller converts the rest to normals.
        radius, angle = np.hsplit(
            _draw_uniforms(row_hashes, imputation, 1 + 2 * len(missing_idx))[:, 1:], 2
        )
        noise = np.sqrt(-2 * np.log(radius)) * np.cos(2 * np.pi * angle)
        conditional_mean = (
            mean[missing_idx] + np.nan_to_num(values - mean) @ slopes[missing_idx].T
        )
        values[:, missing_idx] = (
            conditional_mean
            + noise
            @ np.linalg.cholesky(residual_cov[np.ix_(missing_idx, missing_idx)]).T
        )
    return values


def _seen(patterns: np.ndarray, size: int) -> np.ndarray:
    """Decode each pattern bitmask into a boolean mask of which of the `size` columns are observed."""
    return np.bitwise_and.outer(patterns, 1 << np.arange(size)) > 0


def _compute_cross_products(
    tagged_df: DataFrame, columns: list[str], imputations: int
) -> DataFrame:
    """Compute bootstrap-weighted cross products per `_group`, `_pattern` and imputation, one row per matrix cell."""

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            x = np.column_stack([np.ones(len(batch)), batch[columns].fillna(0.0)])
            row_hashes = batch["_lot"].to_numpy()
            # Exponential weights give the Bayesian bootstrap, which never drops a row.
            weights = -np.log(
                np.stack(
                    [
                        _draw_uniforms(row_hashes, imputation, 1).T
                        for imputation in range(imputations)
                    ]
                )
            )
            for key, row_idx in batch.groupby(["_group", "_pattern"]).indices.items():
                sums[key] = (
                    sums.get(key, 0)
                    + (x[row_idx].T * weights[:, :, row_idx]) @ x[row_idx]
                )
        for key, matrices in sums.items():
            yield pd.DataFrame(
                [
                    (*key, imputation, matrix.ravel())
                    for imputation, matrix in enumerate(matrices)
                ]
            )

    schema = "_group string, _pattern bigint, imputation int, _cells array<double>"
    return (
        tagged_df.select("_group", "_pattern", "_lot", *columns)
        .mapInPandas(aggregate_partition, schema)
        .selectExpr(
            "_group", "imputation", "_pattern", "posexplode(_cells) AS (_cell, _part)"
        )
        .groupBy("_group", "imputation", "_pattern", "_cell")
        .agg(expr("sum(_part) AS _sum"))
    )


def _fit_group_models(
    cross_products: DataFrame, size: int
) -> dict[tuple, tuple[np.ndarray, np.ndarray]]:
    """Fit the mean and covariance for each group and imputation."""

    def fit_group(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        pivoted = cells.pivot(index="_pattern", columns="_cell", values="_sum")
        matrices = pivoted.to_numpy().reshape(len(pivoted), size + 1, size + 1)
        mean, covariance = _fit_multivariate_normal(
            matrices, _seen(pivoted.index.to_numpy(), size)
        )
        return pd.DataFrame([(*key, mean, covariance.ravel())])

    schema = (
        "_group string, imputation int, mean array<double>, covariance array<double>"
    )
    models_df = cross_products.groupBy("_group", "imputation").applyInPandas(
        fit_group, schema
    )
    return {
        (group, imputation): (np.array(mean), np.reshape(covariance, (size, size)))
        for group, imputation, mean, covariance in models_df.collect()
    }


def impute(
    rows: DataFrame,
    id_columns: Sequence[str],
    group_column: str,
    columns: Sequence[str],
    imputations: int,
    seed: int = 0,
) -> DataFrame:
    """Return each row once per `imputation`, with nulls in `columns` drawn conditional on its observed values.

    `id_columns` identify a row. A separate model is fitted for each value of `group_column`, such as a
    trial arm, which should be non-null and low-cardinality. The input is read twice, so checkpoint it.
    """
    columns = list(columns)
    pattern_sql = " + ".join(
        f"if({column} IS NULL, 0L, {1 << bit}L)" for bit, column in enumerate(columns)
    )
    helper_columns = {
        "_group": col(group_column).cast("string"),
        "_pattern": expr(pattern_sql),
        "_lot": xxhash64(*id_columns, lit(seed)),
    }
    tagged_df = rows.withColumns(helper_columns)
    input_columns = rows.columns
    models = _fit_group_models(
        _compute_cross_products(tagged_df, columns, imputations), len(columns)
    )

    def impute_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            group_indices = batch.groupby(["_group", "_pattern"]).indices
            row_hashes = batch["_lot"].to_numpy()
            for imputation in range(imputations):
                values = batch[columns].to_numpy(dtype=float, copy=True)
                for (group, pattern), row_idx in group_indices.items():
                    observed = _seen(pattern, len(columns))
                    values[row_idx] = _draw_missing_values(
                        values[row_idx],
                        observed,
                        *models[group, imputation],
                        row_hashes[row_idx],
                        imputation,
                    )
                yield batch[input_columns].assign(
                    imputation=imputation, **dict(zip(columns, values.T))
                )

    return tagged_df.mapInPandas(
        impute_partition, rows.withColumn("imputation", lit(0)).schema
    )


def pool(
    estimates: DataFrame, keys: Sequence[str], null_value: float = 0.0
) -> DataFrame:
    """Combine one `estimate` and `variance` per imputation by Rubin's rules.

    Returns the pooled `estimate`, its `std_error`, the fraction of its variance due to missing data
    (`missing_information`), and the two-sided `p_value` against `null_value`.
    """
    variance_components = estimates.groupBy(*keys).agg(
        expr("count(*) AS _m"),
        expr("avg(estimate) AS _pooled"),
        expr("avg(variance) AS _within"),
        expr("(1 + 1 / count(*)) * var_samp(estimate) AS _between"),
    )
    pooled = variance_components.selectExpr(
        *keys,
        "_m",
        "_pooled AS estimate",
        "sqrt(_within + _between) AS std_error",
        "try_divide(_between, _within + _between) AS missing_information",
    )
    t_statistic = try_divide(col("estimate") - null_value, col("std_error"))
    degrees_of_freedom = expr("(_m - 1) / pow(greatest(missing_information, 1E-3), 2)")
    return pooled.withColumn(
        "p_value", tails.student_t_two_sided_p_value(t_statistic, degrees_of_freedom)
    ).drop("_m")
