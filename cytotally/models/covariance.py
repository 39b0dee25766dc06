"""What follows from a covariance matrix: principal axes and Mahalanobis distances."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cytotally.operators.joins import skew_join
from cytotally.runtime import checkpoint_with_stats

# A variance below the first is floating-point noise. A column whose variance the others explain
# but for the second share is a combination of them.
_ZERO_VARIANCE_TOLERANCE = 1e-24
_COLLINEARITY_TOLERANCE = 1e-12


def principal_components(
    rows: DataFrame, columns: Sequence[str], components: int
) -> DataFrame:
    """The leading eigenvectors of the sample covariance, one row per `component` and `column`.

    Each `loading` vector has unit length and its largest entry positive. `variance` is the
    eigenvalue and `variance_share` its share of the total. No rows if nothing varies.
    """
    columns = list(columns)
    cells = ", ".join(
        f"covar_samp({min(a, b)}, {max(a, b)})" for a in columns for b in columns
    )
    matrix = rows.selectExpr(f"array({cells}) AS cells").where(
        f"array_max(cells) > {_ZERO_VARIANCE_TOLERANCE}"
    )

    def decompose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for packed in (cells for batch in batches for cells in batch["cells"]):
            variances, axes = np.linalg.eigh(packed.reshape(len(columns), -1))
            variances = variances.clip(min=0)
            for number in range(1, components + 1):
                axis = axes[:, -number]
                variance = variances[-number]
                yield pd.DataFrame(
                    {
                        "component": number,
                        "column": columns,
                        "loading": axis * np.sign(axis[np.abs(axis).argmax()]),
                        "variance": variance,
                        "variance_share": variance / variances.sum(),
                    }
                )

    schema = "component bigint, column string, loading double, variance double, variance_share double"
    return matrix.mapInPandas(decompose, schema)


def with_mahalanobis(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], min_rows: int
) -> DataFrame:
    """Add `score`, each row's squared Mahalanobis distance from the mean of its group.

    It is null in groups with fewer than `min_rows` rows or a singular covariance matrix. The
    Cholesky factor and the whitening are spelled out as columns, so all stays in generated code.
    """
    indexed = list(enumerate(columns))
    moments = rows.groupBy(*keys).agg(
        expr("count(*) AS _n"),
        *[expr(f"avg({a}) AS _m{i}") for i, a in indexed],
        *[
            expr(f"covar_samp({a}, {b}) AS _c{i}_{j}")
            for i, a in indexed
            for j, b in indexed[: i + 1]
        ],
    )
    factor, whitened = [], []
    for i, column in indexed:
        for j in range(i + 1):
            rest = f"_c{i}_{j}" + "".join(f" - _l{i}_{k} * _l{j}_{k}" for k in range(j))
            floor = f"greatest({_ZERO_VARIANCE_TOLERANCE}, {_COLLINEARITY_TOLERANCE} * _c{i}_{i})"
            entry = (
                f"if({rest} > {floor}, sqrt({rest}), NULL)"
                if i == j
                else f"({rest}) / _l{j}_{j}"
            )
            factor.append(f"{entry} AS _l{i}_{j}")
        rest = f"{column} - _m{i}" + "".join(f" - _l{i}_{k} * _z{k}" for k in range(i))
        whitened.append(f"({rest}) / _l{i}_{i} AS _z{i}")

    means = [f"_m{i}" for i, _ in indexed]
    models = checkpoint_with_stats(
        moments.where(f"_n >= {min_rows}").selectExpr(*keys, *means, *factor)
    )
    score = " + ".join(f"_z{i} * _z{i}" for i, _ in indexed)
    joined = skew_join(rows, models, keys, "left").selectExpr(*rows.columns, *whitened)
    return joined.selectExpr(*rows.columns, f"{score} AS score")
