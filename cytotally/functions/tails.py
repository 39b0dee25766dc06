"""Tail probabilities (p-values) of test statistics, evaluated once per test rather than per measurement.

Spark SQL has no special functions, so the normal and chi-square p-values call Apache Commons Math,
which ships with Spark. This keeps the computation in the JVM.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    cosh,
    exp,
    least,
    lit,
    log1p,
    reflect,
    sequence,
    when,
)


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    """Call a Commons Math special function on doubles, returning null if any argument is null."""
    double_args = [arg.cast("double") for arg in args]
    result = reflect(
        lit(f"org.apache.commons.math3.special.{class_name}"), lit(method), *double_args
    )
    return when(sum(double_args[1:], double_args[0]).isNotNull(), result.cast("double"))


def normal_two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value of `z` under the standard normal distribution."""
    return _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))


def student_t_two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of `t` under Student's t-distribution, for any degrees of freedom `dof`.

    Uses Craig's formula (1991): the integral of (1 + t^2 cosh(s)^2 / dof) ^ (-dof / 2) / (pi cosh(s)) over
    all s. The trapezoid rule is accurate to twelve digits, whereas the beta function loses precision as
    `dof` grows.
    """
    step, upper_limit = 1 / 64, 36

    def integrand(index: Column) -> Column:
        cosh_s = cosh(index * step)
        return exp(-dof / 2 * log1p(F.pow(t * cosh_s, 2) / dof)) / cosh_s

    indices = sequence(lit(int(upper_limit / step)), lit(1))
    one_sided_sum = aggregate(
        indices, lit(0.0), lambda acc, index: acc + integrand(index)
    )
    integral = (2 * one_sided_sum + integrand(lit(0))) * step / math.pi
    return when((t + dof).isNotNull(), least(integral, lit(1.0)))


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of a chi-square `statistic` with `dof` degrees of freedom."""
    return _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)


def _partition_counts(max_parts: int, limits: list[int]) -> list[int]:
    """For each limit, count the integer partitions of 0..limit into at most `max_parts` parts.

    On each residue class modulo lcm(1..max_parts) the count is a polynomial of degree `max_parts`, so
    a small table can be extrapolated exactly to any limit with Newton's forward differences.
    """
    period = math.lcm(*range(1, max_parts + 1))
    table = [1] * min(max(limits) + 1, period * (max_parts + 1))
    for part_size in range(1, max_parts + 1):
        for total in range(part_size, len(table)):
            table[total] += table[total - part_size]

    def extrapolate(limit: int) -> int:
        n_periods, residue = divmod(limit, period)
        differences, count = table[residue::period], 0
        for order in range(max_parts + 1):
            count += math.comb(n_periods, order) * differences[0]
            differences = [
                curr - prev for prev, curr in zip(differences, differences[1:])
            ]
        return count

    return [
        table[limit] if limit < len(table) else extrapolate(limit) for limit in limits
    ]


def exact_rank_sum_p_value(n1: int, n2: int, u: int) -> float:
    """Return the exact two-sided Mann-Whitney U p-value (twice the smaller tail), assuming no ties.

    Rank orderings are counted with a Gaussian binomial coefficient, expanded by inclusion-exclusion.
    The cost depends only on the size of the smaller group.
    """
    n_small, n_large = sorted((n1, n2))
    u_min = min(u, n1 * n2 - u)
    coefficients = Counter({u_min: 1})
    for shift in range(n_large + 1, n_large + n_small + 1):
        coefficients.subtract(
            {
                limit - shift: coeff
                for limit, coeff in coefficients.items()
                if limit >= shift
            }
        )
    counts = _partition_counts(n_small, list(coefficients))
    n_orderings = sum(
        coeff * count for coeff, count in zip(coefficients.values(), counts)
    )
    return min(1.0, 2 * n_orderings / math.comb(n1 + n2, n_small))


def _exact_p_value_batch(n1: pa.Array, n2: pa.Array, u: pa.Array) -> pa.Array:
    tests = list(zip(n1.to_pylist(), n2.to_pylist(), u.to_pylist()))
    p_values = {
        test: exact_rank_sum_p_value(*test) for test in set(tests) if None not in test
    }
    return pa.array([p_values.get(test) for test in tests], pa.float64())


def exact_rank_sum_p_value_column(n1: Column, n2: Column, u: Column) -> Column:
    """Apply `exact_rank_sum_p_value` to columns. Pass a null `u` to skip tests that do not need it."""
    return arrow_udf(_exact_p_value_batch, "double")(n1, n2, u.cast("bigint"))
