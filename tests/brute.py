"""Brute-force reference implementations used to verify the distributed statistics."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd

from cytotally.schemas import DAY, POPULATIONS

COUNTS = list(POPULATIONS)


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def complete(samples: pd.DataFrame) -> pd.DataFrame:
    return samples[samples[COUNTS].sum(axis=1, skipna=False) > 0]


def shares(counts: pd.DataFrame) -> pd.DataFrame:
    return (counts[COUNTS] * 100).div(counts[COUNTS].sum(axis=1), axis=0)


def read_cohort_subjects(data_dir: str) -> pd.DataFrame:
    cohort_filter = "condition == 'melanoma' and treatment == 'miraclib' and response in ('no', 'yes')"
    return table(data_dir, "subjects").dropna(subset="subject").query(cohort_filter)


def compute_visit_percentages(data_dir: str) -> pd.DataFrame:
    """Return pooled PBMC percentages per subject and day."""
    samples = complete(table(data_dir, "samples").query("sample_type == 'PBMC'"))
    return shares(samples.groupby(["subject", DAY])[COUNTS].sum()).reset_index()


def split_by_arm(
    df: pd.DataFrame, column: str = "percentage"
) -> tuple[np.ndarray, np.ndarray]:
    return tuple(df.loc[df.response == arm, column].to_numpy() for arm in ("no", "yes"))


def u_statistic(x, y) -> float:
    return float((np.sign(np.subtract.outer(x, y)) + 1).sum() / 2)


def exact_p_value(n1: int, n2: int, u: float) -> float:
    u_values = np.array(
        [sum(ranks) - n1 * (n1 - 1) // 2 for ranks in combinations(range(n1 + n2), n1)]
    )
    return min(1.0, 2 * min((u_values <= u).mean(), (u_values >= u).mean()))


def benjamini_hochberg(p_values: list) -> list:
    non_null = [p for p in p_values if p is not None]
    scaled = {
        p: p * len(non_null) / sum(other <= p for other in non_null) for p in non_null
    }
    return [
        None if p is None else min(v for q, v in scaled.items() if q >= p)
        for p in p_values
    ]


def student_t_p_value(t: float, dof: float) -> float:
    """Return the two-sided p-value by integrating the density over the angle atan(t / sqrt(dof))."""
    angles = np.linspace(math.atan(abs(t) / math.sqrt(dof)), math.pi / 2, 2_000_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return 2 * scale * np.trapezoid(np.cos(angles) ** (dof - 1), angles)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]
