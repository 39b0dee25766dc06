"""Distributed random sampling from all units, where each task sees only one block.

Units are numbered and split into fixed-size blocks. The number of draws in each block is found by
recursively bisecting the units and randomly splitting the draws between the halves. Each split has
its own seed, so blocks agree without coordination and task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from cytotally.operators.joins import repartition_by_keys
from cytotally.operators.ordered import with_row_number

# NumPy's hypergeometric sampler requires both population sizes to be below this limit.
_HYPERGEOMETRIC_LIMIT = 10**9


def with_replacement(
    rng: np.random.Generator, left: int, right: int, draws: np.ndarray
) -> np.ndarray:
    """For each sample size in `draws`, sample how many draws from ``left + right`` units fall on the left."""
    return rng.binomial(draws, left / (left + right))


def without_replacement(
    rng: np.random.Generator, left: int, right: int, draws: np.ndarray
) -> np.ndarray:
    """Like `with_replacement`, but each unit can be drawn at most once."""
    left_draws = np.zeros_like(draws)
    populations = np.array([np.full_like(draws, left), np.full_like(draws, right)])
    # Halve oversized populations by marking each unit with probability 0.5. If the marked units do not
    # exceed the draws, take them all and sample the rest from the unmarked; otherwise sample only the marked.
    while populations.max() >= _HYPERGEOMETRIC_LIMIT:
        marked = rng.binomial(populations, 0.5)
        all_drawn = marked.sum(axis=0) <= draws
        left_draws = left_draws + marked[0] * all_drawn
        draws = draws - marked.sum(axis=0) * all_drawn
        populations = np.where(all_drawn, populations - marked, marked)
    return left_draws + rng.hypergeometric(*populations, draws)


@dataclass(frozen=True)
class BlockConfig:
    """Block layout with `size` units per block. Each task holds a `size`-by-replicates matrix in memory."""

    size: int = 2048

    def assign(
        self, units_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        """Select `keys` and `columns`, adding each unit's `_block` and `_slot` and the group size `_units`.

        The assignment depends only on row content, not on input order.
        """
        hashed_df = units_df.select(*keys, *columns, expr("xxhash64(*) AS _content"))
        return with_row_number(hashed_df, keys, ["_content", *columns]).selectExpr(
            *keys,
            *columns,
            f"(position - 1) DIV {self.size} AS _block",
            f"(position - 1) % {self.size} AS _slot",
            "position_total AS _units",
        )

    @staticmethod
    def grouped(df: DataFrame, keys: Sequence[str] = ()) -> GroupedData:
        return repartition_by_keys(df, [*keys, "_block"]).groupBy(*keys, "_block")

    def share(
        self,
        block_pdf: pd.DataFrame,
        draws: np.ndarray,
        split_fn: Callable,
        seed: Sequence[int],
    ) -> tuple[np.ndarray, np.random.Generator]:
        """Return this block's share of each sample size in `draws`, and a block-specific generator."""
        n_units = int(block_pdf["_units"].iloc[0])
        block_id = int(block_pdf["_block"].iloc[0])
        start, end = 0, -(-n_units // self.size)
        while True:
            rng = np.random.default_rng([*seed, start, end])
            if end - start == 1:
                return draws, rng
            middle = (start + end) // 2
            left = (middle - start) * self.size
            right = min(end * self.size, n_units) - middle * self.size
            left_draws = split_fn(rng, left, right, draws)
            if block_id < middle:
                end, draws = middle, left_draws
            else:
                start, draws = middle, draws - left_draws
