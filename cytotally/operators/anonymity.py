"""De-identification: keyed pseudonyms and k-anonymity by stepwise suppression."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count_distinct, expr, sha2, unhex, when

from cytotally.operators.joins import skew_join, union_all
from cytotally.runtime import checkpoint_with_stats

# The block size of SHA-256, and the inner and outer padding bytes of HMAC (RFC 2104).
_BLOCK_BYTES, _PADDINGS = 64, (0x36, 0x5C)


def derive_hmac_keys(secret: bytes) -> tuple[bytes, ...]:
    """Return the inner and outer padded keys that HMAC-SHA256 prepends to the message and inner digest."""
    key = hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret
    return tuple(
        bytes(byte ^ padding for byte in key.ljust(_BLOCK_BYTES, b"\0"))
        for padding in _PADDINGS
    )


def with_pseudonyms(rows: DataFrame, column: str, secret: bytes) -> DataFrame:
    """Add `pseudonym`, the hex-encoded HMAC-SHA256 of a string column, or null for a null input.

    An unkeyed hash would be open to a dictionary attack on likely ids. The secret is passed to tasks
    as data rather than as a literal, which keeps it out of query plans and event logs.
    """
    if not secret:
        raise ValueError("Pseudonyms need a secret that is not empty.")
    keys_df = rows.sparkSession.createDataFrame(
        [derive_hmac_keys(secret)], "first binary, second binary"
    ).coalesce(1)
    inner_digest = unhex(
        sha2(concat(keys_df.select("first").scalar(), col(column).cast("binary")), 256)
    )
    return rows.withColumn(
        "pseudonym", sha2(concat(keys_df.select("second").scalar(), inner_digest), 256)
    )


def generalised(
    people: DataFrame, levels: Sequence[Sequence[str]], k: int
) -> DataFrame:
    """Generalise each person's row to the first `level` at which its `group_size` is at least `k`.

    Each level lists its grouping columns; the first lists all quasi-identifiers. A level regroups only
    the people not assigned to an earlier one, using null-safe equality, and sets the quasi-identifiers
    it omits to null. People never assigned get null quasi-identifiers, `level` and `group_size`.

    Levels are computed on counts per combination of values, so `people` is joined only once.
    """
    quasi_identifiers = list(levels[0])
    remaining = people.groupBy(quasi_identifiers).agg(expr("count(*) AS _people"))
    assignments = []
    for level, columns in enumerate(levels):
        group_sizes = remaining.groupBy(*columns).agg(
            expr("sum(_people) AS group_size")
        )
        grouped = checkpoint_with_stats(
            skew_join(remaining, group_sizes, columns, null_safe=True)
        )
        assignments.append(
            grouped.filter(col("group_size") >= k).selectExpr("*", f"{level}L AS level")
        )
        remaining = grouped.filter(col("group_size") < k).drop("group_size")
    joined = skew_join(
        people,
        union_all(assignments).drop("_people"),
        quasi_identifiers,
        "left",
        null_safe=True,
    )
    levels_by_col = {
        c: [level for level, columns in enumerate(levels) if c in columns]
        for c in quasi_identifiers
    }
    return joined.withColumns(
        {
            c: when(col("level").isin(col_levels), col(c))
            for c, col_levels in levels_by_col.items()
        }
    )


def find_k_anonymity_violations(
    rows: DataFrame, person_col: str, quasi_identifiers: Sequence[str], k: int
) -> DataFrame:
    """Return the quasi-identifier combinations shared by fewer than `k` distinct people, with `n_people`."""
    groups = rows.groupBy(*quasi_identifiers).agg(
        count_distinct(person_col).alias("n_people")
    )
    return groups.filter(col("n_people") < k)
