"""DuckDB SQL fragments shared by several queries.

They favour readability over performance: joins fan out, and windows span whole partitions.
"""

from __future__ import annotations

from cytotally.schemas import POPULATION_LABELS, POPULATIONS, SAMPLES, SUBJECTS

COUNT_COLUMNS = ", ".join(POPULATIONS)
SAMPLE_COLUMNS = ", ".join(SAMPLES.columns)
SUBJECT_COLUMNS = ", ".join(SUBJECTS.columns)

TOTAL_COUNT_EXPR = (
    "(" + " + ".join(f"coalesce({population}, 0)" for population in POPULATIONS) + ")"
)
IS_COMPLETE = " + ".join(POPULATIONS) + " > 0"
IN_COHORT = "condition = 'melanoma' AND treatment = 'miraclib' AND sample_type = 'PBMC'"
POPULATION_LABEL_EXPR = (
    "CASE population "
    + " ".join(f"WHEN '{p}' THEN '{label}'" for p, label in POPULATION_LABELS.items())
    + " END"
)

SAMPLES_WITH_SUBJECTS = "SELECT * FROM samples JOIN subjects USING (subject)"
DELIVERED_SAMPLES = f"SELECT DISTINCT {SAMPLE_COLUMNS} FROM cell_counts"
LATEST_MESSAGES = """
SELECT * FROM sample_feed WHERE sample IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sample ORDER BY sent_at DESC, message_id DESC) = 1"""
CURRENT_RESULTS = f"SELECT * FROM ({LATEST_MESSAGES}) WHERE message_kind <> 'retract'"


def union(statements) -> str:
    return " UNION ALL BY NAME ".join(f"({statement})" for statement in statements)


def unpivoted(source_sql: str) -> str:
    """Unpivot each row into one row per population, adding `total_count`, `population` and `count`."""
    return f"""SELECT *, {TOTAL_COUNT_EXPR} AS total_count, unnest({list(POPULATIONS)}) AS population,
                      unnest([{COUNT_COLUMNS}]) AS count FROM ({source_sql})"""


def unpivot_with_percentages(source_sql: str) -> str:
    """Apply `unpivoted` and add `percentage`, keeping only rows with a positive total."""
    return f"SELECT *, count * 100 / total_count AS percentage FROM ({unpivoted(source_sql)}) WHERE total_count > 0"


def pooled(source_sql: str, keys: str) -> str:
    """Sum the counts of complete rows by `keys`, then apply `unpivot_with_percentages`."""
    sum_exprs = ", ".join(
        f"sum({population})::BIGINT AS {population}" for population in POPULATIONS
    )
    return unpivot_with_percentages(
        f"SELECT {keys}, {sum_exprs} FROM ({source_sql}) WHERE {IS_COMPLETE} GROUP BY ALL"
    )


def with_normal_tail(source_sql: str) -> str:
    """Add `tail`, the two-sided normal tail probability of `z` (Abramowitz and Stegun 7.1.6, 7.1.14)."""
    term_indices = "list_transform(range(60, 0, -1), lambda k: k::DOUBLE)"
    return f"""
SELECT * EXCLUDE (x), CASE
    WHEN x < 2 THEN 1 - 2 * x * exp(-x * x) / sqrt(pi())
                    * list_reduce({term_indices}, lambda s, k: 1 + s * 2 * x * x / (2 * k + 1), 1::DOUBLE)
    ELSE exp(-x * x) / sqrt(pi()) / list_reduce({term_indices}, lambda f, k: x + k / 2 / f, x) END AS tail
FROM (SELECT *, abs(z) / sqrt(2) AS x FROM ({source_sql}))"""


def with_average_rank(source_sql: str, keys: str, value_col: str) -> str:
    """Add each value's average `rank` within its group, and `tied`, the number of rows sharing that value."""
    return f"""
SELECT *, count(*) OVER (PARTITION BY {keys}, {value_col})::DOUBLE AS tied,
       rank() OVER (PARTITION BY {keys} ORDER BY {value_col} NULLS LAST) + (tied - 1) / 2 AS rank
FROM ({source_sql})"""


def u_statistics(points_sql: str, keys: str, value_col: str = "percentage") -> str:
    """Compute `n_no`, `n_yes`, `u`, the tie correction term `ties` and the variance `v` of U per stratum."""
    arm_values_sql = f"SELECT {keys}, response, if(response IN ('no', 'yes'), {value_col}, NULL) AS x FROM ({points_sql})"
    return f"""
SELECT {keys}, count(x) FILTER (response = 'no') AS n_no, count(x) FILTER (response = 'yes') AS n_yes,
       if(n_yes > 0, sum(rank) FILTER (response = 'no' AND x IS NOT NULL) - n_no * (n_no + 1) / 2, NULL) AS u,
       sum(tied * tied - 1) FILTER (x IS NOT NULL) AS ties, min(x) = max(x) AS all_tie,
       n_no * n_yes / 12 * (count(x) + 1 - ties / nullif(count(x) * (count(x) - 1), 0)) AS v
FROM ({with_average_rank(arm_values_sql, keys, "x")}) GROUP BY {keys}"""


def rank_tests(points_sql: str, keys: str, value_col: str = "percentage") -> str:
    """Extend `u_statistics` with the Mann-Whitney `method`, `p_value` and normal `tail` probability."""
    z_scores_sql = f"""
SELECT *, CASE WHEN u IS NULL THEN NULL WHEN all_tie THEN 0
               ELSE greatest(abs(u - n_no * n_yes / 2) - 0.5, 0) / sqrt(v) END AS z,
       CASE WHEN u IS NULL THEN NULL WHEN least(n_no, n_yes) <= 8 AND ties = 0 THEN 'exact'
            ELSE 'normal' END AS method,
       least(n_no, n_yes) AS few, greatest(n_no, n_yes) AS many, least(u, n_no * n_yes - u)::BIGINT AS low
FROM ({u_statistics(points_sql, keys, value_col)})"""
    return f"""
WITH RECURSIVE tests AS MATERIALIZED ({with_normal_tail(z_scores_sql)}),
orderings AS (
    SELECT few, many, 0 AS step, k, (k = 0)::HUGEINT AS ways
    FROM (SELECT few, many, unnest(range(max(low) + 1)) AS k FROM tests WHERE method = 'exact' GROUP BY 1, 2)
    UNION ALL
    SELECT few, many, step + 1, k,
           sum(ways - earlier) OVER (PARTITION BY few, many, k % (step + 1) ORDER BY k)
    FROM (SELECT *, lag(ways, many + step + 1, 0) OVER (PARTITION BY few, many ORDER BY k) AS earlier
          FROM orderings WHERE step < few)),
exact AS (
    SELECT few, many, k AS low, 'exact' AS method,
           least(1, 2 * sum(ways::DOUBLE) OVER (PARTITION BY few, many ORDER BY k)
                    / list_product(list_transform(range(1, few + 1), lambda i: (many + i) / i))) AS p
    FROM orderings WHERE step = few)
SELECT tests.*, coalesce(p, tail) AS p_value FROM tests LEFT JOIN exact USING (few, many, low, method)"""


def with_adjusted_p_values(tests_sql: str, family_keys: str = "0") -> str:
    """Add `p_adj`, the Benjamini-Hochberg adjusted p-value within each family of tests."""
    return f"""
SELECT *, min(scaled) OVER (PARTITION BY {family_keys} ORDER BY p_value DESC NULLS FIRST) AS p_adj
FROM (SELECT *, p_value * count(p_value) OVER (PARTITION BY {family_keys})
                / count(p_value) OVER (PARTITION BY {family_keys} ORDER BY p_value NULLS LAST) AS scaled
      FROM ({tests_sql}))"""
