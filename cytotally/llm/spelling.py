"""Group spelling variants in a corpus by traversing a trie with iterative joins.

A state (`word`, `position`, `node`, `edits`) means that the word's first `position` letters match the
trie prefix `node` after `edits` edits. Each iteration joins the frontier of states to the outgoing edges
of their nodes. A state that reaches the end of another word with one edit has found a neighbour.

Three optimisations keep the frontier small:

- The trie is path-compressed: nodes exist only where words diverge, and edges have multi-letter labels. Two
  words first differ at a node, so edits are tried only there, and very long words need no extra iterations.
- Neighbours always share one half. Each word is therefore also inserted reversed, and no edits are tried
  in the first half, where the trie branches most (Mihov and Schulz, 2004).
- Edit distance is symmetric, so only deletions and substitutions with a later letter are tried.

A state joins to at most one edge per letter of the alphabet, so words with a common prefix are never cross-joined.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from cytotally.operators.joins import skew_join, union_all
from cytotally.runtime import checkpoint_with_stats

LETTERS = r"A-Za-zÀ-ÿ"

# Each trie entry is a word prefixed with a direction marker and terminated by a line feed.
_TRIE_ENTRIES_SQL = r"array('>' || word || '\n', '<' || reverse(word) || '\n')"
_WILDCARD_SQL = "''"


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_length` `LETTERS`, with A-Z lower-cased.

    Null and empty texts produce no words. Duplicate rows are not deduplicated.
    """
    runs = regexp_extract_all("text", lit(f"[{LETTERS}]{{{min_length},}}+"), 0)
    lowercased = when(octet_length("run") == length("run"), lower("run")).otherwise(
        translate("run", string.ascii_uppercase, string.ascii_lowercase)
    )
    return docs.select("doc_id", explode(runs).alias("run")).select(
        "doc_id", lowercased.alias("word")
    )


def count_words(
    words_df: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return each `word` with at least `min_length` code points and `min_count` occurrences, and its count `n`."""
    counts_df = (
        words_df.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(expr("count(*) AS n"))
    )
    return counts_df.filter(col("n") >= min_count)


def _get_trie_edges(frontier_df: DataFrame) -> DataFrame:
    """Return the frontier nodes' outgoing edges: the first `letter`, the `label`, and whether a word `ends` there.

    The zero-edit states are the words under each node. The longest common prefix of the words on a branch
    equals that of their minimum and maximum.
    """
    letter = expr("substr(word, position + 1, 1) AS letter")
    branches = frontier_df.filter("edits = 0").groupBy("node", letter)
    branches = branches.agg(expr("min(word) AS low"), expr("max(word) AS high"))
    trial_length_sql = "agreed + shiftleft(1, bit)"
    binary_search_sql = f"(agreed, bit) -> if(left(low, {trial_length_sql}) = left(high, {trial_length_sql}), {trial_length_sql}, agreed)"
    child_sql = f"if(low = high, low, left(low, aggregate(sequence(int(log2(length(low))), 0), 0, {binary_search_sql})))"
    label_sql = f"substr({child_sql}, length(node) + 1) AS label"
    return branches.selectExpr("node", "letter", label_sql, "low = high AS ends")


def _advance_frontier(frontier_df: DataFrame) -> DataFrame:
    """Advance each state by one edge. Where `ends` is true, `node` is a neighbour of `word`."""
    lookahead_df = frontier_df.selectExpr(
        "*",
        "nullif(substr(word, position + 1, 1), '') AS own",
        "nullif(substr(word, position + 2, 1), '') AS following",
        "edits = 0 AND position >= length(word) DIV 2 AS may_edit",
    )
    # Each state has three transitions: match its next letter, delete it, or substitute another letter.
    transitions_sql = f"""stack(3, position, edits, own,
                         position + 1, 1, if(may_edit, nullif(following, own), NULL),
                         position, 1, if(may_edit, {_WILDCARD_SQL}, NULL)) AS (position, edits, asked)"""
    edges_df = _get_trie_edges(frontier_df).withColumn(
        "asked", expr(f"explode(array(letter, {_WILDCARD_SQL}))")
    )
    candidates_df = skew_join(
        lookahead_df.selectExpr("word", "node", "own", transitions_sql),
        edges_df,
        ["node", "asked"],
    )
    matched_df = candidates_df.filter(
        f"asked <> {_WILDCARD_SQL} OR letter > own"
    ).filter("substr(word, position + 2, length(label) - 1) = substr(label, 2)")
    states_df = matched_df.selectExpr(
        "word",
        "position + length(label) AS position",
        "node || label AS node",
        "edits",
        "ends",
    )
    return states_df.filter("NOT ends OR edits = 1 AND position = length(word)")


def find_one_edit_pairs(words_df: DataFrame) -> DataFrame:
    """Return every (`word`, `neighbour`) pair at Levenshtein distance 1, measured in code points.

    Duplicate words count once. Nulls and values containing a line feed are ignored. `words_df` is read twice.
    """
    words_df = words_df.select("word").filter(r"NOT contains(word, '\n')")
    # No edits occur in the first half of the shortest word, so start below the high-fan-out root.
    start_depth = 1 + (words_df.agg(F.min(length("word"))).first()[0] or 0) // 2
    frontier_df = words_df.selectExpr(
        f"explode({_TRIE_ENTRIES_SQL}) AS word"
    ).selectExpr(
        "word",
        f"{start_depth} AS position",
        f"left(word, {start_depth}) AS node",
        "0 AS edits",
    )
    match_dfs = []
    while not match_dfs or not frontier_df.isEmpty():
        states_df = checkpoint_with_stats(_advance_frontier(frontier_df))
        match_dfs.append(states_df.filter("ends"))
        frontier_df = states_df.filter("NOT ends").drop("ends")

    strip_markers_sql = "substr({0}, 2, length({0}) - 2)"
    word_sql, neighbour_sql = map(
        f"if(startswith(word, '>'), {strip_markers_sql}, reverse({strip_markers_sql}))".format,
        ("word", "node"),
    )
    symmetric_pairs_sql = f"stack(2, {word_sql}, {neighbour_sql}, {neighbour_sql}, {word_sql}) AS (word, neighbour)"
    return union_all(match_dfs).selectExpr(symmetric_pairs_sql).distinct()


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Resolve each `word` that has a `form` to the `root` at the end of its chain, using pointer doubling."""
    pointers_df = forms_df.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hop_df = checkpoint_with_stats(
            skew_join(pointers_df, pointers_df.toDF("root", "beyond"), ["root"], "left")
        )
        if next_hop_df.filter("beyond IS NOT NULL").isEmpty():
            return pointers_df
        pointers_df = next_hop_df.selectExpr("word", "coalesce(beyond, root) AS root")


def group_variants(counts_df: DataFrame, ratio: int = 5) -> DataFrame:
    """Group word counts (`word`, `n`) into variants, returning `word`, `form`, `root`, `n`, `n_near` and `form_n`.

    `n_near` is the word's number of neighbours from `find_one_edit_pairs`. `form` is the most frequent neighbour,
    with ties broken by code-point order, provided its count `form_n` is at least `ratio` times `n`; otherwise both
    are null. Following forms leads to the `root` shared by all variants. A word without a form is its own root.

    Counts for duplicate words are summed. Rows with a null word or without a positive count are ignored, as
    are other columns. Empty input returns no rows.
    """
    if ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, so the ratio must be above 1."
        )
    counts_df = counts_df.select("word", "n").filter("word IS NOT NULL AND n > 0")
    counts_df = checkpoint_with_stats(
        counts_df.groupBy("word").agg(expr("sum(n) AS n"))
    )
    neighbours_df = skew_join(
        find_one_edit_pairs(counts_df),
        counts_df.toDF("neighbour", "uses"),
        ["neighbour"],
    )
    top_neighbour_df = neighbours_df.groupBy("word").agg(
        expr("count(*) AS n_near"),
        expr("min(struct(-uses AS rarity, neighbour)) AS best"),
    )
    is_form_sql = f"-best.rarity >= {ratio} * n"
    forms_df = counts_df.join(top_neighbour_df, "word", "left").selectExpr(
        "word",
        f"if({is_form_sql}, best.neighbour, NULL) AS form",
        "n",
        "coalesce(n_near, 0) AS n_near",
        f"if({is_form_sql}, -best.rarity, NULL) AS form_n",
    )
    forms_df = checkpoint_with_stats(forms_df)
    resolved_df = forms_df.join(_resolve_roots(forms_df), "word", "left")
    return resolved_df.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
