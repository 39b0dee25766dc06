"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cytotally.operators.joins import skew_join
from cytotally.runtime import checkpoint


def build_shared_value_edges(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Build edges (`a`, `b`) that connect all nodes sharing a non-null value.

    Each node is linked to the smallest node with that value, so k nodes give k - 1 edges, not all pairs.
    """
    pairs = df.select(value_col, col(node_col).alias("a")).dropna()
    node_bounds = pairs.groupBy(value_col).agg(
        expr("min(a) AS b"), expr("max(a) AS _last")
    )
    shared_values = node_bounds.where("b < _last").drop("_last")
    return skew_join(pairs, shared_values, [value_col]).where("a <> b").select("a", "b")


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to whichever of itself and its neighbours has the lowest hash in this iteration."""
    directed_edges = edges.selectExpr(
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    priority_sql = (
        f"struct(xxhash64({{0}}, {iteration}) AS priority, {{0}} AS id)".format
    )
    root_sql = f"least(min({priority_sql('other')}), {priority_sql('node')}).id AS root"
    return directed_edges.groupBy("node").agg(expr(root_sql))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = skew_join(
            edges, representatives.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined.drop(endpoint).withColumnRenamed("root", endpoint)
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _union_find(edges: pd.DataFrame) -> pd.DataFrame:
    endpoints, nodes = pd.factorize(pd.concat([edges["a"], edges["b"]]))
    a, b = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pd.DataFrame({"node": nodes, "root": nodes[root]})


def connected_components(edges: DataFrame, task_edges: int = 500_000) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with its component's smallest node and size.

    Each iteration merges nodes into a random neighbour. This shrinks both chains and stars by a
    constant factor, so the number of iterations is logarithmic. Once the contracted graph has at
    most `task_edges` edges, a single task finishes it with union-find.
    """
    edges = checkpoint(edges)
    mappings = []
    while not mappings or edges.count() > task_edges:
        mappings.append(checkpoint(_choose_representatives(edges, len(mappings))))
        edges = checkpoint(_contract_edges(edges, mappings[-1]))

    roots = edges.groupBy().applyInPandas(_union_find, mappings[0].schema)
    for mapping in reversed(mappings):
        joined = skew_join(mapping, roots.toDF("root", "_later"), ["root"], "left")
        roots = joined.selectExpr("node", "coalesce(_later, root) AS root")
    roots = checkpoint(roots)
    components = roots.groupBy("root").agg(
        expr("min(node) AS group_id"), expr("count(*) AS group_size")
    )
    return skew_join(roots, components, ["root"]).drop("root")
