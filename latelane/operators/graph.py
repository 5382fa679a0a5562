"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from latelane.functions.columns import named_columns
from latelane.operators.skew import hot_keys, salted_join, auto_salted_join
from latelane.session import scratch, staged


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours in this iteration.

    The first iteration ranks by ID, which immediately resolves any component whose nodes are all adjacent to its minimum.
    """
    rank_template = f"xxhash64({iteration}, {{}})" if iteration else "{}"
    min_endpoint = f"if({rank_template.format('one')} < {rank_template.format('other')}, one, other)"
    candidates = edges.selectExpr(
        "explode(array(one, other)) AS node", f"{min_endpoint} AS leader"
    )
    return candidates.groupBy("node").agg(
        *named_columns(leader=f"min_by(leader, {rank_template.format('leader')})")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each node with its representative, then drop self-loops and duplicate edges."""
    hot_nodes = hot_keys(edges.selectExpr("explode(array(one, other)) AS node"), "node")
    edges = salted_join(
        edges,
        representatives.toDF("one", "first"),
        "one",
        "inner",
        hot_nodes,
        ["other"],
    )
    edges = salted_join(
        edges,
        representatives.toDF("other", "second"),
        "other",
        "inner",
        hot_nodes,
        ["one"],
    )
    contracted = edges.selectExpr(
        "least(first, second) AS one", "greatest(first, second) AS other"
    )
    return contracted.filter("one <> other").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge (`one`, `other`) to another node with the minimum node ID in its `component`.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each iteration merges nodes into a neighbour and shrinks the graph by a constant factor,
    so even a long chain converges in O(log n) iterations, and the edge count never grows.
    """
    with scratch(edges.sparkSession) as stage:
        edges = stage(edges.select("one", "other").filter("one <> other"))
        mappings: list[DataFrame] = []
        while not edges.isEmpty():
            mappings.append(stage(_choose_representatives(edges, len(mappings))))
            edges = stage(_contract_edges(edges, mappings[-1]))
        labels = (mappings.pop() if mappings else edges).toDF("node", "component")
        if not mappings:
            return staged(labels)
        for representatives in reversed(mappings):
            joined = auto_salted_join(
                representatives, labels.toDF("leader", "component"), "leader", "left"
            )
            labels = joined.selectExpr(
                "node", "coalesce(component, leader) AS component"
            )
        labels = stage(labels)
        min_nodes = labels.groupBy("component").agg(
            *named_columns(smallest="min(node)")
        )
        return staged(
            auto_salted_join(labels, min_nodes, "component").selectExpr(
                "node", "smallest AS component"
            )
        )
