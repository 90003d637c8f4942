"""Graph reachability using iterative joins. Both algorithms take O(log n) iterations for a longest path of length n."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, when, xxhash64

from marketwake.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` of the undirected `source`-`target` graph with a representative `component` node.

    Each iteration merges every node into the neighbour with the lowest hash, then continues on the much smaller
    contracted graph (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    mappings = []
    remaining_edges = _symmetrize_edges(edges)
    while not remaining_edges.isEmpty():
        source, target = (
            _random_priority(endpoint, salt=len(mappings))
            for endpoint in ("source", "target")
        )
        representative = least(source, F.min(target))["node"]
        mapping = materialize(
            remaining_edges.groupBy("source")
            .agg(representative.alias("leader"))
            .toDF("node", "leader")
        )
        mappings.append(mapping)
        contracted = remaining_edges.join(mapping.toDF("source", "a"), "source").join(
            mapping.toDF("target", "b"), "target"
        )
        remaining_edges = _symmetrize_edges(
            contracted.selectExpr("a AS source", "b AS target")
        )

    labels = remaining_edges.limit(0).toDF("node", "component")
    for mapping in reversed(mappings):
        labelled = mapping.join(labels.toDF("leader", "component"), "leader", "left")
        labels = labelled.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow each `node`'s single `successor` link to the `end` of its chain, counting the `hops`.

    `is_terminal` is true if the end node has its own row with a null successor. All three columns are null for chains
    that lead into a cycle. Uses pointer jumping, so each iteration doubles the distance covered.
    """
    has_successor = col("successor").isNotNull()
    chains = materialize(
        links.select(
            "node",
            coalesce("successor", "node").alias("end"),
            has_successor.cast("bigint").alias("hops"),
            when(~has_successor, True).alias("is_terminal"),
        )
    )
    is_unresolved = col("is_terminal").isNull()
    previous_count = None
    unresolved_count = chains.filter(is_unresolved).count()
    while unresolved_count not in (0, previous_count):
        next_segments = chains.select(
            col("node").alias("end"),
            struct("end", "hops", "is_terminal").alias("onward"),
        )
        extended = (
            chains.filter(is_unresolved)
            .join(next_segments, "end", "left")
            .selectExpr(
                "node",
                "coalesce(onward.end, end) AS end",
                "hops + coalesce(onward.hops, 0) AS hops",
                "if(onward IS NULL, false, onward.is_terminal) AS is_terminal",
            )
        )
        chains = materialize(
            chains.filter(~is_unresolved).unionByName(extended).hint("rebalance")
        )
        previous_count = unresolved_count
        unresolved_count = chains.filter(is_unresolved).count()
    return chains.withColumns(
        {name: when(~is_unresolved, col(name)) for name in ("end", "hops")}
    )


def _random_priority(node_col: str, salt: int) -> Column:
    return struct(
        xxhash64(lit(salt), node_col).alias("draw"), col(node_col).alias("node")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = "inline(array(struct(source, target), struct(target AS source, source AS target)))"
    return materialize(
        edges.filter("source != target").selectExpr(both_directions).distinct()
    )
