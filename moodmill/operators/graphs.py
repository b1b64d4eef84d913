"""Iterative graph operators.

Each iteration is materialised to shared storage before the next begins. This truncates the query
plan and limits recomputation after executor loss to one iteration. Joins also read plain tables,
so adaptive query execution can split partitions skewed by high-degree nodes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.storage.scratch import (
    IterationMaterializer,
    materialize,
    materialize_result,
    materialize_with_metrics,
)

# Adjacency lists are split into chunks of about this length to bound row and group sizes for high-degree nodes.
TARGETS_PER_ROW = 256
# A node with a higher out-degree is a hub: partitioning its edges by source would overload one partition.
HUB_DEGREE = 2**20


def find_roots(forest: DataFrame) -> DataFrame:
    """Return each ``node``'s ``root`` and ``depth``, given its ``parent`` (null for a root).

    Every parent must also appear as a node. Pointer jumping makes the number of iterations
    logarithmic in the depth, and nodes are no longer updated once their root is resolved.
    """
    pointers = forest.selectExpr(
        "node",
        "coalesce(parent, node) AS root",
        "IF(parent IS NULL, 0, 1) AS depth",
        "parent IS NULL AS done",
    )
    resolved: list[DataFrame] = []
    prev_unresolved_count = None
    while True:
        pointers, metrics = materialize_with_metrics(
            pointers, open="count_if(NOT done)"
        )
        all_pointers = reduce(DataFrame.union, resolved, pointers)
        if not metrics["open"]:
            return all_pointers.drop("done")
        if metrics["open"] == prev_unresolved_count:
            raise ValueError("The parent links contain a cycle.")
        prev_unresolved_count = metrics["open"]
        resolved.append(pointers.filter("done"))
        next_hops = all_pointers.toDF("root", "next_root", "next_depth", "next_done")
        pointers = (
            pointers.filter("NOT done")
            .join(next_hops, "root")
            .selectExpr(
                "node",
                "next_root AS root",
                "depth + next_depth AS depth",
                "next_done AS done",
            )
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with the smallest node in its ``component``.

    Each node takes its smallest neighbour as its parent, if that neighbour is smaller than itself,
    and each resulting tree is contracted to its root. Two such iterations at least halve a
    component's node count, regardless of topology.
    """
    bidirectional_expr = (
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    edges = materialize(edges)
    root_mappings: list[DataFrame] = []
    while True:
        min_neighbor = F.expr("min(other) FILTER (WHERE other < node) AS parent")
        roots = find_roots(
            edges.selectExpr(bidirectional_expr).groupBy("node").agg(min_neighbor)
        ).drop("depth")
        root_mappings.append(roots)
        contracted_edges = (
            edges.join(roots.toDF("a", "root_a"), "a")
            .join(roots.toDF("b", "root_b"), "b")
            .filter("root_a != root_b")
            .selectExpr("least(root_a, root_b) AS a", "greatest(root_a, root_b) AS b")
        )
        edges, metrics = materialize_with_metrics(
            contracted_edges.distinct(), links="count(*)"
        )
        if not metrics["links"]:
            break

    labels = root_mappings.pop()
    for mapping in reversed(root_mappings):
        labels = mapping.join(
            labels.toDF("root", "merged_into"), "root", "left"
        ).selectExpr("node", "coalesce(merged_into, root) AS root")
    return labels.toDF("node", "component")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each ``node``'s ``rank`` from distinct ``source``-``target`` edges; ranks sum to 1.

    Rank that is not propagated along edges (teleportation and the rank of dangling nodes) is
    distributed uniformly over all nodes. That share is one scalar per iteration, so only the
    contributions received along edges are stored in a table.

    Per-node tables use sort-merge joins. They compress so well that Spark would otherwise
    underestimate their size, and collect and broadcast all ranks in every iteration.
    """
    return materialize_result(
        edges.sparkSession, lambda: _ranks(edges, iterations, damping)
    )


def _ranks(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    edges = materialize(edges)
    endpoints_expr = "inline(array(struct(source AS node, 1 AS leaves), struct(target AS node, 0 AS leaves)))"
    degrees = (
        edges.selectExpr(endpoints_expr)
        .groupBy("node")
        .agg(F.sum("leaves").alias("degree"))
    )
    nodes, metrics = materialize_with_metrics(
        degrees, nodes="count(*)", hubs=f"count_if(degree > {HUB_DEGREE})"
    )
    n_nodes = metrics["nodes"] or 1
    adjacency = materialize(
        edges.join(nodes.toDF("source", "degree").hint("merge"), "source")
        .groupBy(
            "source",
            "degree",
            F.expr(f"pmod(hash(target), degree div {TARGETS_PER_ROW} + 1) AS part"),
        )
        .agg(F.collect_list("target").alias("targets"))
    )

    # Partition and cache the adjacency lists once, so each iteration shuffles only ranks. Exclude hubs to avoid skew.
    n_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    non_hub_adjacency = adjacency.filter(f"degree <= {HUB_DEGREE}").repartition(
        n_partitions, "source"
    )
    non_hub_adjacency = non_hub_adjacency.sortWithinPartitions("source").persist()
    has_hubs = bool(metrics["hubs"])

    received = nodes.selectExpr("node AS source", "0D AS received").limit(0)
    base_rank = 1 / n_nodes
    materializer = IterationMaterializer()
    try:
        for _ in range(iterations):
            contribution_expr = f"{damping}D * ({base_rank!r}D + coalesce(received, 0)) / degree AS sent"
            ranked = non_hub_adjacency.join(received.hint("merge"), "source", "left")
            if has_hubs:
                ranked = ranked.union(_join_hub_ranks(adjacency, nodes, received))
            contributions = ranked.selectExpr(
                "explode(targets) AS target", contribution_expr
            )
            received, metrics = materializer.write(
                contributions.groupBy("target").sum("sent").toDF("source", "received"),
                travelled="sum(received)",
            )
            base_rank = (1 - (metrics["travelled"] or 0)) / n_nodes
    finally:
        non_hub_adjacency.unpersist()
    return nodes.join(
        received.toDF("node", "received").hint("merge"), "node", "left"
    ).selectExpr("node", f"{base_rank!r}D + coalesce(received, 0) AS rank")


def _join_hub_ranks(
    adjacency: DataFrame, nodes: DataFrame, received: DataFrame
) -> DataFrame:
    """Join the hubs' adjacency lists to the rank each hub ``received``.

    Broadcasting is safe because there is at most one hub per ``HUB_DEGREE`` edges.
    """
    is_hub = f"degree > {HUB_DEGREE}"
    hubs = nodes.filter(is_hub).selectExpr("node AS source")
    hub_received = received.join(F.broadcast(hubs), "source", "left_semi")
    return adjacency.filter(is_hub).join(F.broadcast(hub_received), "source", "left")
