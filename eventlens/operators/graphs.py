"""Graph algorithms built on iterative joins. Nodes are ``bigint``; edges have ``src`` and ``dst``.

Every iteration is written to shared storage. This truncates the lineage and limits recomputation
after an executor failure to part of one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
    zeroifnull,
)

from eventlens.plans.hints import broadcast_if_small, broadcast_if_tiny
from eventlens.plans.lineage import (
    checkpoint,
    checkpoint_with_metric,
    checkpoint_with_count,
    materialize_with_count,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, treating edges as undirected.

    The graph is contracted until no edges remain: each node merges into the minimum of itself and
    its neighbours. Ordering by id contracts a star in one iteration. Alternate iterations order by
    hash instead, which shortens a chain by a constant factor regardless of its ids (Boegeholz,
    Brand and Todor, "In-database connected component analysis", ICDE 2020).

    Iterations are materialized as tables so that Spark knows their actual size. A checkpoint would
    inherit a size estimate that each join multiplies, tripling its number of digits per iteration
    until it exhausts the heap.
    """
    mappings = []
    edges, edge_count = materialize_with_count(_normalize_edges(edges), "edges")
    while edge_count or not mappings:
        priority = (
            xxhash64("dst", lit(len(mappings))) if len(mappings) % 2 else col("dst")
        )
        mappings.append(
            materialize_with_count(_find_min_neighbours(edges, priority), "merges")
        )
        contracted = _relabel(
            _relabel(edges, "src", *mappings[-1]), "dst", *mappings[-1]
        )
        edges, edge_count = materialize_with_count(
            _normalize_edges(contracted), "edges"
        )
    labels, label_count = mappings.pop()
    for mapping, node_count in reversed(mappings):
        labels = _relabel(mapping, "component", labels, label_count)
        label_count = node_count
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.filter(col("src") != col("dst")).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, priority: Column) -> DataFrame:
    nodes = array("src", "dst")
    pairs = edges.withColumn("node", explode(nodes)).select(
        "node", explode(nodes).alias("dst")
    )
    return pairs.groupBy("node").agg(min_by("dst", priority).alias("component"))


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, label_count: int
) -> DataFrame:
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    joined = df.join(broadcast_if_tiny(lookup, label_count), column, "left")
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add a PageRank ``score`` to ``nodes``, weighting edges by their ``weight`` column.

    The rank of dangling nodes is distributed uniformly over all nodes. Scores sum to 1, so the
    uniform base score follows from the rank not propagated along edges, and only the incoming edge
    contributions are stored per node.
    """
    node_count = max(nodes.count(), 1)
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    share = (damping * col("weight") / col("total")).alias("share")
    links = edges.join(out_weights, "src").select(
        col("src").alias("node"), "dst", share
    )
    links = checkpoint(links)

    contribs = nodes.select("node", lit(0.0).alias("carried"))
    base_score = 1 / node_count
    for _ in range(iterations):
        edge_contrib = (zeroifnull("carried") + base_score) * col("share")
        next_contribs = (
            links.join(broadcast_if_small(contribs, node_count), "node", "left")
            .groupBy(col("dst").alias("node"))
            .agg(F.sum(edge_contrib).alias("carried"))
        )
        contribs, total = checkpoint_with_metric(
            next_contribs, zeroifnull(F.sum("carried"))
        )
        base_score = (1 - total) / node_count
    scored = nodes.join(broadcast_if_small(contribs, node_count), "node", "left")
    return scored.withColumn("score", zeroifnull("carried") + base_score).drop(
        "carried"
    )


def shortest_path_lengths(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``sources``, with its minimum hop count as ``depth``."""
    sources = sources.select("node", lit(0).alias("depth"), lit(True).alias("improved"))
    visited, frontier_size = checkpoint_with_count(sources)
    pruned_edges = edges.join(
        visited.select(col("node").alias("dst")), "dst", "left_anti"
    )
    links = _compress_chains(pruned_edges).withColumnRenamed("src", "node")
    while frontier_size:
        frontier = broadcast_if_small(visited.filter("improved"), frontier_size)
        paths = links.join(frontier, "node").selectExpr(
            "dst AS node", "depth + length AS offer"
        )
        new_depth = F.min(least("depth", "offer"))
        old_depth = F.min("depth")
        merged = (
            visited.unionByName(paths, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                new_depth.alias("depth"),
                (~new_depth.eqNullSafe(old_depth)).alias("improved"),
            )
        )
        visited, frontier_size = checkpoint_with_metric(merged, count_if("improved"))
    return visited.select("node", col("depth").cast("int"))


def _compress_chains(edges: DataFrame) -> DataFrame:
    """Return edges with a ``length``, linking each node on a chain directly to the chain's head.

    A crawler that visits each page once produces a chain that would take one iteration per page.
    Pointer jumping avoids this: a node with in-degree 1 skips a predecessor that also has
    in-degree 1, which halves every chain on each iteration.
    """
    degree_flags = edges.groupBy("dst").agg((count("*") == 1).alias("is_sole"))
    flagged = edges.join(degree_flags, "dst").selectExpr(
        "src", "dst", "1L AS length", "is_sole"
    )
    flagged, chain_edge_count = checkpoint_with_metric(flagged, count_if("is_sole"))
    chains = flagged.filter("is_sole").drop("is_sole")
    # Cap the iterations: a cycle has no head, so it would never converge.
    for _ in range(chain_edge_count.bit_length()):
        predecessors = chains.selectExpr(
            "dst AS src", "src AS origin", "length AS skipped"
        )
        joined = chains.join(
            broadcast_if_small(predecessors, chain_edge_count), "src", "left"
        )
        joined, jump_count = checkpoint_with_metric(joined, count("origin"))
        chains = joined.selectExpr(
            "coalesce(origin, src) AS src",
            "dst",
            "length + coalesce(skipped, 0) AS length",
        )
        if not jump_count:
            break
    return chains.union(flagged.filter("NOT is_sole").drop("is_sole"))
