"""Strongly connected components (SCCs) of a directed graph, computed without enumerating paths.

The graph is reduced iteratively. Nodes with mutual edges are contracted. If there are none, sources
and sinks are dropped, and nodes whose in-degree times out-degree is a local minimum are bypassed.
A chain or cycle loses a third of its nodes per iteration. The reductions are then replayed in
reverse: a removed node belongs to an SCC if it had edges both from and to that SCC.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.relational import join_lookup, upsert_by_key, with_match
from rollcall.sources.scratch import materialize, materialize_and_measure


def find_strongly_connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` in an SCC of two or more nodes, with its SCC label as ``loop``."""
    removals: list[DataFrame] = []
    last_contraction = 0
    while True:
        adjacency, metrics = materialize_and_measure(
            _build_adjacency(links),
            ties=F.count("*"),
            mutual=F.count_if(F.expr("is_in AND is_out")),
        )
        if not metrics["ties"]:
            break
        reduce_graph = (
            _contract_mutual_edges if metrics["mutual"] else _eliminate_low_cost_nodes
        )
        removed, links = reduce_graph(adjacency, seed=len(removals))
        removals.append(removed)
        if metrics["mutual"]:
            last_contraction = len(removals)

    labels = adjacency.selectExpr("node", "node AS loop")
    # Every SCC collapses in a contraction, so removals after the last one can be skipped.
    for removed in reversed(removals[:last_contraction]):
        labels = materialize(
            upsert_by_key(labels, _label_removed_nodes(removed, labels), "node")
        )
    return labels.union(labels.selectExpr("loop", "loop")).distinct()


def _build_adjacency(links: DataFrame) -> DataFrame:
    """Return each adjacent (``node``, ``other``) pair with incoming and outgoing edge flags."""
    both_directions = F.expr("stack(2, source, target, true, target, source, false)")
    return (
        links.filter("source != target")
        .select(both_directions.alias("node", "other", "leads_out"))
        .groupBy("node", "other")
        .agg(
            F.bool_or(~F.col("leads_out")).alias("is_in"),
            F.bool_or("leads_out").alias("is_out"),
        )
    )


def _contract_mutual_edges(ties: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Merge nodes into a mutual neighbour; return the merged adjacency rows and the new edges."""
    node_rank, other_rank = (
        F.struct(F.xxhash64(F.lit(seed), endpoint), endpoint)
        for endpoint in ("node", "other")
    )
    mutual_edges = ties.filter("is_in AND is_out").filter(other_rank < node_rank)
    representatives = materialize(
        mutual_edges.groupBy("node").agg(F.min(other_rank)["other"].alias("heir"))
    )

    def remap_endpoint(df: DataFrame, endpoint: str) -> DataFrame:
        joined = join_lookup(
            df, representatives.withColumnRenamed("node", endpoint), endpoint
        )
        return joined.withColumn(endpoint, F.coalesce("heir", endpoint)).drop("heir")

    edges = remap_endpoint(remap_endpoint(ties.filter("is_out"), "node"), "other")
    removed = representatives.selectExpr(
        "node", "heir AS other", "true AS is_in", "true AS is_out"
    )
    return removed, edges.selectExpr("node AS source", "other AS target")


def _eliminate_low_cost_nodes(
    ties: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Bypass an independent set of nodes; return their adjacency rows and the new edges."""
    degree_product = (F.count_if("is_in") * F.count_if("is_out")).alias("ways")
    cost = F.struct(degree_product, F.xxhash64(F.lit(seed), "node"), "node").alias(
        "cost"
    )
    node_costs = materialize(ties.groupBy("node").agg(cost).filter("cost.ways > 0"))
    neighbour_costs = node_costs.selectExpr("node AS other", "cost AS other_cost")
    active_edges = join_lookup(
        join_lookup(ties, node_costs, "node", how="inner"),
        neighbour_costs,
        "other",
        how="inner",
    )
    active_edges = materialize(
        active_edges.selectExpr(*ties.columns, "cost < other_cost AS is_cheaper")
    )
    local_minima = (
        active_edges.groupBy("node")
        .agg(F.every("is_cheaper").alias("is_least"))
        .filter("is_least")
    )
    removed = materialize(with_match(active_edges, local_minima, "node"))

    in_edges = removed.filter("is_in").selectExpr("node", "other AS source")
    out_edges = removed.filter("is_out").selectExpr("node", "other AS target")
    incident_edges = in_edges.select("source", "node").union(out_edges)
    remaining_edges = (
        active_edges.filter("is_out")
        .selectExpr("node AS source", "other AS target")
        .exceptAll(incident_edges)
    )
    return removed, remaining_edges.unionByName(
        in_edges.join(out_edges, "node").drop("node")
    )


def _label_removed_nodes(removed: DataFrame, labels: DataFrame) -> DataFrame:
    """Label the removed nodes that belong to an SCC, using the labels of the remaining nodes."""
    return (
        join_lookup(removed, labels.withColumnRenamed("node", "other"), "other")
        .groupBy("node", F.coalesce("loop", "other").alias("loop"))
        .agg((F.bool_or("is_in") & F.bool_or("is_out")).alias("is_member"))
        .filter("is_member")
        .drop("is_member")
    )
