"""Graph traversals with no depth limit.

Each iteration doubles the distance covered or shrinks the graph by a constant fraction, so the
iteration count is logarithmic in the longest chain. Every iteration materializes its result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.relational import (
    get_first_per_key,
    join_lookup,
    flag_matches,
    with_match,
    without_match,
)
from rollcall.sources.scratch import materialize, materialize_and_measure


def traverse_to_roots(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers from every ``node`` until the parent is null or not a node.

    Adds ``last`` (the root reached), ``beyond`` (the root's null or dangling parent), ``steps`` and
    ``has_ended``. If a path enters a cycle, ``has_ended`` is false and the other three are undefined.
    """
    initial_paths = materialize(nodes).selectExpr(
        "node",
        "parent",
        "node AS last",
        "parent AS beyond",
        "0L AS steps",
        "false AS has_ended",
    )
    paths = with_match(
        initial_paths, initial_paths.selectExpr("parent AS node"), "node"
    )
    previous_unfinished = None
    while True:
        paths, metrics = materialize_and_measure(
            _extend_paths(paths, along=paths),
            unfinished=F.count_if(~F.col("has_ended")),
        )
        # Every iteration completes the unfinished path nearest to a root, so an unchanged count
        # means that all remaining paths enter cycles.
        if metrics["unfinished"] in (0, previous_unfinished):
            return _extend_paths(initial_paths, along=paths)
        previous_unfinished = metrics["unfinished"]


def _extend_paths(paths: DataFrame, along: DataFrame) -> DataFrame:
    """Extend each path with the path in ``along`` that starts at its ``beyond`` node."""
    suffixes = along.selectExpr(
        "node AS beyond", "struct(last, beyond, steps, has_ended) AS onward"
    )
    return join_lookup(paths, suffixes, "beyond").selectExpr(
        "node",
        "parent",
        "coalesce(onward.last, last) AS last",
        "if(onward IS NULL, beyond, onward.beyond) AS beyond",
        "steps + coalesce(onward.steps + 1, 0) AS steps",
        "coalesce(onward.has_ended, true) AS has_ended",
    )


def aggregate_subtrees(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the measures over each non-leaf ``node`` and all of its descendants.

    Sums propagate upwards by pointer jumping, which avoids enumerating ancestor-descendant pairs.
    Every node in a cycle gets the total of the cycle and all of its descendants.
    """
    sum_exprs = [F.sum(measure).alias(measure) for measure in measures]
    is_parent = F.col("is_parent")
    weights = materialize(
        flag_matches(nodes, "node", is_parent=nodes.selectExpr("parent AS node"))
        .groupBy(
            F.when(is_parent, F.col("node")).otherwise(F.col("parent")).alias("node")
        )
        .agg(F.max(F.when(is_parent, F.struct("parent"))).alias("own"), *sum_exprs)
        .filter(F.isnotnull("own"))
        .select("node", "own.parent", *measures)
    )

    state = weights.selectExpr("node", "parent AS jump", "node AS lowest", *measures)
    previous_reached = None
    while True:
        state, metrics = materialize_and_measure(
            _propagate_sums(state, measures),
            reached=F.count_if("is_reached"),
            unsettled=F.count_if(F.col("is_reached") & F.col("has_new_lowest")),
        )
        if metrics["reached"] == 0:
            return state.select("node", *measures)
        # Once the set of reached nodes stops shrinking, it contains only cycle nodes. Each cycle
        # is labelled by its minimum node.
        if metrics["reached"] == previous_reached and metrics["unsettled"] == 0:
            break
        previous_reached = metrics["reached"]

    cycle_nodes = state.filter("is_reached").selectExpr("node", "lowest AS loop")
    node_to_cycle = state.select("node", "jump").join(
        cycle_nodes.withColumnRenamed("node", "jump"), "jump"
    )
    cycle_totals = node_to_cycle.join(weights, "node").groupBy("loop").agg(*sum_exprs)
    return (
        state.filter("NOT is_reached")
        .select("node", *measures)
        .unionByName(join_lookup(cycle_nodes, cycle_totals, "loop").drop("loop"))
    )


def _propagate_sums(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add each node's sums to its ``jump`` target, then double the jump distance."""
    next_jumps = state.selectExpr("node AS jump", "struct(jump, lowest) AS onward")
    incoming_sums = state.groupBy(F.col("jump").alias("node")).agg(
        F.struct(*(F.sum(measure).alias(measure) for measure in measures)).alias(
            "incoming"
        )
    )
    return join_lookup(
        join_lookup(state, next_jumps, "jump"), incoming_sums, "node"
    ).selectExpr(
        "node",
        "onward.jump",
        "least(lowest, onward.lowest) AS lowest",
        *(
            f"{measure} + coalesce(incoming.{measure}, 0) AS {measure}"
            for measure in measures
        ),
        "incoming IS NOT NULL AS is_reached",
        "onward.lowest < lowest AS has_new_lowest",
    )


def prune_edges_to_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return a superset of the edges that lead to a ``target``, to prefilter a costlier traversal.

    The search runs backwards from the targets and skips over nodes with a single successor, so it
    never holds more rows than there are edges. If the graph is too deep, all edges are returned.
    """
    edges, metrics = materialize_and_measure(edges, links=F.count("*"))
    visited, pending_edges = targets, edges
    for _ in range(metrics["links"].bit_length() + 1):
        pending_edges = without_match(pending_edges, visited.toDF("source"), "source")
        successor_bounds = pending_edges.groupBy("source").agg(
            F.min("target"), F.max("target")
        )
        flagged_edges = flag_matches(
            pending_edges.select("source", "target"), "target", arrives=visited
        )
        pending_edges, step_metrics = materialize_and_measure(
            join_lookup(
                flagged_edges, successor_bounds.toDF("target", "next", "last"), "target"
            )
            .filter("arrives OR next IS NOT NULL")
            .selectExpr("source", "if(next = last, next, target) AS target", "arrives"),
            arrivals=F.count_if("arrives"),
        )
        if not step_metrics["arrivals"]:
            return with_match(edges, visited, "target")
        visited = visited.union(pending_edges.filter("arrives").select("source"))
    return edges


def prune_edges_from_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return a superset of the edges reachable from a ``source``; see ``prune_edges_to_targets``."""
    reverse_exprs = ("target AS source", "source AS target")
    return prune_edges_to_targets(
        edges.selectExpr(*reverse_exprs), sources.toDF("target")
    ).selectExpr(*reverse_exprs)


def find_reachable_nodes(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return every other ``target`` reachable from each source, with its distance as ``hops``.

    For nodes outside ``sources``, only paths of exactly the current stride are retained, and only
    while the paths from ``sources`` are still growing.
    """
    paths = flag_matches(edges, "source", is_wanted=sources).selectExpr(
        "source", "is_wanted", "target", "1L AS hops"
    )
    stride = 1
    while True:
        grouped_paths = paths.filter("source != target").groupBy(
            "source", "is_wanted", "target"
        )
        paths, metrics = materialize_and_measure(
            grouped_paths.agg(F.min("hops").alias("hops")),
            extensible=F.count_if(F.col("is_wanted") & (F.col("hops") == stride)),
        )
        if not metrics["extensible"]:
            return paths.filter("is_wanted").drop("is_wanted")
        # Any longer shortest path has a suffix that is a shortest path of exactly `stride` hops.
        suffixes = paths.filter(F.col("hops") == stride).selectExpr(
            "source AS via", "target"
        )
        extended_paths = paths.withColumnRenamed("target", "via").join(suffixes, "via")
        paths = paths.filter("is_wanted").union(
            extended_paths.select(
                "source", "is_wanted", "target", F.col("hops") + stride
            )
        )
        stride *= 2


def find_shortest_paths(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the shortest path from each ``source`` to each reachable ``target``.

    Every target reaches itself in zero hops. ``route`` lists the nodes from source to target, with
    ties broken lexicographically. Apart from the routes found, only paths of exactly the current
    stride are retained, which avoids storing all paths in the graph.
    """
    stride_paths = edges.selectExpr(
        "source", "target", "true AS is_stride", "1L AS hops", "array(target) AS route"
    )
    zero_hop_paths = targets.selectExpr("target", "target", "false", "0L", "array()")
    paths = materialize(
        stride_paths.filter("source != target").union(zero_hop_paths).distinct()
    )
    stride = 1
    while True:
        prefixes = paths.filter("is_stride").selectExpr(
            "source", "target AS via", "route AS head"
        )
        extended_paths = prefixes.join(
            paths.withColumnRenamed("source", "via"), "via"
        ).select(
            "source",
            "target",
            "is_stride",
            F.col("hops") + stride,
            F.concat("head", "route"),
        )
        candidates = paths.filter("NOT is_stride").union(
            extended_paths.filter("source != target")
        )
        stride *= 2
        paths, metrics = materialize_and_measure(
            get_first_per_key(
                candidates, ["source", "target", "is_stride"], ["hops", "route"]
            ),
            extensible=F.count_if(~F.col("is_stride") & (F.col("hops") == stride - 1)),
        )
        if not metrics["extensible"]:
            return paths.filter("NOT is_stride").select(
                "source",
                "target",
                "hops",
                F.array_prepend("route", F.col("source")).alias("route"),
            )


def find_connected_components(cliques: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given short arrays of connected ``nodes``.

    Each iteration assigns every node to its minimum-hash neighbour and contracts the graph to those
    representatives. Small components drop out immediately, so later iterations process less data.
    """
    levels: list[DataFrame] = []
    while True:
        # Use each seed for two iterations: the first may relabel a hub, and the second merges the
        # hub's neighbours into that label.
        edges, metrics = materialize_and_measure(
            _link_to_min_hash_node(cliques, seed=len(levels) // 2), ties=F.count("*")
        )
        if levels and not metrics["ties"]:
            break
        representatives = materialize(
            edges.groupBy("node").agg(F.min("lowest")["node"].alias("component"))
        )
        levels.append(representatives)
        half_contracted = join_lookup(
            edges.filter("node != lowest.node"), representatives, "node"
        ).selectExpr("lowest.node", "component AS other_end")
        contracted = join_lookup(
            half_contracted.distinct(), representatives, "node"
        ).filter("component != other_end")
        cliques = contracted.select(F.array("component", "other_end").alias("nodes"))

    labels = levels.pop()
    for representatives in reversed(levels):
        merged_labels = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        labels = join_lookup(representatives, merged_labels, "component").select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels


def _link_to_min_hash_node(cliques: DataFrame, seed: int) -> DataFrame:
    min_hash_node = F.expr(
        f"array_min(transform(nodes, node -> (xxhash64({seed}, node) AS rank, node)))"
    )
    return (
        cliques.withColumn("lowest", min_hash_node)
        .select(F.explode("nodes").alias("node"), "lowest")
        .distinct()
    )
