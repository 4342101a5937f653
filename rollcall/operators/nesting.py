"""Resolve access inherited through nested groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import normalize_text, nullify_placeholder
from rollcall.operators.graph import (
    prune_edges_from_sources,
    prune_edges_to_targets,
    find_reachable_nodes,
    find_shortest_paths,
)
from rollcall.operators.loops import find_strongly_connected_components
from rollcall.operators.memberships import explode_memberships
from rollcall.operators.relational import (
    conform_schema,
    fan_out,
    get_first_per_key,
    join_lookup,
    without_match,
)
from rollcall.schemas import NESTING_TABLE
from rollcall.sources.scratch import materialize


def nesting_links(raw: DataFrame, separator: str = ",") -> DataFrame:
    """Build the edge list, in which members of ``source`` inherit the access of ``target``."""
    groups = conform_schema(raw, NESTING_TABLE, ["group_name", "member_of"]).select(
        normalize_text("group_name").alias("source"),
        nullify_placeholder("member_of").alias("member_of"),
    )
    edges = explode_memberships(
        groups.filter(F.isnotnull("source")), "source", separator=separator
    )
    return edges.withColumnRenamed("group_name", "target")


def effective_memberships(login_groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each login's direct and inherited groups, with the shortest path length as ``hops``.

    The traversal runs on the group graph only; the much larger membership table is joined once.
    """
    direct_groups = materialize(
        login_groups.selectExpr("group_name AS source").distinct()
    )
    paths = find_reachable_nodes(
        prune_edges_from_sources(edges, direct_groups), direct_groups
    ).withColumnRenamed("source", "group_name")
    inherited = fan_out(paths, login_groups, "group_name").select(
        "login", "target", "hops"
    )
    direct = login_groups.select("login", "group_name", F.lit(0).alias("hops"))
    return (
        direct.union(inherited)
        .groupBy("login", "group_name")
        .agg(F.min("hops").alias("hops"))
    )


def hidden_admin_access(
    login_groups: DataFrame,
    edges: DataFrame,
    admin_groups: DataFrame,
    admins: DataFrame,
) -> DataFrame:
    """Find logins outside the admin report that reach an admin group, with the shortest path."""
    login_paths = fan_out(
        _find_admin_paths(admin_groups, edges), login_groups, "group_name"
    )
    hidden_paths = without_match(
        login_paths.select("login", "admin_group", "hops", "route"), admins, "login"
    )
    shortest_paths = get_first_per_key(
        hidden_paths, ["login", "admin_group"], ["hops", "route"]
    )
    return shortest_paths.withColumn("route", F.array_join("route", ","))


def find_admin_choke_points(
    login_groups: DataFrame,
    edges: DataFrame,
    admin_groups: DataFrame,
    admins: DataFrame,
) -> DataFrame:
    """Measure, for each edge, how much hidden admin access removing only that edge would revoke.

    Hidden access is as reported by ``hidden_admin_access``. ``access_ended`` counts revoked
    (login, admin group) pairs, ``logins_affected`` their logins, and ``logins_cleared`` the logins
    left with no hidden access. A login loses an admin group only if the edge is critical for
    every one of its direct groups that reaches that admin group.
    """
    edges = materialize(edges.distinct())
    paths = _find_admin_paths(admin_groups, edges)
    grants = fan_out(
        paths.select("group_name", "admin_group"), login_groups, "group_name"
    )
    grants = materialize(without_match(grants, admins, "login").distinct())
    grant_counts = grants.groupBy("login", "admin_group").agg(
        F.count("*").alias("ways")
    )
    admin_group_counts = grant_counts.groupBy("login").agg(F.count("*").alias("held"))
    revoked_counts = (
        fan_out(_find_critical_edges(paths, edges), grants, "group_name", "admin_group")
        .groupBy("login", "admin_group", "link")
        .agg(F.count("*").alias("ways"))
        .join(grant_counts, ["login", "admin_group", "ways"], "left_semi")
        .groupBy("link.source", "link.target", "login")
        .agg(F.count("*").alias("ended"))
    )
    impact = (
        join_lookup(revoked_counts, admin_group_counts, "login")
        .groupBy("source", "target")
        .agg(
            F.sum("ended").alias("access_ended"),
            F.count("*").alias("logins_affected"),
            F.count_if(F.col("ended") == F.col("held")).alias("logins_cleared"),
        )
    )
    edges_with_impact = edges.join(impact, ["source", "target"], "left").fillna(0)
    return edges_with_impact.withColumnsRenamed(
        {"source": "group_name", "target": "parent_group"}
    )


def _find_admin_paths(admin_groups: DataFrame, edges: DataFrame) -> DataFrame:
    targets = materialize(admin_groups.selectExpr("group_name AS target").distinct())
    paths = find_shortest_paths(prune_edges_to_targets(edges, targets), targets)
    return paths.withColumnsRenamed({"source": "group_name", "target": "admin_group"})


def _find_critical_edges(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Find each edge (``link``) that lies on every path from a ``group_name`` to an ``admin_group``.

    Only edges on the shortest path are candidates. A candidate is eliminated for a group that has
    an alternate edge to a group that does not depend on it, and then for every group whose shortest
    path passes through that group. The number of iterations therefore depends on how many detours
    a path needs, not on their length.
    """
    edge_array = F.expr(
        "arrays_zip(slice(route, 1, size(route) - 1), slice(route, 2, size(route) - 1))"
    ).cast("array<struct<source: string, target: string>>")
    path_edges = materialize(
        paths.withColumn("link", F.explode(edge_array)).drop("hops", "route")
    )
    path_nodes = path_edges.selectExpr(
        "group_name", "admin_group", "link.source AS source"
    )
    reachability = paths.selectExpr("group_name AS target", "admin_group")
    first_edges = path_edges.filter("link.source = group_name").select(
        "link.*", "admin_group"
    )
    alternate_edges = without_match(
        fan_out(reachability, edges, "target"), first_edges, *first_edges.columns
    )
    alternate_edges = materialize(
        alternate_edges.withColumnRenamed("target", "group_name")
    )

    candidates = path_edges
    while True:
        candidates_by_source = candidates.withColumnRenamed("group_name", "source")
        possible_bypasses = fan_out(
            alternate_edges, candidates_by_source, "source", "admin_group"
        )
        bypassed = without_match(
            possible_bypasses, candidates, *candidates.columns
        ).drop("group_name")
        bypassed = materialize(bypassed.distinct())
        if bypassed.isEmpty():
            return candidates
        eliminated = fan_out(bypassed, path_nodes, "source", "admin_group")
        candidates = materialize(
            without_match(candidates, eliminated, *candidates.columns)
        )


def find_nesting_cycles(edges: DataFrame) -> DataFrame:
    """Find groups in nesting cycles, where every group grants the same access.

    ``loop_id`` is the minimum group name in the strongly connected component, and ``loop_size``
    is its number of groups.
    """
    components = materialize(find_strongly_connected_components(edges))
    component_stats = components.groupBy("loop").agg(
        F.min("node").alias("loop_id"), F.count("*").alias("loop_size")
    )
    return join_lookup(components, component_stats, "loop").selectExpr(
        "node AS group_name", "loop_id", "loop_size"
    )
