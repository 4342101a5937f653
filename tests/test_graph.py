"""Compare graph traversals with naive implementations on long chains, cycles and random graphs."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollcall.operators import graph
from tests import by_hand
from tests.support import bag, create_df


def build_chain(prefix: str, length: int, end: str | None) -> dict[str, str | None]:
    return {
        f"{prefix}{i}": f"{prefix}{i + 1}" if i + 1 < length else end
        for i in range(length)
    }


def generate_random_parents(size: int) -> dict[str, str | None]:
    rng = random.Random(3)
    return {
        f"r{i}": f"r{(i + rng.randrange(1, size)) % (size + 5)}" for i in range(size)
    }


CYCLES = (
    build_chain("ring", 33, "ring0")
    | build_chain("even", 8, "even0")
    | build_chain("pair", 2, "pair0")
)
PARENT_MAPS = {
    "chains": build_chain("top", 130, None)
    | build_chain("cut", 4, "gone")
    | {"alone": None, "leaf": "top7"},
    "only loops": CYCLES,
    "mixed": CYCLES
    | build_chain("tail", 20, "pair1")
    | {"leaf": "ring3"}
    | generate_random_parents(200),
}


def walk_ancestors(parents: dict, node: str) -> list[str]:
    visited = [node]
    while parents[visited[-1]] in parents and parents[visited[-1]] not in visited:
        visited.append(parents[visited[-1]])
    return visited


@pytest.mark.parametrize("parents", PARENT_MAPS.values(), ids=list(PARENT_MAPS))
def test_traverse_to_roots_matches_naive_traversal(spark, parents):
    traversal_df = graph.traverse_to_roots(
        create_df(spark, "node string, parent string", list(parents.items()))
    )
    rows = traversal_df.collect()
    assert sorted(row.node for row in rows) == sorted(parents)
    for row in rows:
        path = walk_ancestors(parents, row.node)
        assert row.has_ended == (parents[path[-1]] not in parents)
        if row.has_ended:
            assert (row.last, row.beyond, row.steps) == (
                path[-1],
                parents[path[-1]],
                len(path) - 1,
            )


@pytest.mark.parametrize("parents", PARENT_MAPS.values(), ids=list(PARENT_MAPS))
def test_aggregate_subtrees_counts_each_node_once(spark, parents):
    nodes = [
        (node, parent, weight)
        for weight, (node, parent) in enumerate(parents.items(), 1)
    ]
    expected_totals = Counter()
    for node, _, weight in nodes:
        expected_totals.update(
            dict.fromkeys(
                set(walk_ancestors(parents, node)) & set(parents.values()), weight
            )
        )
    nodes_df = create_df(spark, "node string, parent string, weight bigint", nodes)
    assert bag(graph.aggregate_subtrees(nodes_df, ["weight"])) == Counter(
        expected_totals.items()
    )


@pytest.fixture(scope="module")
def links() -> list[tuple[str, str]]:
    rng = random.Random(5)
    random_edges = [
        (f"t{rng.randrange(25)}", f"t{rng.randrange(25)}") for _ in range(55)
    ]
    # Ties must be broken node by node: "a" sorts before "a b", but as joined strings
    # "a b,end" sorts before "a,end".
    tie_edges = [
        ("start", "a b"),
        ("start", "a"),
        ("a b", "end"),
        ("a", "end"),
        ("a", "a"),
    ]
    return [
        *build_chain("c", 40, "t0").items(),
        *CYCLES.items(),
        *random_edges,
        *tie_edges,
        *tie_edges,
    ]


def best_routes(edges: list[tuple[str, str]], start: str) -> dict[str, list[str]]:
    paths, frontier = {}, [[start]]
    while frontier:
        new_paths = [
            path
            for path in sorted(frontier)
            if paths.setdefault(path[-1], path) is path
        ]
        frontier = [
            [*path, target]
            for path in new_paths
            for source, target in edges
            if source == path[-1]
        ]
    return paths


@pytest.mark.parametrize("every", [1, 9])
def test_reachable_nodes_match_breadth_first_search(spark, links, every):
    sources = list(dict(links))[::every]
    sources_df = create_df(spark, "source string", [(source,) for source in sources])
    reachable_df = graph.find_reachable_nodes(
        create_df(spark, "source string, target string", links), sources_df
    )
    assert bag(reachable_df) == Counter(
        (source, target, len(path) - 1)
        for source in sources
        for target, path in best_routes(links, source).items()
        if target != source
    )


def test_prunes_edges_that_reach_no_target(spark, links):
    dead_end_edges = [(f"x{a}", f"x{b}") for a in range(30) for b in range(30)] + [
        ("t0", "x0")
    ]
    edges_df = create_df(spark, "source string, target string", links + dead_end_edges)
    pruned_df = graph.prune_edges_to_targets(
        edges_df, create_df(spark, "target string", [("t0",), ("end",)])
    )
    assert bag(pruned_df) == Counter(
        (source, target)
        for source, target in links
        if best_routes(links, target).keys() & {"t0", "end"}
    )


def test_shortest_paths_break_ties_lexicographically(spark, links):
    targets = ["end", "t3", "t7", "c35", "ring5", "unlinked"]
    paths_df = graph.find_shortest_paths(
        create_df(spark, "source string, target string", links),
        create_df(spark, "target string", [(target,) for target in targets * 2]),
    )
    assert bag(paths_df.withColumn("route", F.array_join("route", ","))) == Counter(
        (source, target, len(path) - 1, ",".join(path))
        for source in {*dict(links), *targets}
        for target, path in best_routes(links, source).items()
        if target in targets
    )


def test_connected_components_handle_long_path_hub_and_isolated_node(spark, links):
    cliques = [
        list(edge)
        for edge in (*links, *build_chain("path", 400, "end of path").items())
    ]
    cliques += [["hub", f"name{i}", f"login{i}"] for i in range(300)] + [["alone"], []]
    raw_df = create_df(
        spark, "nodes string", [(",".join(clique),) for clique in cliques]
    )
    cliques_df = raw_df.selectExpr("array_remove(split(nodes, ','), '') AS nodes")
    components_df = (
        graph.find_connected_components(cliques_df)
        .groupBy("component")
        .agg(F.collect_list("node"))
    )
    actual = [sorted(nodes) for _, nodes in components_df.collect()]
    assert sorted(actual) == sorted(map(sorted, by_hand.find_components(cliques)))
