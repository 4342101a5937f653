"""Compare cycle and choke point detection in nested groups with plain Python graph searches."""

import random
from collections import Counter

import pytest

from rollcall.operators import loops, nesting
from tests.support import bag, create_df

EDGE_SCHEMA = "source string, target string"


def find_reachable_nodes(edges: list[tuple], start_nodes: set[str]) -> set[str]:
    visited = set(start_nodes)
    while (
        frontier := {target for source, target in edges if source in visited} - visited
    ):
        visited |= frontier
    return visited


def generate_random_edges(
    seed: int, num_groups: int, num_edges: int
) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (f"g{rng.randrange(num_groups)}", f"g{rng.randrange(num_groups)}")
        for _ in range(num_edges)
    ]


def test_nesting_cycles_match_strongly_connected_components(spark):
    clique = [(f"c{a}", f"c{b}") for a in range(12) for b in range(12)]
    cycle_edges = [
        (f"r{k}-{n}", f"r{k}-{(n + 1) % k}") for k in (2, 3, 7) for n in range(k)
    ]
    edges = [
        *generate_random_edges(1, 60, 85),
        *clique,
        *cycle_edges,
        ("r3-0", "between"),
        ("between", "r7-0"),
    ]
    reachable = {
        group: find_reachable_nodes(edges, {group}) for edge in edges for group in edge
    }
    components = {
        group: {other for other in reachable[group] if group in reachable[other]}
        for group in reachable
    }
    assert bag(
        nesting.find_nesting_cycles(create_df(spark, EDGE_SCHEMA, edges))
    ) == Counter(
        (group, min(component), len(component))
        for group, component in components.items()
        if len(component) > 1
    )


def test_intermediate_rows_are_linear_in_edge_count_for_chain_and_cycle(
    spark, monkeypatch
):
    edges = [(f"c{n}", f"c{n + 1}") for n in range(300)]
    edges += [(f"r{n}", f"r{(n + 1) % 200}") for n in range(200)]
    original_materialize = loops.materialize_and_measure
    rows_per_iteration = []

    def materialize_spy(df, **metrics):
        materialized_df, metric_values = original_materialize(df, **metrics)
        rows_per_iteration.append(metric_values["ties"])
        return materialized_df, metric_values

    monkeypatch.setattr(loops, "materialize_and_measure", materialize_spy)
    cycles_df = nesting.find_nesting_cycles(create_df(spark, EDGE_SCHEMA, edges))
    assert bag(cycles_df) == Counter((f"r{n}", "r0", 200) for n in range(200))
    assert sum(rows_per_iteration) < 8 * len(edges)


@pytest.mark.parametrize("seed", [1, 2])
def test_choke_points_match_brute_force_edge_removal(spark, seed):
    rng = random.Random(seed)
    redundant_path_edges = [
        (f"l{n}", f"l{n + step}") for n in range(8) for step in (1, 2)
    ] + [("l9", "g1")]
    edges = [*generate_random_edges(seed, 30, 42), *redundant_path_edges, ("g3", "g3")]
    groups = sorted({group for edge in edges for group in edge})
    groups_by_login = {
        f"u{n}": set(rng.sample(groups, rng.randint(1, 3))) for n in range(60)
    }
    admin_groups = {"g1", "g2", "g3", "g4"}

    def get_admin_access(removed_edge: tuple | None) -> dict[str, set[str]]:
        remaining_edges = [edge for edge in edges if edge != removed_edge]
        return {
            login: find_reachable_nodes(remaining_edges, groups_by_login[login])
            & admin_groups
            for login in groups_by_login
            if login != "u0"
        }

    before = get_admin_access(None)
    expected = Counter()
    for edge in set(edges):
        after = get_admin_access(edge)
        affected_logins = [login for login in before if before[login] != after[login]]
        revoked_count = sum(
            len(before[login] - after[login]) for login in affected_logins
        )
        expected[
            (
                *edge,
                revoked_count,
                len(affected_logins),
                sum(not after[login] for login in affected_logins),
            )
        ] += 1
    memberships = [
        (login, group) for login in groups_by_login for group in groups_by_login[login]
    ]
    choke_points_df = nesting.find_admin_choke_points(
        create_df(spark, "login string, group_name string", memberships * 2),
        create_df(spark, EDGE_SCHEMA, edges * 2),
        create_df(spark, "group_name string", [(group,) for group in admin_groups]),
        create_df(spark, "login string", [("u0",)]),
    )
    assert any(row[2] > row[3] > row[4] for row in expected)
    assert bag(choke_points_df) == expected
