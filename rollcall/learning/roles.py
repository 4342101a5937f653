"""Role mining: cluster logins by group membership and measure each login's distance to its role.

Roles are learned by k-modes over all groups and all logins. Each iteration assigns every distinct
group set to its nearest role and updates each role by majority vote of its members, which never
increases the total distance. Iteration stops when the total distance no longer decreases.
"""

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.groups import format_group_list
from rollcall.session import repartition_if_small
from rollcall.sources.scratch import materialize

# Initial roles are chosen from this many candidate sets per role, evaluated on a larger sample.
INIT_CANDIDATES_PER_ROLE = 8
SAMPLE_PER_ROLE = 50

# A role has fewer than twice as many groups as its average member, so a list of roles is small.
Roles = list[list[str]]


def mine_roles(access_sets: DataFrame, max_roles: int = 30, seed: int = 0) -> DataFrame:
    """Assign each login a role and count its extra and missing groups relative to that role.

    A role consists of the groups that more than half of its logins hold.
    """
    logins_df = materialize(access_sets)
    group_sets_df = materialize(
        repartition_if_small(
            logins_df.groupBy("groups").agg(F.count("*").alias("logins"))
        )
    )
    (global_role,), _ = _update_roles(group_sets_df, [[]])
    roles = _initialize_roles(group_sets_df, global_role, max_roles, seed)
    cost = math.inf
    while True:
        updated_roles, updated_cost = _update_roles(group_sets_df, roles)
        if updated_roles == roles or updated_cost >= cost:
            break
        roles, cost = updated_roles, updated_cost

    role_groups = _roles_literal(updated_roles)[F.col("role_id")]
    return logins_df.withColumn("role_id", _find_nearest_role(roles)).select(
        "login",
        "role_id",
        format_group_list(role_groups).alias("role_groups"),
        F.size(F.array_except("groups", role_groups))
        .cast("long")
        .alias("extra_groups"),
        F.size(F.array_except(role_groups, "groups"))
        .cast("long")
        .alias("lacking_groups"),
    )


def _roles_literal(roles: Roles) -> Column:
    return F.from_json(F.lit(json.dumps(roles)), "array<array<string>>")


def _distance_to_role(role: Column) -> Column:
    return (
        F.size("groups") + F.size(role) - 2 * F.size(F.array_intersect("groups", role))
    )


def _find_nearest_role(roles: Roles) -> Column:
    distances = F.transform(
        _roles_literal(roles),
        lambda role, i: F.struct(_distance_to_role(role), i.alias("id")),
    )
    return F.array_min(distances)["id"]


def _update_roles(group_sets_df: DataFrame, roles: Roles) -> tuple[Roles, int]:
    """Run one k-modes iteration and return the updated roles and their cost.

    The cost is the total distance minus the total number of memberships, which is constant.
    """
    # Append a null sentinel group to every set, so that its holder count is the role's size.
    groups_with_sentinel = F.array_append("groups", F.lit(None).cast("string"))
    holder_counts_df = (
        group_sets_df.withColumn("role_id", _find_nearest_role(roles))
        .select(
            "role_id", "logins", F.explode(groups_with_sentinel).alias("group_name")
        )
        .groupBy("role_id", "group_name")
        .agg(F.sum("logins").alias("holders"))
    )
    holder_counts_df = materialize(holder_counts_df)
    role_sizes_df = holder_counts_df.filter("group_name IS NULL").selectExpr(
        "role_id", "holders AS members"
    )
    majority_groups = (
        holder_counts_df.join(F.broadcast(role_sizes_df), "role_id")
        .selectExpr("group_name", "role_id", "2 * holders - members AS saving")
        .filter("group_name IS NOT NULL AND saving > 0")
        .collect()
    )
    updated_roles = [[] for _ in roles]
    for group_name, role_id, _ in sorted(majority_groups):
        updated_roles[role_id].append(group_name)
    return updated_roles, -sum(row.saving for row in majority_groups)


def _initialize_roles(
    group_sets_df: DataFrame, global_role: list[str], max_roles: int, seed: int
) -> Roles:
    """Start from the global majority role and greedily add the sets that most reduce the distance.

    Priority sampling draws sets in proportion to their logins' total distance from the global
    role, so a small role that is far from all others can still be selected.
    """
    total_distance = F.col("logins") * _distance_to_role(
        _roles_literal([global_role])[0]
    )
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "groups"), F.lit(1 << 52)) + 1) / (
        1 << 52
    )
    sample = (
        group_sets_df.select(
            "groups",
            total_distance.alias("burden"),
            (total_distance / uniform).alias("priority"),
        )
        .filter("burden > 0")
        .orderBy(F.desc("priority"), "groups")
        .take(SAMPLE_PER_ROLE * max_roles)
    )
    roles = [global_role]
    if not sample:
        return roles
    sampled_sets = [set(row.groups) for row in sample]
    min_distances = np.array(
        [len(groups.symmetric_difference(global_role)) for groups in sampled_sets]
    )
    threshold = sample[-1].priority if len(sample) == SAMPLE_PER_ROLE * max_roles else 0
    weights = np.maximum([row.burden for row in sample], threshold) / min_distances
    candidates = sampled_sets[: INIT_CANDIDATES_PER_ROLE * max_roles]
    distances = np.array(
        [
            [len(candidate ^ groups) for groups in sampled_sets]
            for candidate in candidates
        ]
    )
    while (
        len(roles) < max_roles
        and (gains := (min_distances - distances).clip(0) @ weights).any()
    ):
        roles.append(sorted(candidates[gains.argmax()]))
        min_distances = np.minimum(min_distances, distances[gains.argmax()])
    return roles
