"""Detect access that is likely to be excessive or inappropriate."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.groups import parse_group_list
from rollcall.functions.text import strip_and_lowercase
from rollcall.functions.times import days_since, is_older_than
from rollcall.operators.memberships import (
    explode_memberships,
    explode_memberships_by_key,
)
from rollcall.operators.relational import (
    join_lookup,
    flag_matches,
    drop_nulls,
    with_match,
    without_match,
)
from rollcall.policy import Policy
from rollcall.sources.scratch import materialize


def leavers_with_access(
    hr: DataFrame,
    baseline: DataFrame,
    accounts: DataFrame,
    owners: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return enabled accounts that match a leaver's former email or login and have no other owner."""
    leavers = without_match(baseline.filter(F.isnotnull("name")), hr, "name")
    orphaned_accounts = without_match(
        accounts.filter("enabled AND login IS NOT NULL"), owners, "email"
    )

    join_keys = F.explode(
        F.create_map(F.lit("email"), "email", F.lit("login"), "login")
    )
    leaver_keys = leavers.select(join_keys.alias("key_kind", "key"), "name").distinct()
    account_keys = (
        orphaned_accounts.select(
            join_keys.alias("key_kind", "key"), "login", "last_logon"
        )
        .groupBy("key_kind", "key", "login")
        .agg(F.max("last_logon").alias("last_logon"))
    )
    return (
        leaver_keys.join(account_keys, ["key_kind", "key"])
        .groupBy("name", "login")
        .agg(F.max("last_logon").alias("last_logon"))
        .withColumn("days_since_logon", days_since("last_logon", as_of))
    )


def mover_retained_access(
    hr: DataFrame, baseline: DataFrame, master: DataFrame, separator: str = ","
) -> DataFrame:
    """Return groups that movers retained which are typical of their old department but not the new.

    A group is typical of a department if at least half of its baseline members held the group.
    """
    former_departments = materialize(
        _get_department_per_person(baseline, "former_department")
    )
    former_group_lists = join_lookup(
        baseline.select("name", "member_of"), former_departments, "name", how="inner"
    )
    holder_counts = (
        explode_memberships_by_key(
            former_group_lists, "name", "former_department", separator=separator
        )
        .groupBy("former_department", "group_name")
        .agg(F.count("*").alias("holders"))
    )
    department_sizes = former_departments.groupBy("former_department").agg(
        F.count("*").alias("members")
    )
    group_stats = join_lookup(holder_counts, department_sizes, "former_department")
    typical_groups = materialize(group_stats.filter("2 * holders >= members"))

    movers = former_departments.join(
        _get_department_per_person(hr, "department"), "name"
    ).filter("former_department != department")

    def get_mover_groups(df: DataFrame) -> DataFrame:
        mover_group_lists = join_lookup(
            df.select("name", "member_of"), movers, "name", how="inner"
        )
        return explode_memberships(
            mover_group_lists, *movers.columns, separator=separator
        )

    retained = with_match(
        get_mover_groups(master), get_mover_groups(baseline), "name", "group_name"
    )
    retained_typical = with_match(
        retained, typical_groups, "former_department", "group_name"
    )
    new_department_groups = typical_groups.withColumnRenamed(
        "former_department", "department"
    )
    return (
        without_match(
            retained_typical, new_department_groups, "department", "group_name"
        )
        .select("name", "group_name", "former_department", "department")
        .distinct()
    )


def _get_department_per_person(people: DataFrame, output_col: str) -> DataFrame:
    with_department = drop_nulls(people, "name", "department")
    return with_department.groupBy("name").agg(
        F.min(strip_and_lowercase("department")).alias(output_col)
    )


def peer_group_outliers(
    master: DataFrame,
    supervisors: DataFrame,
    separator: str = ",",
    min_team_size: int = 5,
) -> DataFrame:
    """Return groups held by exactly one person among those with the same supervisor."""
    no_supervisor = ""
    team_members = materialize(
        join_lookup(
            master, supervisors.fillna(no_supervisor, "supervisor"), "name", how="inner"
        ).select("name", "supervisor", "member_of")
    )
    team_groups = materialize(
        explode_memberships_by_key(
            team_members, "name", "supervisor", separator=separator
        )
        .groupBy("supervisor", "group_name")
        .agg(F.count("*").alias("holders"), F.min("name").alias("name"))
    )
    large_teams = (
        team_members.filter(F.col("supervisor") != no_supervisor)
        .groupBy("supervisor")
        .agg(F.count_distinct("name").alias("team_size"))
        .filter(F.col("team_size") >= min_team_size)
    )
    company_counts = team_groups.groupBy("group_name").agg(
        F.sum("holders").alias("company_holders")
    )

    outliers = join_lookup(
        team_groups.filter("holders = 1"), large_teams, "supervisor", how="inner"
    )
    return join_lookup(outliers, company_counts, "group_name").select(
        "name", "group_name", "supervisor", "team_size", "company_holders"
    )


def unused_groups(accounts: DataFrame, policy: Policy) -> DataFrame:
    """Return groups whose direct members are all disabled, stale or have never logged on.

    An account counts as disabled only if the export explicitly says so, not if the flag is missing
    or unparseable.
    """
    is_stale = is_older_than("last_logon", policy.logon_days, policy.as_of)
    in_use = ~F.col("enabled").eqNullSafe(False) & is_stale.eqNullSafe(False)
    members = drop_nulls(accounts, "login").withColumn("in_use", in_use)
    memberships = explode_memberships(
        members, "login", "last_logon", "in_use", separator=policy.group_separator
    )
    active_groups = memberships.filter("in_use").select("group_name").distinct()
    return (
        join_lookup(
            memberships.filter("NOT in_use"),
            active_groups,
            "group_name",
            how="left_anti",
        )
        .groupBy("group_name")
        .agg(
            F.count_distinct("login").alias("members"),
            F.max("last_logon").alias("last_logon"),
        )
    )


def conflicting_groups(
    master: DataFrame,
    baseline: DataFrame,
    forbidden_pairs: Sequence[tuple[str, str]],
    separator: str = ",",
) -> DataFrame:
    """Return people who hold both groups of a forbidden pair (segregation-of-duties conflicts).

    ``same_login`` marks conflicts within one login, and ``is_new`` those absent from the baseline.
    Each group list is reduced to two flags per pair before aggregation to avoid shuffling the lists.
    """
    pairs = F.lit([list(pair) for pair in forbidden_pairs]).cast("array<array<string>>")

    def get_pair_flags(df: DataFrame, *holder_cols: str) -> DataFrame:
        return (
            df.filter(F.isnotnull("name"))
            .select(
                *holder_cols, parse_group_list("member_of", separator).alias("groups")
            )
            .withColumn("pair", F.explode(pairs))
            .select(
                *holder_cols,
                F.col("pair")[0].alias("group_a"),
                F.col("pair")[1].alias("group_b"),
                F.array_contains("groups", F.col("pair")[0]).alias("holds_a"),
                F.array_contains("groups", F.col("pair")[1]).alias("holds_b"),
            )
            .filter("holds_a OR holds_b")
            .groupBy(*holder_cols, "group_a", "group_b")
            .agg(F.some("holds_a").alias("holds_a"), F.some("holds_b").alias("holds_b"))
        )

    key_cols = ("name", "group_a", "group_b")
    holds_both = F.col("holds_a") & F.col("holds_b")
    conflicts = (
        get_pair_flags(master, "name", "login")
        .groupBy(*key_cols)
        .agg(
            (F.some("holds_a") & F.some("holds_b")).alias("is_conflict"),
            F.some(holds_both).alias("same_login"),
        )
        .filter("is_conflict")
    )
    baseline_conflicts = get_pair_flags(baseline, "name").filter(holds_both)
    return flag_matches(conflicts, *key_cols, is_known=baseline_conflicts).select(
        *key_cols, "same_login", (~F.col("is_known")).alias("is_new")
    )
