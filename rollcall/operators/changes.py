"""Detect changes since the previous review, using ``name`` as the join key for people."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import strip_and_lowercase
from rollcall.operators.memberships import find_added_groups, explode_memberships
from rollcall.operators.relational import (
    prefilter_unmatched,
    union_all,
    with_match,
    without_match,
)

JOB_ATTRIBUTES = ("title", "department", "office")


def new_names(hr: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return HR roster rows whose name is not in the baseline, with or without an account."""
    return without_match(hr.select("name", "email"), baseline, "name")


def new_hires(population: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return linked people whose name is not in the baseline. A name change looks like a new hire."""
    candidates = prefilter_unmatched(population, baseline, "name")
    return without_match(candidates, baseline, "name").select(
        "name",
        "login",
        "email",
        strip_and_lowercase("title").alias("title"),
        "member_of",
    )


def filter_unknown_titles(population: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return linked people whose account title is missing or does not appear in the baseline."""
    title = strip_and_lowercase("title").alias("new_title")
    current_titles = population.select("name", "login", "email", title)
    return without_match(current_titles, baseline.select(title), "new_title")


def title_changes(population: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return existing people with an unknown title, joined to each of their baseline titles.

    Changes to a title already in the baseline are not detected; see ``joiners_movers_leavers``.
    """
    former_titles = baseline.select(
        "name", strip_and_lowercase("title").alias("former_title")
    )
    changed = filter_unknown_titles(population, baseline).join(former_titles, "name")
    return changed.select("name", "login", "email", "former_title", "new_title")


def membership_edges(people: DataFrame, separator: str = ",") -> DataFrame:
    """Return one row per linked account and group."""
    return explode_memberships(
        people, "name", "email", "login", "title", separator=separator
    ).select(
        "name",
        "group_name",
        "email",
        "login",
        strip_and_lowercase("title").alias("title"),
    )


def group_additions(
    population: DataFrame, baseline: DataFrame, separator: str = ","
) -> DataFrame:
    """Return the groups that existing people have gained since the baseline.

    Removed groups and admin groups are not compared; ``membership_drift`` covers them.
    """
    return find_added_groups(population, baseline, "name", separator).select(
        "name",
        "login",
        "email",
        strip_and_lowercase("title").alias("title"),
        "group_name",
    )


def membership_drift(
    master: DataFrame,
    admins_by_owner: DataFrame,
    baseline: DataFrame,
    separator: str = ",",
) -> DataFrame:
    """Return the standard and admin groups added or removed for people in both reviews."""

    def select_group_lists(
        df: DataFrame, groups_col: str, scope: str, is_current: bool
    ) -> DataFrame:
        return df.filter(F.isnotnull(groups_col)).select(
            "name",
            F.lit(scope).alias("scope"),
            F.col(groups_col).alias("member_of"),
            F.lit(is_current).alias("is_present"),
        )

    admin_group_lists = admins_by_owner.select("login", "admin_member_of")
    admin_owners = with_match(
        master.select("name", "login"), admin_group_lists, "login"
    ).distinct()
    all_group_lists = union_all(
        [
            select_group_lists(master, "member_of", "standard", True),
            select_group_lists(
                admin_owners.join(admin_group_lists, "login"),
                "admin_member_of",
                "admin",
                True,
            ),
            select_group_lists(baseline, "member_of", "standard", False),
            select_group_lists(baseline, "admin_member_of", "admin", False),
        ]
    )
    common_names = with_match(master.select("name").distinct(), baseline, "name")
    matched_group_lists = with_match(all_group_lists, common_names, "name")
    return (
        explode_memberships(
            matched_group_lists, "name", "scope", "is_present", separator=separator
        )
        .groupBy("name", "scope", "group_name")
        .agg(
            F.bool_and("is_present").alias("only_now"),
            F.bool_or("is_present").alias("now"),
        )
        .filter("only_now OR NOT now")
        .withColumn("change", F.when(F.col("now"), "added").otherwise("removed"))
        .drop("only_now", "now")
    )


def joiners_movers_leavers(hr: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return people who joined, left, or changed title, department or office.

    A name can have several values for an attribute in each snapshot. The attribute counts as
    changed if both snapshots have non-null values and the two sets are disjoint.
    """
    attributes = [
        strip_and_lowercase(attribute).alias(attribute) for attribute in JOB_ATTRIBUTES
    ]
    snapshots = union_all(
        [
            hr.select("name", F.lit(True).alias("is_present"), *attributes),
            baseline.select("name", F.lit(False).alias("is_present"), *attributes),
        ]
    )
    attribute_values = (
        snapshots.filter(F.isnotnull("name"))
        .unpivot(["name", "is_present"], list(JOB_ATTRIBUTES), "attribute", "value")
        .groupBy("name", "attribute", "value")
        .agg(
            F.bool_or("is_present").alias("now"),
            F.bool_or(~F.col("is_present")).alias("before"),
        )
    )

    in_current = F.col("now")
    in_baseline = F.col("before")
    has_attribute = {
        name: (F.col("attribute") == name) & F.isnotnull("value")
        for name in JOB_ATTRIBUTES
    }
    change_flags = {
        f"{name}_changed": F.some(has_value & in_current)
        & F.some(has_value & in_baseline)
        & ~F.some(has_value & in_current & in_baseline)
        for name, has_value in has_attribute.items()
    }
    people = attribute_values.groupBy("name").agg(
        F.some(in_current).alias("now"),
        F.some(in_baseline).alias("before"),
        *(column.alias(name) for name, column in change_flags.items()),
        F.min(F.when(has_attribute["title"] & in_baseline, F.col("value"))).alias(
            "former_title"
        ),
        F.min(F.when(has_attribute["title"] & in_current, F.col("value"))).alias(
            "new_title"
        ),
    )
    movement = (
        F.when(~in_baseline, "joiner")
        .when(~in_current, "leaver")
        .when(F.greatest(*change_flags), "mover")
    )
    return people.select(
        "name", movement.alias("movement"), *change_flags, "former_title", "new_title"
    ).filter(F.isnotnull("movement"))
