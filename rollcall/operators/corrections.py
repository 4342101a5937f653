"""Apply manual worklist corrections to the master and build the sheets derived from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.groups import format_group_list
from rollcall.functions.text import label_conditions
from rollcall.operators.memberships import explode_memberships
from rollcall.operators.relational import (
    fan_out,
    prefilter_matches,
    join_lookup,
    flag_matches,
    drop_nulls,
    upsert_by_key,
    split_by_bloom_filter,
    union_all,
    with_match,
    without_match,
)
from rollcall.schemas import MASTER_COLUMNS


def resolve_reviewed_logins(reviewed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build master rows from each reviewed name and the account that matches its login."""
    candidate_accounts = prefilter_matches(accounts.drop("name"), reviewed, "login")
    return reviewed.join(candidate_accounts, "login").select(*MASTER_COLUMNS)


def unresolved_reviewed(reviewed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return reviewed entries whose login is empty or matches no account."""
    return without_match(reviewed, accounts, "login")


def questionable_corrections(
    reviewed: DataFrame, hr: DataFrame, accounts: DataFrame, master: DataFrame
) -> DataFrame:
    """Return corrections that would be applied to the master but fail a validation check.

    Emits one row per name, login and failed check (``doubt``): the name as entered is not on the
    roster, the login is entered for multiple names, the master assigns it only to other people,
    or its account is disabled.
    """
    entries = with_match(reviewed, accounts, "login").distinct()
    duplicate_logins = entries.groupBy("login").count().filter("count > 1")
    entries = flag_matches(entries, "name", is_on_roster=hr)
    entries = flag_matches(entries, "name", "login", is_theirs=master)
    entries = flag_matches(
        entries,
        "login",
        is_contested=duplicate_logins,
        is_in_master=master,
        is_disabled=accounts.filter("NOT enabled"),
    )
    failure_conditions = {
        "not_on_roster": ~F.col("is_on_roster"),
        "entered_for_several_names": F.col("is_contested"),
        "belongs_to_another": F.col("is_in_master") & ~F.col("is_theirs"),
        "disabled": F.col("is_disabled"),
    }
    failed_check = F.explode(label_conditions(failure_conditions)).alias("doubt")
    return drop_nulls(entries.select("name", "login", failed_check), "doubt")


def upsert_master(master: DataFrame, resolved: DataFrame) -> DataFrame:
    """Upsert resolved rows into the master, replacing all existing rows for each name."""
    return upsert_by_key(master, resolved, "name")


def diff_master_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return rows whose occurrence count differs between two versions of the master."""
    versions = {"copies_before": before, "copies_after": after}
    return (
        union_all(df.withColumn(name, F.lit(1)) for name, df in versions.items())
        .groupBy(*MASTER_COLUMNS)
        .agg(*(F.count(name).alias(name) for name in versions))
        .filter("copies_before != copies_after")
    )


def role_sheet(hr: DataFrame, master: DataFrame) -> DataFrame:
    """Join each employee's HR details to the details of each of their accounts."""
    employees = hr.withColumnsRenamed({"title": "hr_title", "email": "hr_email"})
    accounts = master.withColumnsRenamed(
        {"title": "account_title", "email": "account_email"}
    )
    return fan_out(employees, accounts, "name").select(
        "name",
        "login",
        "last_name",
        "first_name",
        "hr_title",
        "account_title",
        "hr_email",
        "account_email",
        "supervisor",
        "department",
        "functional_area",
        "office",
    )


def next_baseline(
    hr: DataFrame,
    master: DataFrame,
    baseline: DataFrame,
    admins_by_owner: DataFrame,
    separator: str = ",",
) -> DataFrame:
    """Convert the completed review to the raw baseline schema, as input for the next review."""
    roles = baseline.groupBy("name").agg(F.min("role").alias("job_role"))
    admin_groups = (
        explode_memberships(
            admins_by_owner, "login", listed_in="admin_member_of", separator=separator
        )
        .groupBy("login")
        .agg(
            format_group_list(F.collect_set("group_name"), separator).alias(
                "admin_member_of"
            )
        )
    )
    employees = join_lookup(hr.select("name", "department", "office"), roles, "name")
    candidate_owners, non_owners = split_by_bloom_filter(
        master, admins_by_owner, "login"
    )
    accounts = union_all(
        [join_lookup(candidate_owners, admin_groups, "login"), non_owners]
    )
    return fan_out(employees, accounts, "name").select(
        F.col("name").alias("full_name"),
        "email",
        "login",
        "title",
        "job_role",
        "department",
        "office",
        "member_of",
        "admin_member_of",
    )
