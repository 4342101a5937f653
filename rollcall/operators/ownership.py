"""Classify account ownership: contractor, admin, service and orphan accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import strip_admin_marker, strip_and_lowercase
from rollcall.operators.relational import (
    prefilter_matches,
    prefilter_unmatched,
    flag_matches,
    union_all,
    with_match,
    without_match,
)
from rollcall.operators.tokens import TokenList

ACCOUNT_COLUMNS = ("name", "login", "display_name", "email", "title", "member_of")


def active_contractors(accounts: DataFrame, contractors: DataFrame) -> DataFrame:
    """Return the accounts whose email is on the contractor list."""
    candidates = prefilter_matches(
        accounts.select(*ACCOUNT_COLUMNS), contractors, "email"
    )
    return with_match(candidates, contractors, "email")


def missing_contractors(contractors: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the contractors whose email is null or matches no account."""
    account_emails = prefilter_matches(accounts.select("email"), contractors, "email")
    return without_match(contractors, account_emails, "email")


def owner_emails(roster: DataFrame, contractors: DataFrame) -> DataFrame:
    """Return the emails of all potential account owners: employees and contractors."""
    return union_all([roster.select("email"), contractors.select("email")])


def unclaimed_accounts(accounts: DataFrame, people: DataFrame) -> DataFrame:
    """Return the accounts with a non-null email that has no match in ``people``."""
    return without_match(accounts.filter(F.isnotnull("email")), people, "email")


def filter_unowned_accounts(
    accounts: DataFrame, owners: DataFrame, service_tokens: TokenList
) -> DataFrame:
    """Return the accounts whose email matches no owner and whose login has no service token."""
    return service_tokens.exclude(
        unclaimed_accounts(accounts, owners), strip_and_lowercase("login")
    )


def orphan_accounts(
    accounts: DataFrame, owners: DataFrame, service_tokens: TokenList
) -> DataFrame:
    """Return the accounts that belong to no employee, contractor or service.

    An account without an email is never an orphan, and a short token can exclude a real person;
    ``account_ownership`` and ``exclusion_token_impact`` report these cases.
    """
    candidates = prefilter_unmatched(accounts.select(*ACCOUNT_COLUMNS), owners, "email")
    return filter_unowned_accounts(candidates, owners, service_tokens)


def admin_accounts(
    accounts: DataFrame, admin_marker: str, name_tokens: TokenList
) -> DataFrame:
    """Return the accounts whose login matches the admin marker, excluding non-person names."""
    candidates = accounts.filter(F.col("login").rlike(admin_marker)).select(
        "enabled", *ACCOUNT_COLUMNS
    )
    return name_tokens.exclude(candidates, F.col("name"))


def key_by_owner_login(admins: DataFrame, admin_marker: str) -> DataFrame:
    """Key admin accounts by the owner's regular ``login``, derived by stripping the admin marker."""
    return admins.select(
        strip_admin_marker("login", admin_marker).alias("login"),
        *(
            F.col(name).alias(f"admin_{name}")
            for name in ("name", "login", "email", "member_of")
        ),
    )


def admin_owners(admins_by_owner: DataFrame, master: DataFrame) -> DataFrame:
    """Join each admin account to the employee whose regular login it is derived from."""
    owners = prefilter_matches(master, admins_by_owner, "login")
    return owners.join(admins_by_owner, "login").select(
        "name",
        "admin_name",
        "login",
        "admin_login",
        "email",
        "admin_email",
        "title",
        "member_of",
        "admin_member_of",
    )


def ownerless_admins(admins_by_owner: DataFrame, master: DataFrame) -> DataFrame:
    """Return the admin accounts whose owner login matches no current employee."""
    employee_logins = prefilter_matches(
        master.select("login"), admins_by_owner, "login"
    )
    return without_match(admins_by_owner, employee_logins, "login").select(
        "admin_login", F.col("admin_name").alias("name"), "admin_member_of"
    )


def account_ownership(
    accounts: DataFrame,
    roster: DataFrame,
    contractors: DataFrame,
    baseline: DataFrame,
    *,
    admin_marker: str,
    admin_tokens: TokenList,
    service_tokens: TokenList,
) -> DataFrame:
    """Assign each account the first matching ownership category and flag if it is in the baseline."""
    df = accounts.select("login", "name", "email", "enabled")
    df = flag_matches(df, "login", known_login=baseline)
    df = flag_matches(
        df, "email", is_employee=roster, is_contractor=contractors, known_email=baseline
    )
    df = admin_tokens.find(df, F.col("name")).withColumnRenamed("tokens", "name_tokens")
    df = service_tokens.find(df, strip_and_lowercase("login"))
    category = (
        F.when(
            F.col("login").rlike(admin_marker) & (F.size("name_tokens") == 0), "admin"
        )
        .when(F.col("is_employee"), "employee")
        .when(F.col("is_contractor"), "contractor")
        .when(F.size("tokens") > 0, "service")
        .when(F.isnull("email"), "no_email")
        .otherwise("orphan")
    )
    in_baseline = F.col("known_email") | F.col("known_login")
    return df.withColumns({"category": category, "in_baseline": in_baseline}).select(
        "login", "name", "email", "enabled", "category", "in_baseline"
    )


def exclusion_token_impact(
    accounts: DataFrame,
    owners: DataFrame,
    baseline: DataFrame,
    service_tokens: TokenList,
) -> DataFrame:
    """Count the potential orphan accounts that each service token excludes.

    Also counts how many of them match only that token, and how many have a name in the baseline.
    """
    unowned = unclaimed_accounts(accounts.select("login", "name", "email"), owners)
    candidates = flag_matches(unowned, "name", is_known=baseline)
    token_matches = service_tokens.find(
        candidates, strip_and_lowercase("login")
    ).select(
        F.explode("tokens").alias("token"),
        (F.size("tokens") == 1).alias("is_alone"),
        "is_known",
    )
    return (
        union_all([token_matches, service_tokens.table])
        .groupBy("token")
        .agg(
            F.count("is_alone").alias("hidden_accounts"),
            F.count_if("is_alone").alias("hidden_alone"),
            F.count_if("is_known").alias("known_people"),
        )
    )
