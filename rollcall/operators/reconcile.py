"""Link employees to directory accounts by email, with the previous role sheet as a fallback.

The sheets have no employee ID, so people are keyed by name and those who share one are merged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.relational import (
    attach_all,
    fan_out,
    prefilter_matches,
    upsert_by_key,
    with_match,
    anti_join_sparse,
    without_match,
)
from rollcall.schemas import MASTER_COLUMNS

# The login value of a header row that was loaded as an account when exports were concatenated.
STRAY_HEADER_LOGIN = "SamAccountName"


def people_without_account(people: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the people whose email is null or matches no account."""
    return without_match(people.select("name", "email"), accounts, "email")


def recover_emails(unmatched: DataFrame, baseline: DataFrame, domain: str) -> DataFrame:
    """Recover company emails for unmatched people from baseline rows matching on name or email.

    An email that matches several names is assigned to the one that sorts first; a person can have
    several emails. The domain is matched as a substring anywhere in the address.
    """
    has_name_and_domain = F.isnotnull("name") & F.contains("email", F.lit(f"@{domain}"))
    eligible_baseline = baseline.filter(has_name_and_domain).select("name", "email")
    name_matches = with_match(
        prefilter_matches(eligible_baseline, unmatched, "name"), unmatched, "name"
    )
    baseline_emails = prefilter_matches(eligible_baseline, unmatched, "email")
    email_matches = with_match(
        unmatched.filter(has_name_and_domain), baseline_emails, "email"
    )
    candidates = name_matches.unionByName(email_matches).filter(
        "name IS NOT NULL AND email IS NOT NULL"
    )
    return (
        candidates.groupBy("email")
        .agg(F.min("name").alias("name"))
        .select("name", "email")
    )


def unresolved_people(unmatched: DataFrame, recovered: DataFrame) -> DataFrame:
    """Return the unmatched people for whom no email was recovered."""
    return without_match(unmatched, recovered, "name")


def corrected_roster(hr: DataFrame, recovered: DataFrame) -> DataFrame:
    """Upsert recovered emails by name, also replacing the rows of anyone who shares that name."""
    return upsert_by_key(hr.select("name", "email"), recovered, "name")


def replaced_emails(
    hr: DataFrame, recovered: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the HR emails overwritten by recovery, with any logins dropped from the master.

    A login is dropped when a person's own email matched an account, but an email was recovered
    for someone else with the same name.
    """
    people = hr.select("name", "email")
    replaced = without_match(
        with_match(people, recovered, "name"), recovered, "name", "email"
    )
    logins = accounts.filter(F.isnotnull("login")).select("email", "login")
    with_logins = attach_all(replaced.distinct(), logins, "email")
    return with_logins.distinct().toDF("name", "hr_email", "lost_login")


def link_accounts(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left join the roster to accounts on email."""
    linked = attach_all(
        roster.select("name", "email"), _select_access_columns(accounts), "email"
    )
    return linked.select(*MASTER_COLUMNS)


def access_master(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """Inner join the roster on email to the accounts that have a login."""
    with_login = _select_access_columns(accounts).filter(F.isnotnull("login"))
    return fan_out(roster.select("name", "email"), with_login, "email").select(
        *MASTER_COLUMNS
    )


def master_logins(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the logins in the master, using a semi join instead of building the master."""
    return with_match(accounts, roster, "email").select("login")


def _select_access_columns(accounts: DataFrame) -> DataFrame:
    return accounts.select("email", "login", "title", "member_of")


def backfill_logins(
    roster: DataFrame, accounts: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Look up baseline records for people with no linked login. These never feed the master."""
    people = roster.select("name", "email")
    null_login_accounts = accounts.filter(F.isnull("login"))
    people_without_login = people_without_account(people, accounts).union(
        fan_out(people, null_login_accounts.select("email"), "email")
    )
    return people_without_login.join(baseline.drop("name"), "email").select(
        "role", "name", "email", "login", "title", "department", "office"
    )


def review_worklist(
    unmatched: DataFrame, roster: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build the manual review worklist by left joining unmatched people to their master rows."""
    worklist_roster = with_match(
        prefilter_matches(roster, unmatched, "name"), unmatched, "name"
    )
    master = access_master(
        worklist_roster, prefilter_matches(accounts, worklist_roster, "email")
    )
    recovered = master.filter(F.col("login") != STRAY_HEADER_LOGIN)
    people = unmatched.withColumnRenamed("email", "hr_email")
    return attach_all(
        people, recovered.withColumnRenamed("email", "recovered_email"), "name"
    )


def review_population(
    hr: DataFrame, unmatched: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the linked people who are not on the worklist; change detection covers only them.

    Email recovery only affects names on the worklist, so it can be skipped here.
    """
    return link_accounts(
        anti_join_sparse(hr.select("name", "email"), unmatched, "name"), accounts
    )
