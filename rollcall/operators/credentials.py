"""Logon and password audits.

The four audits cover only accounts in the master, and all but ``password_not_required`` skip
accounts that never logged on. ``unaudited_credentials`` reports the violations they miss.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import label_conditions
from rollcall.functions.times import days_since, is_older_than
from rollcall.operators.relational import (
    prefilter_matches,
    flag_matches,
    drop_nulls,
    with_match,
)
from rollcall.policy import Policy


def build_credential_rules(policy: Policy, as_of: Column | date) -> dict[str, Column]:
    """Map each rule to its violation condition at ``as_of``, which is null when unknown."""
    return {
        "never_logged_on": F.isnull("last_logon"),
        "stale_logon": is_older_than("last_logon", policy.logon_days, as_of),
        "stale_password": is_older_than(
            "password_last_set", policy.password_days, as_of
        ),
        "password_never_expires": F.col("password_never_expires"),
        "password_not_required": F.col("password_not_required"),
    }


def build_audit_conditions(policy: Policy) -> dict[str, Column]:
    """Map each audit to its filter condition, which assumes the login is in the master."""
    rules = build_credential_rules(policy, policy.as_of)
    has_logged_on = ~rules["never_logged_on"]
    return {
        "password_not_required": rules["password_not_required"],
        "stale_logons": rules["stale_logon"],
        "stale_passwords": has_logged_on & rules["stale_password"],
        "password_never_expires": has_logged_on & rules["password_never_expires"],
    }


def password_not_required(
    accounts: DataFrame, master: DataFrame, policy: Policy
) -> DataFrame:
    """Return employee accounts that do not require a password."""
    violations = accounts.filter(
        build_audit_conditions(policy)["password_not_required"]
    )
    master_logins = prefilter_matches(master.select("login"), violations, "login")
    return with_match(violations, master_logins, "login").select(
        "login",
        "last_bad_password",
        "last_logon",
        "password_last_set",
        "password_never_expires",
        "password_not_required",
        "modified",
    )


def stale_logons(accounts: DataFrame, master: DataFrame, policy: Policy) -> DataFrame:
    """Return employee accounts whose last logon was more than ``logon_days`` ago."""
    violations = accounts.filter(build_audit_conditions(policy)["stale_logons"]).select(
        "login",
        "last_logon",
        days_since("last_logon", policy.as_of).alias("days_since_logon"),
    )
    return _join_account_owner(violations, master)


def stale_passwords(
    accounts: DataFrame, master: DataFrame, policy: Policy
) -> DataFrame:
    """Return employee accounts with a logon and a password older than ``password_days``."""
    return _run_password_audit("stale_passwords", accounts, master, policy)


def password_never_expires(
    accounts: DataFrame, master: DataFrame, policy: Policy
) -> DataFrame:
    """Return employee accounts with a logon and a non-expiring password of any age."""
    return _run_password_audit("password_never_expires", accounts, master, policy)


def _run_password_audit(
    audit_name: str, accounts: DataFrame, master: DataFrame, policy: Policy
) -> DataFrame:
    violations = accounts.filter(build_audit_conditions(policy)[audit_name]).select(
        "login",
        "password_never_expires",
        "password_last_set",
        days_since("password_last_set", policy.as_of).alias(
            "days_since_password_change"
        ),
    )
    return _join_account_owner(violations, master)


def _join_account_owner(violations: DataFrame, master: DataFrame) -> DataFrame:
    detail_columns = [column for column in violations.columns if column != "login"]
    owners = prefilter_matches(master, violations, "login")
    return violations.join(owners, "login").select(
        "name", "login", "email", "title", *detail_columns
    )


def failed_audits(accounts: DataFrame, policy: Policy) -> DataFrame:
    """Return one (``login``, ``audit``) row per account and audit condition it meets.

    Summaries match these rows against the master instead of reading the audit outputs, where the
    join multiplies the rows of duplicate logins.
    """
    failed_audit = F.explode(label_conditions(build_audit_conditions(policy))).alias(
        "audit"
    )
    return drop_nulls(accounts.select("login", failed_audit))


def unaudited_credentials(
    accounts: DataFrame, master: DataFrame, policy: Policy
) -> DataFrame:
    """Return one row per enabled account and rule violation that none of the audits report."""
    violated_rule = F.explode(
        label_conditions(build_credential_rules(policy, policy.as_of))
    ).alias("rule")
    violations = accounts.filter("enabled").select(
        "login", "name", "email", "last_logon", violated_rule
    )
    reason = F.when(~F.col("in_master"), "not_in_master").when(
        F.isnull("last_logon") & (F.col("rule") != "password_not_required"), "no_logon"
    )
    return (
        flag_matches(drop_nulls(violations, "rule"), "login", in_master=master)
        .select("login", "name", "email", "rule", reason.alias("reason"))
        .filter(F.isnotnull("reason"))
    )
