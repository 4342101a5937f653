"""Queries that expose the individual tables of an access review."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.policy import Policy
from rollcall.queries.common import EXAMPLE_POLICY, open_review


def prepare_hr(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return the HR roster with the name and email join keys used for all matching."""
    return open_review(spark, folder, policy).hr


def prepare_accounts(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return the directory export with join keys, boolean flags and parsed timestamps."""
    return open_review(spark, folder, policy).accounts


def prepare_baseline(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return the baseline role sheet with join keys and group columns aligned to the accounts."""
    return open_review(spark, folder, policy).baseline


def prepare_contractors(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return the contractor list with normalized names and emails."""
    return open_review(spark, folder, policy).contractors


def unmatched_people(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return employees whose HR email matches no account."""
    return open_review(spark, folder, policy).unmatched_people


def recover_emails(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return company emails recovered from the baseline role sheet for unmatched employees."""
    return open_review(spark, folder, policy).recovered_emails


def unresolved_people(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return unmatched employees for whom no company email was recovered."""
    return open_review(spark, folder, policy).unresolved_people


def corrected_roster(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return the roster's names and emails after email recovery."""
    return open_review(spark, folder, policy).corrected_roster


def link_accounts(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return employees left-joined to accounts on email."""
    return open_review(spark, folder, policy).share_recovery().linked_accounts


def people_without_account(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return employees who still have no account after email recovery."""
    return open_review(spark, folder, policy).people_without_account


def backfill_logins(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return logins backfilled from the baseline role sheet for employees with no linked login."""
    return open_review(spark, folder, policy).share_recovery().backfilled_logins


def access_master(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return every current employee with their accounts, titles and groups."""
    return open_review(spark, folder, policy).access_master


def review_worklist(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return employees who need manual review, with any account recovered for them."""
    return open_review(spark, folder, policy).share_recovery().review_worklist


def review_population(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return linked employees who do not need manual review."""
    return open_review(spark, folder, policy).review_population


def new_names(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return roster employees whose name is not in the baseline role sheet."""
    return open_review(spark, folder, policy).new_names


def new_hires(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return employees who were not in the previous review, with their accounts."""
    return open_review(spark, folder, policy).new_hires


def title_changes(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return existing employees whose account has a title nobody held in the previous review."""
    return open_review(spark, folder, policy).title_changes


def membership_edges(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return one row per account and group for the employees in scope for change detection."""
    return open_review(spark, folder, policy).membership_edges


def group_additions(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return group memberships that existing employees have gained since the previous review."""
    return open_review(spark, folder, policy).group_additions


def active_contractors(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return accounts that belong to listed contractors."""
    return open_review(spark, folder, policy).active_contractors


def missing_contractors(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return listed contractors who have no account."""
    return open_review(spark, folder, policy).missing_contractors


def unclaimed_accounts(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return accounts whose email matches no current employee."""
    return open_review(spark, folder, policy).unclaimed_accounts


def orphan_accounts(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return accounts owned by no employee or contractor, excluding likely service accounts."""
    return open_review(spark, folder, policy).orphan_accounts


def admin_accounts(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return personal admin accounts, identified by the admin marker in their login."""
    return open_review(spark, folder, policy).admin_accounts


def admin_owners(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return each admin account joined to the employee whose login it is derived from."""
    return open_review(spark, folder, policy).admin_owners


def ownerless_admins(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return admin accounts that cannot be matched to a current employee."""
    return open_review(spark, folder, policy).ownerless_admins


def resolve_reviewed(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return access master rows for the logins entered on the reviewed worklist."""
    return open_review(spark, folder, policy).resolved_reviewed


def unresolved_reviewed(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return worklist entries whose login is empty or unknown."""
    return open_review(spark, folder, policy).unresolved_reviewed


def role_sheet(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return each employee's HR and account details, with corrections applied."""
    return open_review(spark, folder, policy).share_recovery().role_sheet


def password_not_required(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return employee accounts that do not require a password."""
    return open_review(spark, folder, policy).password_not_required


def stale_logons(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return employee accounts with no logon within the policy's limit."""
    return open_review(spark, folder, policy).stale_logons


def stale_passwords(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return employee accounts whose password is older than the policy's limit."""
    return open_review(spark, folder, policy).stale_passwords


def password_never_expires(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return employee accounts whose password never expires."""
    return open_review(spark, folder, policy).password_never_expires
