"""Supplementary review analyses: data quality, coverage gaps, access risk and summaries."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import (
    access_risk,
    changes,
    corrections,
    credentials,
    ownership,
    quality,
    reconcile,
    summaries,
)
from rollcall.plans import handover, overviews
from rollcall.policy import Policy
from rollcall.queries.common import EXAMPLE_POLICY, open_review
from rollcall.schemas import SHEETS
from rollcall.sources.scratch import new_scratch_path
from rollcall.sources.tables import Tables


def input_profile(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Count missing, padded, unparseable and distinct values per column of the five sheets."""
    tables = Tables.in_folder(spark, folder)
    raw_tables = {sheet.table: tables[sheet.table] for sheet in SHEETS}
    return quality.input_profile(raw_tables, policy.time_forms)


def email_coverage(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Count the occurrences of each email in each of the four sources."""
    review = open_review(spark, folder, policy)
    return quality.email_coverage(
        review.hr, review.accounts, review.baseline, review.contractors
    )


def ambiguous_keys(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Find duplicate names, emails and logins that cause join fan-out."""
    review = open_review(spark, folder, policy)
    return quality.ambiguous_keys(review.hr, review.accounts, review.baseline)


def questionable_corrections(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Find worklist entries that should be rechecked before they are merged into the master."""
    review = open_review(spark, folder, policy).ignore_repeats().share("access_master")
    return corrections.questionable_corrections(
        review.reviewed, review.hr, review.accounts, review.access_master
    )


def replaced_emails(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """List HR emails to correct and any account that recovery unlinked from a same-name person."""
    review = open_review(spark, folder, policy).share("recovered_emails")
    return reconcile.replaced_emails(
        review.hr, review.recovered_emails, review.accounts
    )


def unaudited_credentials(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Find credential policy violations that the four audits do not report."""
    review = open_review(spark, folder, policy)
    return credentials.unaudited_credentials(
        review.accounts, review.master_logins, policy
    )


def account_ownership(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Classify each account into exactly one ownership category."""
    review = open_review(spark, folder, policy)
    return ownership.account_ownership(
        review.accounts,
        review.corrected_roster,
        review.contractors,
        review.baseline,
        admin_marker=policy.admin_marker,
        admin_tokens=review.admin_tokens,
        service_tokens=review.service_tokens,
    )


def exclusion_token_impact(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Count the orphan candidates each service token excludes, and how many look like people."""
    review = open_review(spark, folder, policy)
    return ownership.exclusion_token_impact(
        review.accounts, review.owner_emails, review.baseline, review.service_tokens
    )


def membership_drift(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return all group changes since the previous review, including removals and admin groups."""
    review = open_review(spark, folder, policy).ignore_repeats().share("access_master")
    return changes.membership_drift(
        review.access_master,
        review.admins_by_owner,
        review.baseline,
        policy.group_separator,
    )


def joiners_movers_leavers(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Find people who joined, left or changed title, department or office since the last review."""
    review = open_review(spark, folder, policy)
    return changes.joiners_movers_leavers(review.hr, review.baseline)


def leavers_with_access(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Find leavers whose accounts are still enabled."""
    review = open_review(spark, folder, policy)
    return access_risk.leavers_with_access(
        review.hr, review.baseline, review.accounts, review.owner_emails, policy.as_of
    )


def mover_retained_access(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Find groups that movers retained from their previous department."""
    review = open_review(spark, folder, policy).ignore_repeats()
    return access_risk.mover_retained_access(
        review.hr, review.baseline, review.access_master, policy.group_separator
    )


def peer_group_outliers(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Find groups held by only one person in a team."""
    review = open_review(spark, folder, policy).ignore_repeats()
    return access_risk.peer_group_outliers(
        review.access_master, review.supervisors, policy.group_separator
    )


def unused_groups(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Find groups with no active account as a direct member, as candidates for removal."""
    return access_risk.unused_groups(
        open_review(spark, folder, policy).accounts, policy
    )


def conflicting_groups(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Find people who hold both groups of a forbidden pair (segregation-of-duties violations)."""
    review = open_review(spark, folder, policy).ignore_repeats()
    return access_risk.conflicting_groups(
        review.access_master,
        review.baseline,
        policy.forbidden_pairs,
        policy.group_separator,
    )


def findings_per_login(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Summarise findings from both stages by login, prioritising the most affected logins."""
    return overviews.findings_per_login(open_review(spark, folder, policy))


def department_scorecard(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Aggregate review metrics by department and office, with subtotals and a grand total."""
    return overviews.department_scorecard(open_review(spark, folder, policy))


def supervisor_packets(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Write a certification packet for each supervisor and return the packet sizes."""
    packets_df = handover.save_packets(
        open_review(spark, folder, policy), new_scratch_path(spark)
    )
    return summaries.compute_packet_sizes(packets_df)
