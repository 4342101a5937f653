"""Queries for fuzzy matching, frequent itemsets and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import estimates, group_patterns, identity
from rollcall.operators.memberships import explode_memberships
from rollcall.policy import Policy
from rollcall.queries.common import EXAMPLE_POLICY, open_review
from rollcall.session import repartition_if_small


def fuzzy_owner_candidates(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return orphan accounts whose name fuzzy-matches an employee without an account."""
    review = open_review(spark, folder, policy).share("corrected_roster")
    review.share("people_without_account", "orphan_accounts")
    return identity.find_fuzzy_owner_candidates(
        review.people_without_account, review.orphan_accounts
    )


def similar_access_sets(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return pairs of logins with near-identical groups, which may indicate copied access."""
    return group_patterns.find_similar_access_sets(
        open_review(spark, folder, policy).access_sets
    )


def redundant_groups(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return pairs of groups with near-identical members, as candidates for merging."""
    return group_patterns.find_redundant_groups(
        open_review(spark, folder, policy).access_sets
    )


def group_bundles(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return sets of groups that frequently co-occur, as building blocks for roles."""
    return group_patterns.find_frequent_group_sets(
        open_review(spark, folder, policy).access_sets
    )


def approx_group_sizes(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Estimate the distinct logins per group across the directory export and the change feed."""
    review = open_review(spark, folder, policy)
    feed_memberships = explode_memberships(
        repartition_if_small(review.updates), "login", separator=policy.group_separator
    )
    return estimates.estimate_group_sizes(
        review.login_groups.unionByName(feed_memberships)
    )


def approx_credential_ages(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return approximate percentiles of logon and password age per job title."""
    return estimates.compute_credential_age_percentiles(
        open_review(spark, folder, policy).accounts, policy.as_of
    )
