"""Graph queries that traverse reporting lines, nested groups and identity links to any depth."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import hierarchy, identity, nesting
from rollcall.plans import overviews
from rollcall.policy import Policy
from rollcall.queries.common import EXAMPLE_POLICY, open_review


def supervisor_chains(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Resolve each employee's reporting line to its root, flagging broken chains and cycles."""
    return hierarchy.supervisor_chains(open_review(spark, folder, policy).supervisors)


def supervisor_rollup(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Roll up each supervisor's direct and indirect reports, with worklist and stale logon counts."""
    return overviews.supervisor_rollup(open_review(spark, folder, policy))


def effective_memberships(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return every group that each login holds directly or inherits through nested groups."""
    review = open_review(spark, folder, policy)
    return nesting.effective_memberships(review.login_groups, review.nesting_links)


def hidden_admin_access(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Find logins outside the admin report that reach an admin group, with the membership path."""
    review = open_review(spark, folder, policy)
    return nesting.hidden_admin_access(
        review.login_groups,
        review.nesting_links,
        review.admin_groups,
        review.admin_accounts,
    )


def admin_choke_points(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Measure how much hidden admin access would be revoked by removing each nesting edge alone."""
    review = open_review(spark, folder, policy)
    return nesting.find_admin_choke_points(
        review.login_groups,
        review.nesting_links,
        review.admin_groups,
        review.admin_accounts,
    )


def nesting_loops(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Find group nesting cycles, in which each group grants the access of all the others."""
    return nesting.find_nesting_cycles(open_review(spark, folder, policy).nesting_links)


def identity_clusters(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Cluster names, emails and logins from all four sources by co-occurrence in a row."""
    review = open_review(spark, folder, policy)
    return identity.cluster_identities(
        review.hr, review.accounts, review.baseline, review.contractors
    )
