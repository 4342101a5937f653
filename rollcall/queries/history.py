"""Historical and point-in-time directory queries, based on the stored change feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import history
from rollcall.plans import follow_up
from rollcall.policy import Policy
from rollcall.queries.common import EXAMPLE_POLICY, open_review

EXAMPLE_MOMENT = datetime(2024, 3, 15, 12)


def account_history(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return the effective-dated version history of each account's access."""
    review = open_review(spark, folder, policy)
    return history.account_history(review.updates, policy.group_separator)


def transient_memberships(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Find memberships that were granted and then revoked, which a snapshot diff would miss."""
    review = open_review(spark, folder, policy)
    return history.transient_memberships(review.updates, policy.group_separator)


def weekly_credential_trend(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Count credential policy violations in weekly directory snapshots after the review."""
    review = open_review(spark, folder, policy)
    return history.weekly_credential_trend(review.accounts, review.updates, policy)


def access_as_of(
    spark: SparkSession,
    folder: str,
    policy: Policy = EXAMPLE_POLICY,
    moment: datetime = EXAMPLE_MOMENT,
) -> DataFrame:
    """Return each login's groups as of ``moment``, based on the export and the change feed."""
    return follow_up.access_as_of(open_review(spark, folder, policy), moment)


def revocation_follow_up(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Track which review findings were remediated, after how many days, and which recurred."""
    return follow_up.track_revocations(open_review(spark, folder, policy))
