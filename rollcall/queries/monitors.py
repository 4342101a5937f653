"""Queries that stream the stored change feed or deliveries through a monitor and return its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollcall.plans.review import Review
from rollcall.policy import Policy
from rollcall.queries.common import EXAMPLE_POLICY, open_review
from rollcall.schemas import DELIVERIES_TABLE, FEED_TABLE
from rollcall.sources.scratch import new_scratch_path
from rollcall.streaming import alerts, directory, intake
from rollcall.streaming.monitor import Monitor


def stream_account_state(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return the current state of each account, handling late and duplicate change events."""
    return _replay(directory.AccountStateMonitor, open_review(spark, folder, policy))


def stream_daily_activity(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Aggregate directory activity by day, separating out late events."""
    return _replay(directory.DailyActivityMonitor, open_review(spark, folder, policy))


def stream_group_additions(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Detect group memberships of reviewed logins that are not in the baseline."""
    return _replay(alerts.GroupAdditionMonitor, open_review(spark, folder, policy))


def stream_orphan_logons(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Detect logons to orphan accounts, which no employee or contractor owns."""
    return _replay(alerts.OrphanLogonMonitor, open_review(spark, folder, policy))


def stream_dormant_logons(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Detect logons to accounts that had been inactive for longer than the policy threshold."""
    return _replay(alerts.DormantLogonMonitor, open_review(spark, folder, policy))


def stream_bad_password_bursts(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Detect bursts of at least five failed password attempts with gaps of at most ten minutes."""
    return _replay(alerts.BadPasswordBurstMonitor, open_review(spark, folder, policy))


def stream_admin_after_disable(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Detect admin logons within a week after the owner's account was seen disabled or deleted."""
    return _replay(alerts.AdminAfterDisableMonitor, open_review(spark, folder, policy))


def stream_file_intake(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Count ingested and rejected files and records by file kind and day."""
    return _replay(
        intake.FileIntake, open_review(spark, folder, policy), DELIVERIES_TABLE
    )


def _replay(
    monitor_factory: Callable[[Review, str], Monitor],
    review: Review,
    table: str = FEED_TABLE,
) -> DataFrame:
    return monitor_factory(review, new_scratch_path(review.tables.spark)).replay(
        review.tables[table]
    )
