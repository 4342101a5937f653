"""Machine learning queries. Results are deterministic for the same input tables and seed."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.learning import anomalies, roles, starting_access
from rollcall.plans.models import train_account_kinds, train_owner_links
from rollcall.policy import Policy
from rollcall.queries.common import EXAMPLE_POLICY, open_review
from rollcall.sources.scratch import new_scratch_path


def role_mining(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Assign each login a mined role and measure how far its groups deviate from that role."""
    return roles.mine_roles(open_review(spark, folder, policy).access_sets)


def account_kind_classifier(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Classify each login as an employee, contractor, admin or service account."""
    return train_account_kinds(
        open_review(spark, folder, policy), new_scratch_path(spark)
    )


def owner_link_model(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Predict the most likely login for each unmatched employee, to prefill the next worklist."""
    return train_owner_links(
        open_review(spark, folder, policy), new_scratch_path(spark)
    )


def new_hire_access_suggestions(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Recommend ten initial groups for each new hire, based on similar employees."""
    review = open_review(spark, folder, policy).ignore_repeats()
    return starting_access.suggest_access(
        review.hr, review.access_master, review.new_names, policy.group_separator
    )


def account_anomaly_scores(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Rank all logins by how anomalous their groups, credentials and activity are for the job."""
    review = open_review(spark, folder, policy)
    return anomalies.account_anomaly_scores(
        review.accounts, review.hr, review.updates, policy
    )
