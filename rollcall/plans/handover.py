"""Downstream outputs of a review: the next baseline, certification packets and account tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollcall.operators.history import build_account_table, merge_account_updates
from rollcall.operators.summaries import build_certification_lines
from rollcall.plans.review import Review
from rollcall.sources.reports import read_report, write_report
from rollcall.sources.versions import VersionedTable

ACCOUNT_REPORT_COLUMNS = (
    "name",
    "login",
    "title",
    "member_of",
    "enabled",
    "last_logon",
)


def write_account_report(
    accounts: DataFrame, folder: str, columns: Sequence[str] = ACCOUNT_REPORT_COLUMNS
) -> DataFrame:
    """Write the selected columns to the ``accounts`` report, ordered by name, and read it back."""
    write_report(accounts.select(*columns), folder, "accounts", order_by="name")
    return read_report(accounts.sparkSession, folder, "accounts", columns)


def get_dated_table(review: Review, folder: str) -> VersionedTable:
    """Return the versioned table for the review's date partition under ``folder``."""
    return VersionedTable(
        review.tables.spark, f"{folder}/review_date={review.policy.as_of}"
    )


def save_next_baseline(review: Review, folder: str) -> DataFrame:
    """Save a finished review as the next review's baseline, replacing only its own date partition.

    The previous baseline for that date stays current until the new one is fully written.
    """
    review.share_recovery().share("access_master", "resolved_reviewed")
    return get_dated_table(review, folder).save(review.next_baseline, "baseline")


def save_packets(review: Review, folder: str) -> DataFrame:
    """Save all certification lines as a new table version, sorted by supervisor."""
    review.ignore_repeats()
    review.reviewed = review.reviewed.distinct()
    lines = build_certification_lines(
        review.upsert_master,
        review.supervisors,
        review.baseline,
        review.policy.group_separator,
    )
    return VersionedTable(review.tables.spark, folder).save(lines, "lines")


def update_account_table(review: Review, folder: str) -> DataFrame:
    """Merge the change feed into the account table, seeding it from the review's export if needed.

    The result is written as a new version, so a failed merge leaves the previous one readable.
    """
    table = VersionedTable(review.tables.spark, folder)
    if not table.versions():
        table.save(build_account_table(review.accounts), "exported")
    return table.save(merge_account_updates(table.read(), review.updates), "merged")
