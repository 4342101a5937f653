"""The two stages of an access review. The worklist is corrected manually between them.

An output folder contains ``reports/<name>`` and the versioned access master in ``master``.
"""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.changes import new_names
from rollcall.operators.prepare import prepare_baseline, prepare_hr, unreadable_times
from rollcall.operators.relational import union_all
from rollcall.plans.progress import ProgressTracker
from rollcall.plans.review import Review
from rollcall.policy import Policy
from rollcall.schemas import (
    ACCOUNT_TIMESTAMP_COLUMNS,
    BASELINE,
    CONTRACTORS,
    DIRECTORY,
    MASTER,
    REVIEWED,
    ROSTER,
    TOKENS_TABLE,
)
from rollcall.sources.csv_folders import contains_csv, read_sheet
from rollcall.sources.reports import sort_with_tiebreakers, read_report, write_report
from rollcall.sources.tables import Tables
from rollcall.sources.versions import VersionedTable

_log = logging.getLogger(__name__)

# Version labels for the access master before and after corrections are applied.
RECONCILED = "reconciled"
CORRECTED = "corrected"

# Map each report name to its sort column.
OPENING_REPORTS = {
    "review_worklist": "name",
    "missing_contractors": None,
    "new_hires": None,
    "title_changes": None,
    "group_additions": None,
    "active_contractors": None,
    "orphan_accounts": None,
    "admin_owners": None,
    "ownerless_admins": None,
    "access_master": "name",
}
CLOSING_REPORTS = {
    "upsert_master": "name",
    "role_sheet": "name",
    "password_not_required": None,
    "stale_logons": "name",
    "stale_passwords": "name",
    "password_never_expires": "name",
}


def run_review(
    tables: Tables, output: str, policy: Policy, progress: ProgressTracker | None = None
) -> dict[str, DataFrame]:
    """Run stage 1: reconcile the four input sheets, save the access master and write ten reports.

    Nothing is written if an input is missing a required column. Returns the reports as read back
    from the output folder.
    """
    progress = progress or ProgressTracker(tables.spark)
    review = Review(tables, policy, progress)
    review.check("hr", "accounts", "baseline", "contractors", "service_tokens")
    input_names = (
        ROSTER.table,
        DIRECTORY.table,
        BASELINE.table,
        CONTRACTORS.table,
        TOKENS_TABLE,
    )
    progress.pin(policy=policy, **{name: tables[name] for name in input_names})
    master_table = VersionedTable(tables.spark, f"{output}/master")

    if progress.pending("reconciled_master", *OPENING_REPORTS):
        review.accounts = review.accounts.drop(*ACCOUNT_TIMESTAMP_COLUMNS)
        review.share("roster", "accounts", "baseline")
        review.share_recovery().share("review_population")
    master_df = sort_with_tiebreakers(review.access_master, "name")
    progress.run(
        {"reconciled_master": partial(master_table.save, master_df, RECONCILED)}
    )
    review.continue_from(master_table.read(RECONCILED))
    return _write_reports(review, OPENING_REPORTS, output, progress)


def close_review(
    tables: Tables,
    master_path: str,
    output: str,
    policy: Policy,
    progress: ProgressTracker | None = None,
) -> dict[str, DataFrame]:
    """Run stage 2: save the corrected access master as the current version and write six reports.

    ``master_path`` is either the versioned table saved by stage 1 or its ``access_master`` CSV
    report. A CSV report is left unmodified and imported into a versioned table under ``output``.
    Reruns start from the same reconciled version, so corrections are never applied twice. The
    audits skip unparseable timestamps, which are counted in the ``unreadable_times`` report.
    Returns the reports as read back from the output folder.
    """
    progress = progress or ProgressTracker(tables.spark)
    review = Review(tables, policy, progress)
    review.check("hr", "accounts", "reviewed")
    progress.pin(**{REVIEWED.table: tables[REVIEWED.table]})
    master_table = _open_masters(tables, master_path, output)
    review.continue_from(master_table.read(RECONCILED))

    if progress.pending("corrected_master"):
        review.share("resolved_reviewed")
    progress.run(
        {
            "corrected_master": partial(
                master_table.save, review.upsert_master, CORRECTED
            )
        }
    )
    review.upsert_master = master_table.read(CORRECTED)
    if progress.pending(*CLOSING_REPORTS):
        review.share("logins")
    timestamp_task = partial(_report_unparseable_timestamps, review, output)
    return _write_reports(
        review, CLOSING_REPORTS, output, progress, unreadable_times=timestamp_task
    )


def check_names(tables: Tables, output: str) -> None:
    """Report roster names that are missing from the baseline, as a quick pre-review check."""
    hr_df = prepare_hr(tables[ROSTER.table])
    baseline_df = prepare_baseline(tables[BASELINE.table])
    write_report(new_names(hr_df, baseline_df), output, "new_names", order_by="name")


def _open_masters(tables: Tables, master_path: str, output: str) -> VersionedTable:
    if not contains_csv(tables.spark, master_path):
        return VersionedTable(tables.spark, master_path)
    master_df = read_sheet(tables.spark, master_path, MASTER)
    master_table = VersionedTable(tables.spark, f"{output}/master")
    master_table.save(master_df.replace("", None), RECONCILED)
    return master_table


def _report_unparseable_timestamps(review: Review, output: str) -> None:
    counts_df = unreadable_times(
        review.tables[DIRECTORY.table], review.policy.time_forms
    )
    write_report(counts_df, output, "unreadable_times")
    report_df = read_report(
        review.tables.spark, output, "unreadable_times", counts_df.columns
    )
    for column, populated_count, unparseable_count in report_df.filter(
        "unreadable != '0'"
    ).collect():
        _log.info(
            "%s: %s of %s values fit no time form",
            column,
            unparseable_count,
            populated_count,
        )


def _write_reports(
    review: Review,
    sort_keys: Mapping[str, str | None],
    output: str,
    progress: ProgressTracker,
    **extra_tasks: Callable[[], None],
) -> dict[str, DataFrame]:
    spark = review.tables.spark
    folder = f"{output}/reports"
    reports = review.reports(*sort_keys)
    progress.run(
        {
            name: partial(write_report, reports[name], folder, name, sort_keys[name])
            for name in sort_keys
        }
        | extra_tasks
    )
    return {
        name: read_report(spark, folder, name, df.columns)
        for name, df in reports.items()
    }


def count_report_rows(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each report."""
    return union_all(
        df.agg(F.lit(name).alias("report"), F.count("*").alias("row_count"))
        for name, df in reports.items()
    )
