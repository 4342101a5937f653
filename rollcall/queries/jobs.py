"""Queries that run write jobs in scratch folders and return results read back from the output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.operators import corrections, prepare
from rollcall.operators.relational import conform_schema, union_all
from rollcall.plans import cycles, follow_up, handover, intake, stages
from rollcall.plans.review import Review
from rollcall.policy import Policy
from rollcall.queries.common import EXAMPLE_POLICY, open_review
from rollcall.sources.scratch import new_scratch_path
from rollcall.sources.tables import Tables
from rollcall.sources.versions import VersionedTable

EXAMPLE_NEXT_DATE = date(2024, 5, 1)
# Spreadsheets add a numeric suffix to the header of a duplicated column.
EXAMPLE_HEADER_MAP = {
    sheet.kind: {f"{header} 2": header for header in sheet.required}
    for sheet in schemas.SHEETS
}


def run_review(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Run stage 1 of the review and return the row counts of its ten reports."""
    tables = Tables.in_folder(spark, folder)
    return stages.count_report_rows(
        stages.run_review(tables, new_scratch_path(spark), policy)
    )


def close_review(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Run stage 2 from a saved master and return the row counts of its six reports."""
    review = open_review(spark, folder, policy)
    output = new_scratch_path(spark)
    master_table = VersionedTable(spark, f"{output}/master")
    master_table.save(review.access_master, stages.RECONCILED)
    return stages.count_report_rows(
        stages.close_review(review.tables, master_table.folder, output, policy)
    )


def upsert_master(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Upsert the corrections into the access master and return the newly saved version."""
    _, corrected_df = _save_master_versions(open_review(spark, folder, policy))
    return corrected_df


def master_roundtrip(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Save the master before and after corrections and return the diff between the versions."""
    return corrections.diff_master_versions(
        *_save_master_versions(open_review(spark, folder, policy))
    )


def next_baseline(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Save the completed review as the baseline role sheet for the next review."""
    return handover.save_next_baseline(
        open_review(spark, folder, policy), new_scratch_path(spark)
    )


def merge_account_updates(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Save the directory export as an account table and merge the change feed into it."""
    return handover.update_account_table(
        open_review(spark, folder, policy), new_scratch_path(spark)
    )


def review_cycle_from_files(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Run both stages from raw CSV files and return the name, login and email per report row."""
    tables = Tables.in_folder(spark, folder)
    files_df = tables[schemas.DELIVERIES_TABLE]
    tokens_df = tables[schemas.TOKENS_TABLE]
    reports = cycles.run_review_from_files(
        spark, files_df, tokens_df, new_scratch_path(spark), policy
    )
    return union_all(_extract_report_subjects(name, df) for name, df in reports.items())


def repeat_findings(
    spark: SparkSession,
    folder: str,
    policy: Policy = EXAMPLE_POLICY,
    next_date: date = EXAMPLE_NEXT_DATE,
) -> DataFrame:
    """Classify findings as new, recurring or no longer reported in the next review."""
    review = open_review(spark, folder, policy)
    return follow_up.repeat_findings(review, next_date, new_scratch_path(spark))


def validate_export_files(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return each delivered file's encoding, header errors and valid and rejected record counts."""
    files_df = Tables.in_folder(spark, folder)[schemas.DELIVERIES_TABLE]
    validation_df = intake.check_files(spark, files_df, new_scratch_path(spark))
    return validation_df.drop("file_path", "file_kind", "delivered_at")


def read_roster_files(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Load all delivered roster files as string columns, regardless of encoding and layout."""
    files_df = Tables.in_folder(spark, folder)[schemas.DELIVERIES_TABLE]
    return intake.load_rosters(spark, files_df, new_scratch_path(spark))


def read_directory_files(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Load all delivered directory exports as typed account records."""
    files_df = Tables.in_folder(spark, folder)[schemas.DELIVERIES_TABLE]
    return intake.load_accounts(
        spark, files_df, new_scratch_path(spark), time_forms=policy.time_forms
    )


def quarantine_replay(
    spark: SparkSession,
    folder: str,
    policy: Policy = EXAMPLE_POLICY,
    header_map: schemas.HeaderMap = EXAMPLE_HEADER_MAP,
) -> DataFrame:
    """Replay files quarantined for header errors using ``header_map``; return all landed records."""
    files_df = Tables.in_folder(spark, folder)[schemas.DELIVERIES_TABLE]
    output = new_scratch_path(spark)
    intake.land_files(spark, files_df, output)
    landing = intake.replay_quarantine(
        spark, output, schemas.apply_header_map(header_map)
    )
    lineage_cols = ["file_id", "file_kind", "replayed"]
    prepared_dfs = [
        prepare.prepare_hr(landing.records(schemas.ROSTER), lineage_cols),
        prepare.prepare_accounts(
            landing.records(schemas.DIRECTORY), policy.time_forms, lineage_cols
        ),
        prepare.prepare_baseline(landing.records(schemas.BASELINE), lineage_cols),
        prepare.prepare_contractors(landing.records(schemas.CONTRACTORS), lineage_cols),
        prepare.prepare_reviewed(landing.records(schemas.REVIEWED), lineage_cols),
    ]
    return union_all(prepared_dfs).select(
        *lineage_cols, "name", "login", "email", "title", "member_of"
    )


def _save_master_versions(review: Review) -> tuple[DataFrame, DataFrame]:
    master_table = VersionedTable(
        review.tables.spark, new_scratch_path(review.tables.spark)
    )
    review.continue_from(master_table.save(review.access_master, stages.RECONCILED))
    return review.access_master, master_table.save(
        review.upsert_master, stages.CORRECTED
    )


def _extract_report_subjects(report_name: str, df: DataFrame) -> DataFrame:
    login_col = "admin_login" if "admin_login" in df.columns else "login"
    email_col = "hr_email" if "hr_email" in df.columns else "email"
    subjects_df = conform_schema(
        df, report_name, required=[], optional=["name", login_col, email_col]
    )
    return subjects_df.select(F.lit(report_name), "*").toDF(
        "report", "name", "login", "email"
    )
