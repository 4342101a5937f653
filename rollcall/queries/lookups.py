"""Single-step queries on the inputs, for debugging why a row is or is not in a report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions.text import (
    strip_admin_marker,
    strip_and_lowercase,
    normalize_text,
)
from rollcall.functions.times import days_since, is_older_than, parse_time
from rollcall.operators import relational
from rollcall.operators.memberships import explode_memberships
from rollcall.operators.prepare import prepare_accounts
from rollcall.operators.reconcile import STRAY_HEADER_LOGIN
from rollcall.plans.review import Review
from rollcall.policy import Policy
from rollcall.queries.common import EXAMPLE_POLICY, open_review
from rollcall.sources.deliveries import get_accepted_records, parse_deliveries
from rollcall.sources.reports import format_as_strings, sort_with_tiebreakers
from rollcall.sources.tables import Tables

_IDENTITY_COLUMNS = ("login", "name", "email")


def delivered_contractors(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return the records from the delivered contractor lists as raw strings."""
    return _read_delivered_records(spark, folder, schemas.CONTRACTORS, "file_path")


def delivered_accounts(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return delivered directory export records as strings, skipping each file's preamble line."""
    return _read_delivered_records(spark, folder, schemas.DIRECTORY, "file_path")


def delivered_baselines(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return the records from the delivered role sheets, with each file's detected encoding."""
    return _read_delivered_records(
        spark, folder, schemas.BASELINE, "file_path", "encoding"
    )


def delivered_account_times(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return the parsed logon and password timestamps from the delivered directory exports."""
    raw_df = _read_delivered_records(spark, folder, schemas.DIRECTORY, "file_path")
    accounts_df = prepare_accounts(raw_df, policy.time_forms, keep=["file_path"])
    return accounts_df.select("file_path", "login", *schemas.ACCOUNT_TIMESTAMP_COLUMNS)


def contractors_in_master_layout(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Conform the contractor list to the access master schema, filling missing columns with null."""
    contractors_df = open_review(spark, folder, policy).contractors
    return relational.conform_schema(
        contractors_df, "contractors", [], optional=schemas.MASTER_COLUMNS
    )


def contractors_with_file_headers(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return the contractor list with columns renamed to the headers used in agency files."""
    sheet = schemas.CONTRACTORS
    raw_df = Tables.in_folder(spark, folder)[sheet.table]
    return raw_df.withColumnsRenamed(dict(zip(sheet.columns, sheet.headers)))


def accounts_without_credentials(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return accounts with the logon and password columns dropped, for wider distribution."""
    accounts_df = open_review(spark, folder, policy).accounts
    return accounts_df.drop(
        *schemas.ACCOUNT_FLAG_COLUMNS, *schemas.ACCOUNT_TIMESTAMP_COLUMNS
    )


def roster_with_domain_check(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return the roster with a flag indicating whether the HR email is a company address."""
    in_domain = F.coalesce(F.col("email").contains(f"@{policy.domain}"), F.lit(False))
    return open_review(spark, folder, policy).hr.withColumn(
        "has_company_email", in_domain
    )


def linkable_accounts(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return accounts eligible for the access master: those with a non-null login and email."""
    accounts_df = open_review(spark, folder, policy).accounts
    return accounts_df.dropna(subset=["login", "email"]).select(*_IDENTITY_COLUMNS)


def accounts_with_admin_marker(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return all accounts whose login matches the admin marker, regardless of account name."""
    accounts_df = open_review(spark, folder, policy).accounts
    return accounts_df.filter(F.col("login").rlike(policy.admin_marker)).select(
        *_IDENTITY_COLUMNS
    )


def personal_accounts(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return accounts whose login contains no service token."""
    review = open_review(spark, folder, policy)
    return review.service_tokens.exclude(
        review.accounts.select(*_IDENTITY_COLUMNS), strip_and_lowercase("login")
    )


def disabled_accounts(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return disabled accounts, excluding those whose ``enabled`` flag is null."""
    accounts_df = open_review(spark, folder, policy).accounts
    return accounts_df.filter(~F.col("enabled")).select(*_IDENTITY_COLUMNS)


def accounts_without_stray_headers(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return accounts, filtering out header rows that were loaded as data."""
    accounts_df = open_review(spark, folder, policy).accounts
    return accounts_df.filter(~F.col("login").eqNullSafe(STRAY_HEADER_LOGIN)).select(
        *_IDENTITY_COLUMNS
    )


def idle_accounts(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return all accounts with a stale last logon, regardless of owner."""
    accounts_df = open_review(spark, folder, policy).accounts
    is_idle = is_older_than("last_logon", policy.logon_days, policy.as_of)
    return accounts_df.filter(is_idle).select(*_IDENTITY_COLUMNS, "last_logon")


def titles_then_and_now(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Join each login's baseline title to its current directory title."""
    review = open_review(spark, folder, policy)
    baseline_titles_df = review.baseline.selectExpr("login", "title AS former_title")
    return baseline_titles_df.join(review.accounts.select("login", "title"), "login")


def kept_memberships(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return group memberships present in both the baseline and the current directory."""
    review = open_review(spark, folder, policy)
    return _get_baseline_memberships(review).join(
        review.login_groups.distinct(), ["login", "group_name"]
    )


def contractors_with_logins(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Left join contractors to directory logins on email."""
    review = open_review(spark, folder, policy)
    logins_df = review.accounts.select("email", "login")
    return relational.attach_all(
        review.contractors.select("email", "name"), logins_df, "email"
    )


def roster_beside_directory(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Join roster names to directory logins on email, keeping unmatched rows from both sides."""
    review = open_review(spark, folder, policy)
    roster_df = review.hr.select("email", "name")
    logins_df = review.accounts.select("email", "login")
    unmatched_logins_df = relational.without_match(logins_df, roster_df, "email")
    return relational.union_all(
        [relational.attach_all(roster_df, logins_df, "email"), unmatched_logins_df]
    )


def returning_people(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return roster rows whose name appears in the baseline."""
    review = open_review(spark, folder, policy)
    return relational.with_match(
        review.hr.select("name", "email"), review.baseline, "name"
    )


def departed_people(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return baseline rows whose name is not on the roster."""
    review = open_review(spark, folder, policy)
    return relational.without_match(
        review.baseline.select(*_IDENTITY_COLUMNS), review.hr, "name"
    )


def lost_memberships(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return baseline group memberships that are no longer in the directory."""
    review = open_review(spark, folder, policy)
    baseline_memberships_df = _get_baseline_memberships(review)
    return relational.without_match(
        baseline_memberships_df, review.login_groups, "login", "group_name"
    )


def roster_with_presence(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Flag whether each roster row's email appears in the directory and in the contractor list."""
    review = open_review(spark, folder, policy)
    return relational.flag_matches(
        review.hr.select("name", "email"),
        "email",
        has_account=review.accounts,
        is_contractor=review.contractors,
    )


def former_titles(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return the distinct non-null baseline titles, trimmed and lowercased."""
    baseline_df = open_review(spark, folder, policy).baseline
    return (
        baseline_df.select(strip_and_lowercase("title").alias("title"))
        .dropna()
        .distinct()
    )


def first_holder_per_email(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return the first baseline row per email by name and login, skipping null names and emails."""
    baseline_df = open_review(spark, folder, policy).baseline.dropna(
        subset=["name", "email"]
    )
    return relational.get_first_per_key(
        baseline_df.select(*_IDENTITY_COLUMNS), ["email"], ["name", "login"]
    )


def roster_by_name(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return the roster in report order: sorted by name, nulls last."""
    return sort_with_tiebreakers(open_review(spark, folder, policy).hr, "name")


def workforce(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Union employees and contractors; ``department`` is null for contractors."""
    review = open_review(spark, folder, policy)
    employees_df = review.hr.select("name", "email", "title", "department")
    return relational.union_all([employees_df, review.contractors])


def former_logins_with_corrections(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Upsert the worklist corrections into the baseline logins, keyed by name."""
    review = open_review(spark, folder, policy)
    baseline_logins_df = review.baseline.select("name", "login")
    return relational.upsert_by_key(baseline_logins_df, review.reviewed, "name")


def email_keys(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return each account's raw email and its normalised join key."""
    raw_df = Tables.in_folder(spark, folder)[schemas.DIRECTORY.table]
    return raw_df.select("login", "email", normalize_text("email").alias("email_key"))


def name_keys(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return each employee's first and last name and the join key derived from them."""
    return open_review(spark, folder, policy).hr.select(
        "first_name", "last_name", "name"
    )


def worklist_entries(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return the manually corrected worklist as entered, with placeholders converted to null."""
    return open_review(spark, folder, policy).reviewed


def account_status(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Label each account as enabled, disabled or unknown."""
    enabled = F.col("enabled")
    status = F.when(enabled, "enabled").when(~enabled, "disabled").otherwise("unknown")
    return open_review(spark, folder, policy).accounts.select(
        "login", status.alias("status")
    )


def admin_base_logins(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return each admin login and its base login, derived by stripping the admin marker."""
    admins_df = open_review(spark, folder, policy).admin_accounts
    return admins_df.select(
        "login", strip_admin_marker("login", policy.admin_marker).alias("base_login")
    )


def direct_memberships(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return one row per login and directly assigned group."""
    return open_review(spark, folder, policy).login_groups.distinct()


def credentials_as_text(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Format each account's flags and timestamps as strings, as they appear in reports."""
    accounts_df = open_review(spark, folder, policy).accounts
    return format_as_strings(
        accounts_df.select(
            "login", *schemas.ACCOUNT_FLAG_COLUMNS, *schemas.ACCOUNT_TIMESTAMP_COLUMNS
        )
    )


def logon_times(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Return each account's raw last logon value and its parsed timestamp."""
    raw_df = Tables.in_folder(spark, folder)[schemas.DIRECTORY.table]
    logon_at = parse_time("last_logon", policy.time_forms)
    return raw_df.select("login", "last_logon", logon_at.alias("logon_at"))


def credential_age_days(
    spark: SparkSession, folder: str, policy: Policy = EXAMPLE_POLICY
) -> DataFrame:
    """Compute the days since each account's last logon and last password change."""
    return open_review(spark, folder, policy).accounts.select(
        "login",
        days_since("last_logon", policy.as_of).alias("days_since_logon"),
        days_since("password_last_set", policy.as_of).alias(
            "days_since_password_change"
        ),
    )


def _read_delivered_records(
    spark: SparkSession, folder: str, sheet: schemas.Sheet, *file_columns: str
) -> DataFrame:
    files_df = Tables.in_folder(spark, folder)[schemas.DELIVERIES_TABLE]
    return get_accepted_records(parse_deliveries(files_df), sheet, *file_columns)


def _get_baseline_memberships(review: Review) -> DataFrame:
    with_login_df = review.baseline.filter(F.isnotnull("login"))
    return explode_memberships(
        with_login_df, "login", separator=review.policy.group_separator
    ).distinct()
