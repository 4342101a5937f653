"""The dependency graph of the tables in a review."""

from functools import cached_property

from pyspark.sql import DataFrame

from rollcall import schemas
from rollcall.operators import (
    changes,
    corrections,
    credentials,
    hierarchy,
    nesting,
    ownership,
    prepare,
    reconcile,
)
from rollcall.operators.memberships import access_sets, explode_memberships
from rollcall.operators.relational import conform_schema
from rollcall.operators.tokens import ADMIN_NAME, SERVICE_LOGIN, TokenList
from rollcall.plans.progress import ProgressTracker
from rollcall.policy import Policy
from rollcall.session import run_concurrently, repartition_if_small
from rollcall.sources.scratch import materialize
from rollcall.sources.tables import Tables


class Review:
    """Exposes every table of a review as a lazy DataFrame, loading only the inputs it needs.

    Assigning to an attribute overrides that table for all downstream tables built afterwards. See
    the operators for each table's contents. In a resumable job, shared tables are checkpointed
    through ``progress``.
    """

    def __init__(
        self, tables: Tables, policy: Policy, progress: ProgressTracker | None = None
    ):
        self.tables = tables
        self.policy = policy
        self._progress = progress or ProgressTracker(tables.spark)
        self._shared: dict[str, DataFrame] = {}

    def check(self, *inputs: str) -> None:
        """Validate the named inputs up front, so a missing column fails a job before any write."""
        run_concurrently(self.tables.spark, lambda name: getattr(self, name), inputs)

    def share(self, *names: str) -> "Review":
        """Materialize the named tables concurrently so that multiple outputs can reuse them."""
        tables = self.reports(*names)
        pending = {
            name: df for name, df in tables.items() if df is not self._shared.get(name)
        }
        checkpoint = self._progress.keep
        materialized = run_concurrently(
            self.tables.spark,
            lambda name: checkpoint(name, pending[name]),
            list(pending),
        )
        self._shared.update(zip(pending, materialized))
        vars(self).update(zip(pending, materialized))
        return self

    def share_recovery(self) -> "Review":
        """Materialize the email recovery results, which most downstream tables read repeatedly."""
        return (
            self.share("unmatched_people")
            .share("recovered_emails")
            .share("corrected_roster")
        )

    def ignore_repeats(self) -> "Review":
        """Deduplicate the roster to avoid join fan-out, for outputs independent of row counts."""
        self.roster = materialize(self.roster.distinct())
        return self

    def continue_from(self, saved_master: DataFrame) -> None:
        """Build downstream tables from a saved master instead of rerunning reconciliation."""
        master = conform_schema(
            saved_master, "the saved master", schemas.MASTER_COLUMNS
        )
        self.access_master = self.master_logins = master

    def reports(self, *names: str) -> dict[str, DataFrame]:
        """Return the requested tables, keyed by name."""
        return {name: getattr(self, name) for name in names}

    # Inputs

    @cached_property
    def hr(self) -> DataFrame:
        return prepare.prepare_hr(self.tables[schemas.ROSTER.table])

    @cached_property
    def accounts(self) -> DataFrame:
        raw_df = self.tables[schemas.DIRECTORY.table]
        return prepare.prepare_accounts(raw_df, self.policy.time_forms)

    @cached_property
    def baseline(self) -> DataFrame:
        return prepare.prepare_baseline(self.tables[schemas.BASELINE.table])

    @cached_property
    def contractors(self) -> DataFrame:
        return prepare.prepare_contractors(self.tables[schemas.CONTRACTORS.table])

    @cached_property
    def reviewed(self) -> DataFrame:
        return prepare.prepare_reviewed(self.tables[schemas.REVIEWED.table])

    @cached_property
    def updates(self) -> DataFrame:
        return prepare.prepare_updates(self.tables[schemas.FEED_TABLE])

    @cached_property
    def service_tokens(self) -> TokenList:
        return TokenList(self.tables[schemas.TOKENS_TABLE], SERVICE_LOGIN)

    @cached_property
    def admin_tokens(self) -> TokenList:
        return TokenList(self.tables[schemas.TOKENS_TABLE], ADMIN_NAME)

    @cached_property
    def supervisors(self) -> DataFrame:
        return hierarchy.supervisors(self.hr)

    @cached_property
    def login_groups(self) -> DataFrame:
        group_lists = self.accounts.filter("login IS NOT NULL").select(
            "login", "member_of"
        )
        return explode_memberships(
            repartition_if_small(group_lists),
            "login",
            separator=self.policy.group_separator,
        )

    @cached_property
    def access_sets(self) -> DataFrame:
        return access_sets(self.accounts, separator=self.policy.group_separator)

    @cached_property
    def nesting_links(self) -> DataFrame:
        return nesting.nesting_links(
            self.tables[schemas.NESTING_TABLE], self.policy.group_separator
        )

    @cached_property
    def admin_groups(self) -> DataFrame:
        separator = self.policy.group_separator
        return explode_memberships(
            self.baseline, listed_in="admin_member_of", separator=separator
        )

    # Reconciliation of people and accounts

    @cached_property
    def roster(self) -> DataFrame:
        return self.hr.select("name", "email")

    @cached_property
    def unmatched_people(self) -> DataFrame:
        return reconcile.people_without_account(self.roster, self.accounts)

    @cached_property
    def recovered_emails(self) -> DataFrame:
        return reconcile.recover_emails(
            self.unmatched_people, self.baseline, self.policy.domain
        )

    @cached_property
    def unresolved_people(self) -> DataFrame:
        return reconcile.unresolved_people(self.unmatched_people, self.recovered_emails)

    @cached_property
    def corrected_roster(self) -> DataFrame:
        return reconcile.corrected_roster(self.roster, self.recovered_emails)

    @cached_property
    def linked_accounts(self) -> DataFrame:
        return reconcile.link_accounts(self.corrected_roster, self.accounts)

    @cached_property
    def people_without_account(self) -> DataFrame:
        return reconcile.people_without_account(self.corrected_roster, self.accounts)

    @cached_property
    def backfilled_logins(self) -> DataFrame:
        return reconcile.backfill_logins(
            self.corrected_roster, self.accounts, self.baseline
        )

    @cached_property
    def access_master(self) -> DataFrame:
        return reconcile.access_master(self.corrected_roster, self.accounts)

    @cached_property
    def master_logins(self) -> DataFrame:
        return reconcile.master_logins(self.corrected_roster, self.accounts)

    @cached_property
    def review_worklist(self) -> DataFrame:
        unmatched = self.unmatched_people
        return reconcile.review_worklist(
            unmatched, self.corrected_roster, self.accounts
        )

    @cached_property
    def review_population(self) -> DataFrame:
        return reconcile.review_population(
            self.roster, self.unmatched_people, self.accounts
        )

    # Changes since the previous review

    @cached_property
    def new_names(self) -> DataFrame:
        return changes.new_names(self.hr, self.baseline)

    @cached_property
    def new_hires(self) -> DataFrame:
        return changes.new_hires(self.review_population, self.baseline)

    @cached_property
    def title_changes(self) -> DataFrame:
        return changes.title_changes(self.review_population, self.baseline)

    @cached_property
    def membership_edges(self) -> DataFrame:
        return changes.membership_edges(
            self.review_population, self.policy.group_separator
        )

    @cached_property
    def group_additions(self) -> DataFrame:
        separator = self.policy.group_separator
        return changes.group_additions(self.review_population, self.baseline, separator)

    # Contractor, orphan and admin accounts

    @cached_property
    def active_contractors(self) -> DataFrame:
        return ownership.active_contractors(self.accounts, self.contractors)

    @cached_property
    def missing_contractors(self) -> DataFrame:
        return ownership.missing_contractors(self.contractors, self.accounts)

    @cached_property
    def owner_emails(self) -> DataFrame:
        return ownership.owner_emails(self.corrected_roster, self.contractors)

    @cached_property
    def unclaimed_accounts(self) -> DataFrame:
        return ownership.unclaimed_accounts(self.accounts, self.corrected_roster)

    @cached_property
    def orphan_accounts(self) -> DataFrame:
        return ownership.orphan_accounts(
            self.accounts, self.owner_emails, self.service_tokens
        )

    @cached_property
    def admin_accounts(self) -> DataFrame:
        return ownership.admin_accounts(
            self.accounts, self.policy.admin_marker, self.admin_tokens
        )

    @cached_property
    def admins_by_owner(self) -> DataFrame:
        return ownership.key_by_owner_login(
            self.admin_accounts, self.policy.admin_marker
        )

    @cached_property
    def admin_owners(self) -> DataFrame:
        return ownership.admin_owners(self.admins_by_owner, self.access_master)

    @cached_property
    def ownerless_admins(self) -> DataFrame:
        return ownership.ownerless_admins(self.admins_by_owner, self.master_logins)

    # Corrections

    @cached_property
    def resolved_reviewed(self) -> DataFrame:
        return corrections.resolve_reviewed_logins(self.reviewed, self.accounts)

    @cached_property
    def unresolved_reviewed(self) -> DataFrame:
        return corrections.unresolved_reviewed(self.reviewed, self.accounts)

    @cached_property
    def upsert_master(self) -> DataFrame:
        return corrections.upsert_master(self.access_master, self.resolved_reviewed)

    @cached_property
    def role_sheet(self) -> DataFrame:
        return corrections.role_sheet(self.hr, self.upsert_master)

    @cached_property
    def next_baseline(self) -> DataFrame:
        separator = self.policy.group_separator
        return corrections.next_baseline(
            self.hr, self.upsert_master, self.baseline, self.admins_by_owner, separator
        )

    # Credential audits, run against the master before corrections are applied

    @cached_property
    def logins(self) -> DataFrame:
        return self.accounts.select(
            "login", *schemas.ACCOUNT_FLAG_COLUMNS, *schemas.ACCOUNT_TIMESTAMP_COLUMNS
        )

    @cached_property
    def password_not_required(self) -> DataFrame:
        return credentials.password_not_required(
            self.logins, self.master_logins, self.policy
        )

    @cached_property
    def stale_logons(self) -> DataFrame:
        return credentials.stale_logons(self.logins, self.access_master, self.policy)

    @cached_property
    def stale_passwords(self) -> DataFrame:
        return credentials.stale_passwords(self.logins, self.access_master, self.policy)

    @cached_property
    def password_never_expires(self) -> DataFrame:
        return credentials.password_never_expires(
            self.logins, self.access_master, self.policy
        )

    @cached_property
    def failed_audits(self) -> DataFrame:
        return credentials.failed_audits(self.accounts, self.policy)
