"""Post-review jobs: point-in-time access queries and remediation tracking."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.times import time_literal
from rollcall.operators import history
from rollcall.operators.follow_up import compare_findings, track_finding_remediation
from rollcall.operators.prepare import prepare_baseline
from rollcall.operators.relational import drop_nulls
from rollcall.operators.summaries import NONE_LABEL
from rollcall.plans.handover import get_dated_table, save_next_baseline
from rollcall.plans.overviews import get_login_findings
from rollcall.plans.review import Review
from rollcall.schemas import InputError
from rollcall.session import run_concurrently
from rollcall.sources.scratch import materialize

# These reports are informational and require no change to the account.
NOTICE_REPORTS = ("new_hires", "title_changes")


def access_as_of(review: Review, moment: datetime) -> DataFrame:
    """Return each login's groups at ``moment``, a naive datetime not before the review's export."""
    if moment.tzinfo or moment.date() < review.policy.as_of:
        raise InputError(
            f"the moment must have no zone and not lie before {review.policy.as_of}"
        )
    separator = review.policy.group_separator
    return history.access_as_of(review.accounts, review.updates, moment, separator)


def track_revocations(review: Review) -> DataFrame:
    """Use the change feed to report each finding's remediation, days to fix and recurrence."""
    actionable = materialize(
        _get_distinct_findings(review).filter(~F.col("report").isin(*NOTICE_REPORTS))
    )
    return track_finding_remediation(actionable, review.updates, review.policy)


def save_findings(review: Review, folder: str) -> DataFrame:
    """Save findings under the review date, replacing earlier ones only once the write completes."""
    return get_dated_table(review, folder).save(
        _get_distinct_findings(review), "findings"
    )


def repeat_findings(review: Review, next_date: date, output: str) -> DataFrame:
    """Rerun the review as of ``next_date`` and classify findings as new, recurring or resolved.

    The next review uses the role sheet that this one saves in ``baselines``, and the directory with
    all change feed updates before that date applied. Both reviews' findings are saved in
    ``findings``.
    """
    if next_date <= review.policy.as_of:
        raise InputError(f"the next review must come after {review.policy.as_of}")
    review.share("hr", "accounts", "baseline").share_recovery()
    next_review = Review(review.tables, replace(review.policy, as_of=next_date))
    prior_updates = review.updates.filter(F.col("modified") < time_literal(next_date))
    steps = [
        lambda: prepare_baseline(save_next_baseline(review, f"{output}/baselines")),
        lambda: materialize(
            history.apply_account_updates(review.accounts, prior_updates)
        ),
    ]
    next_review.baseline, next_review.accounts = run_concurrently(
        review.tables.spark, lambda step: step(), steps
    )
    next_review.hr = review.hr

    def save(target_review: Review) -> DataFrame:
        return save_findings(target_review, f"{output}/findings")

    return compare_findings(
        *run_concurrently(review.tables.spark, save, [review, next_review])
    )


def _get_distinct_findings(review: Review) -> DataFrame:
    return (
        drop_nulls(get_login_findings(review), "login")
        .fillna(NONE_LABEL, ["group_name"])
        .distinct()
    )
