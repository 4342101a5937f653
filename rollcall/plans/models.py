"""Training and scoring jobs that save models, predictions and holdout evaluation metrics."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from rollcall.learning import account_kinds, owner_links
from rollcall.operators.relational import with_match
from rollcall.plans.review import Review
from rollcall.schemas import LABELS_TABLE
from rollcall.sources.reports import read_report, write_report
from rollcall.sources.versions import VersionedTable

_log = logging.getLogger(__name__)


def train_account_kinds(review: Review, output: str, seed: int = 0) -> DataFrame:
    """Train the account kind classifier and save the model, per-login predictions and accuracy."""
    predictions, model = account_kinds.train_account_kind_model(
        review.accounts,
        review.tables[LABELS_TABLE],
        review.policy.group_separator,
        seed,
    )
    _get_versioned_table(review, output, "account_kind_model").commit(
        model.save, "trained"
    )
    predictions = _get_versioned_table(review, output, "account_kinds").save(
        predictions, "held_out"
    )
    _report_metrics(
        account_kinds.accuracy_per_kind(predictions), output, "account_kind_accuracy"
    )
    return predictions


def score_account_kinds(review: Review, output: str) -> DataFrame:
    """Predict account kinds for a later export using the latest model saved in ``output``."""
    model = PipelineModel.load(
        _get_versioned_table(review, output, "account_kind_model").current().path
    )
    predictions = account_kinds.predict_account_kinds(
        model, review.accounts, review.policy.group_separator
    )
    return _get_versioned_table(review, output, "account_kinds").save(
        predictions, "scored"
    )


def train_owner_links(review: Review, output: str, seed: int = 0) -> DataFrame:
    """Suggest a login for every unmatched name, and save the suggestions and their hit rate."""
    review.share("unmatched_people")
    resolved = with_match(review.reviewed, review.accounts, "login")
    scored_candidates = owner_links.score_candidates(
        review.unmatched_people,
        review.hr,
        review.accounts,
        review.baseline,
        resolved,
        review.policy.admin_marker,
        seed,
    )
    suggestions = owner_links.suggest_owners(review.unmatched_people, scored_candidates)
    suggestions = _get_versioned_table(review, output, "owner_links").save(
        suggestions, "held_out"
    )
    _report_metrics(
        owner_links.compute_hit_rate(suggestions, resolved),
        output,
        "owner_link_hit_rate",
    )
    return suggestions


def _get_versioned_table(review: Review, output: str, name: str) -> VersionedTable:
    return VersionedTable(review.tables.spark, f"{output}/{name}")


def _report_metrics(metrics: DataFrame, output: str, name: str) -> None:
    """Save and log evaluation metrics. Safe to collect: at most one row per account kind."""
    write_report(metrics, output, name)
    for row in read_report(
        metrics.sparkSession, output, name, metrics.columns
    ).collect():
        _log.info("%s: %s", name, row.asDict())
