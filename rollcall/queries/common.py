"""Shared defaults and helpers for the query modules."""

from datetime import date

from pyspark.sql import SparkSession

from rollcall.plans.review import Review
from rollcall.policy import Policy
from rollcall.sources.tables import Tables

EXAMPLE_POLICY = Policy(
    as_of=date(2024, 2, 1),
    domain="example.com",
    forbidden_pairs=(
        ("payments request", "payments approve"),
        ("payee edit", "payments approve"),
        ("code commit", "release deploy"),
    ),
)


def open_review(spark: SparkSession, folder: str, policy: Policy) -> Review:
    """Create a ``Review`` over the input tables in ``folder``."""
    return Review(Tables.in_folder(spark, folder), policy)
