"""User-access reviews on Spark: account ownership, access changes and policy violations."""

from rollcall.plans.review import Review
from rollcall.policy import Policy
from rollcall.schemas import InputError
from rollcall.sources.tables import Tables

__all__ = ["InputError", "Policy", "Review", "Tables"]
