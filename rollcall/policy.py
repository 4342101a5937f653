"""Organisation-specific configuration for an access review."""

from dataclasses import dataclass
from datetime import date

from rollcall.functions.times import TIME_FORMATS, TimeForm


@dataclass(frozen=True)
class Policy:
    """Rules and thresholds for a review. Jobs never use the system clock, so runs are reproducible.

    Attributes:
        as_of: The review date, used as the reference date for all age calculations.
        domain: The company's email domain. Email recovery is limited to addresses in this domain.
        admin_marker: A regular expression that identifies admin logins. The default is unanchored,
            so it also matches ``maria-r``; use ``^a-`` to match only a prefix.
        group_separator: The single-character delimiter used in group lists.
        logon_days: A logon more than this many days before the review date is stale.
        password_days: A password set more than this many days before the review date is stale.
        forbidden_pairs: Pairs of normalised group names that no one may hold at the same time
            (segregation of duties).
        time_forms: The timestamp formats used in the export. Any other value is unparseable.
    """

    as_of: date
    domain: str
    admin_marker: str = "a-"
    group_separator: str = ","
    logon_days: int = 45
    password_days: int = 225
    forbidden_pairs: tuple[tuple[str, str], ...] = ()
    time_forms: tuple[TimeForm, ...] = TIME_FORMATS

    def __post_init__(self) -> None:
        if not self.domain or "@" in self.domain:
            raise ValueError(
                f"domain must look like 'example.com', not {self.domain!r}"
            )
        if not self.admin_marker:
            raise ValueError(
                "an empty admin_marker would make every account an admin account"
            )
        if len(self.group_separator) != 1:
            raise ValueError("group_separator must be one character")
        if not self.time_forms:
            raise ValueError("time_forms must not be empty")
        if min(self.logon_days, self.password_days) < 1:
            raise ValueError("logon_days and password_days must be at least 1")
