"""Helpers for wall-clock timestamps, independent of the session time zone and DST transitions."""

import re
from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class TimeForm(NamedTuple):
    """A timestamp format: a regex that matches it and a datetime pattern that parses it."""

    shape: str
    pattern: str

    @classmethod
    def of(cls, pattern: str) -> "TimeForm":
        """Build a format from a pattern like ``dd/MM/yyyy HH:mm:ss``; single-quote literal letters."""

        def token_to_regex(match: re.Match) -> str:
            text = match[0]
            if not text[0].isalpha():
                return re.escape(text.strip("'"))
            if text not in _FIELD_PATTERNS:
                raise ValueError(f"{text!r} is not supported in a time form")
            return _FIELD_PATTERNS[text]

        return cls(re.sub(r"'[^']*'|([A-Za-z])\1*|.", token_to_regex, pattern), pattern)


_FIELD_PATTERNS = {
    **{letter: r"\d\d?" for letter in "MdHhms"},
    **{letter * 2: r"\d\d" for letter in "MdHhms"},
    **{"S" * digits: rf"\d{{{digits}}}" for digits in range(1, 10)},
    "yyyy": r"\d{4}",
    "MMM": "[A-Za-z]{3}",
    "a": "[AP]M",
}
_DEFAULT_TIME_FORMAT = TimeForm.of("yyyy-MM-dd HH:mm:ss")
TIME_FORMATS = (_DEFAULT_TIME_FORMAT, TimeForm.of("M/d/yyyy h:mm:ss a"))
_EPOCH = date(1970, 1, 1)


def parse_time(
    text: Column | str, formats: Sequence[TimeForm] = TIME_FORMATS
) -> Column:
    """Parse a timestamp with the first format that succeeds, or return null if none does.

    Spark's only null-on-error pattern parser returns an instant, so the text is parsed as UTC,
    which has no DST, and converted back to ``timestamp_ntz`` using its offset from the epoch.
    """

    def extract_match(regex: str) -> Column:
        return F.regexp_extract(text, rf"\A(?U:\s*+)({regex})(?U:\s*+)\z", 1)

    def parse_with_format(time_format: TimeForm) -> Column:
        matched = extract_match(time_format.shape)
        if time_format == _DEFAULT_TIME_FORMAT:
            return matched.try_cast("timestamp_ntz")
        utc_text = F.when(matched != "", F.concat(matched, F.lit("Z")))
        micros = F.unix_micros(
            F.try_to_timestamp(utc_text, F.lit(f"{time_format.pattern}X"))
        )
        return time_literal(_EPOCH) + micros * F.expr("INTERVAL 0.000001 SECONDS")

    return F.coalesce(*map(parse_with_format, formats))


def time_literal(value: date) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal for a datetime, or for midnight on a date."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval_literal(duration: timedelta) -> Column:
    """Return an interval literal for a duration, truncated to whole seconds."""
    return F.expr(f"INTERVAL {int(duration.total_seconds())} SECONDS")


def days_since(timestamp: Column | str, as_of: Column | date) -> Column:
    """Return the calendar days from a timestamp's date to ``as_of``; negative for a later date."""
    return F.datediff(F.lit(as_of), timestamp).cast("long")


def is_older_than(timestamp: Column | str, days: int, as_of: Column | date) -> Column:
    """Check if a timestamp is strictly before midnight ``days`` days before ``as_of``; null if null."""
    return days_since(timestamp, as_of) > days


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def time_bucket(timestamp_column: str, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    elapsed = seconds_between(time_literal(date.min), F.col(timestamp_column))
    return F.floor(elapsed / int(bucket_size.total_seconds()))
