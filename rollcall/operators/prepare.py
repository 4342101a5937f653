"""Convert raw sheets to canonical tables: nullify placeholders, normalize names and emails as keys.

No rows are dropped, even duplicate or empty ones. A missing required column raises immediately.
Extra columns listed in ``keep`` come first and are passed through unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions.text import (
    full_name,
    has_value,
    normalize_text,
    parse_flag,
    nullify_placeholder,
)
from rollcall.functions.times import TIME_FORMATS, TimeForm, parse_time
from rollcall.operators.relational import conform_schema
from rollcall.session import once_per_application


def conform_sheet(
    raw: DataFrame, sheet: schemas.Sheet, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, followed by the sheet's declared columns as raw strings."""
    return conform_schema(
        raw, sheet.table, sheet.required.values(), sheet.optional.values(), keep
    )


def prepare_hr(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean the roster of current employees."""
    return conform_sheet(raw, schemas.ROSTER, keep).select(
        *keep,
        _build_name_key("first_name", "last_name"),
        *_nullify_placeholders("first_name", "last_name"),
        _normalize_key("email", "email"),
        *_nullify_placeholders(
            "title", "supervisor", "department", "functional_area", "office"
        ),
    )


def prepare_accounts(
    raw: DataFrame,
    time_forms: Sequence[TimeForm] = TIME_FORMATS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Clean the directory accounts and parse their boolean flags and timestamps."""
    return conform_sheet(raw, schemas.DIRECTORY, keep).select(
        *keep,
        *_nullify_placeholders("login"),
        _build_name_key("given_name", "surname"),
        *_nullify_placeholders("display_name"),
        _normalize_key("email", "email"),
        *_nullify_placeholders("title", "member_of"),
        *_parse_flags_and_timestamps(tuple(time_forms)),
    )


def unreadable_times(
    raw: DataFrame, time_forms: Sequence[TimeForm] = TIME_FORMATS
) -> DataFrame:
    """Count the populated and unparseable values in each timestamp column of a raw export."""

    def count_values(column: str) -> Column:
        is_unparseable = has_value(column) & F.isnull(parse_time(column, time_forms))
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count_if(has_value(column)).alias("filled"),
            F.count_if(is_unparseable).alias("unreadable"),
        )

    counts_by_column = F.array(
        *map(count_values, schemas.ACCOUNT_TIMESTAMP_COLUMNS)
    ).alias("by_column")
    return (
        conform_sheet(raw, schemas.DIRECTORY)
        .agg(counts_by_column)
        .select(F.inline("by_column"))
    )


def prepare_baseline(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean the role sheet from the previous review."""
    conformed = conform_sheet(raw, schemas.BASELINE, keep).withColumnRenamed(
        "job_role", "role"
    )
    return conformed.select(
        *keep,
        _normalize_key("full_name", "name"),
        _normalize_key("email", "email"),
        *_nullify_placeholders("login", "title", "role", "department", "office"),
        *_nullify_placeholders("member_of", "admin_member_of"),
    )


def prepare_contractors(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean the contractor list supplied by the agencies."""
    return conform_sheet(raw, schemas.CONTRACTORS, keep).select(
        *keep,
        *_nullify_placeholders("title"),
        _normalize_key("full_name", "name"),
        _normalize_key("email", "email"),
    )


def prepare_reviewed(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean the manually corrected worklist. Names and logins are used exactly as typed."""
    conformed = conform_sheet(raw, schemas.REVIEWED, keep).withColumnRenamed(
        "full_name", "name"
    )
    return conformed.select(*keep, *_nullify_placeholders("name", "login"))


def prepare_updates(feed: DataFrame) -> DataFrame:
    """Clean a batch or streaming change feed using the same text rules as for accounts."""
    title, member_of = _nullify_placeholders("title", "member_of")
    email = _normalize_key("email", "email")
    return feed.withColumns({"email": email, "title": title, "member_of": member_of})


@once_per_application
def _nullify_placeholders(*columns: str) -> tuple[Column, ...]:
    return tuple(nullify_placeholder(column).alias(column) for column in columns)


@once_per_application
def _normalize_key(column: str, name: str) -> Column:
    return normalize_text(column).alias(name)


@once_per_application
def _build_name_key(first: str, last: str) -> Column:
    return full_name(first, last).alias("name")


@once_per_application
def _parse_flags_and_timestamps(time_forms: tuple[TimeForm, ...]) -> tuple[Column, ...]:
    return (
        *(parse_flag(column).alias(column) for column in schemas.ACCOUNT_FLAG_COLUMNS),
        *(
            parse_time(column, time_forms).alias(column)
            for column in schemas.ACCOUNT_TIMESTAMP_COLUMNS
        ),
    )
