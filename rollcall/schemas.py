"""Input schemas for the five manually maintained sheets and the typed tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


class InputError(ValueError):
    """Raised when an input is missing or does not match the expected schema."""


@dataclass(frozen=True)
class Sheet:
    """Schema of a table of string columns that is delivered as CSV files.

    Attributes:
        table: Name of the input table.
        kind: File kind under which its files are delivered.
        required: CSV header to column name, for columns a file must have or be rejected.
        optional: CSV header to column name, for columns that are null when absent.
        has_preamble: Whether its files have a line of free text above the header.
        aliases: Alternative header to standard header, used when the standard one is absent.
    """

    table: str
    kind: str
    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)
    has_preamble: bool = False
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def headers(self) -> list[str]:
        return [*self.required, *self.optional]

    @property
    def columns(self) -> list[str]:
        return [*self.required.values(), *self.optional.values()]

    @property
    def spellings(self) -> list[list[str]]:
        """The accepted headers for each column, in order of precedence."""
        return [
            [
                header,
                *(alias for alias, target in self.aliases.items() if target == header),
            ]
            for header in self.headers
        ]

    def with_aliases(self, aliases: Mapping[str, str]) -> "Sheet":
        """Return a copy of this sheet with additional header aliases."""
        unknown_headers = sorted(set(aliases.values()) - set(self.headers))
        if unknown_headers:
            raise InputError(f"{self.kind} files have no header {unknown_headers[0]!r}")
        new_aliases = {alias.strip(): header for alias, header in aliases.items()}
        return replace(self, aliases={**self.aliases, **new_aliases})


# Headers match the exports from the HR system, the directory and the manually maintained sheets.
ROSTER = Sheet(
    table="hr_roster",
    kind="hr",
    required={
        "First Name": "first_name",
        "Last Name": "last_name",
        "Email Address:": "email",
        "Title": "title",
    },
    optional={
        "Direct Supervisor": "supervisor",
        "Department": "department",
        "Job Functional Area": "functional_area",
        "Office Location": "office",
    },
)
DIRECTORY = Sheet(
    table="directory_accounts",
    kind="accounts",
    required={
        "SamAccountName": "login",
        "GivenName": "given_name",
        "sn": "surname",
        "EmailAddress": "email",
        "Title": "title",
        "MemberOf": "member_of",
        "PasswordNeverExpires": "password_never_expires",
        "PasswordNotRequired": "password_not_required",
        "LastLogonDate": "last_logon",
        "PasswordLastSet": "password_last_set",
    },
    optional={
        "Displayname": "display_name",
        "Enabled": "enabled",
        "LastBadPasswordAttempt": "last_bad_password",
        "Modified": "modified",
    },
    has_preamble=True,
)
BASELINE = Sheet(
    table="role_baseline",
    kind="baseline",
    required={
        "NameConcat": "full_name",
        "Email Address:": "email",
        "User name": "login",
        "Title": "title",
        "Groups": "member_of",
    },
    optional={
        "Role": "job_role",
        "Department": "department",
        "Office Location": "office",
        "Admin Groups": "admin_member_of",
    },
)
CONTRACTORS = Sheet(
    table="contractor_list",
    kind="contractors",
    required={"TITLE": "title", "NAME": "full_name", "EMAIL": "email"},
)
REVIEWED = Sheet(
    table="reviewed_worklist",
    kind="reviewed",
    required={"name": "full_name", "SamAccountName": "login"},
)
SHEETS = (ROSTER, DIRECTORY, BASELINE, CONTRACTORS, REVIEWED)

# Maps each file kind to a mapping from site-specific headers to standard headers.
HeaderMap = Mapping[str, Mapping[str, str]]


def apply_header_map(header_map: HeaderMap) -> tuple[Sheet, ...]:
    """Return ``SHEETS`` extended with site-specific header aliases."""
    unknown_kinds = sorted(header_map.keys() - {sheet.kind for sheet in SHEETS})
    if unknown_kinds:
        raise InputError(f"there are no files of the kind {unknown_kinds[0]!r}")
    return tuple(sheet.with_aliases(header_map.get(sheet.kind, {})) for sheet in SHEETS)


TOKENS_TABLE = "exclusion_tokens"
DELIVERIES_TABLE = "export_files"
FEED_TABLE = "account_updates"
NESTING_TABLE = "group_nesting"
LABELS_TABLE = "account_labels"
INPUT_TABLES = (
    *(sheet.table for sheet in SHEETS),
    TOKENS_TABLE,
    DELIVERIES_TABLE,
    FEED_TABLE,
    NESTING_TABLE,
    LABELS_TABLE,
)

ACCOUNT_FLAG_COLUMNS = ("enabled", "password_never_expires", "password_not_required")
ACCOUNT_TIMESTAMP_COLUMNS = (
    "last_logon",
    "password_last_set",
    "last_bad_password",
    "modified",
)
# Account attributes present in both the directory export and the change feed.
ACCOUNT_STATE_COLUMNS = (
    "email",
    "title",
    "member_of",
    *ACCOUNT_FLAG_COLUMNS,
    *ACCOUNT_TIMESTAMP_COLUMNS,
)
MASTER_COLUMNS = ("name", "email", "login", "title", "member_of")
# Schema of the access master CSV report, which uses its column names as headers.
MASTER = Sheet(
    "access_master", "master", required={column: column for column in MASTER_COLUMNS}
)

FEED_SCHEMA = """
    update_id bigint, login string, modified timestamp_ntz, collected_at timestamp_ntz,
    is_deleted boolean, email string, title string, member_of string, enabled boolean,
    password_never_expires boolean, password_not_required boolean, last_logon timestamp_ntz,
    password_last_set timestamp_ntz, last_bad_password timestamp_ntz
"""
FILE_SCHEMA = (
    "file_id bigint, file_path string, file_kind string, delivered_at timestamp_ntz"
)
DELIVERY_SCHEMA = f"{FILE_SCHEMA}, file_bytes binary"
