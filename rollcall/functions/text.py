"""Clean manually entered text and normalize it into join keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null placeholders used by spreadsheets and exports. Case-sensitive, because Nan is a first name.
NULL_PLACEHOLDERS = ("", "NA", "N/A", "NULL", "NaN", "nan")

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NON_PLACEHOLDER_PATTERN = rf"(?U)\A(?!\s*+(?:{'|'.join(NULL_PLACEHOLDERS)})\s*+\z)"


def strip_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.trim(text, F.lit(WHITE_SPACE))


def to_lowercase(text: Column | str) -> Column:
    """Lowercase using the Unicode collation; plain ``lower`` would use each executor's locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def strip_and_lowercase(text: Column | str) -> Column:
    """Trim and lowercase text, preserving inner whitespace and accents."""
    return to_lowercase(strip_whitespace(text))


def has_value(text: Column | str) -> Column:
    """Check that the text is not a null placeholder. Returns null for null input."""
    return F.rlike(text, F.lit(_NON_PLACEHOLDER_PATTERN))


def nullify_placeholder(text: Column | str) -> Column:
    """Replace placeholders with null, leaving other text unchanged."""
    return F.when(has_value(text), F.col(text) if isinstance(text, str) else text)


def normalize_text(text: Column | str) -> Column:
    """Build a join key from raw text: null for a placeholder, otherwise trimmed and lowercased."""
    # Coalesce makes the branch non-nullable, so a join's implicit null check doesn't normalize again.
    return F.when(has_value(text), strip_and_lowercase(F.coalesce(text, F.lit(""))))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Build a join key from a person's name, skipping a missing part. Null if both are missing."""
    full_name = F.concat_ws(
        " ", nullify_placeholder(first_name), nullify_placeholder(last_name)
    )
    return F.when(
        has_value(first_name) | has_value(last_name), strip_and_lowercase(full_name)
    )


def parse_flag(text: Column | str) -> Column:
    """Parse "true" or "false" as a boolean, ignoring case and padding. Other values become null."""
    is_true = F.rlike(text, F.lit(r"(?iU)\A\s*+true\s*+\z"))
    is_false = F.rlike(text, F.lit(r"(?iU)\A\s*+false\s*+\z"))
    return F.when(is_true, True).when(is_false, False)


def strip_admin_marker(login: Column | str, admin_marker: str) -> Column:
    """Remove every admin marker from a login to get the corresponding regular login."""
    return F.regexp_replace(login, admin_marker, "")


def label_conditions(conditions: dict[str, Column]) -> Column:
    """Return an array with one element per condition: its name if true, otherwise null."""
    return F.array(*(F.when(condition, name) for name, condition in conditions.items()))
