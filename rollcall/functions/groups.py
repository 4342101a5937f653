"""Parse and format group lists, the delimited strings in which the directory stores memberships."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions.text import to_lowercase


def parse_group_list(group_list: Column | str, separator: str = ",") -> Column:
    """Split a group list into distinct trimmed, lowercase groups, dropping empty entries.

    Splits on every separator, even inside a distinguished name. Returns null for null input.
    """
    non_separator = _negated_char_class(separator)
    group_pattern = rf"(?U)[{non_separator}\s][{non_separator}]*(?<!\s)"
    return F.array_distinct(
        F.regexp_extract_all(to_lowercase(group_list), F.lit(group_pattern), 0)
    )


def has_groups(group_list: Column | str, separator: str = ",") -> Column:
    """Check whether a group list contains anything other than separators and whitespace."""
    return F.rlike(group_list, F.lit(rf"(?U)[{_negated_char_class(separator)}\s]"))


def _negated_char_class(character: str) -> str:
    return rf"^\x{{{ord(character):x}}}"


def format_group_list(groups: Column | str, separator: str = ",") -> Column:
    """Join an array of groups into a delimited string in code-point order, or null if empty."""
    return F.nullif(F.array_join(F.sort_array(groups), separator), F.lit(""))
