"""Column expressions for decoding CSV text and splitting it into records and fields.

Double-quoted values may contain commas, doubled quotes and line breaks. Backslashes and ``#`` are
treated as literal characters, as is a quote that does not open a field or is never closed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_CONTROL_BYTES = bytes(range(0x80, 0xA0))

# Possessive quantifiers keep matching linear and avoid stack overflows on long values.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}")?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,\r\n]*+[,\r\n])*+"{_QUOTED_CONTENT}\z'
)


def strip_byte_order_mark(content: Column) -> Column:
    has_bom = F.substring(content, 1, 3) == F.lit(_BYTE_ORDER_MARK)
    return F.when(has_bom, F.substr(content, F.lit(4))).otherwise(content)


def is_utf8(content: Column) -> Column:
    return F.is_valid_utf8(content.cast("string"))


def decoded(content: Column, as_utf8: Column) -> Column:
    """Decode bytes as UTF-8 or as cp1252, which is Latin-1 with bytes 0x80-0x9F remapped."""
    from_cp1252 = F.translate(
        F.decode(content, "ISO-8859-1"),
        _CONTROL_BYTES.decode("latin-1"),
        _CONTROL_BYTES.decode("cp1252", errors="replace"),
    )
    return F.when(as_utf8, content.cast("string")).otherwise(from_cp1252)


def drop_first_line(text: Column) -> Column:
    """Return the text after the first non-empty line, regardless of that line's content."""
    return F.regexp_replace(text, r"\A[\r\n]*+[^\r\n]*+", "")


def records(text: Column) -> Column:
    """Split CSV text into an array of records, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1)


def unquote_field(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    quoted_content = F.regexp_extract(field, rf'\A"({_QUOTED_CONTENT})', 1)
    return F.when(
        field.startswith('"'), F.replace(quoted_content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def has_closing_quote(text: Column) -> Column:
    """Check whether text that starts inside a quoted value contains the closing quote."""
    return ~F.rlike(text, F.lit(rf"\A{_QUOTED_CONTENT}\z"))


def has_unclosed_quote(text: Column) -> Column:
    """Check whether text that starts at a record boundary ends inside a quoted value."""
    return F.rlike(text, F.lit(_UNCLOSED_QUOTE_PATTERN))
