"""Parsing for the fleet dump's CSV dialect.

Fields are separated by semicolons. A field that starts with a double quote extends to its closing quote
and may contain semicolons, line breaks and doubled quotes. Quotes elsewhere are literal characters.
Spark's CSV reader silently repairs malformed quoting and hides the field count. Loads must report both,
so records are parsed with regular expressions instead. All quantifiers are possessive, so matching takes
linear time and constant stack space regardless of record length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

from carparc.functions.text import null_if_empty, strip_whitespace

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")[^;]*+)'
_OPEN_FIELD = rf'"{_QUOTED_TEXT}\z'

_VALID_RECORD = rf"\A(?:{_FIELD};)*+{_FIELD}\z"
_OPENS_QUOTE = rf"\A(?:{_FIELD};)*+{_OPEN_FIELD}"
_KEEPS_QUOTE_OPEN = rf'\A{_QUOTED_TEXT}(?:\z|";(?:{_FIELD};)*+{_OPEN_FIELD})'
_CLOSES_QUOTE = rf'\A{_QUOTED_TEXT}"(?:;{_FIELD})*+\z'


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(";")), lit(f"({_FIELD});"), 1
    )
    return when(~record.contains('"'), split(record, ";")).when(
        record.rlike(_VALID_RECORD), quote_aware_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes in a quoted field from ``split_fields``."""
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_header(record: Column) -> Column:
    """Parse a header into column names, dropping the byte-order mark. Return null if the quoting is malformed."""
    return transform(split_fields(regexp_replace(record, "^\ufeff", "")), unquote)


def is_plain_ascii(record: Column) -> Column:
    """Check whether a record is ASCII with no quotes and no whitespace other than spaces (the common case)."""
    plain = octet_length(record) == length(record)
    for character in '"\t\n\v\f\r':
        plain &= ~record.contains(character)
    return plain


def landed_value(field: Column, plain: Column | bool = False) -> Column:
    """Clean a field for storage: unquote it, strip whitespace and convert an empty string to null.

    ``plain`` marks records that pass ``is_plain_ascii``, where ``trim`` is equivalent and much cheaper.
    """
    return null_if_empty(
        when(lit(plain), trim(field)).otherwise(strip_whitespace(unquote(field)))
    )


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by splitting CRLF text on line feeds."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def opens_quote(line: Column) -> Column:
    """Check whether a line, parsed as the start of a record, ends inside a quoted field."""
    return line.rlike(_OPENS_QUOTE)


def keeps_quote_open(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field also ends inside one."""
    return line.rlike(_KEEPS_QUOTE_OPEN)


def closes_quote(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field completes its record with valid quoting."""
    return line.rlike(_CLOSES_QUOTE)
