"""String expressions. Comparisons are exact; only surrounding whitespace is ever ignored."""

from __future__ import annotations

from collections.abc import Iterable

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_QUOTED_FIELD_PATTERN = r'"([^"]*+(?:""[^"]*+)*+)"'


def literal(value: str) -> str:
    """Escape and quote `value` as a SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def is_in(text: str, values: Iterable[str]) -> str:
    """Check whether `text` exactly matches one of `values`."""
    literals = ", ".join(map(literal, values))
    return f"{text} IN ({literals})" if literals else "false"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing Unicode whitespace. Spark's `trim` removes only ASCII spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def extract_trailing_digits(text: str) -> str:
    """Extract the trailing ASCII digits of `text`, or null if there are none."""
    return rf"nullif(regexp_extract({text}, r'(?<!\d)\d++\z', 0), '')"


def parse_csv_fields(line: str) -> str:
    """Split a CSV line into an array of unquoted fields.

    `from_csv` needs a fixed schema and pads short lines. Reports vary in column order and can be
    truncated, so fields must be looked up by header name and counted.
    """
    raw_fields = f"regexp_extract_all(concat(',', {line}), r',((?:{_QUOTED_FIELD_PATTERN})?[^,]*)', 1)"
    unquoted = f"""IF(NOT startswith(field, '"'), field, concat(
        replace(regexp_extract(field, r'^{_QUOTED_FIELD_PATTERN}', 1), '""', '"'),
        regexp_replace(field, r'^{_QUOTED_FIELD_PATTERN}', '')))"""
    return f"""IF(contains({line}, '"'),
        transform({raw_fields}, field -> {unquoted}), split({line}, ','))"""


def extract_csv_number(line: str, position: str) -> str:
    """Extract the numeric field at a 1-based position without splitting; empty if absent."""
    padded = f"{_strip_csv_quoting(line)} || repeat(',', {position})"
    return f"substring_index(substring_index({padded}, ',', {position}), ',', -1)"


def csv_field_count(line: str) -> str:
    return f"size(split({_strip_csv_quoting(line)}, ','))"


def _strip_csv_quoting(line: str) -> str:
    """Strip CSV quoting so that every remaining comma is a delimiter.

    A field that requires quoting is replaced with one `"` character.
    """
    quoted_field = r"""(?<![^,])(?:"([^",]*+)"(?!")|(")[^"]*+(?:""[^"]*+)*+")"""
    unquoted = f"regexp_replace({line}, r'{quoted_field}', '$1$2')"
    return f"""IF(contains({line}, '"'), {unquoted}, {line})"""
