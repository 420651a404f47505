"""Date expressions that depend on neither the session time zone nor the current time."""

from __future__ import annotations

import datetime as dt

_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = (
    rf"^{_DAY}(?:[T ]{_HOUR_MINUTE}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE})?)?\z"
)


def date_literal(day: dt.date) -> str:
    return f"DATE'{day.isoformat()}'"


def parse_iso_date(text: str) -> str:
    """Parse a strict YYYY-MM-DD date, returning null if invalid."""
    return rf"CASE WHEN {text} RLIKE r'^{_DAY}\z' THEN try_cast({text} AS date) END"


def parse_day_first_date(text: str) -> str:
    """Parse a strict DD/MM/YYYY date, returning null if invalid."""
    pattern = r"r'^(\d\d)/(\d\d)/(\d{4})\z'"
    iso_date = f"regexp_replace({text}, {pattern}, '$3-$2-$1')"
    return f"CASE WHEN {text} RLIKE {pattern} THEN {parse_iso_date(iso_date)} END"


def parse_date_prefix(text: str) -> str:
    """Parse the leading date of a timestamp string, ignoring its time zone."""
    return parse_iso_date(f"left({text}, 10)")


def parse_business_timestamp(text: str, utc_offset_minutes: int) -> str:
    """Parse an ISO timestamp into the business time zone, returning null if invalid.

    Timestamps without an offset are treated as UTC.
    """
    sign = f"substr({text}, -6, 1)"
    source_offset = f"""IF(octet_length({text}) > 24 AND {sign} IN ('+', '-'),
        try_cast(substr({text}, -6, 3) AS int) * 60 + try_cast({sign} || right({text}, 2) AS int),
        0)"""
    source_ts = f"try_cast(left({text}, 19) AS timestamp_ntz)"
    business_ts = (
        f"timestampadd(MINUTE, {utc_offset_minutes} - {source_offset}, {source_ts})"
    )
    return f"CASE WHEN {text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN {business_ts} END"


def parse_business_date(text: str, utc_offset_minutes: int) -> str:
    """Parse an ISO timestamp into a business date, returning null if invalid."""
    return f"date({parse_business_timestamp(text, utc_offset_minutes)})"


def timestamp_to_business_date(timestamp: str, utc_offset_minutes: int) -> str:
    """Convert a timestamp column to a date in the business time zone."""
    local_seconds = f"unix_seconds({timestamp}) + {utc_offset_minutes * 60}"
    return f"date_from_unix_date(int(floor(({local_seconds}) / 86400)))"


def end_of_day(day: dt.date, utc_offset_minutes: int) -> str:
    """Return the end of a business date as a constant timestamp, allowing predicate pushdown."""
    next_midnight = f"(unix_date({date_literal(day)}) + 1) * 86400L"
    return f"timestamp_seconds({next_midnight} - {utc_offset_minutes * 60})"


def format_month(day: str) -> str:
    """Format a date as YYYY-MM."""
    return f"substring_index(string({day}), '-', 2)"
