"""Helpers for integer date keys (yyyyMMdd) and UTC timestamps, independent of the session time zone."""

from datetime import date, timedelta

from holdfast.functions.sql import literal

SECONDS_PER_DAY = 86_400

_ZONE = r"(Z|[+-]\d\d(?::?\d\d)?)"
_FULL_TIMESTAMP = rf"\A\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?{_ZONE}\z"
# Capture groups: date, hour and minute, seconds with optional fraction, UTC offset.
_ISO_8601 = rf"\A(\d{{4}}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:[.,]\d+)?)?{_ZONE}?)?\z"


def to_date_key(day: date) -> int:
    return day.year * 10_000 + day.month * 100 + day.day


def month_end(day: date, months_ahead: int = 0) -> date:
    """Return the last day of the month ``months_ahead`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month + months_ahead, 12)
    return date(year, month + 1, 1) - timedelta(days=1)


def _parts(date_key: str) -> tuple[str, str, str]:
    return (
        f"({date_key} div 10000)",
        f"({date_key} div 100 % 100)",
        f"({date_key} % 100)",
    )


def is_valid_date(date_key: str) -> str:
    """Check that a date key has eight digits and is a valid calendar date.

    Uses arithmetic instead of string formatting because it runs on every row of the event tables.
    """
    year, month, day = _parts(date_key)
    is_leap_year = f"{year} % 4 = 0 AND ({year} % 100 != 0 OR {year} % 400 = 0)"
    last_day = f"IF({month} = 2, IF({is_leap_year}, 29, 28), IF({month} IN (4, 6, 9, 11), 30, 31))"
    return (
        f"({date_key} >= 10000101 AND {date_key} <= 99991231 AND {month} >= 1 AND {month} <= 12 "
        f"AND {day} >= 1 AND {day} <= {last_day})"
    )


def valid_date_key_to_date(date_key: str) -> str:
    """Convert a date key to a date, assuming the key is valid or null."""
    return "make_date(int{}, int{}, int{})".format(*_parts(date_key))


def parse_date(date_key: str) -> str:
    """Convert a date key to a date, or null if the key is invalid."""
    return f"IF({is_valid_date(date_key)}, {valid_date_key_to_date(date_key)}, NULL)"


def in_trailing_window(
    date_key: str, snapshot: date, min_days_ago: int, max_days_ago: int
) -> str:
    """Check that a date key is valid and ``min_days_ago`` to ``max_days_ago`` days before the snapshot, inclusive."""
    start_key, end_key = (
        to_date_key(snapshot - timedelta(days=offset))
        for offset in (max_days_ago, min_days_ago)
    )
    return f"({date_key} >= {start_key} AND {date_key} <= {end_key} AND {is_valid_date(date_key)})"


def parse_timestamp(text: str) -> str:
    """Parse an ISO-8601 string as a timestamp, assuming UTC if it has no offset. Invalid input yields null."""
    parts = (
        f"coalesce(nullif(regexp_extract({text}, {literal(_ISO_8601)}, {group}), ''), {default})"
        for group, default in enumerate(["NULL", "'00:00'", "':00'", "'Z'"], start=1)
    )
    normalized = "concat({}, 'T', {}, replace({}, ',', '.'), {})".format(*parts)
    return f"try_cast(IF({text} RLIKE {literal(_FULL_TIMESTAMP)}, {text}, {normalized}) AS timestamp)"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"
