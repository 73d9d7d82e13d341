"""Date and timestamp arithmetic in UTC."""

# Epoch for business day numbering: a Monday, and the earliest valid date in raw data.
_FIRST_MONDAY = "DATE '0001-01-01'"


def _units_since_epoch(timestamp: str, unit_micros: int) -> str:
    """Return whole units since the Unix epoch, using floor division so pre-1970 timestamps also round down."""
    return f"((unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {unit_micros}L)) DIV {unit_micros}L)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({_units_since_epoch(timestamp, 86_400_000_000)}))"


def utc_minute(timestamp: str) -> str:
    """Truncate a timestamp to the minute."""
    return f"timestamp_seconds({_units_since_epoch(timestamp, 60_000_000)} * 60)"


def end_of_utc_day(day: str) -> str:
    """Return the last microsecond of a day in UTC."""
    return f"timestamp_micros((unix_date({day}) + 1L) * 86400000000 - 1)"


def seconds_between(start: str, end: str) -> str:
    """Count the second boundaries crossed between two timestamps."""
    return f"(unix_seconds({end}) - unix_seconds({start}))"


def minutes_between(start: str, end: str) -> str:
    """Count the minute boundaries crossed between two timestamps."""
    return f"({_units_since_epoch(end, 60_000_000)} - {_units_since_epoch(start, 60_000_000)})"


def year_month(day: str) -> str:
    """Format a date as ``yyyy-MM``."""
    return f"substr(string({day}), 1, 7)"


def is_business_day(day: str) -> str:
    """Check whether a date falls on Monday to Friday. Holidays are not considered."""
    return f"weekday({day}) < 5"


def business_day_number(day: str) -> str:
    """Return the ordinal of a business day, skipping weekends so that Friday and Monday are consecutive."""
    return f"int(datediff({day}, {_FIRST_MONDAY}) DIV 7 * 5 + weekday({day}))"


def business_day_from_number(ordinal: str) -> str:
    """Convert a business day ordinal to a date; the inverse of :func:`business_day_number`."""
    return f"date_add({_FIRST_MONDAY}, int(({ordinal}) DIV 5 * 7 + ({ordinal}) % 5))"
