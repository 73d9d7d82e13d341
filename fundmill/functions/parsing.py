"""Strict parsing of raw strings. Malformed values parse to null.

Spark's casts are lenient (``2025`` is a valid date, ``1e3`` a valid decimal), so values are validated
against a regex before casting. Leading and trailing spaces are always allowed.
"""

_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_COMPACT_DATE = r"(?!0000)\d{8}"
_TIMESTAMP = _ISO_DATE + r"[ T]\d\d:\d\d:\d\d"
_DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_INTEGER = r"[+-]?\d+"


def _matches_pattern(column: str, pattern: str) -> str:
    return rf"{column} RLIKE r'\A *{pattern} *\z'"


def parse_date(column: str) -> str:
    """Parse ``yyyy-MM-dd`` or ``yyyyMMdd`` as a valid calendar date in the years 1 to 9999."""
    hyphenated = rf"regexp_replace({column}, r'(\d{{4}})(\d\d)', '$1-$2-')"
    return (
        f"try_cast(CASE WHEN {_matches_pattern(column, _ISO_DATE)} THEN {column} "
        f"WHEN {_matches_pattern(column, _COMPACT_DATE)} THEN {hyphenated} END AS DATE)"
    )


def parse_timestamp(column: str) -> str:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (space or ``T`` separator) as UTC. A date alone parses as midnight."""
    return (
        f"CASE WHEN {_matches_pattern(column, _TIMESTAMP)} "
        f"THEN try_cast(concat(trim({column}), 'Z') AS TIMESTAMP) "
        f"ELSE timestamp_seconds(unix_date({parse_date(column)}) * 86400L) END"
    )


def parse_decimal(column: str, precision: int, scale: int) -> str:
    """Parse a decimal in plain notation, rounding half away from zero; null on overflow."""
    validated = f"CASE WHEN {_matches_pattern(column, _DECIMAL)} THEN {column} END"
    return f"try_cast({validated} AS DECIMAL({precision}, {scale}))"


def parse_integer(column: str, sql_type: str = "INT") -> str:
    """Parse an integer in plain notation; null on overflow."""
    return f"try_cast(CASE WHEN {_matches_pattern(column, _INTEGER)} THEN {column} END AS {sql_type})"


def _parse_json_value(column: str, field: str | None, sql_type: str) -> str:
    """Parse a JSON document, or one of its fields, as ``sql_type``.

    Spark ignores trailing content after a complete JSON value. To reject it, the input is wrapped as the
    first element of an array and accepted only if the next element is a sentinel.
    """
    wrapped = f"""try_parse_json(concat('[', {column}, ', "end"]'))"""
    value = f"try_variant_get({wrapped}, '$[0]{f'.{field}' if field else ''}', '{sql_type}')"
    return f"CASE WHEN try_variant_get({wrapped}, '$[1]', 'string') = 'end' THEN {value} END"


def parse_json_strings(
    column: str, field: str | None = None, distinct: bool = True
) -> str:
    """Parse a JSON string array, top-level or in ``field``, deduplicated by default; empty if there is no array."""
    strings = f"array_compact(coalesce({_parse_json_value(column, field, 'array<string>')}, array()))"
    return f"array_distinct({strings})" if distinct else strings


def parse_json_number(column: str, field: str) -> str:
    """Parse a numeric field of a JSON object as a double; null if missing or invalid."""
    return _parse_json_value(column, field, "double")
