"""String normalization for raw data. Trimming removes spaces only; tabs and line breaks are preserved."""

from fundmill.functions.sql import literal


def trimmed(column: str) -> str:
    """Remove leading and trailing spaces."""
    return f"trim({column})"


def trim_to_null(column: str) -> str:
    """Trim a string, returning null if the result is empty."""
    return f"CASE WHEN trim({column}) <> '' THEN trim({column}) END"


def code(column: str) -> str:
    """Normalize a code, such as a status or currency, by trimming and upper-casing it."""
    return f"upper(trim({column}))"


def is_blank(column: str) -> str:
    """Check whether a string is null, empty or contains only spaces."""
    return f"coalesce(trim({column}), '') = ''"


def replace_prefix(column: str, old_prefix: str, new_prefix: str) -> str:
    """Replace ``old_prefix`` with ``new_prefix``; null if the string does not start with ``old_prefix``."""
    suffix = f"substr({column}, length({old_prefix}) + 1)"
    return f"CASE WHEN startswith({column}, {old_prefix}) THEN concat({new_prefix}, {suffix}) END"


def enterprise_key(column: str, source_system: str, entity_type: str) -> str:
    """Convert a source key to an enterprise key, e.g. ``STM-SEC-42`` to ``SEC-42``; null if the prefix differs."""
    prefix = literal(f"{source_system}-{entity_type}-")
    return f"CASE WHEN startswith({column}, {prefix}) THEN substr({column}, {len(source_system) + 2}) END"


def is_canonical_key(column: str, entity_type: str) -> str:
    """Check whether an enterprise key has exactly the form ``<entity_type>-<digits>``."""
    return rf"{column} RLIKE r'\A{entity_type}-[0-9]+\z'"


def struct_to_json(struct: str) -> str:
    """Serialize a struct to JSON, including null fields."""
    return f"to_json({struct}, map('ignoreNullFields', 'false', 'timeZone', 'UTC'))"
