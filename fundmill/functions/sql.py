"""Helpers for building SQL literals and select lists."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from decimal import Decimal

Scalar = str | int | Decimal | date | datetime | None


def literal(value: Scalar) -> str:
    """Render a Python value as a SQL literal. Naive datetimes are treated as UTC."""
    match value:
        case None:
            return "NULL"
        case str():
            return (
                "'"
                + value.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{")
                + "'"
            )
        case datetime():
            return f"TIMESTAMP '{(value if value.tzinfo else value.replace(tzinfo=UTC)).isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case Decimal():
            return f"{value:f}BD"
        case _:
            return str(value)


def runtime_literal(value: Scalar, any_column: str) -> str:
    """Like :func:`literal`, for a value that changes between runs. ``any_column`` can be any input column.

    Spark inlines numeric and date/time literals into generated code, which would recompile the whole stage on
    every load. An array is passed by reference instead, and the column reference prevents constant folding.
    """
    return f"get(array({literal(value)}, {literal(value)}), int({any_column} IS NULL))"


def quote_identifier(name: str) -> str:
    """Quote and escape a column name so that names derived from data are safe to use in expressions."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(
        f"{quote_identifier(name)} {sql_type}" for name, sql_type in columns.items()
    )


def is_in(column: str, values: Iterable[Scalar]) -> str:
    """Build an ``IN`` predicate, or ``false`` if there are no values."""
    in_list = ", ".join(map(literal, values))
    return f"{column} IN ({in_list})" if in_list else "false"


def string_array(values: Iterable[str]) -> str:
    """Build an ``ARRAY<STRING>`` literal, which may be empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"


def map_lookup(column: str, mapping: Mapping[Scalar, Scalar]) -> str:
    """Look up the column's value in a small static mapping; null if the key is missing."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {column} {branches} END" if branches else "NULL"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Build a select list from a mapping of column aliases to expressions."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def concat_true_names(conditions: Mapping[str, str]) -> str:
    """Concatenate the names of the true conditions, sorted and comma-separated; empty string if none is true."""
    case_exprs = [
        f"CASE WHEN {conditions[name]} THEN {literal(name)} END"
        for name in sorted(conditions)
    ]
    return f"concat_ws(',', {', '.join(case_exprs)})" if case_exprs else "''"
