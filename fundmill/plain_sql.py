"""Reference implementations of the jobs in plain SQL for DuckDB.

Each package's ``sql`` folder defines the expected output of its jobs as simply as possible, without
optimizing for scale or sharing code with them. The tests compare the two implementations. A statement
references input tables by name, and can reference any other statement by its file name.
"""

import re
from functools import cache
from pathlib import Path

# SQL macros for parsing raw strings. Arguments must be bare tokens or quoted literals.
_MACROS = {
    "blank": "(coalesce(trim({0}, ' '), '') = '')",
    "trimmed": "trim({0}, ' ')",
    "translated": "CASE WHEN starts_with({0}, {1}) THEN substr({0}, 5) END",
    "read_date": """CASE WHEN regexp_full_match(trim({0}, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{8}}')
        AND NOT starts_with(trim({0}, ' '), '0000')
        THEN CAST(try_strptime(replace(trim({0}, ' '), '-', ''), '%Y%m%d') AS DATE) END""",
    "read_decimal": """CASE WHEN regexp_full_match(trim({0}, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
        THEN TRY_CAST(trim({0}, ' ') AS DECIMAL({1}, {2})) END""",
    "read_integer": "CASE WHEN regexp_full_match(trim({0}, ' '), '[+-]?[0-9]+') THEN TRY_CAST({0} AS {1}) END",
}
_MACRO_CALL = re.compile(rf"\b({'|'.join(_MACROS)})\(([^()]*)\)")
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def render_sql(name: str) -> str:
    """Render the named statement as a self-contained query, with dependencies as CTEs and macros expanded."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for table in _TABLE_NAME_PATTERN.findall(sql):
            if table in statements() and table not in ctes:
                collect_dependencies(statements()[table])
                ctes[table] = statements()[table]

    collect_dependencies(f"FROM {name}")
    cte_sql = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql})" for table, sql in ctes.items()
    )
    query = f"WITH {cte_sql}\nSELECT * FROM {name}"
    return _MACRO_CALL.sub(
        lambda match: _MACROS[match[1]].format(*map(str.strip, match[2].split(","))),
        query,
    )
